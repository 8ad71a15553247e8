"""Find the types of columns that nobody declared, and the values that don't fit them.

Type inference lets one junk value turn a column of measures into text.  Here the majority
decides: a column has the narrowest type that more than half of its values fit, and the
rest are reported as exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "texto"


def _date(value: Column) -> Column:
    day_first, iso = (F.regexp_extract(value, rf"^\s*({shape})\s*\z", 1) for shape in (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    real = F.coalesce(F.try_to_date(F.nullif(day_first, F.lit("")), "dd/MM/yyyy"), F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"))
    return F.coalesce(F.year(real) >= 1, F.lit(False))


# Narrowest first.
TYPES = {
    "inteiro": lambda value: value.rlike(r"^\s*[+-]?[0-9]+\s*\z"),
    "decimal": lambda value: value.rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"),
    "data": _date,
}


def type_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``, all text: its type, number of values, exceptions and the smallest of those.

    NULLs and empty strings are no values, and outer white space is ignored.  All columns are
    judged in one aggregation.  A column without values is text.
    """
    sums, columns = [], []
    for i, name in enumerate(table.columns):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        sums.append(F.count(value).alias(f"{i}_n"))
        kind, misfits, example = F.lit(TEXT), F.lit(0).cast("long"), F.lit(None).cast("string")
        for t, fits in reversed(TYPES.items()):
            misfit = F.when(~fits(value), value)
            sums += [F.count(misfit).alias(f"{i}_{t}"), F.min(misfit).alias(f"{i}_{t}_min")]
            most = F.col(f"{i}_{t}") * 2 < F.col(f"{i}_n")
            kind, misfits = F.when(most, t).otherwise(kind), F.when(most, F.col(f"{i}_{t}")).otherwise(misfits)
            example = F.when(most, F.col(f"{i}_{t}_min")).otherwise(example)
        columns.append(F.struct(F.lit(name).alias("coluna"), kind.alias("tipo"), F.col(f"{i}_n").alias("valores"), misfits.alias("excecoes"), example.alias("exemplo")))
    return table.agg(*sums).select(F.inline(F.array(*columns)))
