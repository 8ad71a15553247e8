"""One customer identity across bills, cutoffs and the registry.

The three sources spell the same customer differently: case, padding, inner
spaces, accents written precomposed or as combining marks (decomposed Unicode),
and hyphens of localities with or without spaces.  An identity folds all of
these away with native string functions.  Records of the same identity then
meet in one grouped aggregation, which combines where the records are read.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small Latin letters with accents in one character, up to the end of Latin Extended-B and in
# Latin Extended Additional, and their base letters, position by position.
_DECOMPOSED = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)] if chr(c).islower()}
ACCENTED = "".join(c for c, parts in _DECOMPOSED.items() if len(parts) > 1 and parts[0].isascii())
PLAIN = "".join(_DECOMPOSED[c][0] for c in ACCENTED)

# City, neighbourhood and any further directions, split at hyphens beside a space.
SPACED_LOCALITY = r"(?s)^(.*?)(?:\s+-\s*|\s*-\s+)(.*?)(?:(?:\s+-\s*|\s*-\s+).*)?$"
# City and neighbourhood around a bare hyphen.
JOINED_LOCALITY = r"(?s)^(.*)-(.*)$"


def fold_text(c: Column | str) -> Column:
    """Lower case, accents removed (both Unicode forms), white space collapsed."""
    col = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(col)
    no_marks = F.regexp_replace(lowered, r"\p{M}", "")
    plain = F.translate(no_marks, ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(plain, r"\s+", " "))


def fold_place(c: Column | str) -> Column:
    """A folded place name with every space removed; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(fold_text(c), " ", ""), F.lit(""))


def locality_places(locality: str) -> tuple[Column, Column]:
    """City and neighbourhood of a cutoff locality, however its hyphen is spaced.

    A hyphen with a space beside it separates the two; without one, the last
    hyphen does.  A locality without a hyphen is a city alone.
    """
    text = F.col(locality)

    def part(i: int, alone: Column) -> Column:
        spaced, joined = F.regexp_extract(text, SPACED_LOCALITY, i), F.regexp_extract(text, JOINED_LOCALITY, i)
        return F.when(text.rlike(SPACED_LOCALITY), spaced).when(text.contains("-"), joined).otherwise(alone)

    return part(1, text), part(2, F.lit(None).cast("string"))


def _identity(name: Column | str, city: Column | str, place: Column | str) -> Column:
    """The identity made of a folded name and folded places."""
    key = F.regexp_replace(name, " ", "")
    return F.when(key != "", F.concat_ws("|", key, *[F.coalesce(c, F.lit("")) for c in (city, place)]))


def identity(name: Column | str, city: Column | str, place: Column | str) -> Column:
    """The resolved identity of a record as text; NULL without a name."""
    return _identity(fold_text(name), fold_place(city), fold_place(place))


def customer_identity_resolution(consumption_feed: DataFrame, cutoff_feed: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per resolved identity with its records in each source.

    Output: ``identidade``, its folded ``nome``, ``cidade`` and ``bairro``,
    ``id_cliente`` (smallest registry number, NULL if unregistered),
    ``numeros_cadastro`` (registry numbers held), and the rows of the bill
    and cutoff feeds that resolve to it.
    """

    def records(df: DataFrame, name: str, city: Column, place: Column, source: str) -> DataFrame:
        number = F.col("id_cliente") if source == "numeros_cadastro" else F.lit(None).cast("long")
        return df.select(
            fold_text(name).alias("nome"),
            fold_place(city).alias("cidade"),
            fold_place(place).alias("bairro"),
            number.alias("id_cliente"),
            *[F.lit(int(source == s)).alias(s) for s in ("numeros_cadastro", "linhas_conta", "linhas_corte")],
        )

    bills = records(consumption_feed, "nome_cliente", F.col("cidade"), F.col("bairro"), "linhas_conta")
    cuts = records(cutoff_feed, "nome_cliente", *locality_places("localidade"), "linhas_corte")
    registered = records(registry, "nome", F.col("cidade"), F.col("bairro"), "numeros_cadastro")
    counts = [F.sum(c).alias(c) for c in ("numeros_cadastro", "linhas_conta", "linhas_corte")]
    # Only numbers are aggregated over single records: the smallest of texts would need them all sorted.
    spellings = bills.unionByName(cuts).unionByName(registered).groupBy("nome", "cidade", "bairro").agg(F.min("id_cliente").alias("id_cliente"), *counts)
    return (
        spellings.select(_identity("nome", "cidade", "bairro").alias("identidade"), "*")
        .where(F.col("identidade").isNotNull())
        .groupBy("identidade")
        .agg(*[F.min(c).alias(c) for c in ("nome", "cidade", "bairro", "id_cliente")], *counts)
    )


def identity_resolution_evaluation(bill_lines: DataFrame, cutoff_lines: DataFrame, registry: DataFrame, orders: DataFrame) -> DataFrame:
    """Identities of the bill, cutoff and registry row that each cutoff order names.

    The registry number was read at the customer's door, so it tells which
    identities are right.  ``bill_lines`` and ``cutoff_lines`` hold one raw row per
    delivered line; orders that name an unknown row are left out.
    """
    known = registry.select("id_cliente", identity("nome", "cidade", "bairro").alias("identidade_registro"))
    cuts = cutoff_lines.select(
        F.col("arquivo").alias("arquivo_corte"),
        F.col("linha").alias("linha_corte"),
        identity("nome_cliente", *locality_places("localidade")).alias("identidade_corte"),
    )
    bills = bill_lines.select(
        F.col("arquivo").alias("arquivo_conta"),
        F.col("linha").alias("linha_conta"),
        identity("nome_cliente", "cidade", "bairro").alias("identidade_conta"),
    )

    def right(c: str) -> Column:
        return F.coalesce(F.col(c) == F.col("identidade_registro"), F.lit(False))

    return (
        orders.join(known, "id_cliente")
        .join(cuts, ["arquivo_corte", "linha_corte"])
        .join(bills, ["arquivo_conta", "linha_conta"])
        .select(
            "id_ordem",
            "id_cliente",
            "identidade_registro",
            "identidade_corte",
            "identidade_conta",
            right("identidade_corte").alias("corte_certo"),
            right("identidade_conta").alias("conta_certa"),
        )
    )
