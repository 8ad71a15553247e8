"""Flagging rows whose key exists in another table, without skewed tasks.

A left or anti join against a table of distinct keys shuffles the big side
by key, so a hot key lands in one task.  ``flag_key_match`` runs it through
``pair_join``, which splits hot keys, and returns every input row once with
a boolean match flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.pair_join import pair_join


def distinct_keys(df: DataFrame, keys: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL key tuples of ``df``, renamed to ``names``."""
    names = list(names or keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).distinct()


def flag_key_match(
    df: DataFrame,
    keys: Sequence[str],
    other: DataFrame,
    other_keys: Sequence[str],
    flag: str,
    **join_options,
) -> DataFrame:
    """``df`` with a boolean column ``flag``: True when its key is in ``other``.

    NULL keys never match.  ``other`` may hold repeated keys; they are
    reduced to distinct keys first, so no input row is repeated.
    """
    names = [f"__lk_{i}" for i in range(len(keys))]
    lookup = distinct_keys(other, other_keys, names).withColumn("__lk_hit", F.lit(True))
    joined = pair_join(df, lookup, list(keys), names, "left", **join_options)
    return joined.select(*df.columns, F.coalesce(F.col("__lk_hit"), F.lit(False)).alias(flag))
