"""Exact ranks and quantile cuts without moving every row to one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` gathers the whole
table in a single task.  ``value_ranks`` counts the rows at or below each
value in a distributed way:

1. Rows are counted per distinct value, which combines where the rows are read,
   so a value that most rows share is one row from here on.
2. Approximate quantiles split the distinct values into ranges of about
   ``RANGE_VALUES`` values; more values mean more ranges, not larger ones.
3. Inside each range a window sums the counts, and the rows of all lower
   ranges are added.

Only the range bounds and range counts reach the driver.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.pair_join import pair_join

RANGE_VALUES = 100_000


def value_ranks(df: DataFrame, value: str, range_values: int = RANGE_VALUES) -> tuple[DataFrame, int]:
    """Per distinct non-NULL ``value``: its rows (``linhas``) and the rows at or below it (``ate``).

    Also returns the number of rows with a value.
    """
    number = F.col(value).cast("double")
    values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("linhas")).checkpoint()
    ranges = max(1, ceil(values.count() / range_values))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = values.agg(F.percentile_approx(number, shares, 10 * max(1_000, ranges))).first()[0] if shares else []
    # Range i holds values in [bound i-1, bound i); without a bound, any one will do.
    splits = [float("-inf"), *(sorted(set(bounds or [])) or [0.0]), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="__valor", outputCol="__faixa")
    ranged = bucketizer.transform(values.withColumn("__valor", number)).drop("__valor")
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("__faixa").agg(F.sum("linhas")).collect())
    below = [0, *accumulate(n for _, n in counts)]
    offsets = df.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(counts, below)], "__faixa double, __abaixo bigint")
    within = F.sum("linhas").over(Window.partitionBy("__faixa").orderBy(value))
    ranked = ranged.withColumn("__dentro", within).join(F.broadcast(offsets), "__faixa")
    return ranked.select(value, "linhas", (F.col("__dentro") + F.col("__abaixo")).alias("ate")), below[-1]


def quantile_cuts(df: DataFrame, value: str, parts: int = 4) -> list:
    """The exact upper bounds of the first ``parts - 1`` of ``parts`` equal groups.

    A row of rank ``r`` among ``n`` belongs to group ``ceil(parts * r / n)``,
    where ``r`` counts the rows at or below its value, so ties share a group.  A
    group that holds no row below it has the bound None.
    """
    ranks, total = value_ranks(df, value)
    cuts = [F.max(F.when(F.col("ate") * parts <= q * total, F.col(value))) for q in range(1, parts)]
    return list(ranks.agg(*[c.alias(f"c{i}") for i, c in enumerate(cuts)]).first())


def quantile_group(value: Column, cuts: list) -> Column:
    """The group, from 1, of a non-NULL value under ``quantile_cuts``."""
    above = [F.lit(1) if cut is None else F.when(value > F.lit(cut), 1).otherwise(0) for cut in cuts]
    return sum(above, F.lit(1))


def with_rank_share(df: DataFrame, value: str, out: str) -> DataFrame:
    """``df`` plus the share of rows with a smaller value and half of those with an equal one."""
    ranks, total = value_ranks(df, value)
    share = (F.col("ate") - F.col("linhas") / 2) / F.lit(float(max(total, 1)))
    return pair_join(df, ranks.select(F.col(value).alias("__de"), share.alias(out)), [value], ["__de"]).drop("__de")
