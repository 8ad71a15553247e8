"""Groups of customers that behave alike in consumption, bill and lateness.

A few customers use a thousand times what others do, and some readings are
wrong, so groups compare ranks: each measure becomes the share of customers
below.  Four groups then start from fixed divisions of the customers and move
to their own means until they settle.  Neither start nor steps depend on chance
or on the order of rows, and each step is one grouped aggregation of which
only the group means reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.cleaning import remove_spaces
from caudal.operators.ranking import with_rank_share
from caudal.plans import layers as L

KEY = list(L.BILL_KEY)
MEASURES = ["consumo_medio", "conta_media", "atraso_max"]
RANKS = [f"__{m}" for m in MEASURES]
STEPS = 10
SMALLEST_SHARE = 0.01
# First centres in ranks of the three measures: by usage alone, and by usage and lateness.
STARTS = (
    [(0.125, 0.125, 0.5), (0.375, 0.375, 0.5), (0.625, 0.625, 0.5), (0.875, 0.875, 0.5)],
    [(0.25, 0.25, 0.4), (0.75, 0.75, 0.4), (0.25, 0.25, 0.9), (0.75, 0.75, 0.9)],
)


def customer_measures(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """Mean consumption, mean bill and longest lateness per named customer.

    Places are compared free of spaces; customers without a consumption or
    without an amount are left out.
    """
    bills = (
        silver_bills.where(F.col("nome_cliente").isNotNull())
        .groupBy("nome_cliente", remove_spaces("cidade").alias("cidade"), remove_spaces("bairro").alias("bairro"))
        .agg(F.avg("consumo_m3").cast("double").alias("consumo_medio"), F.avg("valor_conta").cast("double").alias("conta_media"))
        .where("consumo_medio IS NOT NULL AND conta_media IS NOT NULL")
    )
    late = silver_cutoffs.groupBy(*[F.col(c).alias(b) for c, b in zip(L.CUTOFF_KEY, KEY)]).agg(F.max("tempo_atraso_dias").alias("atraso_max"))
    return bills.join(late, KEY, "left").withColumn("atraso_max", F.coalesce("atraso_max", F.lit(0)))


def _nearest(centres: list[tuple]) -> Column:
    def distance(centre: tuple) -> Column:
        return sum(((F.col(r) - F.lit(float(x))) ** 2 for r, x in zip(RANKS, centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("distancia"), F.lit(i).alias("grupo")) for i, c in enumerate(centres)]))


def _settle(ranked: DataFrame, centres: list[tuple]) -> tuple[bool, float, list[tuple]]:
    """Move the centres to their groups' means; (a group is tiny, squared distance, centres)."""
    for _ in range(STEPS):
        near = ranked.withColumn("__perto", _nearest(centres))
        rows = (
            near.groupBy("__perto.grupo")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("__perto.distancia").alias("d"), *[F.avg(r).alias(r) for r in RANKS])
            .collect()
        )
        total, distance = sum(r.n for r in rows), sum(r.d for r in rows)
        tiny = len(rows) < len(centres) or min(r.n for r in rows) < SMALLEST_SHARE * total
        # Rounded, since the order in which parts are summed moves the last digits.
        moved = list(centres)
        for r in rows:
            moved[r.grupo] = tuple(round(r[c], 4) for c in RANKS)
        if moved == centres:
            break
        centres = moved
    return tiny, distance, centres


def customer_groups(measures: DataFrame) -> DataFrame:
    """The customers and their measures with ``grupo``, from 0 to 3.

    Of the two starts, the one whose groups end up tighter counts, unless it
    leaves a group with less than a hundredth of the customers.
    """
    ranked = measures.checkpoint()
    for measure, rank in zip(MEASURES, RANKS):
        ranked = with_rank_share(ranked, measure, rank)
    ranked = ranked.checkpoint()
    _, _, centres = min(_settle(ranked, start) for start in STARTS)
    return ranked.select(*KEY, *MEASURES, _nearest(centres)["grupo"].cast("int").alias("grupo"))
