"""Yearly figures per city from small summaries saved with each load.

A summary holds, for one load and city, the number of bills, a HyperLogLog sketch of
customer names and a KLL sketch of consumption.  Sketches merge, so the figures of any set of
loads come from their summaries alone, whatever the number of bills, and a customer in
several loads counts once.  Counts are exact; the sketches are sized so that customer counts
stay well within 5 percent and the ranks of percentiles within 1 percent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.plans import layers as L
from caudal.plans import loads as LD
from caudal.plans.loads import STEP

HLL_BITS = 14
KLL_SIZE = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_loads(spark: SparkSession, bills_feed: DataFrame, root: str, period: str = "month") -> None:
    """Save one summary per city for every load that has none yet."""
    for step, new in LD.pending_steps(spark, {"consumo": bills_feed}, root, period):
        bills = L.silver_consumption(new["consumo"], "arquivo", "recebido_em").where(F.col("cidade").isNotNull())
        summaries = bills.groupBy("arquivo", "recebido_em", "cidade").agg(
            F.count(F.lit(1)).alias("contas"),
            F.count("consumo_m3").alias("medidas"),
            F.hll_sketch_agg("nome_cliente", HLL_BITS).alias("clientes"),
            F.kll_sketch_agg_double(F.col("consumo_m3").cast("double"), KLL_SIZE).alias("consumos"),
        )
        summaries.write.mode("overwrite").parquet(os.path.join(root, "resumos", f"{STEP}={step}"))


def yearly_city_figures(spark: SparkSession, root: str) -> DataFrame:
    """Bills, customers and consumption percentiles per year of arrival and city, from saved summaries."""
    saved = spark.read.parquet(os.path.join(root, "resumos")).where(F.col(STEP) <= LD.last_step(spark, root))
    merged = saved.groupBy(F.year("recebido_em").alias("ano"), "cidade").agg(
        F.sum("contas").alias("contas"),
        F.sum("medidas").alias("medidas"),
        F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("clientes_aprox"),
        F.kll_merge_agg_double(F.when(F.col("medidas") > 0, F.col("consumos"))).alias("consumos"),
    )
    values = [F.when(F.col("medidas") > 0, F.kll_sketch_get_quantile_double("consumos", F.lit(q))).alias(name) for name, q in PERCENTILES.items()]
    return merged.select("ano", "cidade", "contas", "clientes_aprox", *values)
