"""Every past state of the customer table.

A customer's row changes when a later bill brings a region that sorts after the one known
so far.  Each such state is a version with the arrival time that began it; versions are only
ever added, a step at a time, and end where the customer's next one begins.  The table as it
stood at any time is then a filter.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.plans import layers as L
from caudal.plans import loads as LD
from caudal.plans import model as M
from caudal.plans.loads import BUCKET, STEP
from caudal.sources import tables as T

KEY = list(L.BILL_KEY)
SCHEMA = f"nome_cliente string, cidade string, bairro string, regiao string, valido_desde timestamp_ntz, {STEP} int, {BUCKET} int"


def merge_history(spark: SparkSession, bills_feed: DataFrame, cutoffs_feed: DataFrame, root: str, ids_folder: str, period: str = "month", buckets: int = 16) -> None:
    """Add the versions that loads not merged yet bring.

    Loads must come in order of arrival.  ``buckets`` must stay the same for one folder.
    """
    path = os.path.join(root, "versoes")
    for step, new in LD.pending_steps(spark, {"consumo": bills_feed, "corte": cutoffs_feed}, root, period):
        M.saved_ids(spark, new["consumo"], new["corte"], ids_folder)
        bills = L.silver_consumption(new["consumo"], "recebido_em").select(*KEY, "regiao", "recebido_em")
        cutoffs = L.silver_cutoffs(new["corte"], "recebido_em").select(*[F.col(c).alias(k) for c, k in zip(L.CUTOFF_KEY, KEY, strict=True)], F.lit(None).cast("string").alias("regiao"), "recebido_em")
        seen = bills.unionByName(cutoffs).where(F.col("nome_cliente").isNotNull()).groupBy(*KEY, "recebido_em").agg(F.max("regiao").alias("regiao"))
        seen = seen.withColumn(BUCKET, F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))
        LD.save_step(_new_versions(seen, _known(spark, path, step, LD.touched_buckets(seen))), path, step)


def customer_history(spark: SparkSession, root: str, ids_folder: str) -> DataFrame:
    """All versions of all customers: ``valido_desde`` is when one began, ``valido_ate`` when the next did, NULL for the last."""
    versions = spark.read.schema(SCHEMA).parquet(os.path.join(root, "versoes")).where(F.col(STEP) <= LD.last_step(spark, root))
    following = F.lead("valido_desde").over(Window.partitionBy(*KEY).orderBy("valido_desde"))
    named = M.with_customer_id(versions.withColumn("valido_ate", following), L.BILL_KEY, spark.read.parquet(os.path.join(ids_folder, "customers")))
    return named.select("id_cliente", F.col("nome_cliente").alias("nome"), "cidade", "bairro", "regiao", "valido_desde", "valido_ate")


def customers_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customer table as it stood at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valido_desde") <= at) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > at))
    return history.where(valid).select(*M.CUSTOMER_COLUMNS)


def _known(spark: SparkSession, path: str, step: int, buckets: list[int]) -> DataFrame:
    """The latest region of each customer in these buckets; regions only ever rise."""
    if not T.path_exists(spark, path):
        versions = spark.createDataFrame([], SCHEMA)
    else:
        versions = spark.read.schema(SCHEMA).parquet(path).where((F.col(STEP) < step) & F.col(BUCKET).isin(buckets))
    return versions.groupBy(*[F.col(k).alias(f"k_{k}") for k in KEY]).agg(F.max("regiao").alias("antes"), F.lit(True).alias("conhecido"))


def _new_versions(seen: DataFrame, known: DataFrame) -> DataFrame:
    """The moments at which a customer appears or its region changes."""
    events = seen.join(known, [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in KEY], "left")
    order = Window.partitionBy(*KEY).orderBy("recebido_em")
    so_far = F.greatest(F.max("regiao").over(order.rowsBetween(Window.unboundedPreceding, 0)), "antes")
    earlier = F.greatest(F.max("regiao").over(order.rowsBetween(Window.unboundedPreceding, -1)), "antes")
    appears = F.col("conhecido").isNull() & (F.row_number().over(order) == 1)
    events = events.select(*KEY, BUCKET, "recebido_em", so_far.alias("agora"), (appears | ~so_far.eqNullSafe(earlier)).alias("nova"))
    return events.where("nova").select(*KEY, F.col("agora").alias("regiao"), F.col("recebido_em").alias("valido_desde"), BUCKET)
