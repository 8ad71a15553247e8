"""The monthly run: take newly delivered CSV files and bring everything that depends on them up to date.

A file whose header is not its feed's is set aside whole, with the reason, and the run goes
on.  The others are added to Bronze and merged into Silver and Gold
(``caudal.plans.incremental_gold``), and the Gold reports are saved anew.  What a run did is
noted last: a month that has its note is not run again, and one that was cut short is simply
run again, since each of its steps replaces its own results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.plans import incremental_gold as IG
from caudal.plans import layers as L
from caudal.plans import loads as LD
from caudal.plans import pipeline as P
from caudal.sources import feeds
from caudal.sources import tables as T

NOTES = "mes date, aceitos long, rejeitados long, linhas_gold long, imposto_medio double"
LAYOUTS = {feeds.CONSUMPTION: (feeds.CONSUMPTION_HEADERS, feeds.CONSUMPTION_COLUMNS), feeds.CUTOFFS: (feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)}


def run_month(spark: SparkSession, files: dict[str, str | None], root: str, month: dt.date, encoding: str = "UTF-8") -> None:
    """Take one month's files of each feed: a path or pattern, or None if there are none.

    Under ``root``: ``entrada`` (accepted rows as delivered), ``quarentena`` (records of rejected files and
    the reason), ``camadas`` (Silver and Gold as merged so far), and the Gold table with its reports.
    """
    if dict(execution_notes(spark, root).select("mes", "aceitos").collect()).get(month) is not None:
        return
    accepted = rejected = 0
    rows = {}
    for feed, (headers, names) in LAYOUTS.items():
        entry = T.layer_path(root, "entrada", f"{feed}/mes={month}")
        if files.get(feed):
            records = T.csv_records(spark, files[feed], len(headers), encoding).checkpoint()
            judged = T.first_records(records, headers).checkpoint()
            right, wrong = judged.agg(F.count_if("certo"), F.count_if(~F.col("certo"))).first()
            accepted, rejected = accepted + right, rejected + wrong
            refused = records.join(judged.where("not certo").select("arquivo_csv"), "arquivo_csv")
            reason = F.lit(f"the header is not {', '.join(headers)}").alias("motivo")
            T.overwrite_table(refused.select("*", reason), T.layer_path(root, "quarentena", f"{feed}/mes={month}"))
            good = records.join(judged.where("certo").select("arquivo_csv"), "arquivo_csv").select(*records.columns)
            new = T.rows_under_header(good, headers, names, "arquivo_csv")
        else:
            new = spark.createDataFrame([], ", ".join(f"{c} string" for c in (*names, "arquivo_csv")))
        rows[feed] = T.save_and_reload(new.withColumnRenamed("arquivo_csv", "arquivo"), entry).withColumn("recebido_em", F.lit(month).cast("timestamp_ntz"))
    merged = os.path.join(root, "camadas")
    IG.merge_loads(spark, rows[feeds.CONSUMPTION], rows[feeds.CUTOFFS], merged, "month")
    empty = L.gold_customers(*(clean(rows[feed].limit(0)) for feed, clean in ((feeds.CONSUMPTION, L.silver_consumption), (feeds.CUTOFFS, L.silver_cutoffs))))
    T.overwrite_table(IG.current_gold(spark, merged) if LD.last_step(spark, merged) else empty, T.layer_path(root, T.GOLD, P.GOLD))
    P.gold_analysis_reports(spark, root)
    tax = T.read_saved_table(spark, T.layer_path(root, T.REPORTS, "avg_tax_percent")).first()[0]
    note = (month, accepted, rejected, P.saved_count(spark, T.layer_path(root, T.GOLD, P.GOLD)), None if tax is None else float(tax))
    spark.createDataFrame([note], NOTES).coalesce(1).write.mode("append").parquet(os.path.join(root, "execucoes"))


def execution_notes(spark: SparkSession, root: str) -> DataFrame:
    """One row per month run so far: files accepted and rejected, Gold's rows and the mean tax percentage then."""
    path = os.path.join(root, "execucoes")
    return spark.read.schema(NOTES).parquet(path) if T.path_exists(spark, path) else spark.createDataFrame([], NOTES)
