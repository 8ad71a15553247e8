"""Structured Streaming jobs over feed files as they are delivered.

Every job reads a landing folder of Parquet files with the feed's columns
and runs until the files present have been read (``availableNow``).  Each
keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped, and writes through sinks that are exactly-once across retries:

* ingestion appends rows through the file sink, whose commit log ignores a
  retried batch;
* first-arrival deduplication joins each micro-batch with the lines of the same
  delivered files that earlier batches emitted, and saves what is new under its
  batch id.  The output table is its state: rows are stored in order of file, so
  a batch reads only the pages of its own files, however long the history;
* running aggregates run in update mode and write each micro-batch's changed
  rows under its batch id.

A retried batch replaces its own folder; the current result of a running
aggregate is the latest row per key across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from caudal.plans import layers as L

LINE_ID = ["arquivo", "linha"]
BATCH = "lote_stream"
FILES_PER_TRIGGER = 10_000


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the Parquet files in ``landing``, oldest first, in batches of bounded size."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    return reader.option("maxFilesPerTrigger", str(files_per_trigger)).parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every arriving row, unchanged, to the Parquet table at ``table``."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    _run(query)


def first_arrivals(copies: DataFrame, emitted: DataFrame | None, retention_days: int | None = None) -> DataFrame:
    """The rows of ``copies`` to emit, given the rows ``emitted`` before.

    A copy of a delivered line is emitted when its line has no emitted copy
    yet, or, with ``retention_days``, when it arrives more than that many days
    after the line's previous emitted copy.  Copies sharing an arrival time
    count once.  A line's first copy is never dropped, however late it comes.

    With ``retention_days``, only emitted rows from that many days before the
    first of ``copies`` on are looked at: older ones can hold nothing back.

    Rows are exchanged once, by line; everything else happens where a line's copies meet.
    """
    columns = copies.columns
    values = [c for c in columns if c not in (*LINE_ID, "recebido_em")]
    lines = copies.repartition(*LINE_ID).groupBy(*LINE_ID).agg(F.array_sort(F.collect_set(F.struct("recebido_em", *values))).alias("__copias"))
    if emitted is None:
        lines = lines.withColumn("__ultimo", F.lit(None).cast("timestamp_ntz"))
    else:
        known = emitted
        if retention_days is not None:
            first = copies.agg(F.min("recebido_em")).first()[0]
            known = known.where(F.col("recebido_em") >= F.lit(first) - F.make_dt_interval(F.lit(retention_days)))
        lines = lines.join(known.groupBy(*LINE_ID).agg(F.max("recebido_em").alias("__ultimo")), LINE_ID, "left")

    def keep(state, copy):
        due = state["ultimo"].isNull()
        if retention_days is not None:
            due = due | (copy["recebido_em"] > state["ultimo"] + F.make_dt_interval(F.lit(retention_days)))
        taken = F.struct(copy["recebido_em"].alias("ultimo"), F.concat(state["novas"], F.array(copy)).alias("novas"))
        return F.when(due, taken).otherwise(state)

    nothing = F.struct(F.col("__ultimo").alias("ultimo"), F.slice("__copias", 1, 0).alias("novas"))
    new = F.aggregate("__copias", nothing, keep, lambda state: state["novas"])
    return lines.select(*LINE_ID, F.inline(new)).select(*columns)


def emitted_before(table: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """What earlier batches emitted of the files in ``batch``; Parquet's statistics keep all other files unread."""
    files = [r.arquivo for r in batch.select("arquivo").distinct().collect()]
    return table.where((F.col(BATCH) < batch_id) & F.col("arquivo").isin(files))


def dedup_lines(stream: DataFrame, table: str, checkpoint: str, retention_days: int | None = None) -> None:
    """Save the first arrivals of a stream of delivered lines, one folder per micro-batch."""
    saved = StructType([*stream.schema.fields]).add(BATCH, IntegerType())

    def save(batch: DataFrame, batch_id: int) -> None:
        emitted = None
        if batch_id > 0:
            emitted = emitted_before(batch.sparkSession.read.schema(saved).parquet(table), batch, batch_id)
        new = first_arrivals(batch, emitted, retention_days).sortWithinPartitions("arquivo")
        new.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def write_changelog(updates: DataFrame, table: str, checkpoint: str) -> None:
    """Run an update-mode aggregate, saving each batch's changed rows by batch id."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(table, f"{BATCH}={batch_id}")
        )

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_per_key(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current aggregate: per key, its row from the latest batch that changed it."""
    log = spark.read.parquet(table)
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1).drop("__rn", BATCH)


def customer_running_totals(first_bills: DataFrame) -> DataFrame:
    """Per named customer key: bills, summed consumption and latest arrival."""
    cleaned = first_bills.select(*L.consumption_expressions(), "recebido_em")
    return (
        cleaned.where(F.col("nome_cliente").isNotNull())
        .groupBy(*L.BILL_KEY)
        .agg(
            F.count(F.lit(1)).alias("contas"),
            F.sum("consumo_m3").alias("consumo_total"),
            F.max("recebido_em").alias("ultimo_recebimento"),
        )
    )


def carried_out_cutoffs_by_month_city(first_cutoffs: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Carried-out cutoffs per cutoff month and city, too-late records left out.

    A record is too late when it arrives more than ``late_after_days`` after
    the last day of its cutoff month; the rule is applied per record, so the
    counts do not depend on how the input was split into batches.
    """
    cleaned = first_cutoffs.select(*L.cutoff_expressions(), "recebido_em")
    mes = F.trunc("data_corte", "month")
    on_time = F.datediff(F.to_date("recebido_em"), F.last_day("data_corte")) <= late_after_days
    return (
        cleaned.where(
            (F.col("status_corte") == "efetivado") & F.col("data_corte").isNotNull() & F.col("cidade_corte_derivada").isNotNull()
        )
        .where(on_time)
        .groupBy(mes.alias("mes_corte"), F.col("cidade_corte_derivada").alias("cidade"))
        .agg(F.count(F.lit(1)).alias("cortes"))
    )


# Jobs: each reads a landing folder and keeps its tables and checkpoints
# under ``root``; rerunning with the same folders resumes, never repeats.


def _paths(root: str, name: str) -> tuple[str, str]:
    return os.path.join(root, "tables", name), os.path.join(root, "checkpoints", name)


def stream_ingest(spark: SparkSession, landing: str, schema: StructType, root: str, name: str) -> DataFrame:
    """Append newly delivered feed files to a Bronze table; the table read back."""
    table, checkpoint = _paths(root, name)
    ingest(read_landing(spark, landing, schema), table, checkpoint)
    return spark.read.parquet(table)


def stream_dedup(
    spark: SparkSession, landing: str, schema: StructType, root: str, name: str, retention_days: int | None = 60
) -> DataFrame:
    """Stream the first copy of each delivered line into a table; the table read back."""
    table, checkpoint = _paths(root, name)
    dedup_lines(read_landing(spark, landing, schema), table, checkpoint, retention_days)
    return spark.read.parquet(table).select(*schema.names)


def stream_customer_running_totals(spark: SparkSession, landing: str, schema: StructType, root: str) -> DataFrame:
    """Running per-customer bill counts and consumption, kept up to date per file."""
    stream_dedup(spark, landing, schema, root, "consumo_primeira_chegada", None)
    firsts_table, _ = _paths(root, "consumo_primeira_chegada")
    table, checkpoint = _paths(root, "totais_por_cliente")
    stream = read_landing(spark, os.path.join(firsts_table, f"{BATCH}=*"), schema)
    write_changelog(customer_running_totals(stream), table, checkpoint)
    return latest_per_key(spark, table, list(L.BILL_KEY))


def stream_cutoffs_by_month_city(spark: SparkSession, landing: str, schema: StructType, root: str) -> DataFrame:
    """Streaming count of carried-out cutoffs per month and city."""
    stream_dedup(spark, landing, schema, root, "corte_primeira_chegada", None)
    firsts_table, _ = _paths(root, "corte_primeira_chegada")
    table, checkpoint = _paths(root, "cortes_por_mes_cidade")
    stream = read_landing(spark, os.path.join(firsts_table, f"{BATCH}=*"), schema)
    write_changelog(carried_out_cutoffs_by_month_city(stream), table, checkpoint)
    return latest_per_key(spark, table, ["mes_corte", "cidade"])
