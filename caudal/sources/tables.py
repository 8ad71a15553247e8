"""Layer tables addressed by path, CSV feeds, and the shared work folder.

Layer tables (Bronze, Silver, Gold and the reports) are whole-table
overwrites at ``<root>/<layer>/<name>``.  The table format is a parameter;
Parquet is the default.  A write always finishes before the next stage reads
it back, so every stage reads a saved table, not a recomputed lineage.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.sources.feeds import FeedLayoutError, text_schema

DEFAULT_FORMAT = "parquet"
BRONZE, SILVER, GOLD, REPORTS = "bronze", "silver", "gold", "reports"


class MissingTableError(FileNotFoundError):
    """A layer table that a stage needs has not been written."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for saved tables.

    Named by ``spark.caudal.tables.dir``, or else ``spark.checkpoint.dir``.  Every executor
    can reach it.  Where checkpoints are cleared from time to time, name a folder
    of its own, since ids and merged loads are remembered there.
    """
    path = spark.conf.get("spark.caudal.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for saved tables")
    return path


def work_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder for one job's saved tables, per source folder, in the shared folder.

    A source named by a URI is the same wherever the job runs; a plain path may be relative.
    """
    source = source_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return os.path.join(shared_dir(spark), "caudal", f"{os.path.basename(source_dir.rstrip('/'))}-{tag}", job)


def layer_path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, in whatever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed write exists at ``path`` (its success marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``.

    The caller must not read ``path`` in the plan of ``df``: an overwrite
    deletes the old files before the plan reads them.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, by: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace only those partitions of the table at ``path`` that ``df`` has rows for.

    As with ``overwrite_table``, the plan of ``df`` must not read ``path``.
    """
    writer = df.hint("rebalance", by).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).save(path)


def read_saved_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a saved layer table, failing when no completed write is there."""
    if fmt == DEFAULT_FORMAT and not table_exists(spark, path):
        raise MissingTableError(f"no saved table at {path}")
    return spark.read.format(fmt).load(path)


def save_and_reload(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write ``df`` as a table and return the table read back, lineage cut."""
    overwrite_table(df, path, fmt)
    return read_saved_table(df.sparkSession, path, fmt)


def saved_rows(df: DataFrame) -> DataFrame:
    """``df`` saved in a new folder of the shared folder and read back, for rows that a job reads several times.

    Columns are stored compressed, which takes a fraction of the disk of a checkpoint or of repeated exchanges.
    """
    return save_and_reload(df, os.path.join(shared_dir(df.sparkSession), "caudal", "rows", uuid.uuid4().hex))


def csv_records(spark: SparkSession, path: str, width: int, encoding: str = "UTF-8") -> DataFrame:
    """Every record of CSV files, headers included: ``width`` text columns, one for any surplus, the file and the order."""
    columns = [f"c{i}" for i in range(width + 1)]
    records = (
        spark.read.schema(text_schema(columns))
        .option("header", "false")
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )
    return records.select(*columns, F.col("_metadata.file_path").alias("arquivo_csv"), F.monotonically_increasing_id().alias("ordem"))


def first_records(records: DataFrame, headers: Sequence[str]) -> DataFrame:
    """The place of each file's first record (``ordem``), and whether it is exactly ``headers`` (``certo``)."""
    is_header = F.col(f"c{len(headers)}").isNull()
    for i, header in enumerate(headers):
        is_header = is_header & F.col(f"c{i}").eqNullSafe(F.lit(header))
    first = records.groupBy("arquivo_csv").agg(F.min(F.struct("ordem", is_header.alias("certo"))).alias("inicio"))
    return first.select("arquivo_csv", "inicio.*")


def rows_under_header(records: DataFrame, headers: Sequence[str], names: Sequence[str], *extra: str) -> DataFrame:
    """The data rows of ``csv_records``, renamed; fails unless every file starts with exactly ``headers``.

    Only that first record is dropped: the same text further down is data.  Empty fields become
    NULL; all other text stays as it is.  ``extra`` names columns of ``records`` to keep.
    """
    first = first_records(records, headers)
    wrong = first.where(~F.col("certo")).select("arquivo_csv").first()
    if wrong:
        raise FeedLayoutError(f"{wrong[0]}: the header is not {', '.join(headers)}")
    values = [F.when(F.col(f"c{i}") != "", F.col(f"c{i}")).alias(name) for i, name in enumerate(names)]
    # One row per file, so all others can stay where they are.
    return records.join(F.broadcast(first.select("ordem")), "ordem", "left_anti").select(*values, *extra)


def csv_scan(
    spark: SparkSession, path: str, headers: Sequence[str], names: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read headed CSV files with every column as text, renamed by position.

    Each file's header must be exactly ``headers``: a missing, extra, renamed or
    moved column raises instead of loading values into the wrong fields.  The
    files are read once, into a saved table, before their headers are checked.
    """
    return rows_under_header(saved_rows(csv_records(spark, path, len(headers), encoding)), headers, names)


def csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV files with every column as text under its original header; all files must share one header."""
    options = {"header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"', "encoding": encoding}
    return spark.read.options(**options).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV file with inferred types and its original headers."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("encoding", encoding)
        .csv(path)
    )
