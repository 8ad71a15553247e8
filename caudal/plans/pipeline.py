"""Pipeline runs that save layer tables and report their row counts.

``refresh_all_layers`` writes Bronze, Silver and Gold in order.  Each stage
reads the table the previous stage saved, never a recomputed lineage, and a
failure raises before the next stage runs.  Writes replace whole tables, so
a rerun, or a run after one stopped midway, leaves the same tables.  The
Silver NULL audits are read from the saved Silver tables, which scans only
the audited columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caudal.plans import explore as X
from caudal.plans import layers as L
from caudal.plans import quality as Q
from caudal.plans import reports as R
from caudal.plans.type_profile import type_profile
from caudal.sources import feeds
from caudal.sources import tables as T

BRONZE_BILLS = "consumo_agua_raw"
BRONZE_CUTOFFS = "corte_agua_raw"
SILVER_BILLS = "consumo_agua_silver"
SILVER_CUTOFFS = "corte_agua_silver"
GOLD = "geral_clientes_consumo_cortes_gold"
EXPLORE_JOINED = "explore_joined_by_name"


def _counts(spark: SparkSession, name_col: str, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, linhas bigint")


def saved_count(spark: SparkSession, path: str, fmt: str = T.DEFAULT_FORMAT) -> int:
    """Row count of a saved table, read back from storage."""
    return T.read_saved_table(spark, path, fmt).count()


def write_bronze(consumption_feed: DataFrame, cutoff_feed: DataFrame, root: str, fmt: str = T.DEFAULT_FORMAT) -> None:
    """Save both Bronze tables; the feed layouts are checked before writing."""
    bills, cutoffs = L.bronze_consumption(consumption_feed), L.bronze_cutoffs(cutoff_feed)
    T.overwrite_table(bills, T.layer_path(root, T.BRONZE, BRONZE_BILLS), fmt)
    T.overwrite_table(cutoffs, T.layer_path(root, T.BRONZE, BRONZE_CUTOFFS), fmt)


def write_silver(spark: SparkSession, root: str, fmt: str = T.DEFAULT_FORMAT) -> dict[str, dict]:
    """Save both Silver tables from saved Bronze; returns their NULL audits.

    The rows are counted as they are written, so an audit costs no scan of its own.
    """
    audits = {}
    for name, clean, bronze, silver, columns in (
        ("audit_consumption_nulls", L.silver_consumption, BRONZE_BILLS, SILVER_BILLS, Q.CONSUMPTION_AUDIT),
        ("audit_cutoff_nulls", L.silver_cutoffs, BRONZE_CUTOFFS, SILVER_CUTOFFS, Q.CUTOFF_AUDIT),
    ):
        counts = Observation(name)
        rows = clean(T.read_saved_table(spark, T.layer_path(root, T.BRONZE, bronze), fmt)).observe(counts, *Q.null_sums(columns))
        T.overwrite_table(rows, T.layer_path(root, T.SILVER, silver), fmt)
        audits[name] = counts.get
    return audits


def write_gold(spark: SparkSession, root: str, fmt: str = T.DEFAULT_FORMAT, symmetric: bool = False, name: str = GOLD) -> str:
    """Save Gold built from the saved Silver tables; returns its path."""
    bills = T.read_saved_table(spark, T.layer_path(root, T.SILVER, SILVER_BILLS), fmt)
    cuts = T.read_saved_table(spark, T.layer_path(root, T.SILVER, SILVER_CUTOFFS), fmt)
    path = T.layer_path(root, T.GOLD, name)
    T.overwrite_table(L.gold_customers(bills, cuts, symmetric), path, fmt)
    return path


LAYER_TABLES = (
    (T.BRONZE, BRONZE_BILLS),
    (T.BRONZE, BRONZE_CUTOFFS),
    (T.SILVER, SILVER_BILLS),
    (T.SILVER, SILVER_CUTOFFS),
    (T.GOLD, GOLD),
)


def refresh_all_layers(
    spark: SparkSession, consumption_feed: DataFrame, cutoff_feed: DataFrame, root: str, fmt: str = T.DEFAULT_FORMAT
) -> DataFrame:
    """Rebuild and save the five layer tables; one row per table with its count."""
    write_bronze(consumption_feed, cutoff_feed, root, fmt)
    write_silver(spark, root, fmt)
    write_gold(spark, root, fmt)
    rows = [(name, saved_count(spark, T.layer_path(root, layer, name), fmt)) for layer, name in LAYER_TABLES]
    return _counts(spark, "tabela", rows)


def gold_analysis_reports(spark: SparkSession, root: str, fmt: str = T.DEFAULT_FORMAT) -> DataFrame:
    """Read the saved Gold table, save the five Gold reports and count them.

    A missing Gold table raises before any report is written.
    """
    gold = T.read_saved_table(spark, T.layer_path(root, T.GOLD, GOLD), fmt)
    rows = []
    for name, report in R.GOLD_REPORTS.items():
        path = T.layer_path(root, T.REPORTS, name)
        T.overwrite_table(report(gold), path, fmt)
        rows.append((name, saved_count(spark, path, fmt)))
    return _counts(spark, "relatorio", rows)


def exploratory_analysis(
    spark: SparkSession, consumption_feed: DataFrame, cutoff_feed: DataFrame, root: str, fmt: str = T.DEFAULT_FORMAT
) -> DataFrame:
    """Build the name-only join once, save its five reports and count them."""
    joined_path = T.layer_path(root, T.REPORTS, EXPLORE_JOINED)
    joined = T.save_and_reload(X.explore_joined_by_name(consumption_feed, cutoff_feed), joined_path, fmt)
    rows = []
    for name, report in X.EXPLORE_REPORTS.items():
        path = T.layer_path(root, T.REPORTS, name)
        T.overwrite_table(report(joined), path, fmt)
        rows.append((name, saved_count(spark, path, fmt)))
    return _counts(spark, "relatorio", rows)


def delivered_feeds(spark: SparkSession, bills_folder: str, cutoffs_folder: str, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Both feeds from folders of delivered CSV files, every file's header checked."""
    return (
        T.csv_scan(spark, bills_folder, feeds.CONSUMPTION_HEADERS, feeds.CONSUMPTION_COLUMNS, encoding),
        T.csv_scan(spark, cutoffs_folder, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS, encoding),
    )


def ingest_csv_deliveries(
    spark: SparkSession, bills_folder: str, cutoffs_folder: str, root: str, fmt: str = T.DEFAULT_FORMAT, encoding: str = "UTF-8"
) -> DataFrame:
    """Build and save all layers from two folders of CSV files; the saved Gold table.

    No layer table is written unless the header of every file is right.
    """
    refresh_all_layers(spark, *delivered_feeds(spark, bills_folder, cutoffs_folder, encoding), root, fmt)
    return T.read_saved_table(spark, T.layer_path(root, T.GOLD, GOLD), fmt)


# Group and value columns of each exploratory report, for one table of them all.
EXPLORE_VALUES = {
    "explore_top_consumers": ("nome_cliente", "consumo_m3"),
    "explore_avg_consumption_by_neighborhood": ("bairro", "media_consumo"),
    "explore_avg_bill_carried_out": (None, "media_valor_conta"),
    "explore_avg_tax_percent": (None, "media_percentual_imposto"),
    "explore_rows_by_region": ("regiao", "count"),
}


def explore_csv_deliveries(
    spark: SparkSession, bills_folder: str, cutoffs_folder: str, root: str, fmt: str = T.DEFAULT_FORMAT, encoding: str = "UTF-8"
) -> DataFrame:
    """Save the exploratory reports of two folders of CSV files; their rows in one table.

    Every column is read as text and typed by the reports, so what else a column
    holds never changes a value: a name made of digits stays a name.
    """
    exploratory_analysis(spark, *delivered_feeds(spark, bills_folder, cutoffs_folder, encoding), root, fmt)
    parts = []
    for name, (group, value) in EXPLORE_VALUES.items():
        report = T.read_saved_table(spark, T.layer_path(root, T.REPORTS, name), fmt)
        grupo = F.col(group) if group else F.lit(None).cast("string")
        parts.append(report.select(F.lit(name).alias("relatorio"), grupo.alias("grupo"), F.col(value).cast("double").alias("valor")))
    return reduce(DataFrame.unionByName, parts)


def csv_type_profile(spark: SparkSession, folders: dict[str, str], encoding: str = "UTF-8") -> DataFrame:
    """Types of all columns of headed CSV files, and what does not fit them, per feed and original header.

    ``folders`` maps a feed's name to its files.
    """
    parts = [type_profile(T.csv_text(spark, folder, encoding)).select(F.lit(feed).alias("feed"), "*") for feed, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)
