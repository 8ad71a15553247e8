"""Delivery checks on the raw feeds: repeated lines, files and arrival times.

A delivered line is identified by its file name and line number.  The same
line can be loaded twice (identical rows with one arrival time) or delivered
again in a later load (same values, later arrival time).  All jobs here are
aggregations keyed by file and line, so a repeated line never gathers more than
its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.cleaning import billing_month
from caudal.plans import layers as L
from caudal.sources.feeds import CONSUMPTION, CUTOFFS, DELIVERY_COLUMNS

LINE_ID = ("arquivo", "linha")
LATE_AFTER_DAYS = 30


def first_arrival(feed: DataFrame) -> DataFrame:
    """One row per delivered line: its copy with the earliest arrival time.

    Copies with equal arrival time are identical, so any serves.  Different
    lines with equal values all stay.  Running it on its own output changes
    nothing.

    Rows go to their line first and are sorted only there.  An aggregate that keeps text sorts
    its rows, and doing so where they are read would take memory for a whole part of a file,
    though hardly any copies lie in one part.
    """
    cols = feed.columns
    others = [c for c in cols if c not in LINE_ID]
    best = F.min_by(F.struct(*others), F.col("recebido_em")).alias("__first")
    return feed.repartition(*LINE_ID).groupBy(*LINE_ID).agg(best).select(*LINE_ID, "__first.*").select(*cols)


def delivered_bills(feed: DataFrame, *columns: str) -> DataFrame:
    """One cleaned row per delivered bill line: the named Silver columns (all, if none is named), ``arquivo`` and ``linha``.

    Lines are cleaned before their copies are dropped, so only these columns are exchanged.
    """
    silver = L.silver_consumption(feed, *DELIVERY_COLUMNS)
    return first_arrival(silver.select(*(columns or L.SILVER_CONSUMPTION_COLUMNS), *DELIVERY_COLUMNS)).drop("recebido_em")


def delivered_cutoffs(feed: DataFrame, *columns: str) -> DataFrame:
    """One cleaned row per delivered cutoff line, as ``delivered_bills``."""
    silver = L.silver_cutoffs(feed, *DELIVERY_COLUMNS)
    return first_arrival(silver.select(*(columns or L.SILVER_CUTOFF_COLUMNS), *DELIVERY_COLUMNS)).drop("recebido_em")


def _line_stats(feed: DataFrame, name: str) -> DataFrame:
    return feed.groupBy(*LINE_ID).agg(
        F.count(F.lit(1)).alias("copias"),
        F.count_distinct("recebido_em").alias("cargas"),
        F.min("recebido_em").alias("primeiro_recebimento"),
        F.max("recebido_em").alias("ultimo_recebimento"),
    ).select(F.lit(name).alias("feed"), *LINE_ID, "copias", "cargas", "primeiro_recebimento", "ultimo_recebimento")


def duplicate_feed_lines(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Lines of either feed that occur in two or more rows."""
    both = _line_stats(consumption_feed.select(*LINE_ID, "recebido_em"), CONSUMPTION).unionByName(
        _line_stats(cutoff_feed.select(*LINE_ID, "recebido_em"), CUTOFFS)
    )
    return both.where(F.col("copias") >= 2)


def _manifest(feed: DataFrame, name: str) -> DataFrame:
    return (
        feed.groupBy("arquivo")
        .agg(
            F.count_distinct("recebido_em").alias("cargas"),
            F.count_distinct("linha").alias("linhas_distintas"),
            F.min("linha").alias("primeira_linha"),
            F.max("linha").alias("ultima_linha"),
            F.min("recebido_em").alias("primeiro_recebimento"),
            F.max("recebido_em").alias("ultimo_recebimento"),
        )
        .select(
            F.lit(name).alias("feed"),
            "arquivo",
            "cargas",
            "linhas_distintas",
            "primeira_linha",
            "ultima_linha",
            (F.col("ultima_linha") - F.col("primeira_linha") + 1 - F.col("linhas_distintas")).alias("linhas_faltantes"),
            "primeiro_recebimento",
            "ultimo_recebimento",
        )
    )


def file_manifest(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Every delivered file of both feeds: loads, line range, gaps, arrivals."""
    return _manifest(consumption_feed.select(*LINE_ID, "recebido_em"), CONSUMPTION).unionByName(
        _manifest(cutoff_feed.select(*LINE_ID, "recebido_em"), CUTOFFS)
    )


def late_arrival_summary(consumption_feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per billing month: rows, rows arriving late and the latest arrival delay.

    Only months written exactly as ``MM/yyyy`` (surrounding spaces ignored)
    are read; the delay runs from the month's last day to the arrival date.
    """
    mes = billing_month(F.trim(F.col("mes_referencia_str")))
    dias = F.datediff(F.to_date("recebido_em"), F.last_day("mes"))
    return (
        consumption_feed.select(mes.alias("mes"), "recebido_em")
        .where(F.col("mes").isNotNull())
        .select("mes", dias.alias("dias"))
        .groupBy("mes")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count(F.when(F.col("dias") > late_after_days, 1)).alias("atrasadas"),
            F.max("dias").cast("int").alias("atraso_max_dias"),
        )
    )



# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

DEDUP_CONSUMPTION_FEED_SQL = """
SELECT * FROM consumo_agua QUALIFY row_number() OVER (PARTITION BY arquivo, linha ORDER BY recebido_em) = 1
"""

DEDUP_CUTOFF_FEED_SQL = """
SELECT * FROM corte_agua QUALIFY row_number() OVER (PARTITION BY arquivo, linha ORDER BY recebido_em) = 1
"""

_LINES_SQL = """
SELECT '{feed}' AS feed, arquivo, linha, count(*) AS copias, count(DISTINCT recebido_em) AS cargas,
       min(recebido_em) AS primeiro_recebimento, max(recebido_em) AS ultimo_recebimento
FROM {feed} GROUP BY arquivo, linha HAVING count(*) >= 2
"""
DUPLICATE_FEED_LINES_SQL = _LINES_SQL.format(feed="consumo_agua") + " UNION ALL " + _LINES_SQL.format(feed="corte_agua")

_MANIFEST_SQL = """
SELECT '{feed}' AS feed, arquivo, count(DISTINCT recebido_em) AS cargas, count(DISTINCT linha) AS linhas_distintas,
       min(linha) AS primeira_linha, max(linha) AS ultima_linha,
       max(linha) - min(linha) + 1 - count(DISTINCT linha) AS linhas_faltantes,
       min(recebido_em) AS primeiro_recebimento, max(recebido_em) AS ultimo_recebimento
FROM {feed} GROUP BY arquivo
"""
FILE_MANIFEST_SQL = _MANIFEST_SQL.format(feed="consumo_agua") + " UNION ALL " + _MANIFEST_SQL.format(feed="corte_agua")

LATE_ARRIVAL_SUMMARY_SQL = """
WITH m AS (
  SELECT CASE WHEN regexp_full_match(trim(mes_referencia_str), '(0[1-9]|1[0-2])/[0-9]{4}')
              THEN make_date(CAST(substr(trim(mes_referencia_str), 4, 4) AS INT), CAST(substr(trim(mes_referencia_str), 1, 2) AS INT), 1)
         END AS mes, recebido_em
  FROM consumo_agua)
SELECT mes, count(*) AS linhas, count(*) FILTER (WHERE date_diff('day', last_day(mes), CAST(recebido_em AS DATE)) > 30) AS atrasadas,
       CAST(max(date_diff('day', last_day(mes), CAST(recebido_em AS DATE))) AS INTEGER) AS atraso_max_dias
FROM m WHERE mes IS NOT NULL GROUP BY mes
"""
