"""Consumption forecasts per city or customer.

A single wrong meter reading can multiply a month's total, so level and trend
come from medians: the level is the median month of the last half year, the
trend is its change from the half year before.  Half of that trend is carried
forward, since a few months of growth seldom go on in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.plans.trends import with_month

HORIZON_MONTHS = 3
HALF = 6
CARRIED_TREND = 0.5
BACKTEST_FROM = dt.date(2024, 7, 1)
BACKTEST_MONTHS = 6


def _months_between(first: Column, last: Column) -> Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def monthly_consumption(silver_bills: DataFrame, keys: tuple[str, ...] = ("cidade",)) -> DataFrame:
    """Total consumption per series and billing month; a NULL first key is no series."""
    rows = with_month(silver_bills).where(F.col("mes").isNotNull() & F.col("consumo_m3").isNotNull() & F.col(keys[0]).isNotNull())
    return rows.groupBy(*keys, "mes").agg(F.sum("consumo_m3").alias("consumo"))


def forecast_from(monthly: DataFrame, first: dt.date, horizon: int, keys: tuple[str, ...] = ("cidade",)) -> DataFrame:
    """Forecast ``horizon`` months from ``first`` on, learnt from earlier months alone.

    Output: keys, ``mes``, ``consumo_previsto``, ``tendencia_mensal`` (m³ a month)
    and ``meses_historico``.  A series without a month in the last year is expected to stay at 0.
    """
    start = F.lit(first)
    age = _months_between(F.col("mes"), start)
    total = F.col("consumo").cast("double")
    history = monthly.where(F.col("mes") < start).groupBy(*keys).agg(
        F.percentile(F.when(age <= HALF, total), 0.5).alias("__nivel"),
        F.percentile(F.when((age > HALF) & (age <= 2 * HALF), total), 0.5).alias("__antes"),
        F.count(F.lit(1)).alias("meses_historico"),
    )
    trend = F.coalesce((F.col("__nivel") - F.col("__antes")) / HALF, F.lit(0.0))
    ahead = history.withColumn("tendencia_mensal", trend).withColumn("__h", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    # The level stands for the middle of the last half year.
    steps = F.col("__h") + (HALF + 1) / 2
    level = F.coalesce("__nivel", "__antes", F.lit(0.0))
    return ahead.select(
        *keys,
        F.add_months(start, F.col("__h")).alias("mes"),
        F.greatest(F.lit(0.0), level + F.col("tendencia_mensal") * CARRIED_TREND * steps).alias("consumo_previsto"),
        "tendencia_mensal",
        "meses_historico",
    )


def consumption_forecast(silver_bills: DataFrame, keys: tuple[str, ...] = ("cidade",), horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast the ``horizon`` months after the latest billing month of the feed."""
    monthly = monthly_consumption(silver_bills, keys).checkpoint()
    following = monthly.agg(F.add_months(F.max("mes"), 1)).first()[0]
    return forecast_from(monthly, following or BACKTEST_FROM, horizon, keys)


def consumption_forecast_backtest(silver_bills: DataFrame, first: dt.date = BACKTEST_FROM, months: int = BACKTEST_MONTHS) -> DataFrame:
    """Forecasts of past months beside the true totals and the last month before them.

    One row per city known before ``first`` and month from then on: ``real`` and
    ``ultimo`` are 0 where the city has no bill, ``previsto`` sees no month from
    ``first`` on.
    """
    monthly = monthly_consumption(silver_bills).checkpoint()
    known = forecast_from(monthly, first, months).select("cidade", "mes", F.col("consumo_previsto").alias("previsto"))
    real = monthly.where(F.col("mes") >= F.lit(first)).select("cidade", "mes", F.col("consumo").alias("real"))
    last = monthly.where(F.col("mes") == F.add_months(F.lit(first), -1)).select("cidade", F.col("consumo").alias("ultimo"))
    zero = F.lit(0).cast("decimal(28,3)")
    return (
        known.join(real, ["cidade", "mes"], "left")
        .join(last, "cidade", "left")
        .select("cidade", "mes", F.coalesce("real", zero).alias("real"), F.coalesce("ultimo", zero).alias("ultimo"), "previsto")
    )
