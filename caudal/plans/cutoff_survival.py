"""How long customers go without a service cutoff.

Customers who have not been cut so far are followed only up to the last day looked at.
Leaving them out would make cutoffs look sooner than they are, so the share without one is
estimated period by period from those still followed (the Kaplan-Meier estimate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.plans import layers as L

KEY = ["nome_cliente", "cidade", "bairro"]


def time_to_first_cutoff(
    silver_bills: DataFrame, silver_cutoffs: DataFrame, first_day: dt.date = dt.date(2023, 1, 1), last_day: dt.date = dt.date(2024, 12, 31), period_days: int = 30
) -> DataFrame:
    """Share of customers without a cutoff by region and number of full periods since their first due date.

    ``em_risco`` customers reached the period, ``cortados`` of them were cut in it, and ``sem_corte`` is the
    estimated share not cut up to its end.  Periods without a cutoff have a row too.
    """
    bills = silver_bills.where(F.col("data_vencimento").between(first_day, last_day))
    bills = bills.select("nome_cliente", *[C.remove_spaces(c).alias(c) for c in KEY[1:]], "regiao", "data_vencimento").dropna(subset=KEY)
    customers = bills.groupBy(*KEY).agg(F.max("regiao").alias("regiao"), F.min("data_vencimento").alias("inicio"))
    done = silver_cutoffs.where((F.col("status_corte") == "efetivado") & (F.col("data_corte") <= F.lit(last_day)))
    dates = done.select(*[F.col(c).alias(k) for c, k in zip(L.CUTOFF_KEY, KEY, strict=True)], "data_corte").distinct()
    first = customers.join(dates, KEY).where("data_corte >= inicio").groupBy(*KEY).agg(F.min("data_corte").alias("corte"))
    followed = customers.join(first, KEY, "left")
    length = F.floor(F.datediff(F.coalesce("corte", F.lit(last_day)), "inicio") / period_days).cast("int")
    ended = followed.groupBy("regiao", length.alias("periodo")).agg(F.count(F.lit(1)).alias("fim"), F.count("corte").alias("cortados"))
    # From here on there are only as many rows as regions have periods.
    periods = ended.groupBy("regiao").agg(F.max("periodo").alias("ultimo")).select("regiao", F.explode(F.sequence(F.lit(0), "ultimo")).alias("periodo"))
    every = periods.withColumn("fim", F.lit(0)).withColumn("cortados", F.lit(0)).unionByName(ended)
    every = every.groupBy("regiao", "periodo").agg(F.sum("fim").alias("fim"), F.sum("cortados").alias("cortados"))
    by_period = Window.partitionBy("regiao").orderBy("periodo")
    later = by_period.rowsBetween(0, Window.unboundedFollowing)
    at_risk = every.withColumn("em_risco", F.sum("fim").over(later))
    share = F.product(1 - F.col("cortados") / F.col("em_risco")).over(by_period.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("regiao", "periodo", "em_risco", "cortados", share.alias("sem_corte"))
