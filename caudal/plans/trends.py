"""Consumption trends over the cleaned bills.

Monthly reports read the billing month only when it is written exactly as
``MM/yyyy``.  Per-customer series first aggregate to one row per customer
and month, so a customer with many bills a month (a condominium billed per
unit) never sends more than its months to a window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.cleaning import billing_month
from caudal.operators.pair_join import pair_join
from caudal.plans import layers as L

CUSTOMER_KEY = ("nome_cliente", "cidade", "bairro")
# The five regions, as cleaned, and the pivot column names they get.
REGIONS = {"norte": "norte", "nordeste": "nordeste", "centro-oeste": "centro_oeste", "sudeste": "sudeste", "sul": "sul"}
UNUSUAL_FACTOR = 3
UNUSUAL_MIN_BILLS = 3


def with_month(silver_bills: DataFrame) -> DataFrame:
    """Silver bills plus ``mes``, the first day of the billing month, or NULL."""
    return silver_bills.withColumn("mes", billing_month("mes_referencia"))


def monthly_consumption_by_region(silver_bills: DataFrame) -> DataFrame:
    """Bills, consumption and billed amount per region and month."""
    return (
        with_month(silver_bills)
        .where(F.col("mes").isNotNull() & F.col("regiao").isNotNull())
        .groupBy("regiao", "mes")
        .agg(
            F.count(F.lit(1)).alias("contas"),
            F.sum("consumo_m3").alias("consumo_total"),
            F.sum("valor_conta").alias("valor_total"),
            F.avg("consumo_m3").alias("consumo_medio"),
        )
    )


def monthly_consumption_pivot_by_region(silver_bills: DataFrame) -> DataFrame:
    """Monthly consumption totals with one column per region."""
    rows = with_month(silver_bills).where(F.col("mes").isNotNull() & F.col("regiao").isin(list(REGIONS)))
    pivoted = rows.groupBy("mes").pivot("regiao", list(REGIONS)).agg(F.sum("consumo_m3"))
    return pivoted.select("mes", *[F.col(f"`{r}`").alias(c) for r, c in REGIONS.items()])


def consumption_rollup_region_city(silver_bills: DataFrame) -> DataFrame:
    """Bill counts and consumption by region, city and neighbourhood with subtotals."""
    gid = F.col("__gid")
    nivel = F.when(gid == 0, "bairro").when(gid == 1, "cidade").when(gid == 3, "regiao").otherwise("total")
    return (
        silver_bills.rollup("regiao", "cidade", "bairro")
        .agg(
            F.count(F.lit(1)).alias("contas"),
            F.sum("consumo_m3").alias("consumo_total"),
            F.grouping_id("regiao", "cidade", "bairro").alias("__gid"),
        )
        .select(nivel.alias("nivel"), "regiao", "cidade", "bairro", "contas", "consumo_total")
    )


def consumption_percentiles_by_city(silver_bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of consumption per city.

    ``accuracy`` bounds the rank error to about ``n / accuracy``.
    """
    q = F.percentile_approx("consumo_m3", [0.5, 0.9, 0.99], accuracy)
    return (
        silver_bills.where(F.col("cidade").isNotNull() & F.col("consumo_m3").isNotNull())
        .groupBy("cidade")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("cidade", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def distinct_customers_by_city_approx(silver_bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer names billed per city (HyperLogLog++)."""
    return (
        silver_bills.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(F.approx_count_distinct("nome_cliente", rsd).alias("clientes_aprox"))
    )


def tax_share_by_region(silver_bills: DataFrame) -> DataFrame:
    """Tax as a share of the billed amount per region: a ratio of sums."""
    return (
        silver_bills.where(F.col("regiao").isNotNull() & F.col("valor_conta").isNotNull() & F.col("valor_imposto").isNotNull())
        .groupBy("regiao")
        .agg(F.sum("valor_imposto").alias("soma_imposto"), F.sum("valor_conta").alias("soma_conta"))
        .withColumn(
            "participacao_imposto",
            F.try_divide(F.col("soma_imposto").cast("double"), F.col("soma_conta").cast("double")) * F.lit(100.0),
        )
    )


def monthly_by_customer(silver_bills: DataFrame) -> DataFrame:
    """One row per named customer key and billing month: summed consumption."""
    return (
        with_month(silver_bills)
        .where(F.col("nome_cliente").isNotNull() & F.col("mes").isNotNull())
        .groupBy(*CUSTOMER_KEY, "mes")
        .agg(F.sum("consumo_m3").alias("consumo_mes"))
    )


def consumption_month_over_month(silver_bills: DataFrame) -> DataFrame:
    """Each customer's monthly consumption and its change from the previous billed month."""
    w = Window.partitionBy(*CUSTOMER_KEY).orderBy("mes")
    return (
        monthly_by_customer(silver_bills)
        .withColumn("consumo_anterior", F.lag("consumo_mes").over(w))
        .withColumn("variacao", F.col("consumo_mes") - F.col("consumo_anterior"))
        .select(*CUSTOMER_KEY, "mes", "consumo_mes", "consumo_anterior", "variacao")
    )


def billing_gaps(silver_bills: DataFrame) -> DataFrame:
    """Runs of months without a bill between a customer's first and last month."""
    months = (
        with_month(silver_bills)
        .where(F.col("nome_cliente").isNotNull() & F.col("mes").isNotNull())
        .select(*CUSTOMER_KEY, "mes")
        .distinct()
    )
    w = Window.partitionBy(*CUSTOMER_KEY).orderBy("mes")
    gap = F.months_between(F.lead("mes").over(w), F.col("mes")).cast("int") - 1
    return (
        months.withColumn("meses_faltantes", gap)
        .where(F.col("meses_faltantes") > 0)
        .select(*CUSTOMER_KEY, F.add_months("mes", 1).alias("inicio_lacuna"), F.col("meses_faltantes").cast("int"))
    )


def unusual_consumption(
    silver_bills: DataFrame,
    factor: float = UNUSUAL_FACTOR,
    min_bills: int = UNUSUAL_MIN_BILLS,
    **join_options,
) -> DataFrame:
    """Bills whose consumption exceeds ``factor`` times the customer's median.

    The exact median per customer is an aggregation of value counts, which
    combines map-side; the per-customer medians are joined back to the bills
    through the skew-safe pair join.
    """
    rows = silver_bills.where(F.col("nome_cliente").isNotNull() & F.col("consumo_m3").isNotNull())
    stats = rows.groupBy(*CUSTOMER_KEY).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile("consumo_m3", 0.5).alias("mediana")
    )
    stats = stats.where((F.col("__n") >= min_bills) & (F.col("mediana") > 0)).select(
        *[F.col(k).alias(f"__s_{k}") for k in CUSTOMER_KEY], "mediana"
    )
    bills = rows.select(*CUSTOMER_KEY, "mes_referencia", "consumo_m3")
    joined = pair_join(
        bills, stats, list(CUSTOMER_KEY), [f"__s_{k}" for k in CUSTOMER_KEY], "inner", null_safe=True, **join_options
    )
    consumo = F.col("consumo_m3").cast("double")
    # Compared as decimals: in binary, 3 x 0.3 is less than 0.9.
    limit = F.lit(Decimal(str(factor))) * F.col("mediana").cast("decimal(24,6)")
    return joined.where(F.col("consumo_m3") > limit).select(
        *CUSTOMER_KEY, "mes_referencia", "consumo_m3", "mediana", (consumo / F.col("mediana")).alias("razao")
    )


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

_MONTH_SQL = (
    "CASE WHEN regexp_full_match(mes_referencia, '(0[1-9]|1[0-2])/[0-9]{4}') THEN "
    "make_date(CAST(substr(mes_referencia, 4, 4) AS INT), CAST(substr(mes_referencia, 1, 2) AS INT), 1) END"
)
MONTHLY_CTES_SQL = f"{L.SILVER_CTES_SQL}, monthly AS (SELECT *, {_MONTH_SQL} AS mes FROM silver_consumption)"

MONTHLY_CONSUMPTION_BY_REGION_SQL = f"""
WITH {MONTHLY_CTES_SQL}
SELECT regiao, mes, count(*) AS contas, sum(consumo_m3) AS consumo_total, sum(valor_conta) AS valor_total,
       avg(consumo_m3) AS consumo_medio
FROM monthly WHERE mes IS NOT NULL AND regiao IS NOT NULL GROUP BY regiao, mes
"""

MONTHLY_CONSUMPTION_PIVOT_BY_REGION_SQL = f"""
WITH {MONTHLY_CTES_SQL}
SELECT mes, sum(consumo_m3) FILTER (WHERE regiao = 'norte') AS norte,
       sum(consumo_m3) FILTER (WHERE regiao = 'nordeste') AS nordeste,
       sum(consumo_m3) FILTER (WHERE regiao = 'centro-oeste') AS centro_oeste,
       sum(consumo_m3) FILTER (WHERE regiao = 'sudeste') AS sudeste,
       sum(consumo_m3) FILTER (WHERE regiao = 'sul') AS sul
FROM monthly WHERE mes IS NOT NULL AND regiao IN ('norte', 'nordeste', 'centro-oeste', 'sudeste', 'sul')
GROUP BY mes
"""

CONSUMPTION_ROLLUP_REGION_CITY_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT CASE grouping_id(regiao, cidade, bairro) WHEN 0 THEN 'bairro' WHEN 1 THEN 'cidade' WHEN 3 THEN 'regiao' ELSE 'total' END AS nivel,
       regiao, cidade, bairro, count(*) AS contas, sum(consumo_m3) AS consumo_total
FROM silver_consumption GROUP BY ROLLUP (regiao, cidade, bairro)
"""

TAX_SHARE_BY_REGION_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT regiao, sum(valor_imposto) AS soma_imposto, sum(valor_conta) AS soma_conta,
       CAST(sum(valor_imposto) AS DOUBLE) / nullif(CAST(sum(valor_conta) AS DOUBLE), 0) * 100 AS participacao_imposto
FROM silver_consumption
WHERE regiao IS NOT NULL AND valor_conta IS NOT NULL AND valor_imposto IS NOT NULL GROUP BY regiao
"""

CONSUMPTION_MONTH_OVER_MONTH_SQL = f"""
WITH {MONTHLY_CTES_SQL},
per_month AS (SELECT nome_cliente, cidade, bairro, mes, sum(consumo_m3) AS consumo_mes FROM monthly
              WHERE nome_cliente IS NOT NULL AND mes IS NOT NULL GROUP BY ALL)
SELECT *, lag(consumo_mes) OVER w AS consumo_anterior, consumo_mes - lag(consumo_mes) OVER w AS variacao
FROM per_month WINDOW w AS (PARTITION BY nome_cliente, cidade, bairro ORDER BY mes)
"""

BILLING_GAPS_SQL = f"""
WITH {MONTHLY_CTES_SQL},
months AS (SELECT DISTINCT nome_cliente, cidade, bairro, mes FROM monthly WHERE nome_cliente IS NOT NULL AND mes IS NOT NULL),
gaps AS (SELECT *, date_diff('month', mes, lead(mes) OVER (PARTITION BY nome_cliente, cidade, bairro ORDER BY mes)) - 1 AS n
         FROM months)
SELECT nome_cliente, cidade, bairro, CAST(mes + INTERVAL 1 MONTH AS DATE) AS inicio_lacuna, CAST(n AS INTEGER) AS meses_faltantes
FROM gaps WHERE n > 0
"""

UNUSUAL_CONSUMPTION_SQL = f"""
WITH {L.SILVER_CTES_SQL},
rows_ AS (SELECT * FROM silver_consumption WHERE nome_cliente IS NOT NULL AND consumo_m3 IS NOT NULL),
stats AS (SELECT nome_cliente, cidade, bairro, count(*) AS n, median(CAST(consumo_m3 AS DOUBLE)) AS mediana
          FROM rows_ GROUP BY ALL)
SELECT r.nome_cliente, r.cidade, r.bairro, r.mes_referencia, r.consumo_m3, s.mediana,
       CAST(r.consumo_m3 AS DOUBLE) / s.mediana AS razao
FROM rows_ r JOIN stats s ON r.nome_cliente = s.nome_cliente AND r.cidade IS NOT DISTINCT FROM s.cidade
  AND r.bairro IS NOT DISTINCT FROM s.bairro
WHERE s.n >= 3 AND s.mediana > 0 AND CAST(r.consumo_m3 AS DOUBLE) > 3 * s.mediana
"""
