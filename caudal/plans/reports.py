"""The five Gold reports.

Gold pairs each bill with every cutoff of its key, so a bill counts once per
matching cutoff in these reports; that weighting is part of their meaning.
Aggregates run as partial (map-side) then final aggregation, and the ranked
report is a top-k without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.cleaning import safe_percent
from caudal.plans.layers import GOLD_CTES_SQL, GOLD_SYMMETRIC_CTES_SQL

TOP_K = 10


def top_late_heavy_consumers(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` Gold rows with the highest consumption, then longest lateness.

    Remaining ties are broken by name, city, neighbourhood and status
    ascending, NULLs last, so the result is deterministic.  A customer and
    even an identical row may appear several times.
    """
    return (
        gold.where(F.col("consumo_m3").isNotNull() & F.col("tempo_atraso_dias").isNotNull())
        .select("nome_cliente", "cidade", "bairro", "consumo_m3", "tempo_atraso_dias", "status_corte")
        .orderBy(
            F.col("consumo_m3").desc(),
            F.col("tempo_atraso_dias").desc(),
            F.col("nome_cliente").asc_nulls_last(),
            F.col("cidade").asc_nulls_last(),
            F.col("bairro").asc_nulls_last(),
            F.col("status_corte").asc_nulls_last(),
        )
        .limit(k)
    )


def avg_consumption_by_neighborhood(gold: DataFrame) -> DataFrame:
    """Mean consumption per non-NULL neighbourhood, highest first.

    Same-named neighbourhoods of different cities merge; the decimal mean
    keeps seven places, rounded half up.
    """
    return (
        gold.where(F.col("bairro").isNotNull())
        .groupBy("bairro")
        .agg(F.avg("consumo_m3").alias("media_consumo_m3"))
        .orderBy(F.col("media_consumo_m3").desc_nulls_last(), F.col("bairro"))
    )


def avg_bill_by_cutoff_status(gold: DataFrame) -> DataFrame:
    """Mean bill and row count per cutoff status, by mean descending."""
    return (
        gold.where(F.col("status_corte").isNotNull() & F.col("valor_conta").isNotNull())
        .groupBy("status_corte")
        .agg(
            F.avg("valor_conta").alias("media_valor_conta"),
            F.count(F.lit(1)).alias("quantidade_registros"),
        )
        .orderBy(F.col("media_valor_conta").desc(), F.col("status_corte"))
    )


def avg_tax_percent(gold: DataFrame) -> DataFrame:
    """Mean of the per-row tax percentage of the bill: a mean of ratios.

    Rows without tax or bill, or with a zero bill, are left out; negative
    bills count.
    """
    pct = safe_percent("valor_imposto", "valor_conta")
    return gold.where(F.col("valor_conta") != 0).agg(F.avg(pct).alias("media_percentual_imposto"))


def cutoffs_by_region(gold: DataFrame) -> DataFrame:
    """Rows with a cutoff date per bill region, most first; status ignored."""
    return (
        gold.where(F.col("data_corte").isNotNull() & F.col("regiao").isNotNull())
        .groupBy("regiao")
        .agg(F.count(F.lit(1)).alias("numero_de_cortes"))
        .orderBy(F.col("numero_de_cortes").desc(), F.col("regiao"))
    )


GOLD_REPORTS = {
    "top_late_heavy_consumers": top_late_heavy_consumers,
    "avg_consumption_by_neighborhood": avg_consumption_by_neighborhood,
    "avg_bill_by_cutoff_status": avg_bill_by_cutoff_status,
    "avg_tax_percent": avg_tax_percent,
    "cutoffs_by_region": cutoffs_by_region,
}


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

TOP_LATE_HEAVY_CONSUMERS_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT nome_cliente, cidade, bairro, consumo_m3, tempo_atraso_dias, status_corte FROM gold
WHERE consumo_m3 IS NOT NULL AND tempo_atraso_dias IS NOT NULL
ORDER BY consumo_m3 DESC, tempo_atraso_dias DESC, nome_cliente ASC NULLS LAST, cidade ASC NULLS LAST,
         bairro ASC NULLS LAST, status_corte ASC NULLS LAST
LIMIT 10
"""

AVG_CONSUMPTION_BY_NEIGHBORHOOD_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT bairro, avg(consumo_m3) AS media_consumo_m3 FROM gold WHERE bairro IS NOT NULL
GROUP BY bairro ORDER BY media_consumo_m3 DESC NULLS LAST, bairro
"""

AVG_BILL_BY_CUTOFF_STATUS_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT status_corte, avg(valor_conta) AS media_valor_conta, count(*) AS quantidade_registros FROM gold
WHERE status_corte IS NOT NULL AND valor_conta IS NOT NULL
GROUP BY status_corte ORDER BY media_valor_conta DESC, status_corte
"""

AVG_TAX_PERCENT_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT avg(CAST(valor_imposto AS DOUBLE) / CAST(valor_conta AS DOUBLE) * 100) AS media_percentual_imposto
FROM gold WHERE valor_conta <> 0 AND valor_imposto IS NOT NULL
"""

_CUTOFFS_BY_REGION_BODY_SQL = """
SELECT regiao, count(*) AS numero_de_cortes FROM gold
WHERE data_corte IS NOT NULL AND regiao IS NOT NULL
GROUP BY regiao ORDER BY numero_de_cortes DESC, regiao
"""
CUTOFFS_BY_REGION_SQL = f"WITH {GOLD_CTES_SQL} {_CUTOFFS_BY_REGION_BODY_SQL}"
CUTOFFS_BY_REGION_SYMMETRIC_SQL = f"WITH {GOLD_SYMMETRIC_CTES_SQL} {_CUTOFFS_BY_REGION_BODY_SQL}"
