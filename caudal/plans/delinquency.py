"""Which bills end in a cutoff: by region, consumption and amount.

Cutoff orders name the bill line and the cutoff line that they concern, so bills
and cutoffs meet on delivered lines, not on customers' names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.ranking import quantile_cuts, quantile_group
from caudal.plans import delivery as D
from caudal.plans import layers as L
from caudal.sources.tables import saved_rows

CARRIED_OUT = "efetivado"


def delinquency_factors(bills: DataFrame, cutoffs: DataFrame, orders: DataFrame) -> DataFrame:
    """Bills, cut bills, cutoff rate and mean lateness per factor and band.

    ``bills`` and ``cutoffs`` are Silver rows with ``arquivo`` and ``linha``, one
    per delivered line.  Factors: all bills, the region, and the quartiles of
    consumption and amount; ties share a quartile.  A bill cut by several
    cutoffs counts once, with the longest lateness.
    """
    # Each measure's quartiles and the report read them.
    bills = saved_rows(bills.select("arquivo", "linha", "regiao", "consumo_m3", "valor_conta"))
    carried_out = cutoffs.where(F.col("status_corte") == CARRIED_OUT).select(
        F.col("arquivo").alias("arquivo_corte"), F.col("linha").alias("linha_corte"), "tempo_atraso_dias"
    )
    cut_bills = (
        orders.join(carried_out, ["arquivo_corte", "linha_corte"])
        .groupBy(F.col("arquivo_conta").alias("arquivo"), F.col("linha_conta").alias("linha"))
        .agg(F.max("tempo_atraso_dias").alias("__atraso"), F.lit(1).alias("__cortada"))
    )
    bands = [F.struct(F.lit("total").alias("fator"), F.lit("todas").alias("faixa")), F.struct(F.lit("regiao").alias("fator"), F.col("regiao").alias("faixa"))]
    for measure in ("consumo_m3", "valor_conta"):
        group = F.when(F.col(measure).isNotNull(), quantile_group(F.col(measure), quantile_cuts(bills, measure)))
        bands.append(F.struct(F.lit(measure).alias("fator"), group.cast("string").alias("faixa")))
    return (
        bills.join(cut_bills, ["arquivo", "linha"], "left")
        .select("__atraso", "__cortada", F.inline(F.array(*bands)))
        .where(F.col("faixa").isNotNull())
        .groupBy("fator", "faixa")
        .agg(F.count(F.lit(1)).alias("contas"), F.count("__cortada").alias("cortadas"), F.avg("__atraso").alias("atraso_medio"))
        .select("fator", "faixa", "contas", "cortadas", (F.col("cortadas") / F.col("contas")).alias("taxa"), "atraso_medio")
    )


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plan with it.

DELINQUENCY_FACTORS_SQL = f"""
WITH consumo_linhas AS ({D.DEDUP_CONSUMPTION_FEED_SQL}), corte_linhas AS ({D.DEDUP_CUTOFF_FEED_SQL}),
bills AS ({L.SILVER_CONSUMPTION_SQL.replace("FROM consumo_agua", ", arquivo, linha FROM consumo_linhas")}),
cuts AS ({L.SILVER_CUTOFFS_SQL.replace("FROM corte_agua", ", arquivo, linha FROM corte_linhas")}),
cut_bills AS (
  SELECT o.arquivo_conta AS arquivo, o.linha_conta AS linha, max(c.tempo_atraso_dias) AS atraso
  FROM ordem_corte o JOIN cuts c ON o.arquivo_corte = c.arquivo AND o.linha_corte = c.linha
  WHERE c.status_corte = 'efetivado' GROUP BY ALL
),
judged AS (SELECT b.*, k.arquivo IS NOT NULL AS cortada, k.atraso FROM bills b LEFT JOIN cut_bills k USING (arquivo, linha)),
banded AS (
  SELECT 'total' AS fator, 'todas' AS faixa, cortada, atraso FROM judged
  UNION ALL SELECT 'regiao', regiao, cortada, atraso FROM judged WHERE regiao IS NOT NULL
  UNION ALL SELECT 'consumo_m3', CAST(CAST(ceil(4.0 * count(*) OVER (ORDER BY consumo_m3) / count(*) OVER ()) AS INT) AS VARCHAR), cortada, atraso
    FROM judged WHERE consumo_m3 IS NOT NULL
  UNION ALL SELECT 'valor_conta', CAST(CAST(ceil(4.0 * count(*) OVER (ORDER BY valor_conta) / count(*) OVER ()) AS INT) AS VARCHAR), cortada, atraso
    FROM judged WHERE valor_conta IS NOT NULL
)
SELECT fator, faixa, count(*) AS contas, count(*) FILTER (cortada) AS cortadas,
       count(*) FILTER (cortada) / count(*) AS taxa, avg(atraso) AS atraso_medio
FROM banded GROUP BY fator, faixa
"""
