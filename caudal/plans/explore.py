"""The exploratory path: bills left-joined to cutoffs on the name alone.

Names are trimmed and upper-cased on both sides; measures become doubles
and dates are read as ISO ``yyyy-MM-dd`` (day-first text becomes NULL).
Cutoffs without a bill are lost, and a bill pairs with every cutoff of the
same name, wherever either is.  The five reports read that joined table
and keep raw spellings as they are, so their groups are not unified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.operators.pair_join import pair_join
from caudal.sources.feeds import CONSUMPTION, CUTOFFS, require_columns

JOINED_COLUMNS = (
    "nome_cliente",
    "regiao",
    "cidade",
    "bairro",
    "consumo_m3",
    "valor_conta",
    "valor_imposto",
    "mes_referencia_str",
    "data_vencimento",
    "tempo_atraso_conta",
    "data_corte",
    "status_corte",
    "localidade",
)
EXPLORE_BILL_INPUT = (
    "regiao",
    "cidade",
    "bairro",
    "consumo_m3_str",
    "valor_conta_str",
    "valor_imposto_str",
    "nome_cliente",
    "mes_referencia_str",
    "data_vencimento_str",
)
EXPLORE_CUTOFF_INPUT = ("nome_cliente", "tempo_atraso_conta", "data_corte_str", "status_corte", "localidade")
CARRIED_OUT = "Efetivado"


def explore_bills(consumption_feed: DataFrame) -> DataFrame:
    """Bills with upper-cased names and typed measures."""
    require_columns(consumption_feed, EXPLORE_BILL_INPUT, CONSUMPTION)
    return consumption_feed.select(
        C.normalize_upper("nome_cliente").alias("nome_cliente"),
        "regiao",
        "cidade",
        "bairro",
        C.parse_double("consumo_m3_str").alias("consumo_m3"),
        C.parse_double("valor_conta_str").alias("valor_conta"),
        C.parse_double("valor_imposto_str").alias("valor_imposto"),
        "mes_referencia_str",
        C.parse_date_iso("data_vencimento_str").alias("data_vencimento"),
    )


def explore_cutoffs(cutoff_feed: DataFrame) -> DataFrame:
    """Cutoffs with upper-cased names, here ``c__nome_cliente``, and typed days late."""
    require_columns(cutoff_feed, EXPLORE_CUTOFF_INPUT, CUTOFFS)
    return cutoff_feed.select(
        C.normalize_upper("nome_cliente").alias("c__nome_cliente"),
        C.parse_double("tempo_atraso_conta").alias("tempo_atraso_conta"),
        C.parse_date_iso("data_corte_str").alias("data_corte"),
        "status_corte",
        "localidade",
    )


def explore_joined_by_name(consumption_feed: DataFrame, cutoff_feed: DataFrame, **join_options) -> DataFrame:
    """Bills left-joined to cutoffs on the trimmed, upper-cased name only."""
    bills, cutoffs = explore_bills(consumption_feed), explore_cutoffs(cutoff_feed)
    joined = pair_join(bills, cutoffs, ["nome_cliente"], ["c__nome_cliente"], "left", **join_options)
    return joined.select(*JOINED_COLUMNS)


def explore_top_consumers(joined: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` joined rows by consumption, then days late, NULLs last.

    No row is filtered out; the remaining columns break ties in output order.
    """
    order = [F.col("consumo_m3").desc_nulls_last(), F.col("tempo_atraso_conta").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in JOINED_COLUMNS if c not in ("consumo_m3", "tempo_atraso_conta")]
    return joined.orderBy(*order).limit(k).select(*JOINED_COLUMNS)


def explore_avg_consumption_by_neighborhood(joined: DataFrame) -> DataFrame:
    """Mean consumption per raw neighbourhood spelling, NULL group included."""
    return (
        joined.groupBy("bairro")
        .agg(F.avg("consumo_m3").alias("media_consumo"))
        .orderBy(F.col("media_consumo").desc_nulls_last(), F.col("bairro").asc_nulls_last())
    )


def explore_avg_bill_carried_out(joined: DataFrame, status: str = CARRIED_OUT) -> DataFrame:
    """Mean bill over joined rows whose raw status is exactly ``status``."""
    return joined.where(F.col("status_corte") == F.lit(status)).agg(F.avg("valor_conta").alias("media_valor_conta"))


def explore_avg_tax_percent(joined: DataFrame) -> DataFrame:
    """Mean of each joined row's tax as a percentage of its bill."""
    pct = C.safe_percent("valor_imposto", "valor_conta")
    return joined.where(F.col("valor_conta") != 0).agg(F.avg(pct).alias("media_percentual_imposto"))


def explore_rows_by_region(joined: DataFrame) -> DataFrame:
    """Joined rows per raw region spelling, most first, NULL group included.

    Every joined row counts, bills without a cutoff too.
    """
    return (
        joined.groupBy("regiao")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("regiao").asc_nulls_last())
    )


EXPLORE_REPORTS = {
    "explore_top_consumers": explore_top_consumers,
    "explore_avg_consumption_by_neighborhood": explore_avg_consumption_by_neighborhood,
    "explore_avg_bill_carried_out": explore_avg_bill_carried_out,
    "explore_avg_tax_percent": explore_avg_tax_percent,
    "explore_rows_by_region": explore_rows_by_region,
}


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

_NUMERAL_SQL = r"TRY_CAST(nullif(regexp_extract({c}, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)"
_ISO_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

EXPLORE_JOINED_CTE_SQL = f"""
joined AS (
  SELECT b.nome_cliente, b.regiao, b.cidade, b.bairro, b.consumo_m3, b.valor_conta, b.valor_imposto,
         b.mes_referencia_str, b.data_vencimento, c.tempo_atraso_conta, c.data_corte, c.status_corte, c.localidade
  FROM (SELECT upper(trim(nome_cliente)) AS nome_cliente, regiao, cidade, bairro,
               {_NUMERAL_SQL.format(c="consumo_m3_str")} AS consumo_m3,
               {_NUMERAL_SQL.format(c="valor_conta_str")} AS valor_conta,
               {_NUMERAL_SQL.format(c="valor_imposto_str")} AS valor_imposto,
               mes_referencia_str, {_ISO_SQL.format(c="data_vencimento_str")} AS data_vencimento
        FROM consumo_agua) b
  LEFT JOIN (SELECT upper(trim(nome_cliente)) AS nome_cliente,
                    {_NUMERAL_SQL.format(c="tempo_atraso_conta")} AS tempo_atraso_conta,
                    {_ISO_SQL.format(c="data_corte_str")} AS data_corte, status_corte, localidade
             FROM corte_agua) c
  ON b.nome_cliente = c.nome_cliente
)
"""

EXPLORE_JOINED_BY_NAME_SQL = f"WITH {EXPLORE_JOINED_CTE_SQL} SELECT * FROM joined"

EXPLORE_TOP_CONSUMERS_SQL = f"""
WITH {EXPLORE_JOINED_CTE_SQL}
SELECT * FROM joined
ORDER BY consumo_m3 DESC NULLS LAST, tempo_atraso_conta DESC NULLS LAST, nome_cliente NULLS LAST, regiao NULLS LAST,
         cidade NULLS LAST, bairro NULLS LAST, valor_conta NULLS LAST, valor_imposto NULLS LAST,
         mes_referencia_str NULLS LAST, data_vencimento NULLS LAST, data_corte NULLS LAST, status_corte NULLS LAST,
         localidade NULLS LAST
LIMIT 10
"""

EXPLORE_AVG_CONSUMPTION_BY_NEIGHBORHOOD_SQL = f"""
WITH {EXPLORE_JOINED_CTE_SQL}
SELECT bairro, avg(consumo_m3) AS media_consumo FROM joined GROUP BY bairro
ORDER BY media_consumo DESC NULLS LAST, bairro NULLS LAST
"""

EXPLORE_AVG_BILL_CARRIED_OUT_SQL = f"""
WITH {EXPLORE_JOINED_CTE_SQL}
SELECT avg(valor_conta) AS media_valor_conta FROM joined WHERE status_corte = 'Efetivado'
"""

EXPLORE_AVG_TAX_PERCENT_SQL = f"""
WITH {EXPLORE_JOINED_CTE_SQL}
SELECT avg(valor_imposto / valor_conta * 100) AS media_percentual_imposto FROM joined
WHERE valor_conta <> 0 AND valor_imposto IS NOT NULL
"""

EXPLORE_ROWS_BY_REGION_SQL = f"""
WITH {EXPLORE_JOINED_CTE_SQL}
SELECT regiao, count(*) AS count FROM joined GROUP BY regiao ORDER BY count DESC, regiao NULLS LAST
"""
