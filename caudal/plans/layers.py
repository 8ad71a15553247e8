"""Bronze, Silver and Gold layers of the bills and cutoff feeds.

Bronze keeps the delivered text untouched.  Silver cleans and types every
row without dropping any: bad values become NULL.  Gold pairs every bill
with every cutoff of the same customer key (name, city, neighbourhood) and
keeps the unmatched rows of both feeds.

Customer keys are compared exactly as cleaned.  Bill places keep their inner
spaces while cutoff places lose them, so multi-word cities and
neighbourhoods never match under the default rule; the ``symmetric``
variants compare both sides free of spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.operators.pair_join import pair_join
from caudal.sources.feeds import (
    CONSUMPTION,
    CONSUMPTION_COLUMNS,
    CUTOFF_COLUMNS,
    CUTOFFS,
    require_text_columns,
)

SILVER_CONSUMPTION_COLUMNS = (
    "regiao",
    "cidade",
    "bairro",
    "consumo_m3",
    "valor_conta",
    "valor_imposto",
    "nome_cliente",
    "mes_referencia",
    "data_vencimento",
)
SILVER_CUTOFF_COLUMNS = (
    "nome_cliente",
    "tempo_atraso_dias",
    "data_corte",
    "status_corte",
    "cidade_corte_derivada",
    "bairro_corte_derivado",
)
GOLD_COLUMNS = (
    "nome_cliente",
    "cidade",
    "bairro",
    "regiao",
    "consumo_m3",
    "valor_conta",
    "valor_imposto",
    "mes_referencia",
    "data_vencimento",
    "tempo_atraso_dias",
    "data_corte",
    "status_corte",
)
MATCHED_COLUMNS = SILVER_CONSUMPTION_COLUMNS + ("tempo_atraso_dias", "data_corte", "status_corte")

BILL_KEY = ("nome_cliente", "cidade", "bairro")
CUTOFF_KEY = ("nome_cliente", "cidade_corte_derivada", "bairro_corte_derivado")

# Prefixes that keep the two sides of a pair join apart.
_B, _C = "b__", "c__"


def bronze_consumption(feed: DataFrame) -> DataFrame:
    """The nine value columns of the bills feed, exactly as delivered."""
    require_text_columns(feed, CONSUMPTION_COLUMNS, CONSUMPTION)
    return feed.select(*CONSUMPTION_COLUMNS)


def bronze_cutoffs(feed: DataFrame) -> DataFrame:
    """The five value columns of the cutoff feed, exactly as delivered."""
    require_text_columns(feed, CUTOFF_COLUMNS, CUTOFFS)
    return feed.select(*CUTOFF_COLUMNS)


def consumption_expressions() -> list:
    """Silver bill columns as expressions over Bronze columns, in order."""
    return [
        C.normalize_text("regiao").alias("regiao"),
        C.normalize_text("cidade").alias("cidade"),
        C.normalize_text("bairro").alias("bairro"),
        C.parse_decimal("consumo_m3_str", 18, 3).alias("consumo_m3"),
        C.parse_decimal("valor_conta_str", 18, 2).alias("valor_conta"),
        C.parse_decimal("valor_imposto_str", 18, 2).alias("valor_imposto"),
        C.normalize_text("nome_cliente").alias("nome_cliente"),
        F.trim(F.col("mes_referencia_str")).alias("mes_referencia"),
        C.parse_due_date("data_vencimento_str").alias("data_vencimento"),
    ]


def cutoff_expressions() -> list:
    """Silver cutoff columns as expressions over Bronze columns, in order."""
    return [
        C.normalize_text("nome_cliente").alias("nome_cliente"),
        C.parse_int_truncated("tempo_atraso_conta").alias("tempo_atraso_dias"),
        C.parse_date_dmy("data_corte_str").alias("data_corte"),
        C.normalize_text("status_corte").alias("status_corte"),
        C.locality_city("localidade").alias("cidade_corte_derivada"),
        C.locality_neighbourhood("localidade").alias("bairro_corte_derivado"),
    ]


def silver_consumption(bronze: DataFrame, *extra: str) -> DataFrame:
    """Clean and type every bill; one output row per input row.

    ``extra`` names input columns to carry along after the Silver columns,
    for jobs that need a row's delivery identity.
    """
    return bronze.select(*consumption_expressions(), *extra)


def silver_cutoffs(bronze: DataFrame, *extra: str) -> DataFrame:
    """Clean and type every cutoff and split its locality; no row dropped."""
    return bronze.select(*cutoff_expressions(), *extra)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _bill_side(bills: DataFrame, symmetric: bool) -> tuple[DataFrame, list[str]]:
    side = _prefixed(bills.select(*SILVER_CONSUMPTION_COLUMNS), _B)
    if not symmetric:
        return side, [_B + k for k in BILL_KEY]
    side = side.withColumns(
        {
            _B + "mk_cidade": C.remove_spaces(_B + "cidade"),
            _B + "mk_bairro": C.remove_spaces(_B + "bairro"),
        }
    )
    return side, [_B + "nome_cliente", _B + "mk_cidade", _B + "mk_bairro"]


def pair_bills_cutoffs(
    bills: DataFrame,
    cutoffs: DataFrame,
    how: str,
    symmetric: bool = False,
    **join_options,
) -> DataFrame:
    """Bill-cutoff pairs of the same customer key, with prefixed columns.

    Bill columns carry the prefix ``b__`` and cutoff columns ``c__``.
    """
    bill_side, bill_keys = _bill_side(bills, symmetric)
    cut_side = _prefixed(cutoffs.select(*SILVER_CUTOFF_COLUMNS), _C)
    cut_keys = [_C + k for k in CUTOFF_KEY]
    return pair_join(bill_side, cut_side, bill_keys, cut_keys, how, **join_options)


def matched_bills_cutoffs(bills: DataFrame, cutoffs: DataFrame, symmetric: bool = False, **join_options) -> DataFrame:
    """Every bill paired with every cutoff of its key (inner join).

    ``m`` bills and ``n`` cutoffs of one key give ``m x n`` rows.  Output: the
    nine Silver bill columns, then the cutoff's days late, date and status.
    """
    pairs = pair_bills_cutoffs(bills, cutoffs, "inner", symmetric, **join_options)
    return pairs.select(
        *[F.col(_B + c).alias(c) for c in SILVER_CONSUMPTION_COLUMNS],
        *[F.col(_C + c).alias(c) for c in ("tempo_atraso_dias", "data_corte", "status_corte")],
    )


def gold_customers(bills: DataFrame, cutoffs: DataFrame, symmetric: bool = False, **join_options) -> DataFrame:
    """All bills and all cutoffs under unified customer keys.

    Rows: every matching pair, every bill without a cutoff and every cutoff
    without a bill.  Key columns take the bill's spelling when the row has a
    bill, else the cutoff's.
    """
    pairs = pair_bills_cutoffs(bills, cutoffs, "full", symmetric, **join_options)
    # Matched rows have non-NULL equal keys and unmatched rows have a NULL
    # side, so the first non-NULL value is the bill's whenever there is a bill.
    return pairs.select(
        F.coalesce(_B + "nome_cliente", _C + "nome_cliente").alias("nome_cliente"),
        F.coalesce(_B + "cidade", _C + "cidade_corte_derivada").alias("cidade"),
        F.coalesce(_B + "bairro", _C + "bairro_corte_derivado").alias("bairro"),
        *[
            F.col(_B + c).alias(c)
            for c in ("regiao", "consumo_m3", "valor_conta", "valor_imposto", "mes_referencia", "data_vencimento")
        ],
        *[F.col(_C + c).alias(c) for c in ("tempo_atraso_dias", "data_corte", "status_corte")],
    )


def some_gold_rows(bills: DataFrame, cutoffs: DataFrame, n: int) -> DataFrame:
    """Any ``n`` Gold rows.  Every bill is in Gold at least once, so ``n`` bills and their cutoffs are enough."""
    few = bills.select(*SILVER_CONSUMPTION_COLUMNS).limit(n).collect()
    if len(few) < n:
        return gold_customers(bills, cutoffs).limit(n)
    few = bills.sparkSession.createDataFrame(few, bills.select(*SILVER_CONSUMPTION_COLUMNS).schema)
    same = [F.col(b) == F.col(_C + c) for b, c in zip(BILL_KEY, CUTOFF_KEY, strict=True)]
    own = _prefixed(cutoffs, _C).join(F.broadcast(few.select(*BILL_KEY).distinct()), same, "left_semi")
    columns = [F.col(c) if c in few.columns else F.col(_C + c).alias(c) for c in GOLD_COLUMNS]
    return few.join(own, same, "left").select(*columns).limit(n)


# Equivalent SQL (DuckDB) over the raw tables ``consumo_agua`` and
# ``corte_agua``; tests compare the Spark plans above with it.

SILVER_CONSUMPTION_SQL = r"""
SELECT
  trim(lower(regiao)) AS regiao,
  trim(lower(cidade)) AS cidade,
  trim(lower(bairro)) AS bairro,
  TRY_CAST(nullif(regexp_extract(consumo_m3_str, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,3)) AS consumo_m3,
  TRY_CAST(nullif(regexp_extract(valor_conta_str, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS valor_conta,
  TRY_CAST(nullif(regexp_extract(valor_imposto_str, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS valor_imposto,
  trim(lower(nome_cliente)) AS nome_cliente,
  trim(mes_referencia_str) AS mes_referencia,
  CASE WHEN regexp_full_match(regexp_replace(data_vencimento_str, 'dd$', ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(regexp_replace(data_vencimento_str, 'dd$', ''), '%d/%m/%Y') AS DATE) END AS data_vencimento
FROM consumo_agua
"""

SILVER_CUTOFFS_SQL = r"""
SELECT
  trim(lower(nome_cliente)) AS nome_cliente,
  TRY_CAST(nullif(regexp_extract(tempo_atraso_conta, '^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS INTEGER) AS tempo_atraso_dias,
  CASE WHEN regexp_full_match(data_corte_str, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(data_corte_str, '%d/%m/%Y') AS DATE) END AS data_corte,
  trim(lower(status_corte)) AS status_corte,
  replace(string_split(trim(lower(localidade)), ' - ')[1], ' ', '') AS cidade_corte_derivada,
  replace(string_split(trim(lower(localidade)), ' - ')[2], ' ', '') AS bairro_corte_derivado
FROM corte_agua
"""

SILVER_CTES_SQL = f"silver_consumption AS ({SILVER_CONSUMPTION_SQL}), silver_cutoffs AS ({SILVER_CUTOFFS_SQL})"

MATCHED_BILLS_CUTOFFS_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT b.*, c.tempo_atraso_dias, c.data_corte, c.status_corte
FROM silver_consumption b JOIN silver_cutoffs c
  ON b.nome_cliente = c.nome_cliente AND b.cidade = c.cidade_corte_derivada AND b.bairro = c.bairro_corte_derivado
"""

MATCHED_BILLS_CUTOFFS_SYMMETRIC_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT b.*, c.tempo_atraso_dias, c.data_corte, c.status_corte
FROM silver_consumption b JOIN silver_cutoffs c
  ON b.nome_cliente = c.nome_cliente AND replace(b.cidade, ' ', '') = c.cidade_corte_derivada
 AND replace(b.bairro, ' ', '') = c.bairro_corte_derivado
"""

_GOLD_SELECT_SQL = """
SELECT coalesce(b.nome_cliente, c.nome_cliente) AS nome_cliente,
       coalesce(b.cidade, c.cidade_corte_derivada) AS cidade,
       coalesce(b.bairro, c.bairro_corte_derivado) AS bairro,
       b.regiao, b.consumo_m3, b.valor_conta, b.valor_imposto, b.mes_referencia, b.data_vencimento,
       c.tempo_atraso_dias, c.data_corte, c.status_corte
FROM silver_consumption b FULL OUTER JOIN silver_cutoffs c
"""

GOLD_CTES_SQL = (
    f"{SILVER_CTES_SQL}, gold AS ({_GOLD_SELECT_SQL} ON b.nome_cliente = c.nome_cliente"
    " AND b.cidade = c.cidade_corte_derivada AND b.bairro = c.bairro_corte_derivado)"
)
GOLD_SYMMETRIC_CTES_SQL = (
    f"{SILVER_CTES_SQL}, gold AS ({_GOLD_SELECT_SQL} ON b.nome_cliente = c.nome_cliente"
    " AND replace(b.cidade, ' ', '') = c.cidade_corte_derivada AND replace(b.bairro, ' ', '') = c.bairro_corte_derivado)"
)

SILVER_CONSUMPTION_QUERY_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM silver_consumption"
SILVER_CUTOFFS_QUERY_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM silver_cutoffs"
GOLD_CUSTOMERS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM gold"
GOLD_CUSTOMERS_SYMMETRIC_SQL = f"WITH {GOLD_SYMMETRIC_CTES_SQL} SELECT * FROM gold"
BRONZE_CONSUMPTION_SQL = (
    "SELECT regiao, cidade, bairro, consumo_m3_str, valor_conta_str, valor_imposto_str, nome_cliente,"
    " mes_referencia_str, data_vencimento_str FROM consumo_agua"
)
BRONZE_CUTOFFS_SQL = "SELECT nome_cliente, tempo_atraso_conta, data_corte_str, status_corte, localidade FROM corte_agua"
