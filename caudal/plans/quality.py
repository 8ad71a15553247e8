"""Data quality checks on the cleaned layers.

Audits count NULLs after cleaning, where a value missing in the feed and one
that failed to parse look alike; the rejected-value lists tell them apart by
comparing each raw value with its cleaned form.  All checks are single-pass
aggregations or row-local projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.operators.lookup import flag_key_match
from caudal.plans import layers as L


# The audited columns of each Silver table by the name of their count.
CONSUMPTION_AUDIT = {
    "total_nulos_consumo_m3": "consumo_m3",
    "total_nulos_valor_conta": "valor_conta",
    "total_nulos_data_vencimento": "data_vencimento",
}
CUTOFF_AUDIT = {"total_nulos_data_corte": "data_corte", "total_nulos_tempo_atraso_dias": "tempo_atraso_dias"}


def null_sums(columns: dict[str, str]) -> list[Column]:
    """For each ``output name -> column``, the rows where it is NULL; NULL, not 0, without rows."""
    return [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(n) for n, c in columns.items()]


def audit_consumption_nulls(silver_bills: DataFrame) -> DataFrame:
    """Bills whose consumption, bill amount or due date is NULL after cleaning."""
    return silver_bills.agg(*null_sums(CONSUMPTION_AUDIT))


def audit_cutoff_nulls(silver_cutoffs: DataFrame) -> DataFrame:
    """Cutoffs whose date or days late is NULL after cleaning."""
    return silver_cutoffs.agg(*null_sums(CUTOFF_AUDIT))


def _profile(df: DataFrame, table: str) -> DataFrame:
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__linhas"),
        *[F.coalesce(F.sum(F.col(c).isNull().cast("long")), F.lit(0)).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"__n{i}").alias("nulos")) for i, c in enumerate(cols)])
    )
    return agg.select(F.lit(table).alias("tabela"), stacked.alias("__p"), "__linhas").select(
        "tabela", F.col("__p.coluna").alias("coluna"), F.col("__p.nulos").alias("nulos"), F.col("__linhas").alias("linhas")
    )


def null_profile(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """NULLs in every column of both Silver tables: one row per column."""
    return _profile(silver_bills, "consumo_agua_silver").unionByName(_profile(silver_cutoffs, "corte_agua_silver"))


def _rejections(raw_and_clean: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (input row, column) whose raw text is present but did not parse."""
    entries = F.array(
        *[
            F.struct(
                F.lit(raw).alias("coluna"),
                F.col(raw).alias("valor"),
                (F.col(raw).isNotNull() & cleaned.isNull()).alias("rejeitado"),
            )
            for raw, cleaned in checks
        ]
    )
    return (
        raw_and_clean.select("arquivo", "linha", "recebido_em", F.explode(F.filter(entries, lambda e: e["rejeitado"])).alias("__r"))
        .select("arquivo", "linha", "recebido_em", F.col("__r.coluna").alias("coluna"), F.col("__r.valor").alias("valor"))
    )


def rejected_consumption_values(feed: DataFrame) -> DataFrame:
    """Bill values present in the feed that failed to parse during cleaning."""
    return _rejections(
        feed,
        [
            ("consumo_m3_str", C.parse_decimal("consumo_m3_str", 18, 3)),
            ("valor_conta_str", C.parse_decimal("valor_conta_str", 18, 2)),
            ("valor_imposto_str", C.parse_decimal("valor_imposto_str", 18, 2)),
            ("data_vencimento_str", C.parse_due_date("data_vencimento_str")),
        ],
    )


def rejected_cutoff_values(feed: DataFrame) -> DataFrame:
    """Cutoff values present in the feed that failed to parse during cleaning."""
    return _rejections(
        feed,
        [
            ("tempo_atraso_conta", C.parse_int_truncated("tempo_atraso_conta")),
            ("data_corte_str", C.parse_date_dmy("data_corte_str")),
        ],
    )


def status_spelling_report(cutoff_feed: DataFrame) -> DataFrame:
    """Each raw status spelling, its cleaned form and how often it occurs."""
    return (
        cutoff_feed.groupBy(F.col("status_corte").alias("status_bruto"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select("status_bruto", C.normalize_text("status_bruto").alias("status_normalizado"), "linhas")
    )


def implausible_bills(silver_bills: DataFrame) -> DataFrame:
    """Cleaned bills with negative consumption, negative bill or tax above bill."""
    motivo = (
        F.when(F.col("consumo_m3") < 0, "consumo_negativo")
        .when(F.col("valor_conta") < 0, "conta_negativa")
        .when(F.col("valor_imposto") > F.col("valor_conta"), "imposto_maior_que_conta")
    )
    return silver_bills.select(*L.SILVER_CONSUMPTION_COLUMNS, motivo.alias("motivo")).where(F.col("motivo").isNotNull())


def unmatched_cutoffs(silver_bills: DataFrame, silver_cutoffs: DataFrame, **join_options) -> DataFrame:
    """Cutoffs that match no bill under the Gold key rule, with the first cause.

    ``nome_nulo``: no name; ``local_nulo``: no city or neighbourhood;
    ``espacos``: a bill matches once spaces are removed from its places;
    ``sem_conta``: no bill of that customer at all.
    """
    key = list(L.CUTOFF_KEY)
    cut = silver_cutoffs.select(*L.SILVER_CUTOFF_COLUMNS)
    flagged = flag_key_match(cut, key, silver_bills, list(L.BILL_KEY), "__exato", **join_options)
    unmatched = flagged.where(~F.col("__exato")).drop("__exato")
    spaced = silver_bills.select(
        "nome_cliente",
        C.remove_spaces("cidade").alias("__cidade_sem_espaco"),
        C.remove_spaces("bairro").alias("__bairro_sem_espaco"),
    )
    with_spaces = flag_key_match(
        unmatched, key, spaced, ["nome_cliente", "__cidade_sem_espaco", "__bairro_sem_espaco"], "__espacos", **join_options
    )
    causa = (
        F.when(F.col("nome_cliente").isNull(), "nome_nulo")
        .when(F.col("cidade_corte_derivada").isNull() | F.col("bairro_corte_derivado").isNull(), "local_nulo")
        .when(F.col("__espacos"), "espacos")
        .otherwise("sem_conta")
    )
    return with_spaces.select(*L.SILVER_CUTOFF_COLUMNS, causa.alias("causa"))


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

AUDIT_CONSUMPTION_NULLS_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT sum(CASE WHEN consumo_m3 IS NULL THEN 1 ELSE 0 END) AS total_nulos_consumo_m3,
       sum(CASE WHEN valor_conta IS NULL THEN 1 ELSE 0 END) AS total_nulos_valor_conta,
       sum(CASE WHEN data_vencimento IS NULL THEN 1 ELSE 0 END) AS total_nulos_data_vencimento
FROM silver_consumption
"""

AUDIT_CUTOFF_NULLS_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT sum(CASE WHEN data_corte IS NULL THEN 1 ELSE 0 END) AS total_nulos_data_corte,
       sum(CASE WHEN tempo_atraso_dias IS NULL THEN 1 ELSE 0 END) AS total_nulos_tempo_atraso_dias
FROM silver_cutoffs
"""

_PROFILE_BRANCH_SQL = (
    "SELECT '{table}' AS tabela, '{col}' AS coluna, count(*) FILTER (WHERE {col} IS NULL) AS nulos,"
    " count(*) AS linhas FROM {view}"
)
NULL_PROFILE_SQL = f"WITH {L.SILVER_CTES_SQL} " + " UNION ALL ".join(
    [_PROFILE_BRANCH_SQL.format(table="consumo_agua_silver", col=c, view="silver_consumption") for c in L.SILVER_CONSUMPTION_COLUMNS]
    + [_PROFILE_BRANCH_SQL.format(table="corte_agua_silver", col=c, view="silver_cutoffs") for c in L.SILVER_CUTOFF_COLUMNS]
)

_REJECT_SQL = "SELECT arquivo, linha, recebido_em, '{raw}' AS coluna, {raw} AS valor FROM t WHERE {raw} IS NOT NULL AND {clean} IS NULL"

REJECTED_CONSUMPTION_VALUES_SQL = (
    "WITH t AS (SELECT c.*, s.* EXCLUDE (regiao, cidade, bairro, nome_cliente) FROM consumo_agua c POSITIONAL JOIN "
    f"({L.SILVER_CONSUMPTION_SQL}) s) "
    + " UNION ALL ".join(
        _REJECT_SQL.format(raw=r, clean=c)
        for r, c in (
            ("consumo_m3_str", "consumo_m3"),
            ("valor_conta_str", "valor_conta"),
            ("valor_imposto_str", "valor_imposto"),
            ("data_vencimento_str", "data_vencimento"),
        )
    )
)

REJECTED_CUTOFF_VALUES_SQL = (
    "WITH t AS (SELECT c.*, s.tempo_atraso_dias, s.data_corte FROM corte_agua c POSITIONAL JOIN "
    f"({L.SILVER_CUTOFFS_SQL}) s) "
    + " UNION ALL ".join(
        _REJECT_SQL.format(raw=r, clean=c) for r, c in (("tempo_atraso_conta", "tempo_atraso_dias"), ("data_corte_str", "data_corte"))
    )
)

STATUS_SPELLING_REPORT_SQL = """
SELECT status_corte AS status_bruto, trim(lower(status_corte)) AS status_normalizado, count(*) AS linhas
FROM corte_agua GROUP BY status_corte
"""

IMPLAUSIBLE_BILLS_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT *, CASE WHEN consumo_m3 < 0 THEN 'consumo_negativo' WHEN valor_conta < 0 THEN 'conta_negativa'
               WHEN valor_imposto > valor_conta THEN 'imposto_maior_que_conta' END AS motivo
FROM silver_consumption
WHERE consumo_m3 < 0 OR valor_conta < 0 OR valor_imposto > valor_conta
"""

UNMATCHED_CUTOFFS_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT c.*, CASE WHEN c.nome_cliente IS NULL THEN 'nome_nulo'
                 WHEN c.cidade_corte_derivada IS NULL OR c.bairro_corte_derivado IS NULL THEN 'local_nulo'
                 WHEN EXISTS (SELECT 1 FROM silver_consumption b WHERE b.nome_cliente = c.nome_cliente
                              AND replace(b.cidade, ' ', '') = c.cidade_corte_derivada
                              AND replace(b.bairro, ' ', '') = c.bairro_corte_derivado) THEN 'espacos'
                 ELSE 'sem_conta' END AS causa
FROM silver_cutoffs c
WHERE NOT EXISTS (SELECT 1 FROM silver_consumption b WHERE b.nome_cliente = c.nome_cliente
                  AND b.cidade = c.cidade_corte_derivada AND b.bairro = c.bairro_corte_derivado)
"""


def rejection_rate_by_file(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Per delivered file: values present, values that failed to parse, and their share.

    A file whose share stands out is a delivery to check with its sender.
    Repeated lines count each time they were delivered.
    """

    def per_file(feed: DataFrame, name: str, checks: list[tuple[str, Column]]) -> DataFrame:
        present = sum((F.col(raw).isNotNull().cast("long") for raw, _ in checks), F.lit(0))
        failed = sum(((F.col(raw).isNotNull() & clean.isNull()).cast("long") for raw, clean in checks), F.lit(0))
        return (
            feed.groupBy("arquivo")
            .agg(
                F.count(F.lit(1)).alias("linhas"),
                F.sum(present).alias("valores"),
                F.sum(failed).alias("rejeitados"),
            )
            .select(
                F.lit(name).alias("feed"),
                "arquivo",
                "linhas",
                "valores",
                "rejeitados",
                F.try_divide(F.col("rejeitados").cast("double"), F.col("valores").cast("double")).alias("taxa_rejeicao"),
            )
        )

    bills = per_file(
        consumption_feed,
        "consumo_agua",
        [
            ("consumo_m3_str", C.parse_decimal("consumo_m3_str", 18, 3)),
            ("valor_conta_str", C.parse_decimal("valor_conta_str", 18, 2)),
            ("valor_imposto_str", C.parse_decimal("valor_imposto_str", 18, 2)),
            ("data_vencimento_str", C.parse_due_date("data_vencimento_str")),
        ],
    )
    cuts = per_file(
        cutoff_feed,
        "corte_agua",
        [
            ("tempo_atraso_conta", C.parse_int_truncated("tempo_atraso_conta")),
            ("data_corte_str", C.parse_date_dmy("data_corte_str")),
        ],
    )
    return bills.unionByName(cuts)


_FILE_RATE_SQL = """
SELECT '{feed}' AS feed, arquivo, count(*) AS linhas, sum({present}) AS valores, sum({failed}) AS rejeitados,
       CAST(sum({failed}) AS DOUBLE) / nullif(sum({present}), 0) AS taxa_rejeicao
FROM t_{feed} GROUP BY arquivo
"""


def _present_failed(pairs: list[tuple[str, str]]) -> tuple[str, str]:
    present = " + ".join(f"CAST({raw} IS NOT NULL AS BIGINT)" for raw, _ in pairs)
    failed = " + ".join(f"CAST({raw} IS NOT NULL AND {clean} IS NULL AS BIGINT)" for raw, clean in pairs)
    return present, failed


_BILL_PAIRS = [("consumo_m3_str", "consumo_m3"), ("valor_conta_str", "valor_conta"), ("valor_imposto_str", "valor_imposto"), ("data_vencimento_str", "data_vencimento")]
_CUT_PAIRS = [("tempo_atraso_conta", "tempo_atraso_dias"), ("data_corte_str", "data_corte")]

REJECTION_RATE_BY_FILE_SQL = (
    "WITH t_consumo_agua AS (SELECT c.arquivo, c.consumo_m3_str, c.valor_conta_str, c.valor_imposto_str, c.data_vencimento_str,"
    " s.consumo_m3, s.valor_conta, s.valor_imposto, s.data_vencimento FROM consumo_agua c POSITIONAL JOIN "
    f"({L.SILVER_CONSUMPTION_SQL}) s), "
    "t_corte_agua AS (SELECT c.arquivo, c.tempo_atraso_conta, c.data_corte_str, s.tempo_atraso_dias, s.data_corte"
    f" FROM corte_agua c POSITIONAL JOIN ({L.SILVER_CUTOFFS_SQL}) s) "
    + _FILE_RATE_SQL.format(feed="consumo_agua", present=_present_failed(_BILL_PAIRS)[0], failed=_present_failed(_BILL_PAIRS)[1])
    + " UNION ALL "
    + _FILE_RATE_SQL.format(feed="corte_agua", present=_present_failed(_CUT_PAIRS)[0], failed=_present_failed(_CUT_PAIRS)[1])
)
