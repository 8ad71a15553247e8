"""Customer identity: the registry, its duplicates and links to the feeds.

The registry holds numbered customers; the feeds know customers only by
name, city and neighbourhood.  Registry values match the feeds after
lower-casing and trimming; doubled inner spaces and other Unicode forms do
not match.  Every step reduces to distinct keys before joining, so joins
carry one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.cleaning import normalize_text, remove_spaces
from caudal.operators.graph import connected_components
from caudal.plans import layers as L

NORMALIZED = ("nome", "cidade", "bairro")


def normalized_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with name, city and neighbourhood lower-cased and trimmed."""
    return registry.select("id_cliente", *[normalize_text(c).alias(c) for c in NORMALIZED])


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Normalized people held by two or more registry numbers."""
    reg = normalized_registry(registry)
    return (
        reg.where(F.col("nome").isNotNull() & F.col("cidade").isNotNull() & F.col("bairro").isNotNull())
        .groupBy(*NORMALIZED)
        .agg(F.sort_array(F.collect_list("id_cliente")).alias("ids"), F.count(F.lit(1)).alias("registros"))
        .where(F.col("registros") >= 2)
    )


def _registry_matches(registry: DataFrame) -> DataFrame:
    """Per normalized key with all three values: smallest number and count."""
    reg = normalized_registry(registry)
    return (
        reg.where(F.col("nome").isNotNull() & F.col("cidade").isNotNull() & F.col("bairro").isNotNull())
        .groupBy(*NORMALIZED)
        .agg(F.min("id_cliente").alias("id_cliente"), F.count(F.lit(1)).alias("candidatos"))
    )


def registry_link_customers(silver_bills: DataFrame, registry: DataFrame) -> DataFrame:
    """Each named bill customer key with its registry number and candidate count."""
    keys = silver_bills.where(F.col("nome_cliente").isNotNull()).select(*L.BILL_KEY).distinct()
    matches = _registry_matches(registry).select(
        F.col("nome").alias("nome_cliente"), "cidade", "bairro", "id_cliente", "candidatos"
    )
    # A NULL place never matches: plain equality on the three columns.
    return keys.join(matches, list(L.BILL_KEY), "left").select(
        *L.BILL_KEY, "id_cliente", F.coalesce("candidatos", F.lit(0)).alias("candidatos")
    )


def _label(prefix: str, cols: list[str]):
    return F.concat(F.lit(prefix), F.concat_ws("|", *cols))


def customer_entity_components(silver_bills: DataFrame, silver_cutoffs: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry numbers, bill keys and cutoff keys grouped into identity components.

    Edges link a registry row to a bill key it matches, and a bill key to a
    cutoff key it matches with places compared free of spaces.
    """
    bill_keys = (
        silver_bills.select(*L.BILL_KEY)
        .where(F.col("nome_cliente").isNotNull() & F.col("cidade").isNotNull() & F.col("bairro").isNotNull())
        .distinct()
        .withColumn("node", _label("conta:", list(L.BILL_KEY)))
    )
    cut_keys = (
        silver_cutoffs.select(*L.CUTOFF_KEY)
        .where(
            F.col("nome_cliente").isNotNull()
            & F.col("cidade_corte_derivada").isNotNull()
            & F.col("bairro_corte_derivado").isNotNull()
        )
        .distinct()
        .withColumn("node", _label("corte:", list(L.CUTOFF_KEY)))
    )
    reg = normalized_registry(registry).withColumn("node", F.concat(F.lit("registro:"), F.col("id_cliente").cast("string")))

    nodes = reg.select("node").unionByName(bill_keys.select("node")).unionByName(cut_keys.select("node"))
    reg_edges = reg.join(
        bill_keys.select(F.col("nome_cliente").alias("nome"), "cidade", "bairro", F.col("node").alias("dst")),
        list(NORMALIZED),
    ).select(F.col("node").alias("src"), "dst")
    cut_edges = (
        bill_keys.select(
            "nome_cliente",
            remove_spaces("cidade").alias("cidade_corte_derivada"),
            remove_spaces("bairro").alias("bairro_corte_derivado"),
            F.col("node").alias("src"),
        )
        .join(cut_keys.select(*L.CUTOFF_KEY, F.col("node").alias("dst")), list(L.CUTOFF_KEY))
        .select("src", "dst")
    )
    comps = connected_components(nodes, reg_edges.unionByName(cut_edges))
    return comps.select(F.col("node").alias("no"), F.col("component").alias("componente"), F.col("size").alias("tamanho"))


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

REGISTRY_DUPLICATES_SQL = """
SELECT trim(lower(nome)) AS nome, trim(lower(cidade)) AS cidade, trim(lower(bairro)) AS bairro,
       list(id_cliente ORDER BY id_cliente) AS ids, count(*) AS registros
FROM cadastro_cliente
WHERE trim(lower(nome)) IS NOT NULL AND trim(lower(cidade)) IS NOT NULL AND trim(lower(bairro)) IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

REGISTRY_LINK_CUSTOMERS_SQL = f"""
WITH {L.SILVER_CTES_SQL},
keys AS (SELECT DISTINCT nome_cliente, cidade, bairro FROM silver_consumption WHERE nome_cliente IS NOT NULL),
reg AS (SELECT trim(lower(nome)) AS nome, trim(lower(cidade)) AS cidade, trim(lower(bairro)) AS bairro, id_cliente
        FROM cadastro_cliente)
SELECT k.nome_cliente, k.cidade, k.bairro, min(r.id_cliente) AS id_cliente, count(r.id_cliente) AS candidatos
FROM keys k LEFT JOIN reg r ON k.nome_cliente = r.nome AND k.cidade = r.cidade AND k.bairro = r.bairro
GROUP BY ALL
"""
