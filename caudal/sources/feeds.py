"""The two raw feeds and the customer registry: names, layouts and loading.

The feeds arrive as Parquet tables loaded line for line from the utility's
CSV deliveries (every value column is text), or as the CSV files themselves.
Their layout is checked before any work runs, so a reordered or retyped
delivery fails loudly instead of loading into the wrong fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CONSUMPTION = "consumo_agua"
CUTOFFS = "corte_agua"
REGISTRY = "cadastro_cliente"
CUTOFF_ORDERS = "ordem_corte"

# Value columns of the consumption feed, in Bronze order.
CONSUMPTION_COLUMNS = (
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
# Value columns of the cutoff feed, in Bronze order.
CUTOFF_COLUMNS = (
    "nome_cliente",
    "tempo_atraso_conta",
    "data_corte_str",
    "status_corte",
    "localidade",
)
# Delivery columns that identify where and when a line arrived.
DELIVERY_COLUMNS = ("arquivo", "linha", "recebido_em")
REGISTRY_COLUMNS = ("id_cliente", "nome", "cidade", "bairro", "regiao")
CUTOFF_ORDER_COLUMNS = ("id_ordem", "arquivo_corte", "linha_corte", "id_cliente", "arquivo_conta", "linha_conta")

# CSV headers of the delivered files, in file order.
CONSUMPTION_HEADERS = (
    "Região",
    "Cidade",
    "Bairro",
    "Consumo por m³",
    "Valor da Conta",
    "Valor de Imposto",
    "Nome do Cliente",
    "Mês de Referência",
    "Data de Vencimento",
)
CUTOFF_HEADERS = (
    "Nome do Cliente",
    "Tempo de Atraso da Conta",
    "Data de Corte",
    "Status do Corte",
    "Localidade",
)


class FeedLayoutError(ValueError):
    """A feed lacks a required column, or a value column is not text."""


def text_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    """An all-string, all-nullable schema for the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """Read one named Parquet table from a source folder.

    With ``spread_by``, a scan with fewer splits than task slots is spread
    over the cluster by a hash of those columns (see ``spread``).
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return spread(df, spread_by) if spread_by else df


def spread(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A feed delivered as one file with one row group is read by one task, and
    the row-local cleaning after it would then run on one core.  Large
    inputs already have many more splits than slots and are left alone, so
    this adds a shuffle only where the input is small.  Rows are placed by a
    hash of the columns ``by`` (a delivered line's file and line number),
    which is deterministic on a retried task without the sort a round-robin
    placement needs, and lets the scan still skip every other unused column.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *by)
    return df


def require_text_columns(df: DataFrame, columns: tuple[str, ...], feed: str) -> DataFrame:
    """Fail unless ``df`` has every column in ``columns`` as a string.

    Only the schema is inspected, so no job runs.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in columns if c not in fields]
    if missing:
        raise FeedLayoutError(f"{feed}: missing columns {missing}")
    not_text = [c for c in columns if not isinstance(fields[c], StringType)]
    if not_text:
        raise FeedLayoutError(f"{feed}: columns {not_text} are not text")
    return df


def require_columns(df: DataFrame, columns: tuple[str, ...], feed: str) -> DataFrame:
    """Fail unless ``df`` has every column in ``columns``, of any type."""
    names = set(df.columns)
    missing = [c for c in columns if c not in names]
    if missing:
        raise FeedLayoutError(f"{feed}: missing columns {missing}")
    return df


def consumption_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw bills feed, its value columns checked to be text."""
    df = read_table(spark, source_dir, CONSUMPTION, DELIVERY_COLUMNS[:2])
    return require_text_columns(df, CONSUMPTION_COLUMNS, CONSUMPTION)


def cutoff_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw cutoff feed, its value columns checked to be text."""
    df = read_table(spark, source_dir, CUTOFFS, DELIVERY_COLUMNS[:2])
    return require_text_columns(df, CUTOFF_COLUMNS, CUTOFFS)


def registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer registry export."""
    df = read_table(spark, source_dir, REGISTRY)
    return require_columns(df, REGISTRY_COLUMNS, REGISTRY)


def cutoff_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders to cut a customer's water, naming the cutoff and bill lines they concern."""
    df = read_table(spark, source_dir, CUTOFF_ORDERS)
    return require_columns(df, CUTOFF_ORDER_COLUMNS, CUTOFF_ORDERS)
