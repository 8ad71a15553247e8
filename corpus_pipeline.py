"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the folder of tables, and returns a DataFrame; all but
the last return documents with their columns.  ``run`` saves each step's result
as Parquet under the folder that ``spark.checkpoint.dir`` names and goes on from
there, so a lost executor never costs more than the current step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.best_fit_packing import pack_documents
from caudal.llm.decontamination import without_benchmark_items
from caudal.llm.shingle_join import without_near_duplicates
from caudal.llm.substring_dedup import remove_repeated_passages
from caudal.llm.tokens import tokenizer_path
from caudal.llm.toxicity import score_toxicity
from caudal.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    scored = score_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumns({"text": text, "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))}).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
