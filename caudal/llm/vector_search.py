"""Exact top-k search by inner product over integer vectors.

**Method: multi-resolution segment statistics.**  A vector is cut into equal
segments, each described by its mean and its deviation from it.  For two
vectors, length x mean x mean + deviation x deviation, summed over segments, is
never below their inner product (Cauchy-Schwarz).  Bounds are taken from few
long segments to many short ones; a candidate whose bound falls below a query's
k-th best known score is dropped, and the scores of the rest are computed.

**Plan.**  Queries and vectors are dealt to blocks of bounded size and each
pair of blocks is one group.  A group returns at most k rows per query, so what
meets again per query is k rows for each block of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4_096
VECTOR_BLOCK = 16_384
TILE = 64
SEGMENTS = (4, 16)


def top_k_by_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best other vectors for each query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A component x counts as the integer floor(scale * x).  Equal scores go to
    the smaller id.  Rows whose id or vector is null, or whose vector holds a
    null or non-finite component, take no part.  A shorter vector counts as if
    it went on with zeros.  Rows with a query's own id are no candidates for it.
    Fewer than ``k`` candidates give fewer rows, an empty table none.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    usable = usable.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    n, asking, width = usable.agg(F.count("id"), F.count_if("asks"), F.max(F.size("vector"))).first()
    vector_blocks, query_blocks = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-asking // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), copies)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": [], "vec_id": [], "score": []}, _FOUND)
        candidates = candidates.sort_by("id")
        return _search(*integer_matrix(queries, width, scale), *integer_matrix(candidates, width, scale), k)

    queries = dealt(usable.where("asks"), "query_block", query_blocks, "vector_block", vector_blocks)
    candidates = dealt(usable, "vector_block", vector_blocks, "query_block", query_blocks)
    blocks = ("query_block", "vector_block")
    found = queries.groupBy(*blocks).cogroup(candidates.groupBy(*blocks)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product."""
    return top_k_by_inner_product(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_matrix(table: pa.Table, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors as rows of whole numbers, zeros after the end of a shorter vector."""
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(np.asarray(vectors.offsets))
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = np.floor(scale * np.asarray(vectors.flatten()))
    return table["id"].to_numpy(), matrix


def _statistics(matrix: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and deviations of each vector's segments, and the length of a segment."""
    length = -(-matrix.shape[1] // segments)
    parts = np.pad(matrix, ((0, 0), (0, segments * length - matrix.shape[1]))).reshape(len(matrix), segments, length)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2)), length


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    levels = []
    for segments in SEGMENTS:
        (q_mean, q_dev, length), (v_mean, v_dev, _) = _statistics(queries, segments), _statistics(vectors, segments)
        levels.append((np.hstack((q_mean * length, q_dev)), np.hstack((v_mean, v_dev))))
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1e-6
    found: list[list[np.ndarray]] = [[], [], []]
    for at in range(0, len(queries), TILE):
        tile = slice(at, at + TILE)
        own = query_ids[tile, None] == ids
        bounds = np.where(own, -np.inf, levels[0][0][tile] @ levels[0][1].T)
        few = min(k, len(ids))
        likely = np.argpartition(-bounds, few - 1, axis=1)[:, :few]
        scores = np.einsum("qd,qkd->qk", queries[tile], vectors[likely])
        scores[np.take_along_axis(own, likely, axis=1)] = -np.inf
        enough = scores.min(axis=1) - slack[tile]
        left = np.flatnonzero((bounds >= enough[:, None]).any(axis=0))
        for of_queries, of_vectors in levels[1:]:
            left = left[(of_queries[tile] @ of_vectors[left].T >= enough[:, None]).any(axis=0)]
        scores = np.where(own[:, left], -np.inf, queries[tile] @ vectors[left].T)
        for row, line in enumerate(scores):
            good = np.flatnonzero((line >= enough[row]) & np.isfinite(line))
            good = good[np.argsort(-line[good], kind="stable")[:k]]
            found[0].append(np.full(len(good), query_ids[at + row]))
            found[1].append(ids[left[good]])
            found[2].append(line[good].astype(np.int64))
    return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in found], schema=_FOUND)
