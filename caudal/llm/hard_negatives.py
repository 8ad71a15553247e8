"""Mine hard negatives: other-class vectors almost as close to an anchor as its own class.

**Method: coordinate pruning in length buckets.**  Vectors are sorted by length and cut
into buckets.  For a score wanted from a bucket, the anchor's length and that of the bucket's
longest vector give the smallest cosine that can reach it, and that cosine limits each
coordinate of a candidate: if the anchor's unit vector has the value cos(u) there, the
candidate's lies between cos(u + g) and cos(u - g), where cos(g) is the cosine wanted.
Each bucket keeps one sorted list per coordinate.  The feasible ranges of the coordinates
that limit most (the focus) are cut out of these lists and intersected, and only
vectors in all of them are scored.  The score wanted rises from bucket to bucket with what
has been found, and buckets too short for it are skipped.

How much this drops depends on the vectors: much where they lie in clusters or differ
in length, little where a few dozen directions are used evenly and scores are low.  The
result is exact either way.

**Plan.**  Anchors and vectors are dealt to blocks of bounded size, each pair of blocks is
one group, and a group returns a few rows per anchor.  This runs twice, first for the
positives, then, with their scores, for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.vector_search import integer_matrix

ANCHOR_BLOCK = 4_096
VECTOR_BLOCK = 16_384
BUCKET = 1_024
FOCUS = 10

_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
_FOUND = pa.schema([(c, pa.int64()) for c in _COLUMNS])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The best ``negatives`` rows for each anchor and each of its best ``positives`` rows.

    A component x counts as the integer floor(scale * x); a score is the inner product with
    the anchor, and equal scores go to the smaller id.  Positives are the other rows of the
    anchor's label with the highest scores.  Negatives are the rows of other labels whose score is
    between ``percent[0]`` and ``percent[1]`` hundredths of the positive's, best first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Fewer matches give fewer rows, and a positive
    without any gives none.  Rows whose id, label or vector is null, or whose vector holds a null or
    non-finite component, take no part.  A shorter vector counts as if it went on with zeros.
    Of rows that share an id, the one with the greatest vector counts, then the greatest label.
    Other columns are ignored; an empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    row = F.struct(F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label"), is_anchor.alias("asks"))
    usable = usable.select(F.col(id_col).alias("id"), row.alias("row")).groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    n, asking, width = usable.agg(F.count("id"), F.count_if("asks"), F.max(F.size("vector"))).first()
    vector_blocks, anchor_blocks = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-asking // ANCHOR_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        # New names for old columns, since both sides come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns if c != "asks"], F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), copies)

    candidates = dealt(usable, "vector_block", vector_blocks, "anchor_block", anchor_blocks)

    def searched(anchors: DataFrame, search: Callable[..., Iterator[tuple]]) -> DataFrame:
        """Run ``search`` for each anchor of each pair of blocks."""

        def block(asked: pa.Table, table: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if asked.num_rows and table.num_rows:
                labels = pa.chunked_array([*asked["label"].chunks, *table["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
                buckets = length_buckets(*integer_matrix(table, width, scale), labels[asked.num_rows :])
                known = asked["positives"].to_pylist() if "positives" in asked.column_names else [None] * asked.num_rows
                for *anchor, pairs in zip(*integer_matrix(asked, width, scale), labels, known, strict=False):
                    found += search(buckets, *anchor, pairs)
            return pa.table([pa.array([row[i] for row in found], pa.int64()) for i in range(len(_COLUMNS))], schema=_FOUND)

        blocks = ("anchor_block", "vector_block")
        asked = dealt(anchors, "anchor_block", anchor_blocks, "vector_block", vector_blocks)
        return asked.groupBy(*blocks).cogroup(candidates.groupBy(*blocks)).applyInArrow(block, ", ".join(f"{c} long" for c in _COLUMNS))

    def same_label(buckets: list[Bucket], own: int, anchor: np.ndarray, label: int, _: None) -> Iterator[tuple]:
        best = Best(positives)
        for bucket in buckets:
            rows, scores = bucket.reaching(anchor, best.enough)
            mine = (bucket.labels[rows] == label) & (bucket.ids[rows] != own)
            best.add(bucket.ids[rows[mine]], scores[mine])
        return ((own, None, None, i, s) for i, s in best.rows())

    def other_labels(buckets: list[Bucket], own: int, anchor: np.ndarray, label: int, pairs: list[dict]) -> Iterator[tuple]:
        low, high = percent
        best = {p["score"]: Best(negatives, -(-low * p["score"] // 100)) for p in pairs if low * p["score"] <= high * p["score"]}
        for bucket in buckets if best else []:
            rows, scores = bucket.reaching(anchor, min(b.enough for b in best.values()))
            other = bucket.labels[rows] != label
            ids, scores = bucket.ids[rows[other]], scores[other]
            for positive, b in best.items():
                fits = (scores >= b.enough) & (100 * scores <= high * positive)
                b.add(ids[fits], scores[fits])
        return ((own, p["vec_id"], p["score"], i, s) for p in pairs if p["score"] in best for i, s in best[p["score"]].rows())

    def first(found: DataFrame, k: int, *group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    anchors = usable.where("asks")
    pairs = first(searched(anchors, same_label), positives, "anchor_id").groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = searched(anchors.join(pairs, F.col("id") == F.col("anchor_id")).drop("anchor_id"), other_labels)
    ranked = first(found, negatives, "anchor_id", "positive_id")
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


class Best:
    """The ``k`` best rows so far and the score that the next one must have: ``least`` until there are ``k``."""

    def __init__(self, k: int, least: float = -np.inf):
        self.k, self.enough = k, least
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.enough = max(self.enough, self.scores[-1])

    def rows(self) -> Iterator[tuple[int, int]]:
        return zip(self.ids.tolist(), self.scores.astype(np.int64).tolist(), strict=True)


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, labels: np.ndarray, lengths: np.ndarray):
        self.ids, self.matrix, self.labels, self.longest = ids, matrix, labels, lengths[0]
        units = matrix / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(units, axis=0)
        self.values = np.take_along_axis(units, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, wanted: float) -> np.ndarray:
        """The rows that may reach the score ``wanted``, judged by the anchor's focus coordinates."""
        everyone = np.arange(len(self.ids))
        size = np.linalg.norm(anchor)
        if wanted <= 0:
            return everyone
        cosine = wanted / max(size * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return everyone[:0]
        own, spread = np.arccos(np.clip(anchor / size, -1, 1)), np.arccos(cosine)
        least, most = np.cos(np.minimum(own + spread, np.pi)) - 1e-9, np.cos(np.maximum(own - spread, 0)) + 1e-9
        focus = np.flatnonzero((least > self.values[0]) | (most < self.values[-1]))
        if not len(focus):
            return everyone
        focus = focus[np.argsort(most[focus] - least[focus])[:FOCUS]]
        hits = np.zeros(len(everyone), dtype=np.int8)
        for f in focus:
            lo, hi = np.searchsorted(self.values[:, f], least[f]), np.searchsorted(self.values[:, f], most[f], side="right")
            hits[self.order[lo:hi, f]] += 1
        return np.flatnonzero(hits == len(focus))

    def reaching(self, anchor: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows with at least the score ``wanted``, and their scores."""
        rows = self.feasible(anchor, wanted)
        scores = self.matrix[rows] @ anchor if len(rows) < len(self.ids) else self.matrix @ anchor
        good = scores >= wanted
        return rows[good], scores[good]


def length_buckets(ids: np.ndarray, matrix: np.ndarray, labels: np.ndarray) -> list[Bucket]:
    """Buckets of at most ``BUCKET`` vectors, longest first."""
    lengths = np.linalg.norm(matrix, axis=1)
    order = np.lexsort((ids, -lengths))
    parts = (order[at : at + BUCKET] for at in range(0, len(order), BUCKET))
    return [Bucket(ids[part], matrix[part], labels[part], lengths[part]) for part in parts]
