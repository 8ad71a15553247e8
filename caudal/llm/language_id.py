"""Language of a text by its nearest centroid.

A text is a vector of how often each run of three bytes occurs (letters folded
to lower case, everything else in ASCII taken as space), hashed to ``SIZE``
places, damped by a logarithm, weighted by inverse document frequency and scaled
to length one.  Each language has several centroids, since texts of one language
come in several kinds.  The nearest centroid by cosine names the language; a
text that is too far from all of them is rejected as ``und``.

The centroids are fitted on at most ``per_language`` texts of each language,
chosen by a hash of their ids; the prediction reads every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from caudal.llm.words import as_bytes

SIZE = 1 << 12
CENTROIDS = 4
LETTER = re.compile(r"[^\W\d_]")

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = range(97, 123)
_FOLD[65:91] = range(97, 123)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as ½ are none."""
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def identify_languages(
    docs: DataFrame,
    learn_from: Column,
    lang_col: str = "lang",
    per_language: int = 500,
    min_similarity: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine with the nearest centroid) to every document.

    Languages are learned from the rows that meet ``learn_from`` and have a
    language, an id and a text.  A text that is null, has no letter or is less
    similar than ``min_similarity`` (0 rejects no text for its distance) gets
    ``und`` and, without a letter, score 0; so does every text if there is
    nothing to learn from.  Columns of ``docs`` with the names of the new ones
    are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[lang_col]: per_language / r["count"] for r in known.groupBy(lang_col).count().collect()}
    names, weights, centroids = sorted(shares), np.ones(SIZE, np.float32), np.zeros((0, SIZE), np.float32)
    if names:
        share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(lang_col))
        sample = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000).select(lang_col, text_col)
        rows = sample.mapInArrow(_counted, "lang string, counts binary").toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
        counts = np.array([np.frombuffer(x, np.float16) for x in rows["counts"].to_pylist()], np.float32).reshape(-1, SIZE)
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        scaled, langs = _scaled(counts * weights), np.array(rows["lang"].to_pylist())
        names = [x for x in names if (langs == x).any()]
        centroids = np.vstack([_clustered(scaled[langs == x]) for x in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part.column(part.schema.get_field_index(text_col))
                lang, score = ["und"] * len(part), np.zeros(len(part))
                if names:
                    near = _scaled(_vectors(texts) * weights) @ centroids.T
                    best = near.argmax(axis=1)
                    letters = np.array([has_letter(x.as_py() or "") for x in texts], dtype=bool)
                    score = np.where(letters, np.clip(near.max(axis=1), 0, 1), 0.0).astype(float)
                    lang = [names[b // CENTROIDS] if ok and s >= min_similarity else "und" for b, ok, s in zip(best, letters, score, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lang, pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(predict, StructType(docs.schema.fields + new))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest language of every document, however far; a quarter of them, by a hash of their ids, are never learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, ~held_out, min_similarity=0.0).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _vectors(texts: pa.Array) -> np.ndarray:
    """Damped counts of the three-byte runs of each text."""
    data, offsets = as_bytes(texts)
    out = np.zeros((len(texts), SIZE), np.float32)
    for row, (lo, hi) in enumerate(zip(offsets, offsets[1:], strict=False)):
        x = np.full(hi - lo + 2, 32, np.uint32)
        x[1:-1] = _FOLD[data[lo:hi]]
        runs = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        if hi > lo:
            out[row] = np.bincount(runs, minlength=SIZE)
    return np.log1p(out)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of (language, text) rows, packed for the way to the driver."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            vectors = _vectors(part.column(1)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], ["lang", "counts"])


def _scaled(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _clustered(vectors: np.ndarray) -> np.ndarray:
    """``CENTROIDS`` centres of unit vectors; begins with vectors far from one another."""
    centres = _scaled(vectors.mean(axis=0, keepdims=True))
    while len(centres) < CENTROIDS:
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]))
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([_scaled(vectors[nearest == c].mean(axis=0, keepdims=True)) if (nearest == c).any() else centres[c : c + 1] for c in range(CENTROIDS)])
    return centres
