"""Pack documents into training sequences of a fixed number of tokens.

**Method: best-two-fit.**  A sequence is filled greedily with the longest piece
that still fits.  Then its smallest piece is taken out again if two unpacked
ones fill the widened gap more tightly, and so on until no such pair is left.

**Plan.**  Pieces of equal length are interchangeable, so only the number of
pieces per length matters: a table of at most ``capacity`` rows, however large
the corpus.  The driver packs that table, whole batches of equal sequences at a
time, into a list of patterns.  Each piece then looks its place up by its length
and its rank among the pieces of that length.  Ranks are made in hash buckets
of bounded size, so a length that a third of the corpus shares is no hot spot.
Texts are encoded once; what is kept for the later steps has no text or tokens.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.tokens import by_bytes, encoder, tokenizer_path
from caudal.session import ensure_checkpoint_dir

BUCKET_PIECES = 50_000


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every piece of every document its place in a sequence.

    A document is its token ids followed by ``separator``; a null or empty text
    is the separator alone.  A document longer than ``capacity`` is cut into
    pieces of ``capacity`` tokens, what is left over coming first.

    Returns per piece the document's id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  The pieces of
    a sequence lie side by side from offset 0.  Rows with null or equal ids are
    packed as documents of their own; other columns are left out.  An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity, separator, id_col, text_col).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = _placing(best_two_fit(counts, capacity))

    buckets = max(1, -(-max(counts.values(), default=0) // BUCKET_PIECES))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "bucket").count()
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy(id_col, "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(inside) - 1).join(sizes, ["length", "bucket"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("rank")))
    return placed.select(id_col, "piece", "start", F.col("length").cast("long"), "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path())


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int, id_col: str, text_col: str) -> DataFrame:
    """Encode the documents and cut those that are longer than a sequence."""
    docs = docs.select(id_col, text_col)
    end = np.array([separator], dtype="<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            for part, texts in by_bytes(batch, text_col):
                row, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(model.ids(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for k, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        row.append(i)
                        piece.append(k)
                        start.append(lo)
                        length.append(hi - lo)
                        crc.append(zlib.crc32(ids[4 * lo : 4 * hi]))
                columns = [part.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length int, ids_crc32 long")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (number of sequences, piece lengths in each) that use up ``counts`` pieces per length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []
    while left.any():
        inside: list[int] = []
        gap = _fill(left, inside, capacity)
        while gap and len(inside) > 1:
            smallest = inside[-1]
            pair = _tightest_pair(left, gap + smallest)
            if sum(pair) <= smallest:
                break
            inside.pop()
            left[smallest] += 1
            for length in pair:
                left[length] -= 1
                inside.append(length)
            inside.sort(reverse=True)
            gap = _fill(left, inside, gap + smallest - sum(pair))
        uses = Counter(inside)
        more = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= more * n
        patterns.append((1 + more, inside))
    return patterns


def _fill(left: np.ndarray, inside: list[int], gap: int) -> int:
    """Move the longest pieces that fit from ``left`` into the gap; return what remains of it."""
    while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
        length = int(fitting[-1])
        n = min(int(left[length]), gap // length)
        left[length] -= n
        inside += [length] * n
        gap -= n * length
    inside.sort(reverse=True)
    return gap


def _tightest_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum up to ``room``, or (0, 0)."""
    there = np.flatnonzero(left[:room])
    if not len(there):
        return 0, 0
    longest = np.zeros(room + 1, dtype=np.int64)
    longest[there] = there
    longest = np.maximum.accumulate(longest)
    partner = longest[room - there]
    alone = (partner == there) & (left[there] < 2)
    partner[alone] = longest[there[alone] - 1]
    total = np.where(partner > 0, there + partner, 0)
    best = int(total.argmax())
    return (int(there[best]), int(partner[best])) if total[best] else (0, 0)


def _placing(patterns: list[tuple[int, list[int]]]):
    """A function from (length, rank among that length's pieces) to a place in a sequence."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, inside in patterns:
        offset = 0
        for length, n in sorted(Counter(inside).items(), reverse=True):
            runs.setdefault(length, []).append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    table = {length: np.array(x, dtype=np.int64).T for length, x in runs.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), dtype=np.int64)
        for size, rows in length.groupby(length).indices.items():
            first, n, sequence_id, offset = table[size]
            at = rank.to_numpy()[rows]
            run = np.searchsorted(first, at, side="right") - 1
            at = at - first[run]
            out[0, rows] = sequence_id[run] + at // n[run]
            out[1, rows] = offset[run] + at % n[run] * size
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return place
