"""Remove passages that an earlier document, or the same one, already has.

Every run of ``window`` words that also starts earlier in the corpus (smaller
document id, or earlier in the same document) is a repeat, and each word that
some repeat covers goes.  The first occurrence stays.

**Method: difference-cover anchors.**  Modulo ``PERIOD`` = 13 the four places
0, 1, 3 and 9 have every difference, so two equal runs of 20 words, wherever
they start, share an offset of at most 12 at which both stand on such a place.
Hashes of 8 words taken at those places alone (under a third of all places)
therefore meet for every repeat.  Where an anchor occurs twice, it is extended:
the whole windows around it are hashed and compared.

**Plan.**  Documents are dealt to groups of consecutive ids, each of about
``group_bytes`` of text; one shuffle of the texts serves all three passes.
Anchors and windows travel as packed arrays, one per group and hash bucket,
after equal ones within a group have been merged, so a passage that a third of
the corpus repeats sends one number per group.  Answers return to the groups
as packed arrays too.  No driver-side data, no pairs, no caps.

Windows are compared by 64-bit hashes: among n different windows that hold a
repeated anchor, n^2 / 2^65 false repeats are to be expected, none in practice
up to some 10^9 windows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caudal.llm.words import Words, owners, windows, word_chunks

PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = 8
GROUP_BYTES = 8 << 20
BUCKET_ANCHORS = 1 << 20

_IS_ANCHOR = np.isin(np.arange(PERIOD), COVER)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every document.

    ``kept_text`` holds the words left, joined by one space.  Null and empty
    texts have no words and get an empty ``kept_text``.  A null id comes before
    all others; rows that share an id are ordered by their text, and of fully
    equal rows one counts as the earlier.  Columns of ``docs`` with the names of
    the new ones are replaced; all others are kept.  An empty table gives an
    empty result.  ``window`` must be at least 20.
    """
    if window < PERIOD + ANCHOR_WORDS - 1:
        raise ValueError(f"window must be at least {PERIOD + ANCHOR_WORDS - 1} words")
    group = "group"
    while group in docs.columns:
        group += "_"
    docs = docs.drop("n_words", "n_removed", "kept_text")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    buckets = max(1, 1 << (total // 20 // BUCKET_ANCHORS).bit_length())
    keyed = docs.withColumn(group, _group_of(docs, id_col, groups))

    def ordered(table: pa.Table) -> pa.Table:
        by = [(id_col, "ascending"), (text_col, "ascending")]
        return table.take(pc.sort_indices(table.select([id_col, text_col]), sort_keys=by, null_placement="at_start"))

    def anchors(table: pa.Table) -> pa.Table:
        keys, _ = _anchors(_group_words(ordered(table)[text_col]))
        return _dealt(table[group][0].as_py(), np.unique(keys), None, buckets)

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _group_words(ordered(table)[text_col])
        keys, place = _anchors(words)
        known, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = count > 1
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist(), strict=True):
            lo, hi = _bucket_range(known, bucket, buckets)
            repeated[lo:hi] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=hi - lo).astype(bool)
        starts = _window_starts(words, place[repeated[inverse]], window)
        hashes = windows(words.hashes, window)[starts]
        _, earliest = np.unique(hashes, return_index=True)
        later = np.ones(len(starts), dtype=bool)
        later[earliest] = False
        here = table[group][0].as_py()
        # Repeats within the group are settled here; bucket -1 only carries them to the last pass.
        settled = {"bucket": [-1 - here], "group": [here], "data": [starts[later].astype(np.uint32).tobytes()], "places": [b""]}
        return pa.concat_tables([_dealt(here, hashes[earliest], starts[earliest], buckets), pa.table(settled, _DEALT)])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        starts = [np.frombuffer(x, np.uint32) for x in answers["data"].to_pylist()]
        return _without(table, text_col, np.concatenate(starts) if starts else np.zeros(0, np.uint32), window).drop_columns([group])

    by_group = keyed.groupBy(group)
    seen = by_group.applyInArrow(anchors, _DEALT_DDL).groupBy("bucket").applyInArrow(_shared_anchors, _ANSWER_DDL)
    found = by_group.cogroup(seen.groupBy("group")).applyInArrow(candidates, _DEALT_DDL)
    repeats = found.groupBy("bucket").applyInArrow(_later_windows, _ANSWER_DDL)
    new = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    return by_group.cogroup(repeats.groupBy("group")).applyInArrow(cut, StructType(docs.schema.fields + new))


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


_DEALT_DDL = "bucket int, group int, data binary, places binary"
_DEALT = pa.schema([("bucket", pa.int32()), ("group", pa.int32()), ("data", pa.binary()), ("places", pa.binary())])
_ANSWER_DDL = "group int, bucket int, data binary"
_ANSWER = pa.schema([("group", pa.int32()), ("bucket", pa.int32()), ("data", pa.binary())])


def _group_of(docs: DataFrame, id_col: str, groups: int):
    """Number of the id range that a document is in; the ranges hold about as many documents each."""
    if groups == 1:
        return F.lit(0)
    shares = [i / groups for i in range(1, groups)]
    bounds = docs.agg(F.percentile_approx(id_col, shares, min(10 * groups, 1_000_000))).first()[0] or []
    bounds = np.unique(np.array(bounds, dtype=np.int64))

    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        place = np.searchsorted(bounds, ids.fillna(0).to_numpy().astype(np.int64), side="right")
        return pd.Series(np.where(ids.isna(), 0, place).astype(np.int32))

    return number(F.col(id_col))


def _group_words(texts: pa.ChunkedArray) -> Words:
    """Word hashes of a whole group, made in small chunks; byte offsets are left out."""
    hashes, first, n = [], [np.zeros(1, np.int64)], 0
    for _, _, words in word_chunks(texts):
        hashes.append(words.hashes)
        first.append(words.first[1:] + n)
        n += len(words.hashes)
    none = np.zeros(0, np.int64)
    return Words(none, none, none, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(first))


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each anchor."""
    doc = owners(words.first)
    place = np.arange(len(doc))
    here = _IS_ANCHOR[(place - words.first[doc]) % PERIOD] & (place + ANCHOR_WORDS <= words.first[doc + 1])
    place = place[here]
    return windows(words.hashes, ANCHOR_WORDS)[place], place


def _window_starts(words: Words, anchors: np.ndarray, window: int) -> np.ndarray:
    """Starts of all windows that hold one of these anchors at an offset below ``PERIOD``."""
    doc = owners(words.first)
    n = len(doc)
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, np.maximum(anchors - PERIOD + 1, words.first[doc[anchors]]), 1)
    np.add.at(change, anchors + 1, -1)
    near = np.cumsum(change[:n]) > 0
    return np.flatnonzero(near & (np.arange(n) + window <= words.first[doc + 1]))


def _bucket_range(sorted_keys: np.ndarray, bucket: int, buckets: int) -> tuple[int, int]:
    """Where the keys of a bucket stand: its number is in their highest bits."""
    if buckets == 1:
        return 0, len(sorted_keys)
    shift = np.uint64(65 - buckets.bit_length())
    lo = np.searchsorted(sorted_keys, np.uint64(bucket) << shift)
    return int(lo), len(sorted_keys) if bucket == buckets - 1 else int(np.searchsorted(sorted_keys, np.uint64(bucket + 1) << shift))


def _dealt(group: int, sorted_keys: np.ndarray, places: np.ndarray | None, buckets: int) -> pa.Table:
    """One row per bucket.  Anchors (no places) only sift, so 32 bits below the bucket's are enough."""
    rows: dict[str, list] = {"bucket": [], "group": [], "data": [], "places": []}
    below = np.uint64(33 - buckets.bit_length())
    for bucket in range(buckets):
        lo, hi = _bucket_range(sorted_keys, bucket, buckets)
        if lo < hi:
            keys = sorted_keys[lo:hi]
            rows["bucket"].append(bucket)
            rows["group"].append(group)
            rows["data"].append((keys if places is not None else (keys >> below).astype(np.uint32)).tobytes())
            rows["places"].append(b"" if places is None else places[lo:hi].astype(np.uint32).tobytes())
    return pa.table(rows, _DEALT)


def _gathered(table: pa.Table, kind: type) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Groups in order, the bounds of each one's keys, and all keys."""
    table = table.sort_by("group")
    parts = [np.frombuffer(x, kind) for x in table["data"].to_pylist()]
    return table["group"].to_pylist(), np.cumsum([0, *map(len, parts)]), np.concatenate(parts)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each group, which of its anchors another group has too."""
    groups, bounds, keys = _gathered(table, np.uint32)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.zeros(len(keys), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    bits = [np.packbits(shared[lo:hi]).tobytes() for lo, hi in zip(bounds, bounds[1:], strict=False)]
    return pa.table({"group": groups, "bucket": [table["bucket"][0].as_py()] * len(groups), "data": bits}, _ANSWER)


def _later_windows(table: pa.Table) -> pa.Table:
    """For each group, the starts of those windows that an earlier group has."""
    bucket = table["bucket"][0].as_py()
    if bucket < 0:
        return table.select(["group", "bucket", "data"])
    groups, bounds, keys = _gathered(table, np.uint64)
    places = np.concatenate([np.frombuffer(x, np.uint32) for x in table.sort_by("group")["places"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    data = [places[lo:hi][later[lo:hi]].tobytes() for lo, hi in zip(bounds, bounds[1:], strict=False)]
    return pa.table({"group": groups, "bucket": [bucket] * len(groups), "data": data}, _ANSWER)


def _without(table: pa.Table, text_col: str, starts: np.ndarray, window: int) -> pa.Table:
    """The group's documents with every word dropped that a window at ``starts`` covers."""
    starts = np.sort(starts.astype(np.int64))
    counts, removed, kept, at = [], [], [], 0
    for _, _, words in word_chunks(table[text_col]):
        n = len(words.begin)
        own = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + n)] - at
        change = np.bincount(own, minlength=n + 1) - np.bincount(np.minimum(own + window, n), minlength=n + 1)
        gone = np.cumsum(change[:n]) > 0
        kept.append(_joined(words, ~gone))
        total = np.concatenate(([0], np.cumsum(gone)))
        counts.append(np.diff(words.first))
        removed.append(total[words.first[1:]] - total[words.first[:-1]])
        at += n
    none = np.zeros(0, np.int64)
    table = table.append_column("n_words", pa.array(np.concatenate([none, *counts]), pa.int64()))
    table = table.append_column("n_removed", pa.array(np.concatenate([none, *removed]), pa.int64()))
    return table.append_column("kept_text", pa.chunked_array(kept, pa.string()))


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words joined by one space."""
    begin, size = words.begin[keep], (words.end - words.begin)[keep]
    kept_before = np.concatenate(([0], np.cumsum(keep)))[words.first]
    last = np.zeros(len(begin), dtype=bool)
    last[kept_before[1:][np.diff(kept_before) > 0] - 1] = True
    room = size + ~last
    at = np.cumsum(room) - room
    out = np.full(int(room.sum()), 32, dtype=np.uint8)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(at, size) + step] = words.data[np.repeat(begin, size) + step]
    ends = np.concatenate(([0], np.cumsum(room)))[kept_before]
    return pa.StringArray.from_buffers(len(words.first) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out))
