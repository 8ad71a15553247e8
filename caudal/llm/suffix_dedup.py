"""Remove byte strings that an earlier document, or the same one, already has.

Every string of ``length`` bytes that also starts earlier in the corpus (smaller document
id, or earlier in the same document) is a repeat, and each byte that some repeat covers goes.
The first occurrence stays.

**Method: suffix arrays by two-stage sorting** (``caudal.llm.suffixes``).  In sorted order
equal strings are neighbours, so the common prefixes of adjacent suffixes show every repeat.

**Plan.**  One sorted array over a corpus would have to pass through every task many times.
So documents are dealt to groups of bounded size, and text that can't hold a repeat is left out:

1. Each string is known by its *anchor*, the smallest hash of ``GRAM`` bytes in it.  Equal
   strings have equal anchors, and neighbouring strings mostly share one.  Groups list
   their anchors, and a count finds those that occur in several groups.
2. Neighbouring strings with one anchor form a piece of text.  Each group merges equal pieces,
   sorts the suffixes of those that differ under one anchor, and so settles its own
   repeats.  What is left of a string that another group may have, one copy a group, goes
   to the task of its anchor, again as pieces.
3. These tasks do the same and report the later copies, which each group then cuts.

An anchor found in very many groups, such as a frequent phrase in ever new surroundings, is no
use as a key: its strings are dealt by all but ``STEP`` of their bytes instead, so only true
copies meet, at most one from each group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from caudal.llm.suffixes import PADDING, eight_bytes, hash_strings, repeated, sort_suffixes
from caudal.llm.words import pair_hash

GRAM = 32
STEP = 8
GROUP_BYTES = 4 << 20
COMMON_ANCHOR = 1_000  # groups
BREAK = 255  # never a byte of UTF-8

_STRINGS_DDL = "task int, anchor long, id long, tie long, group int, start int, size int, data binary"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
_STRINGS = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in _STRINGS_DDL.split(", "))])
_REPEATS_DDL = "group int, start int, size int"
_REPEATS = pa.schema([(column.split()[0], pa.int32()) for column in _REPEATS_DDL.split(", ")])


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` to every document.

    ``kept_bytes`` holds the UTF-8 bytes left, one after another; a cut may fall inside a
    character.  ``n_spans`` counts the runs removed.  Null and empty texts have no bytes.
    A null id comes before all others; rows that share an id follow each other in an order that
    depends on their text alone, and of fully equal rows one counts as the earlier.  Columns
    of ``docs`` with the names of the new ones are replaced; all others are kept.  An empty table
    gives an empty result.  ``length`` must be between 64 and 128.
    """
    if not 2 * GRAM <= length <= PADDING:
        raise ValueError(f"length must be between {2 * GRAM} and {PADDING}")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes")
    group, tie = _free_name("group", docs), _free_name("tie", docs)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    order = F.xxhash64(text_col)
    keyed = docs.withColumns({tie: order, group: F.pmod(F.xxhash64(id_col, order), F.lit(groups)).cast("int")})

    def text_of(table: pa.Table) -> Text:
        return Text(table[text_col], length)

    def ordered(table: pa.Table) -> pa.Table:
        return table.take(pc.sort_indices(table.select([id_col, tie]), sort_keys=[(id_col, "ascending"), (tie, "ascending")], null_placement="at_start"))

    def anchors(table: pa.Table) -> pa.Table:
        found = _distinct(text_of(table).anchors())
        return pa.table({"anchor": found.view(np.int64), "group": np.full(len(found), table[group][0].as_py(), np.int32)})

    def strings(table: pa.Table, known: pa.Table) -> pa.Table:
        table = ordered(table)
        here, text = table[group][0].as_py(), text_of(table)
        anchors = np.sort(text.anchors())
        own = anchors[1:][anchors[1:] == anchors[:-1]]
        shared, common = (np.sort(known.filter(pc.field("common").isin(x))["anchor"].to_numpy().view(np.uint64)) for x in ([True, False], [True]))
        near = text.starts_with(own)
        starts, sizes = _runs(near, text.smallest[near])
        keys = text.smallest[starts]
        # Text that goes round in a circle has an anchor several times in one piece.
        held = np.searchsorted(anchors, keys, side="right") - np.searchsorted(anchors, keys)
        pieces, of_key = np.unique(keys, return_inverse=True, return_counts=True)[1:]
        piece, offset, size = later_strings(text.pieces(starts, sizes + length - 1), keys, held > of_key[pieces], length)
        settled = starts[piece] + offset, size
        rest = text.starts_with(shared)
        rest = rest[~_covered(*settled, len(text.bytes))[rest]]
        keys = text.smallest[rest]
        hot = np.flatnonzero(_among(keys, common))
        if len(hot):
            # The distance to the string's own anchor, which its bytes alone decide, says which bytes to deal by.
            places, wide = np.flatnonzero(_among(text.grams, common)), len(text.bytes)
            known_at = np.sort(np.searchsorted(common, text.grams[places]) * wide + places)
            own_anchor = np.searchsorted(common, keys[hot]) * wide + rest[hot]
            shift = (known_at[np.searchsorted(known_at, own_anchor)] - own_anchor) % STEP
            keys[hot] = hash_strings(text.eights, rest[hot] + shift, length - STEP + 1)
        starts, sizes = _runs(rest, keys)
        doc = np.searchsorted(text.begins, starts, side="right") - 1
        ids = pc.fill_null(table[id_col].cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()
        keys = keys[np.searchsorted(rest, starts)]
        tasks = (pair_hash(keys, np.uint64(0)) % np.uint64(groups)).astype(np.int32)
        sent = [tasks, keys.view(np.int64), ids[doc], table[tie].to_numpy()[doc], np.full(len(starts), here), starts, sizes, text.pieces(starts, sizes + length - 1)]
        none = np.zeros(len(size), np.int64)
        kept = [none - 1 - here, none, none, none, none + here, *settled, [b""] * len(size)]
        return pa.concat_tables(pa.table([pa.array(x, f.type) for x, f in zip(part, _STRINGS, strict=True)], schema=_STRINGS) for part in (sent, kept))

    def compared(table: pa.Table) -> pa.Table:
        if table["task"][0].as_py() < 0:
            return table.select(_REPEATS.names)
        table = table.sort_by([("id", "ascending"), ("tie", "ascending"), ("start", "ascending")])
        keys = table["anchor"].to_numpy()
        piece, offset, size = later_strings(table["data"].combine_chunks(), keys, np.zeros(len(keys), dtype=bool), length)
        return pa.table([pa.array(x, pa.int32()) for x in (table["group"].to_numpy()[piece], table["start"].to_numpy()[piece] + offset, size)], schema=_REPEATS)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = ordered(table)
        return _without(table, text_col, repeats["start"].to_numpy(), repeats["size"].to_numpy() + length - 1).drop_columns([group, tie])

    by_group = keyed.groupBy(group)
    places = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    known = by_group.applyInArrow(anchors, "anchor long, group int").withColumn("places", places).where("places > 1")
    known = known.select("group", "anchor", (F.col("places") > COMMON_ANCHOR).alias("common"))
    found = by_group.cogroup(known.groupBy("group")).applyInArrow(strings, _STRINGS_DDL)
    repeats = found.groupBy("task").applyInArrow(compared, _REPEATS_DDL)
    new = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_bytes", BinaryType())]
    return by_group.cogroup(repeats.groupBy("group")).applyInArrow(cut, StructType(docs.schema.fields + new))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is left, for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


class Text:
    """Texts joined by ``BREAK``, with the anchor of every string of ``length`` bytes in one of them."""

    def __init__(self, texts: pa.ChunkedArray, length: int):
        parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
        sizes = np.array([len(x) for x in parts], dtype=np.int64)
        self.length = length
        self.joined = bytes([BREAK]).join([*parts, b""])
        self.begins = np.cumsum(sizes + 1) - sizes - 1
        self.bytes = np.frombuffer(self.joined, np.uint8)
        self.eights = eight_bytes(np.concatenate((self.bytes, np.zeros(PADDING, np.uint8))))
        change = np.zeros(len(self.bytes) + 1, dtype=np.int32)
        fits = sizes >= length
        change[self.begins[fits]] += 1
        change[self.begins[fits] + sizes[fits] - length + 1] -= 1
        self.holds_string = np.cumsum(change[:-1]) > 0

    def find_anchors(self) -> None:
        sixteen = pair_hash(self.eights[:-8], self.eights[8:])
        self.grams = pair_hash(sixteen[:-16], sixteen[16:])[: len(self.bytes)] | np.uint64(1)  # 0 means none
        self.smallest = np.where(self.holds_string, _sliding(np.minimum, self.grams, self.length - GRAM + 1), np.uint64(0))

    def is_anchor(self) -> np.ndarray:
        """The places whose hash is the smallest of some string."""
        back = _sliding(np.maximum, self.smallest[::-1], self.length - GRAM + 1)[::-1]
        return (back == self.grams) & (back > 0)

    def anchors(self) -> np.ndarray:
        """The hash of every anchor, repeated as often as it occurs."""
        self.find_anchors()
        return self.grams[self.is_anchor()]

    def starts_with(self, anchors: np.ndarray) -> np.ndarray:
        """The starts of all strings that have one of these anchors (sorted)."""
        heads = np.flatnonzero(np.concatenate(([True], self.smallest[1:] != self.smallest[:-1])))
        wanted = _among(self.smallest[heads], anchors) & (self.smallest[heads] > 0)
        return np.flatnonzero(np.repeat(wanted, np.diff(heads, append=len(self.smallest))))

    def pieces(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.array([self.joined[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)], pa.binary())


def later_strings(pieces: pa.Array, keys: np.ndarray, circular: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that also begin earlier in these pieces, as runs: piece, first start in it, and number of starts.

    Only pieces with the same key can share a string, and only ``circular`` ones have one twice.
    """
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
    codes = pieces.dictionary_encode().indices.to_numpy()
    first = np.zeros(len(pieces), dtype=bool)
    first[np.unique(codes, return_index=True)[1]] = True
    copies, distinct = np.flatnonzero(~first), np.flatnonzero(first)
    of_key, number = np.unique(keys[distinct], return_inverse=True, return_counts=True)[1:]
    chosen = distinct[(number[of_key] > 1) | circular[distinct]]
    copied = copies, np.zeros(len(copies), np.int64), sizes[copies] - length + 1
    if not len(chosen):
        return copied
    text = np.frombuffer(bytes([BREAK]).join([*pieces.take(pa.array(chosen)).to_pylist(), b""]), np.uint8)
    begins = np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1
    eights = eight_bytes(np.concatenate((text, np.zeros(PADDING, np.uint8))))
    found, group = repeated(sort_suffixes(text, eights, length), eights, length)
    row = np.searchsorted(begins, found, side="right") - 1
    inside = found + length <= begins[row] + sizes[chosen[row]]
    found, group = found[inside], group[inside]
    later = np.zeros(len(text), dtype=bool)
    later[found] = True
    if len(found):
        later[np.minimum.reduceat(found, np.flatnonzero(np.diff(group, prepend=-1)))] = False
    starts, number = _runs(np.flatnonzero(later))
    row = np.searchsorted(begins, starts, side="right") - 1
    return tuple(np.concatenate(x) for x in zip(copied, (chosen[row], starts - begins[row], number), strict=True))


def _covered(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1))[:n] > 0


def _free_name(name: str, docs: DataFrame) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.concatenate(([True], numbers[1:] != numbers[:-1]))[: len(numbers)]]


def _among(numbers: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(numbers), dtype=bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, numbers), len(sorted_set) - 1)] == numbers


def _sliding(pick: np.ufunc, numbers: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of ``width`` numbers from each place on, or of those that are left."""
    result, spare, reach = numbers.copy(), np.empty_like(numbers), 1
    while reach < width:
        step = min(reach, width - reach)
        pick(result[:-step], result[step:], out=spare[:-step])
        spare[-step:] = result[-step:]
        result, spare, reach = spare, result, reach + step
    return result


def _runs(places: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of consecutive places (with one key)."""
    if not len(places):
        return places, places
    new = np.diff(places, prepend=-2) != 1
    if keys is not None:
        new[1:] |= keys[1:] != keys[:-1]
    heads = np.flatnonzero(new)
    return places[heads], np.diff(heads, append=len(places))


def _without(table: pa.Table, text_col: str, starts: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """The documents with the given stretches of their joined text cut out."""
    parts = [x or b"" for x in table[text_col].cast(pa.binary()).to_pylist()]
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order].astype(np.int64), np.maximum.accumulate((starts[order] + sizes[order]).astype(np.int64))
    first = np.concatenate(([True], starts[1:] > ends[:-1]))[: len(starts)]
    starts, ends = starts[first].tolist(), ends[np.concatenate((first[1:], [True]))[: len(first)]].tolist()
    removed, spans, kept, at, i = [], [], [], 0, 0
    for part in parts:
        rest, left, before = [], 0, i
        while i < len(starts) and starts[i] < at + len(part):
            rest.append(part[left : starts[i] - at])
            left = ends[i] - at
            i += 1
        kept.append(b"".join([*rest, part[left:]]) if i > before else part)
        removed.append(len(part) - len(kept[-1]))
        spans.append(i - before)
        at += len(part) + 1
    table = table.append_column("n_bytes", pa.array([len(x) for x in parts], pa.int64()))
    table = table.append_column("n_removed", pa.array(removed, pa.int64())).append_column("n_spans", pa.array(spans, pa.int64()))
    return table.append_column("kept_bytes", pa.array(kept, pa.binary()))
