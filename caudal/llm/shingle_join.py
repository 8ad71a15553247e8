"""Join documents whose sets of five-word runs overlap by Jaccard similarity.

**Method: signature trees.**  Two similar sets always share one of their rarest
runs, so documents that may be linked are first grouped by these.  Within a group
each has a bitmap of its runs.  A binary tree is built over them whose nodes hold
the OR of the bitmaps below and the range of set sizes.  Two nodes are compared
by the largest overlap that any two documents below them can have; only if that
could be enough are their children compared, and in the end the sets themselves.
Pairs that are connected already are skipped, so a thousand near copies cost about
a thousand comparisons and no link between different components is lost.

**Plan.**

1. Each document is reduced to its set size, a fingerprint of the set and
   ``BANDS`` keys of three minimum hashes.  Of equal sets one goes on.
2. Documents that share a key are tied to the key's smallest id.  At a
   similarity of 0.75 a pair shares no key with a probability of 4e-12.
3. The components of these ties are compared.  Small ones share a task; one of
   more than ``GROUP_RUNS`` runs is cut into blocks, and each pair of blocks is a
   task of its own.  A large component mostly holds chance ties; shared rare runs
   split it into small groups, and each of these gets a tree.
4. The components of the links found give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.components import components
from caudal.llm.words import mix, pair_hash, windows, word_chunks
from caudal.session import ensure_checkpoint_dir

RUN = 5
BANDS, ROWS = 48, 3
GROUP_RUNS = 2_000_000
LEAF = 4

_SEEDS = mix(np.arange(2 * BANDS * ROWS, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def link_near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked when 100 x common runs >= ``percent`` x all their
    runs (75 at least).  Letters A-Z count as a-z.  A text of fewer than five
    words is one run; one without words, or null, has none and is linked with
    nothing.  Rows that share an id keep a row each, linked by its own text, so
    components that don't touch can then have the same smallest id; a row with a null id
    has no component.  Other columns are left out.
    An empty table gives an empty result.
    """
    linked = _linked_rows(docs, percent, id_col, text_col, named_only=True)
    least = linked.groupBy("component").agg(F.min("id").alias("least"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return linked.join(least, "component", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of linked ones, with all its columns.

    The smallest id stays, and one without an id only where no other is left.  Each row is judged by
    its own text, whatever id it shares; of rows equal in id and text one stays.  Texts without
    words are linked with nothing and all stay.
    """
    linked = _linked_rows(docs, 75, id_col, text_col, named_only=False).where("n > 0").checkpoint()
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = linked.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("stays"))
    rows = linked.join(first, "row", "left").groupBy("id", "print").agg(F.max("stays").alias("stays"), F.count("row").alias("times")).checkpoint()

    def matching(table: DataFrame) -> list[Column]:
        return [F.col(id_col).cast("long").eqNullSafe(table["id"]), _print(text_col) == table["print"]]

    special = rows.where("stays is null or times > 1").select("id", "print")
    kept = docs.join(special, matching(special), "left_anti")
    repeated = rows.where("stays and times > 1").select("id", "print")
    if repeated.isEmpty():
        return kept
    copies = docs.join(repeated, matching(repeated), "left_semi")
    place = F.row_number().over(Window.partitionBy(id_col, text_col).orderBy(F.lit(0)))
    return kept.unionByName(copies.select("*", place.alias("place among copies")).where("`place among copies` = 1").select(*docs.columns))


def _print(text_col: str) -> Column:
    """Tells rows that share an id apart."""
    return F.coalesce(F.xxhash64(text_col), F.lit(0))


def _linked_rows(docs: DataFrame, percent: int, id_col: str, text_col: str, named_only: bool) -> DataFrame:
    """Each row's ``id``, ``print`` of its text, number (``row``), set size ``n``, and ``component``: the smallest row number that links lead to.

    Rows without words have no component, nor have rows without an id if ``named_only``.
    """
    if percent < 75:
        raise ValueError("the keys are made for a similarity of 75 percent or more")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), _print(text_col).alias("print"))
    sketches = docs.mapInArrow(_sketches, "id long, print long, n long, f1 long, f2 long, keys array<long>")
    sketches = sketches.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    full = sketches.where("n > 0 and id is not null" if named_only else "n > 0")
    sets = full.groupBy("f1", "f2").agg(F.min(F.struct("row", "id", "print", "n", "keys")).alias("s")).select("f1", "f2", "s.*")

    keys = sets.select("row", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("row").alias("b"), F.count("row").alias("times")).where("times > 1")
    groups = components(keys.join(shared, "key").select(F.col("row").alias("a"), "b"))

    sized = groups.join(sets.select(F.col("row").alias("node"), "id", "print", "n"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_RUNS).cast("int").alias("blocks"), F.sum("n").alias("runs"))
    tasks = max(1, int((blocks.agg(F.sum("runs")).first()[0] or 0) / GROUP_RUNS * 8))
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = sized.join(blocks, "component").select(F.col("node").alias("row"), F.col("id").alias("of"), F.col("print").alias("text_print"), "component", "blocks")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("text_print"))
    dealt = docs.join(members, same).select("row", "text", "component", "blocks", others)
    pair = F.struct(F.least(own, "other"), F.greatest(own, "other"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", pair))
    links = dealt.select(task.alias("task"), "component", F.col("row").alias("id"), "text").groupBy("task")
    found = components(links.applyInArrow(lambda rows: _links(rows, percent), "a long, b long"))

    of_set = sets.select("f1", "f2", F.col("row").alias("node")).join(found, "node", "left").select("f1", "f2", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull() | F.lit(not named_only), F.col("component"))
    return sketches.join(of_set, ["f1", "f2"], "left").select("id", "print", "row", "n", component.alias("component"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set size and component of every document at a similarity of 0.75."""
    return link_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


def _sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, hashes of all word runs, bounds of each text's own) chunk by chunk."""
    for first_text, _, words in word_chunks(texts, fold_case=True):
        n = np.diff(words.first)
        size = np.where(n >= RUN, n - RUN + 1, np.minimum(n, 1))
        bounds = np.concatenate(([0], np.cumsum(size)))
        runs = np.zeros(bounds[-1], dtype=np.uint64)
        long_enough = np.repeat(n >= RUN, size)
        place = np.arange(len(runs)) - np.repeat(bounds[:-1] - words.first[:-1], size)
        runs[long_enough] = windows(words.hashes, RUN)[place[long_enough]] if long_enough.any() else 0
        for i in np.flatnonzero((n > 0) & (n < RUN)):
            runs[bounds[i]] = windows(words.hashes[words.first[i] : words.first[i + 1]], int(n[i]))[0] + np.uint64(n[i])
        yield first_text, runs, bounds


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_text, runs, bounds in _sets(batch.column(1)):
            n = len(bounds) - 1
            sizes, prints = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            for i in range(n):
                own = np.unique(runs[bounds[i] : bounds[i + 1]])
                sizes[i] = len(own)
                prints[:, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                short, starts = (runs >> np.uint64(32)).astype(np.uint32), bounds[:-1][full]
                for band in range(BANDS):
                    least = [np.minimum.reduceat((short ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint32(1)), starts).astype(np.uint64) for k in range(band * ROWS, (band + 1) * ROWS)]
                    keys[:, band] = pair_hash((least[0] << np.uint64(32)) | least[1], (least[2] << np.uint64(8)) | np.uint64(band))
            at = np.concatenate(([0], np.cumsum(sizes > 0))) * BANDS
            listed = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            columns = [batch.column(0).slice(first_text, n), batch.column(2).slice(first_text, n), pa.array(sizes), *map(pa.array, prints.view(np.int64)), listed]
            yield pa.RecordBatch.from_arrays(columns, ["id", "print", "n", "f1", "f2", "keys"])


def _links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect all linked documents of each component in the task."""
    rows = rows.sort_by([("component", "ascending"), ("id", "ascending")])
    sets = [np.unique(runs[lo:hi]) for _, runs, bounds in _sets(rows["text"]) for lo, hi in zip(bounds, bounds[1:], strict=False)]
    ids, groups = rows["id"].to_numpy(), groups_by_rare_runs(sets, rows["component"].to_numpy(), percent)
    order = np.argsort(groups, kind="stable")
    bounds = np.flatnonzero(np.diff(groups[order], prepend=-1, append=len(ids))).tolist()
    members = [order[lo:hi] for lo, hi in zip(bounds, bounds[1:], strict=False) if hi - lo > 1]
    links = [(ids[own[i]], ids[own[j]]) for own in members for i, j in SignatureTree([sets[k] for k in own]).links(percent)]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def groups_by_rare_runs(sets: list[np.ndarray], component: np.ndarray, percent: int) -> np.ndarray:
    """A group number for each set; similar sets of one component are in one group.

    Of a set of n runs, a similar one has at least ``percent`` of n.  So if each set lists its rarest
    runs, one more than it may lack, similar sets have a listed run in common.
    """
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, run, times = np.unique(np.concatenate(sets) ^ mix(component.astype(np.uint64))[owner], return_inverse=True, return_counts=True)
    rarest_first = np.lexsort((run, times[run], owner))
    place = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    listed = rarest_first[place <= (sizes - (percent * sizes + 99) // 100)[owner]]
    listed = listed[times[run[listed]] > 1]
    listed = listed[np.argsort(run[listed], kind="stable")]
    owner, run = owner[listed], run[listed]
    first = np.flatnonzero(np.diff(run, prepend=-1))
    holders = np.diff(first, append=len(run))
    group = np.arange(len(sets))
    while len(run):
        least = np.repeat(np.minimum.reduceat(group[owner], first), holders)
        joined = group.copy()
        np.minimum.at(joined, group[owner], least)
        joined = joined[joined]
        if (joined == group).all():
            break
        group = joined
    return group


class SignatureTree:
    """A binary tree over sets of hashes; a node is a range of ``order``."""

    def __init__(self, sets: list[np.ndarray]):
        # Sets with the same smallest member are often alike, so they stand side by side.
        self.order = sorted((i for i, x in enumerate(sets) if len(x)), key=lambda i: (sets[i][0], len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(x) for x in self.sets], dtype=np.int64)
        width = 1 << max(6, int(8 * self.sizes.mean()).bit_length()) if self.sets else 64
        bits = np.zeros((len(self.sets), width // 64), dtype=np.uint64)
        for row, members in zip(bits, self.sets, strict=True):
            place = members & np.uint64(width - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        self.bits = bits
        self.hidden = self.sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def _node(self, lo: int, hi: int) -> tuple:
        """OR of the bitmaps, smallest and largest size, most members that share a bit."""
        if (lo, hi) not in self.nodes:
            sizes = self.sizes[lo:hi]
            self.nodes[lo, hi] = np.bitwise_or.reduce(self.bits[lo:hi]), int(sizes.min()), int(sizes.max()), int(self.hidden[lo:hi].max())
        return self.nodes[lo, hi]

    def _possible(self, x: tuple, y: tuple, percent: int) -> bool:
        """Whether some set below x and some set below y can be similar enough."""
        (bits_x, least_x, most_x, hidden_x), (bits_y, least_y, most_y, hidden_y) = x, y
        if 100 * min(most_x, most_y) < percent * max(least_x, least_y):
            return False
        common = min(most_x, most_y, int(np.bitwise_count(bits_x & bits_y).sum()) + min(hidden_x, hidden_y))
        return (100 + percent) * common >= percent * (least_x + least_y)

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Yield pairs of similar sets that connect all sets which similar pairs connect."""
        label = np.arange(len(self.sets))
        todo = [((0, len(self.sets)), (0, len(self.sets)))] if len(self.sets) > 1 else []
        while todo:
            x, y = todo.pop()
            one = label[x[0]]
            if (label[x[0] : x[1]] == one).all() and (label[y[0] : y[1]] == one).all():
                continue  # connected already, or a single set with itself
            if x != y and not self._possible(self._node(*x), self._node(*y), percent):
                continue
            if max(x[1] - x[0], y[1] - y[0]) > LEAF:
                halves = [[(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > 1 else [(lo, hi)] for lo, hi in (x, y)]
                pairs = [(p, q) for p in halves[0] for q in halves[1] if x != y or p <= q]
                todo += sorted(pairs, key=lambda pair: pair[0] == pair[1])  # each half by itself comes first
                continue
            for i in range(*x):
                for j in range(max(i + 1, y[0]) if x == y else y[0], y[1]):
                    if label[i] != label[j] and self._similar(i, j, percent):
                        label[label == label[j]] = label[i]
                        yield self.order[i], self.order[j]

    def _similar(self, i: int, j: int, percent: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.concatenate((a, b))
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(a) + len(b) - common)
