"""Find benchmark items inside training documents.

**Index.**  Items are cut into runs of three words; an inverted index holds, for
each run, the items that have it with their BM25 impact, divided by the item's
own total.  A passage's score for an item is then the share of the item that
the passage covers, 1 for a full copy.

**Search.**  Every document is cut into overlapping passages long enough to hold
any item whole, and each passage is a query.  Block-max WAND skips items whose
best possible score stays below the threshold; passages whose runs together
could not reach it are dropped before that, for a whole batch at once.

**Check.**  An item counts as found if a stretch of text about twice as long as the
item itself has enough of its weight, of its question and of its answer.  An item of
fewer than ``SHORT`` words may be an everyday phrase, so all of it must stand there as a
sentence, line or quotation of its own.  Case, punctuation and white space do not matter, by
Unicode's rules.  Scripts that put no spaces between words, such as Chinese and
Thai, are cut into overlapping runs of ``CHARS`` characters, which count as words.

The index goes to the executors in parts of at most ``PART_ITEMS`` items and
``PART_BYTES`` of text; a larger benchmark takes several passes over the corpus.
Weights and passage length always come from the whole benchmark, so the parts
change no score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.words import SOLID, Words, as_bytes, split_words, windows, word_chunks

RUN = 3
CHARS = 4
SHORT = 6
BLOCK = 32
PART_ITEMS = 20_000
PART_BYTES = 32 << 20
K1, B = 1.2, 0.75

ENDS = frozenset(b'.!?:;"\n\r')
LETTERS = SOLID.copy()
LETTERS[:128] = False
for _range in (range(48, 58), range(65, 91), range(97, 123)):
    LETTERS[_range] = True

#: Characters that are not seen (soft hyphens, joiners and the like), and those beyond ASCII that are neither letter, mark nor digit.
UNSEEN = r"[\x{AD}\x{34F}\x{61C}\x{200B}-\x{200F}\x{2060}-\x{2064}\x{FE00}-\x{FE0F}\x{FEFF}]+"
PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7F]+"
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = re.compile(rf"[{_UNSPACED}]+(?:[\x00-/:-@\[-`{{-\x7f]+[{_UNSPACED}]+)*")
GAPS = re.compile(r"[\x00-\x7f]+")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_overlap: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, the item's id, ``score`` (share of the item's
    BM25 weight in the best passage), ``question_overlap``, ``answer_overlap``
    (shares of their word runs) and ``passage_start`` (word number).  Without
    ``answer_col`` the last quarter of an item is taken as its answer.  Items
    with a null id or of fewer than three words are left out, as they would be
    found everywhere; so are null and empty documents.  Equal rows give equal
    results, empty tables none.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("question"), answer.alias("answer")).dropna(subset=["item", "question"])
    item_kind = benchmark.schema[item_col].dataType.simpleString()
    doc_kind = docs.schema[id_col].dataType.simpleString()
    ddl = f"`{id_col}` {doc_kind}, `{item_col}` {item_kind}, score double, question_overlap double, answer_overlap double, passage_start long"
    found = None
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = [id_col, item_col, "score", "question_overlap", "answer_overlap", "passage_start"]
            for batch in batches:
                hits = [(row, *hit) for row, hit in shared.value.search(batch.column(1), threshold, min_overlap)]
                if hits:
                    row, *columns = map(pa.array, zip(*hits, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *columns], names)

        part_found = docs.select(id_col, text_col).mapInArrow(search, ddl)
        found = part_found if found is None else found.unionByName(part_found)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_overlap: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Each row is judged by its own text, so null and equal ids need no care.
    """
    items = benchmark.select(F.col("item_id").alias("item"), F.col("text").alias("question"), F.lit(None).cast("string").alias("answer")).dropna(subset=["item", "question"])
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[[row for row, _ in shared.value.search(batch.column(batch.schema.get_field_index(text_col)), threshold, min_overlap)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark_items(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


@dataclass
class Totals:
    """What weights need to know of a whole benchmark: its items, their runs in all and at most, and in how many items a run occurs."""

    items: int
    runs: int
    longest: int
    run: np.ndarray
    times: np.ndarray


def _indexes(items: DataFrame) -> Iterator[Index]:
    """The index of the benchmark (``item``, ``question``, ``answer``), in as many parts as its size needs."""
    n, size = items.agg(F.count("item"), F.sum(F.octet_length("question") + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()
    parts = max(1, math.ceil(n / PART_ITEMS), math.ceil((size or 0) / PART_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts)))
    if parts > 1:
        runs = items.select("part", "question", "answer").mapInArrow(_distinct_runs, "part long, size long, run long")
        whole = runs.agg(F.count("size"), F.sum("size"), F.max("size")).first()
    for part in range(parts):
        totals = None
        if parts > 1:
            here = runs.groupBy("run").agg(F.count("part").alias("times"), F.max(F.col("part") == part).alias("here")).where("here")
            counted = here.select("run", "times").toArrow()
            run = counted["run"].to_numpy().view(np.uint64)
            order = np.argsort(run)
            totals = Totals(whole[0], whole[1] or 0, whole[2] or 0, run[order], counted["times"].to_numpy()[order])
        rows = items.where(F.col("part") == part).orderBy("item", "question").collect()
        yield Index([(r.item, r.question, r.answer) for r in rows], totals)


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of each item; the first one of an item also has its number of runs."""
    for batch in batches:
        for part, question, answer in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            runs = np.concatenate(_item_runs(question, answer))
            if len(runs):
                own = np.unique(runs).view(np.int64)
                sizes = pa.array([len(runs)] + [None] * (len(own) - 1), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part)), sizes, pa.array(own)], ["part", "size", "run"])


class Index:
    """Inverted index of benchmark items by runs of three words.

    ``totals`` is needed if the items are only a part of the benchmark.
    """

    def __init__(self, items: list[tuple], totals: Totals | None = None):
        self.items, self.questions, self.answers, runs_of = [], [], [], []
        for item, question, answer in items:
            question_runs, answer_runs = _item_runs(question, answer)
            runs = np.concatenate((question_runs, answer_runs))
            if len(runs):
                self.items.append(item)
                self.questions.append(set(question_runs.tolist()))
                self.answers.append(set(answer_runs.tolist()))
                runs_of.append(runs)
        if totals is None:
            run, times = np.unique(np.concatenate([np.unique(x) for x in runs_of] or [np.zeros(0, np.uint64)]), return_counts=True)
            totals = Totals(len(runs_of), sum(map(len, runs_of)), max(map(len, runs_of), default=0), run, times)
        self.passage = 2 * totals.longest + 2 * RUN
        postings = defaultdict(list)
        mean = totals.runs / max(1, totals.items)
        for i, runs in enumerate(runs_of):
            for run, count in zip(*(x.tolist() for x in np.unique(runs, return_counts=True)), strict=True):
                postings[run].append((i, count * (K1 + 1) / (count + K1 * (1 - B + B * len(runs) / mean))))
        total = np.zeros(len(runs_of))
        times = totals.times[np.searchsorted(totals.run, np.fromiter(postings, np.uint64, len(postings)))].tolist()
        for (run, entries), n in zip(postings.items(), times, strict=True):
            weight = math.log(1 + (totals.items - n + 0.5) / (n + 0.5))
            postings[run] = [(i, weight * impact) for i, impact in entries]
            for i, impact in postings[run]:
                total[i] += impact
        self.weights: list[dict[int, float]] = [{} for _ in runs_of]
        for run, entries in postings.items():
            for i, impact in entries:
                self.weights[i][run] = impact / total[i]
        self.lengths = [len(runs) + RUN - 1 for runs in runs_of]
        self.postings = {run: ([i for i, _ in entries], [x / total[i] for i, x in entries]) for run, entries in postings.items()}
        self.block_max = {run: [max(impacts[at : at + BLOCK]) for at in range(0, len(impacts), BLOCK)] for run, (_, impacts) in self.postings.items()}
        self.runs = np.array(sorted(self.postings), dtype=np.uint64)
        self.most = np.array([max(self.block_max[run]) for run in self.runs.tolist()])
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.runs >> np.uint64(44)] = True

    def search(self, texts: pa.Array, threshold: float, min_overlap: float) -> Iterator[tuple[int, tuple]]:
        """Yield (text number, (item, score, question overlap, answer overlap, first word)) for each item found."""
        if not len(self.runs):
            return
        step = self.passage // 2
        slices = ((at, _plain(texts.slice(at, 256))) for at in range(0, len(texts), 256))
        for first_text, words in ((at + first, words) for at, plain in slices for first, _, words in word_chunks(plain, True, LETTERS)):
            runs = windows(words.hashes, RUN)
            at = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
            known = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
            same = self.runs[known] == runs[at]
            at, known = at[same], known[same]
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + RUN <= words.first[text + 1]
            at, known, text = at[inside], known[inside], text[inside]
            # Passage p of a text has the words p * step to (p + 2) * step; so each run is in one or two.
            place = at - words.first[text]
            passage = place // step
            key = (text << 32) + passage
            key = np.concatenate((key, key[passage > 0] - 1))
            known, spot = np.concatenate((known, known[passage > 0])), np.concatenate((at, at[passage > 0]))
            keys, inverse = np.unique(key, return_inverse=True)
            likely = np.bincount(inverse, self.most[known], len(keys)) >= threshold
            chosen = likely[inverse]
            order = np.lexsort((known[chosen], inverse[chosen]))
            owner, known, spot = inverse[chosen][order], known[chosen][order], spot[chosen][order]
            bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
            best: dict[tuple[int, int], tuple] = {}
            for lo, hi in zip(bounds, bounds[1:], strict=False):
                hits = self.runs[known[lo:hi]].tolist()
                row = int(keys[owner[lo]] >> 32)
                for i, _ in self._above(sorted(set(hits)), threshold):
                    own = sorted((place, run) for place, run in zip(spot[lo:hi].tolist(), hits, strict=True) if run in self.weights[i])
                    score, question, answer, start = self._best_stretch(i, own, words)
                    if score >= threshold - 1e-9 and min(question, answer) >= min_overlap and score > best.get((row, i), (0,))[0]:
                        best[row, i] = (score, question, answer, start - int(words.first[row]))
            for (row, i), found in sorted(best.items()):
                yield first_text + row, (self.items[i], *found)

    def _best_stretch(self, i: int, hits: list[tuple[int, int]], words: Words) -> tuple[float, float, float, int]:
        """Score, question and answer overlap and first word of the stretch that has most of item ``i``.

        ``hits`` are the places of its runs, in order.  A stretch is up to twice as long as the item.
        """
        weights, best, first, inside, score = self.weights[i], (0.0, []), 0, defaultdict(int), 0.0
        for place, run in hits:
            score += weights[run] * (not inside[run])
            inside[run] += 1
            while place - hits[first][0] > 2 * self.lengths[i]:
                gone = hits[first][1]
                inside[gone] -= 1
                score -= weights[gone] * (not inside[gone])
                first += 1
            if score > best[0] + 1e-12:
                best = (score, (first, place))
        if self.lengths[i] < SHORT:
            return self._standing_alone(i, hits, words)
        start, end = hits[best[1][0]][0], best[1][1]
        found = {run for place, run in hits if start <= place <= end}
        overlaps = [len(x & found) / len(x) if x else 1.0 for x in (self.questions[i], self.answers[i])]
        return min(1.0, best[0]), *overlaps, start

    def _standing_alone(self, i: int, hits: list[tuple[int, int]], words: Words) -> tuple[float, float, float, int]:
        """1 for a short item that is somewhere a whole sentence, line or quotation, else 0."""
        places = dict.fromkeys(place for place, _ in hits)
        size = self.lengths[i]
        for start in places:
            if all(start + k in places for k in range(size - RUN + 1)):
                end = start + size
                before = bytes(words.data[words.end[start - 1] if start else 0 : words.begin[start]])
                after = bytes(words.data[words.end[end - 1] : words.begin[end] if end < len(words.begin) else len(words.data)])
                if (start in words.first or not ENDS.isdisjoint(before)) and (end in words.first or not ENDS.isdisjoint(after)):
                    return 1.0, 1.0, 1.0, start
        return 0.0, 0.0, 0.0, 0

    def _above(self, query: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """Block-max WAND: all items that score at least ``threshold`` for the runs of a passage."""
        slack = threshold - 1e-9
        cursors = [[self.postings[run][0][0], 0, run, max(self.block_max[run])] for run in query]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += cursor[3]
                if bound >= slack:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return
            here = [c for c in cursors if c[0] <= pivot]
            for cursor in here:
                self._advance(cursor, pivot)
            in_block = sum(self.block_max[c[2]][c[1] // BLOCK] for c in here if c[1] >= 0)
            if in_block >= slack:
                score = sum(self.postings[c[2]][1][c[1]] for c in here if c[0] == pivot and c[1] >= 0)
                if score >= slack:
                    yield pivot, min(1.0, score)
            for cursor in here:
                self._advance(cursor, pivot + 1)
            cursors = [c for c in cursors if c[1] >= 0]

    def _advance(self, cursor: list, item: int) -> None:
        """Move a cursor to its first item from ``item`` on; place -1 means there is none."""
        if cursor[1] >= 0 and cursor[0] < item:
            ids = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(ids, item, cursor[1])
            if cursor[1] == len(ids):
                cursor[1] = -1
            else:
                cursor[0] = ids[cursor[1]]


def _item_runs(question: str, answer: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The runs of an item's question and answer; without an answer, the last quarter is taken as one."""
    runs = _runs(question)
    cut = max(1, len(runs) * 3 // 4)
    return (runs[:cut], runs[cut:]) if answer is None else (runs, _runs(answer))


def _runs(text: str) -> np.ndarray:
    return windows(split_words(*as_bytes(_plain(pa.array([text]))), fold_case=True, solid_bytes=LETTERS).hashes, RUN)


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with case, forms of characters and punctuation beyond ASCII evened out; ASCII is left to the word splitter."""
    if pc.all(pc.string_is_ascii(texts)).as_py() is not False:
        return texts
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()), UNSEEN, "")
    return pa.array([x and _folded(x) for x in pc.replace_substring_regex(texts, PUNCTUATION, " ").to_pylist()], pa.large_string())


def _folded(text: str) -> str:
    if text.isascii():
        return text
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())
    return UNSPACED.sub(_character_runs, text)


def _character_runs(found: re.Match) -> str:
    text = GAPS.sub("", found[0])
    return f" {' '.join(text[i : i + CHARS] for i in range(max(1, len(text) - CHARS + 1)))} "
