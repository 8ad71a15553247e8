"""Toxicity of a text from abusive terms, misspelled ones included.

**Lexicon.**  Words that labelled toxic documents hold far more often than
labelled clean ones form the lexicon, each with its log odds.  It is kept as a trie.

**Matching.**  A Levenshtein automaton reads a word and the trie at once and
accepts words within one edit of a term of five letters or more; shorter terms
must match exactly.  Its states are worked out when first met and remembered,
so most words are turned down after two or three letters.

**Context.**  Each hit is scored in a window of words around it: a hit inside a
quotation (from one mark to the next on its line) or beside a verb of reporting counts as
quotation, one that addresses somebody as abuse.  A logistic model weighs these sums.

Lexicon and model are fitted on at most ``max_training`` labelled documents,
chosen by a hash of their ids.  The score reads every text whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 5
FUZZY_FROM = 5
QUOTATION = re.compile("[\"“”„«»][^\"“”„«»\n]*[\"“”„«»]")
REPORTING = frozenset("said says wrote quoted called word sagte schrieb wort dit écrit mot dijo escribió palabra".split())
ADDRESS = frozenset("you your yourself du dich dein ihr tu toi ton vous tú te usted eres".split())


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_training: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on) to every document.

    ``labels`` has an id and a 0/1 label per row; rows with a null are left out.
    A null or empty text is scored as one without hits.  Without labelled
    toxic and clean documents every score is 0.  Rows are scored one by one, so
    equal rows and ids need no care.  Columns of ``docs`` with the names of the
    new ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    labels = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).dropna()
    share = max_training / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < min(1.0, share) * 1_000_000)
    # At most about max_training pairs of numbers, so they can go to every executor.
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(F.col(text_col).alias("text"), F.col("__label").alias("label"))
    terms = _learned_terms(sample)
    model = _fitted(sample, terms) if terms else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            scores = np.zeros(len(batch))
            if model is not None and len(batch):
                scores = _logistic(np.array([matcher.features(x.as_py() or "") for x in texts]) @ model)
            columns = [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def held_out_for_test(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a hash of their ids, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out_for_test())
    return score_toxicity(docs, labels).select("doc_id", held_out_for_test().alias("held_out"), "score", "predicted")


def _learned_terms(sample: DataFrame) -> dict[str, float]:
    """All words that tell toxic from clean, with their log odds; the sample's size bounds them."""
    clean, toxic = (sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first())
    if not clean or not toxic:
        return {}
    words = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    counts = words.where(F.length("word") > 2).groupBy("word").agg(F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    telling = counts.where((F.col("t") >= 3) & (odds > math.log(8))).select("word", odds.alias("odds"))
    return {r.word: r.odds for r in telling.orderBy("word").collect()}


def _fitted(sample: DataFrame, terms: dict[str, float]) -> np.ndarray:
    """Weights of a ridge logistic regression on the features of the sample."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            rows = [matcher.features(x.as_py() or "") for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    rows = sample.mapInArrow(measure, "x array<double>, label int").toArrow()
    x, y = np.array(rows["x"].to_pylist()), rows["label"].to_numpy()
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Matcher:
    """A trie of terms read together with words by a Levenshtein automaton of one edit."""

    def __init__(self, terms: dict[str, float]):
        self.weight = terms
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        for word in terms:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term[node] = word
        self.known: dict[str, tuple[str, bool] | None] = {}
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.content: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of the state with these (trie node, edits) places; -1 if there are none."""
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset((node, edits) for node, edits in places if not edits or (node, 0) not in places)
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.content.append(key)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.content[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = new = self._state(places)
        return new

    def match(self, word: str) -> tuple[str, bool] | None:
        """The term that the word is, or is one edit from, and whether it is exact."""
        state = self.start
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return None
        ends = sorted((edits, -self.weight[self.term[node]], self.term[node]) for node, edits in self.content[state] if node in self.term)
        return next(((term, not edits) for edits, _, term in ends if not edits or len(term) >= FUZZY_FROM), None)

    def features(self, text: str) -> list[float]:
        """Sums of log odds over exact, misspelled, quoted and addressed hits, the densest window, and 1."""
        words = WORD.findall(text.lower())
        if len(self.known) > 500_000:
            self.known.clear()
        hits = {}
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.match(word)
            if self.known[word]:
                hits[word] = self.known[word]
        exact = near = quoted = addressed = densest = 0.0
        if hits:
            lower = text.lower()
            begins = [m.start() for m in WORD.finditer(lower)]
            quotations = [m.span() for m in QUOTATION.finditer(lower)]
            recent: list[tuple[int, float]] = []
            for i, word in enumerate(words):
                if word not in hits:
                    continue
                term, same = hits[word]
                weight, around = self.weight[term], words[max(0, i - WINDOW) : i + WINDOW + 1]
                last = bisect_right(quotations, (begins[i], len(lower))) - 1
                if (last >= 0 and begins[i] < quotations[last][1]) or not REPORTING.isdisjoint(around):
                    quoted += weight
                elif same:
                    exact += weight
                else:
                    near += weight
                addressed += weight * (not ADDRESS.isdisjoint(around))
                recent = [(j, w) for j, w in recent if i - j <= 10 * WINDOW] + [(i, weight)]
                densest = max(densest, sum(w for _, w in recent))
        return [math.log1p(exact), math.log1p(near), math.log1p(quoted), math.log1p(addressed), math.log1p(densest), 1.0]
