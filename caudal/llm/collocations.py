"""Mine phrases whose words occur together far more often than apart.

**Method: top-order marginalisation.**  Every word of a text opens one window: it
and the words that follow it in its piece, as lead columns ``w1`` to ``w4``, padded
with NULL where the piece ends.  Only these longest windows are counted.  A phrase of
fewer words occurs as often as the windows that begin with it, so Spark's ROLLUP over
the counted windows gives the frequency of every shorter phrase, of every word and of
the whole language, and no text is taken apart once per phrase length.

**What keeps the shuffle small.**  Most windows occur once and matter to no phrase that
reaches ``min_count``.  So hashes of neighbouring words are counted first, then those of
the three-word runs made of frequent pairs, and so on, and the frequent ones are marked in
a bitmap of fixed size; a window ends before a run that the bitmap lacks.  A phrase with
``min_count`` occurrences has only marked runs, so none is lost, and a chance hit in the
bitmap costs a longer window, never a wrong count.  All later counts compare the words
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.words import SOLID, as_bytes, owners, pair_hash, split_words

BITMAP_BITS = 1 << 27
SPARK_BITMAP_BITS = 1 << 15  # bits of one bitmap of Spark's bitmap functions
CHUNK_BYTES = 1 << 20
RANKING_PARTS = 100
UNKNOWN = "und"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_WORD_BYTES = SOLID & ~_BREAKS
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    absorbed_percent: int = 80,
    best: int = 2_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words per language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and into
    words at spaces and tabs.  A phrase that occurs ``min_count`` times or more (``a``) is a
    candidate.  Cut in two, its parts occur ``l`` and ``r`` times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest (of equal cuts the
    earliest).  A candidate goes if a longer one holds it and has ``absorbed_percent`` of its
    occurrences.  Order: score, then ``a``, both descending, then the phrase by its bytes.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``.  Documents without a language count as ``und``; null and empty texts have
    no words; repeated documents count as often as they occur; other columns are ignored.
    An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, min_count, longest).checkpoint()
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where((F.col("size") > 0) & (F.col("f") >= min_count)).select("lang", "words", "size", "f")
    candidates = phrases.where("size > 1")
    scored = _scored(candidates, phrases)

    def whole(expression: str) -> Column:
        return F.expr(expression).cast("decimal(38,0)")

    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> slice(words, i, k))))"))
    holders = candidates.where("size > 2").select("lang", inner.alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("held"))
    absorbed = whole("held") * 100 >= whole("a") * absorbed_percent
    kept = scored.join(holders, ["lang", "words"], "left").where(F.col("held").isNull() | ~absorbed)
    ranked = kept.select("*", F.array_join("words", " ").alias("phrase"), F.pmod(F.xxhash64("words"), F.lit(RANKING_PARTS)).alias("part"))
    # The best of each part first, so that no task sorts all phrases of a language.
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", place.cast("long")).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_counts(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, as ``lang``, ``words``, ``size`` and ``f``.

    ``texts`` has ``lang`` and ``text``.  Size 0 stands for all words of a language.  Phrases below
    ``min_count`` may be missing; every count that is there is exact for those at or above it.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]
    context = texts.sparkSession.sparkContext
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for size in range(2, longest):
        bitmap |= _frequent_runs(texts, size, min_count, context.broadcast(bitmap))
    frequent = context.broadcast(bitmap)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, hashes, joined, words in _word_columns(batches):
            columns = [lang, words]
            for lead, (run, reaches) in enumerate(_runs(hashes, joined, longest, frequent.value), 1):
                if lead < longest - 1:
                    reaches = reaches & _marked(run, frequent.value)
                reaches = np.concatenate((reaches, np.zeros(len(words) - len(reaches), dtype=bool)))
                ahead = pa.concat_arrays([words[lead:], pa.nulls(min(lead, len(words)), pa.string())])
                columns.append(pc.if_else(pa.array(reaches), ahead, pa.scalar(None, pa.string())))
            yield pa.record_batch(columns, ["lang", *names])

    schema = ", ".join(f"{c} string" for c in ("lang", *names))
    longest_windows = texts.mapInArrow(windows, schema).groupBy("lang", *names).agg(F.count(F.lit(1)).alias("f"))
    level = F.grouping_id()
    sums = longest_windows.rollup("lang", *names).agg(F.sum("f").alias("f"), level.alias("rolled"))
    # The bits of the grouping number are the columns summed over: none for whole windows, all for the grand total.
    size = longest - F.bit_count("rolled")
    whole_phrase = F.forall(F.slice(F.array(*names), 1, F.greatest(size, F.lit(0))), lambda w: w.isNotNull())
    sums = sums.where((size >= 0) & whole_phrase & ((size == 0) | (F.col("f") >= min_count)))
    return sums.select("lang", F.slice(F.array(*names), 1, size).alias("words"), size.alias("size"), "f")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))


def _scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Candidates with ``a``, and ``l``, ``r`` and ``score`` at their weakest cut."""
    cuts = candidates.select("lang", "words", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size - k)")})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(38,0)) * 2000000 div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words").agg(F.first("a").alias("a"), weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _word_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Per run of texts: each word's language, hash (with the language), whether the next word is in its piece, and text."""
    for batch in batches:
        data, offsets = as_bytes(batch["text"])
        languages = batch["lang"].dictionary_encode()
        salts = np.array([hash_of(x) for x in languages.dictionary.to_pylist()], dtype=np.uint64)
        at, n = 0, len(offsets) - 1
        while at < n:
            to = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1))
            words = split_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], True, _WORD_BYTES)
            doc = owners(words.first)
            if len(doc):
                codes = languages.indices[at:to].take(pa.array(doc))
                breaks = np.concatenate(([0], np.cumsum(_BREAKS[words.data])))
                joined = (doc[1:] == doc[:-1]) & (breaks[words.begin[1:]] == breaks[words.end[:-1]])
                ends = np.concatenate(([0], np.cumsum(words.end - words.begin))).astype(np.int32)
                letters = _FOLD[words.data[_WORD_BYTES[words.data]]]
                text = pa.StringArray.from_buffers(len(doc), pa.py_buffer(ends), pa.py_buffer(letters))
                yield languages.dictionary.take(codes), words.hashes ^ salts[codes.to_numpy()], joined, text
            at = to


def hash_of(text: str) -> np.uint64:
    """Hash of one short text."""
    data = np.frombuffer(text.encode(), np.uint8)
    hashes = split_words(data, np.array([0, len(data)]), solid_bytes=np.ones(256, dtype=bool)).hashes
    return hashes[0] if len(hashes) else np.uint64(0)


def _runs(hashes: np.ndarray, joined: np.ndarray, longest: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3, ... ``longest`` words: the hash of the run from each word on, and whether all shorter runs in it are frequent."""
    run, possible = hashes, joined
    for size in range(2, longest + 1):
        if size > 2:
            known = possible & _marked(run, frequent)
            possible = known[:-1] & known[1:]
        run = pair_hash(run[:-1], hashes[size - 1 :])
        yield run, possible


def _marked(run: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    slots = (run % np.uint64(8 * len(frequent))).astype(np.int64)
    return ((frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).astype(bool)


def _frequent_runs(texts: DataFrame, size: int, min_count: int, shorter: Broadcast) -> np.ndarray:
    """Bitmap of the hashes of runs of ``size`` words that occur ``min_count`` times or more in a language."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, joined, _ in _word_columns(batches):
            *_, (run, possible) = _runs(hashes, joined, size, shorter.value)
            keys, counts = np.unique(run[possible], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int32))], ["run", "f"])

    frequent = texts.mapInArrow(runs, "run long, f int").groupBy("run").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
    place = F.col("run").bitwiseAND(BITMAP_BITS - 1) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // SPARK_BITMAP_BITS, SPARK_BITMAP_BITS // 8), dtype=np.uint8)
    for part, bits in parts.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()
