"""Phrases against a count over every window, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from caudal.llm import collocations as C
from caudal.llm.collocations import collocations

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_brute_force(rows, min_count, longest, best, percent=80):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def some_rows():
    dice = random.Random(7)
    vocabulary = ["the", "The", "of", "água", "straße", "new", "york", "a", "b", "日本", "x-1", "\x00", "e"]
    weights = [9, 3, 7, 2, 2, 3, 3, 5, 5, 1, 1, 1, 4]
    rows = []
    for i in range(300):
        words = dice.choices(vocabulary, weights, k=dice.randrange(0, 40))
        text = "".join(w + dice.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!?"]) for w in words)
        rows.append((dice.choice(["en", "en", "en", "pt", None, "und", ""]), text))
    rows += [("en", "In New York City, said he.")] * 12 + [("en", None), ("pt", ""), (None, " \t\n.,"), ("de", "nur einmal hier")]
    rows.append(("en", "over and over again " * 3_000))
    return rows


def test_matches_a_count_over_every_window(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, i, "w") for i, r in enumerate(rows)], "lang string, text string, f long, w1 string")
    for min_count, longest, best in ((6, 4, 2_000), (3, 3, 7), (10, 2, 50)):
        found = [tuple(r) for r in collocations(docs, min_count, longest, best=best).collect()]
        assert sorted(found) == by_brute_force(rows, min_count, longest, best)
    assert collocations(docs.limit(0)).collect() == []


def test_runs_that_share_a_bit_change_nothing(spark, monkeypatch):
    """A small bitmap marks more runs than are frequent; the counts stay exact."""
    monkeypatch.setattr(C, "BITMAP_BITS", C.SPARK_BITMAP_BITS)
    rows = some_rows()[:200]
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), 5)
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, 5, 4, 2_000)
