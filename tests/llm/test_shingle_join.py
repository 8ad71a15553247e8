import random
import re

import numpy as np

from caudal.llm import shingle_join
from caudal.llm.components import components
from caudal.llm.shingle_join import link_near_duplicates, without_near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def corpus():
    """Made-up texts: chains of edits near the threshold, copies, a passage that many share, odd rows."""
    dice = random.Random(4)
    def words(n):
        return [dice.choice("abcdefgh") + dice.choice("ijklmnop") for _ in range(n)]

    texts, common = [None, "", "  ", "one two", "One\tTWO", "one two three", "a b c d e", "a b c d e f"], words(40)
    for _ in range(25):
        text = words(dice.choice([6, 30, 120, 400]))
        for _ in range(dice.randint(1, 9)):
            texts.append(" ".join(text if dice.random() < 0.8 else common + text))
            text = list(text)
            for _ in range(dice.randint(0, max(1, len(text) // 30))):
                text[dice.randrange(len(text))] = dice.choice(["x", "y", "Z"])
    dice.shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(3)
    expected = by_brute_force(rows)
    for group_runs in (2_000_000, 1_000):
        monkeypatch.setattr(shingle_join, "GROUP_RUNS", group_runs)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs).collect()}
        assert found == expected
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {c for _, c in expected.values()}


def test_rare_runs_split_a_component_of_chance_ties():
    """Sets that share frequent runs only are apart; similar ones stay together, but not across components."""
    frequent = list(range(10))
    sets = [np.array(frequent + list(range(100 * i, 100 * i + 30)), np.uint64) for i in range(1, 40)]
    sets += [np.append(sets[0], np.uint64(7_000)), np.array(frequent, np.uint64), sets[1]]
    group = shingle_join.groups_by_rare_runs(sets, np.array([5] * 41 + [6]), 75)
    assert group[39] == group[0]
    assert len(set(group)) == 41


def test_null_and_equal_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "a b c"), (9, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_near_duplicates(docs).collect())
    assert rows == [(0, 1, None), (3, 1, 3), (5, 1, 3), (5, 1, 3), (9, 0, 9)]
    assert link_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id * 7 % 301 as a", "(id + 1) * 7 % 301 as b")
    assert {r.component for r in components(links).collect()} == {0}


def test_near_copies_without_an_id_go(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(60)) for topic in "abc"]
    rows = [(7, texts[0]), (None, texts[0] + " end"), (None, texts[1]), (None, texts[1]), (None, texts[1] + " end"), (None, texts[2]), (None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    found = kept.collect()
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in found) == [(0, "-"), (0, "b"), (0, "c"), (7, "a")]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    one, other = (" ".join(f"{topic}{i}" for i in range(60)) for topic in "ab")
    rows = [(3, one, 1), (5, one + " end", 1), (5, other, 1), (8, other + " x", 1), (9, "c d e", 1), (9, "c d e", 2), (9, "", 1), (9, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    linked = sorted((r.doc_id, r.component_id) for r in link_near_duplicates(docs).collect())
    assert linked == [(3, 3), (5, 3), (5, 5), (8, 5), (9, 9), (9, 9), (9, 9), (9, 9)]
    kept = sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect())
    assert kept == [(3, one), (5, other), (9, ""), (9, ""), (9, "c d e")]
