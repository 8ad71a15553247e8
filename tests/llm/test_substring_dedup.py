import hashlib
import random
import re

import pytest

from caudal.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_brute_force(rows, window=20):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        result[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def corpus():
    """Made-up texts: shared passages at all offsets, copies, loops, odd white space and long words."""
    dice = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "ß x", "L" * 70_000]
    passages = [[dice.choice(vocabulary[:62]) for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "one two"), (4, "again " * 50), (5, vocabulary[-1] + " " + " ".join(passages[2]))]
    for doc_id in range(6, 90):
        words = []
        for _ in range(dice.randint(0, 5)):
            words += [dice.choice(vocabulary[:62]) for _ in range(dice.randint(0, 25))] + dice.choice(passages)
        rows.append((doc_id, dice.choice([" ", "\n", " \t "]).join(words)))
    return rows + [(90 + i, rows[40 + i % 3][1]) for i in range(12)]


@pytest.mark.parametrize("group_bytes", [2_000, 1 << 20])
def test_matches_brute_force(spark, group_bytes):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, group_bytes=group_bytes).collect()}
    assert found == by_brute_force(rows)


def test_equal_and_null_ids_clashing_columns_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, 1, "a"), (7, text, 2, "b"), (7, text, 3, "c")], "doc_id long, text string, n_words int, group string")
    rows = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 30, 0), (7, 30, 30), (7, 30, 30)]
    assert {r.group for r in rows} == {"a", "b", "c"}
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_kept_words_are_joined_by_one_space(spark):
    docs = spark.createDataFrame([(1, " a\n\nb\tc ")], "doc_id long, text string")
    kept = remove_repeated_passages(docs).first().kept_text
    assert hashlib.sha256(kept.encode()).hexdigest() == hashlib.sha256(b"a b c").hexdigest()
