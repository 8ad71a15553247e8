"""Repeats against a plain search for every string, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from caudal.llm import suffix_dedup as S
from caudal.llm.suffix_dedup import remove_repeated_strings


def by_brute_force(rows, length):
    seen, result = set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        spans = sum(1 for x in bytes(gone).split(b"\0") if x)
        result.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return result


def some_rows():
    dice = random.Random(1)
    words = ["água", "of", "the", "日本語", "straße", "x", "river", "mountain"]
    text = lambda n: " ".join(dice.choice(words) + str(dice.randrange(99)) for _ in range(n))
    passages = [text(n) for n in (12, 25, 40, 300)]
    line = text(9)[:70]
    rows = [(i, text(20) + dice.choice(passages) + text(dice.randrange(30)) + line + text(10)) for i in range(0, 120, 2)]
    rows += [(2 * i + 1, dice.choice(rows)[1]) for i in range(30)]
    rows += [(200, None), (201, ""), (202, "é" * 700), (203, "=" * 99), (204, "=" * 100), (205, "=" * 5_000), (206, "ab" * 300 + "c" + "ab" * 300)]
    rows += [(207, passages[3] * 3), (208, "\0" * 250), (209, "\0" * 120 + "a"), (-5, passages[2] + "\n" + passages[2])]
    return rows


@pytest.mark.parametrize(("group_bytes", "common"), [(1 << 20, 1_000), (9_000, 1_000), (9_000, 2)])
def test_matches_a_search_for_every_string(spark, monkeypatch, group_bytes, common):
    monkeypatch.setattr(S, "COMMON_ANCHOR", common)
    rows = some_rows()
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, `group` int, n_bytes string")
    for length in (100, 64):
        found = remove_repeated_strings(docs, length, group_bytes=group_bytes).drop("text")
        assert found.columns == ["doc_id", "group", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
        got = sorted((r[0], r[2], r[3], r[4], bytes(r[5])) for r in found.collect())
        assert got == by_brute_force(rows, length)


def test_null_and_shared_ids_and_no_rows(spark):
    text = "a passage that is long enough to count as a repeat, since it has more than one hundred bytes in all, as it should"
    rows = [(None, text), (None, text), (4, text), (4, text + "!"), (4, None)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, len(text)), (4, 0), (4, len(text)), (4, len(text))]
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
