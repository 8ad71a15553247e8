import random
import unicodedata

from caudal.llm import decontamination
from caudal.llm.decontamination import Index, _runs, find_benchmark_items, without_benchmark_items


def made_up(dice, n):
    return [dice.choice("abcdefghij") + dice.choice("aeiou") + dice.choice("klmnop") for _ in range(n)]


def test_finds_planted_items_and_leaves_clean_documents(spark, monkeypatch):
    dice = random.Random(11)
    items = [(i, " ".join(made_up(dice, dice.randint(8, 60)))) for i in range(50)]
    docs, planted = [], set()
    for doc_id in range(200):
        words = made_up(dice, dice.randint(0, 900))
        if doc_id % 4 == 0:
            item, text = dice.choice(items)
            planted.add((doc_id, item))
            at = dice.randint(0, len(words))
            words[at:at] = [text.upper().replace(" ", ", \n") if doc_id % 8 else text]
        docs.append((doc_id, " ".join(words)))
    docs += [(300, None), (301, ""), (302, " ".join(items[3][1].split()[:4])), (None, items[5][1]), (303, items[5][1]), (303, items[5][1])]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double")
    benchmark = spark.createDataFrame(items + [(None, "one two three four"), (99, None), (98, "two words"), (97, "")], "item_id long, text string")
    expected = sorted([*planted, (-1, 5), (303, 5), (303, 5)])
    for part_items in (20_000, 20):
        monkeypatch.setattr(decontamination, "PART_ITEMS", part_items)
        rows = find_benchmark_items(table, benchmark).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in rows) == expected
    kept = without_benchmark_items(table, benchmark)
    assert kept.columns == table.columns and kept.where("doc_id is not null").count() == 200 - 50 + 3
    assert kept.where("doc_id is null").count() == 0
    assert find_benchmark_items(table.limit(0), benchmark).collect() == find_benchmark_items(table, benchmark.limit(0)).collect() == []


def test_finds_items_whatever_their_case_script_and_punctuation(spark):
    # Made-up benchmark items.
    items = [
        "Élève où êtes-vous allé après l’été à Orléans",
        "Die größte Straße führt über schöne Brücken",
        "Какая река самая длинная в Европе",
        "世界上最长的河流是哪一条？答案是尼罗河。",
        "แม่น้ำที่ยาวที่สุดในโลกคือแม่น้ำอะไร",
    ]
    copies = [x.upper() for x in items] + [unicodedata.normalize("NFD", x) for x in items]
    copies += [items[0].replace(" ", " « ").replace("’", "'"), items[3].replace("？", "\n"), "其他" + items[3] + "文字", items[1].replace("ü", "ü\xad")]
    expected = [*range(5), *range(5), 0, 3, 3, 1]
    docs = spark.createDataFrame([(i, f"before {x} after") for i, x in enumerate([*copies, "中国的首都是北京，人口很多。", "où êtes-vous"])], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == list(enumerate(expected))
    assert min(r.score for r in found) > 0.99


def test_scores_of_partial_copies_do_not_depend_on_the_parts(spark, monkeypatch):
    dice = random.Random(5)
    common = made_up(dice, 12)
    items = [(i, " ".join(common[: dice.randint(3, 12)] + made_up(dice, dice.randint(4, 60)))) for i in range(40)]
    docs = [(i, " ".join(made_up(dice, 50) + text.split()[: int(len(text.split()) * dice.uniform(0.4, 0.9))])) for i, text in items]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    results = []
    for part_items in (20_000, 10):
        monkeypatch.setattr(decontamination, "PART_ITEMS", part_items)
        found = find_benchmark_items(docs, benchmark, min_overlap=0.0).collect()
        results.append(sorted((r.doc_id, r.item_id, round(r.score, 9), r.question_overlap, r.answer_overlap) for r in found))
    assert results[0] == results[1] and any(score < 0.9 for _, _, score, _, _ in results[0])


def test_block_max_wand_returns_all_items_above_the_threshold():
    dice = random.Random(2)
    index = Index([(i, " ".join(dice.choice("abc") for _ in range(12)), None) for i in range(300)])
    for _ in range(40):
        query = sorted(dice.sample(list(index.postings), 6))
        scores = {}
        for run in query:
            for i, impact in zip(*index.postings[run], strict=True):
                scores[i] = scores.get(i, 0) + impact
        for threshold in (0.1, 0.3, 0.6):
            assert {i for i, _ in index._above(query, threshold)} == {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_scattered_fragments_and_everyday_phrases_are_no_copies(spark):
    """One very long item must not make the others easy to find; a phrase in running text is no short item."""
    dice = random.Random(9)
    filler, item = made_up(dice, 3_000), "where does the longest river end now"
    items = [(1, item), (2, " ".join(made_up(dice, 3_000))), (3, "one of the"), (4, "what is it")]
    pieces = [" ".join(item.split()[at : at + 3]) for at in range(5)]
    scattered = " ".join(" ".join(filler[500 * i : 500 * i + 500]) + " " + piece for i, piece in enumerate(pieces))
    docs = [(1, scattered), (2, f"{scattered} {item}"), (3, "this is one of the best, what is it you say"), (4, "so.\nWhat is it?\nnothing"), (5, "one of the")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (4, 4), (5, 3)]


def test_matches_a_search_of_every_stretch(spark):
    """Items found are those of which some stretch of a text holds enough, by trying every stretch."""
    dice = random.Random(21)
    items = [" ".join(made_up(dice, dice.randint(6, 25))) for _ in range(30)]
    docs = []
    for _ in range(120):
        words = dice.choice(items).split()
        part = words[: max(3, int(len(words) * dice.random() * 1.2))]
        docs.append(" ".join(made_up(dice, dice.randint(0, 50)) + part + made_up(dice, dice.randint(0, 50))))
    index = Index([(i, text, None) for i, text in enumerate(items)])

    def runs(words):
        return _runs(" ".join(words)).tolist()

    expected = set()
    for d, text in enumerate(docs):
        words = text.split()
        for i, item in enumerate(items):
            size = 2 * len(item.split()) + 3
            for at in range(max(1, len(words) - size + 1)):
                held = set(runs(words[at : at + size])) & set(index.weights[i])
                overlaps = [len(x & held) / len(x) for x in (index.questions[i], index.answers[i])]
                if sum(index.weights[i][r] for r in held) >= 0.5 and min(overlaps) >= 0.5:
                    expected.add((d, i))
    found = find_benchmark_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 10 < len(expected) < 120
