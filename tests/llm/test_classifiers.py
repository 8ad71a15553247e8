import os

from pyspark.sql import functions as F

from caudal.llm.language_id import document_languages, has_letter, identify_languages
from caudal.llm.toxicity import Matcher, document_toxicity, score_toxicity


def test_held_out_languages_are_named(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_texts_without_letters_and_without_anything_to_learn_from(spark):
    # Made-up texts in two invented languages.
    rows = [(i, "abba baab " * 9, "x") for i in range(20)] + [(20 + i, "éoui ouié " * 9, "y") for i in range(20)]
    rows += [(50, None, None), (51, "12 34 !", None), (52, "", "x"), (53, "Ouié éoui", None), (None, "abba", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = {r.doc_id: r for r in identify_languages(docs, F.lit(True)).collect()}
    assert [found[i].lang_pred for i in (50, 51, 52, 53, None)] == ["und", "und", "und", "y", "x"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    far = identify_languages(docs, F.lit(True), min_similarity=1.1).collect()
    assert {r.lang_pred for r in far} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).collect() == []


def test_texts_far_from_all_languages_are_rejected(spark):
    rows = [(i, f"the river runs through the old town {i}", "en") for i in range(20)] + [(99, "Какая река самая длинная", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert found == {i: "en" for i in range(20)} | {99: "und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(True), min_similarity=0.0).collect()} == {"en"}


def test_automaton_accepts_one_edit_and_no_more():
    matcher = Matcher({"clown": 2.0, "clowns": 1.0, "bad": 1.0})
    assert matcher.match("clown") == ("clown", True)
    assert [matcher.match(w) for w in ("clwn", "klown", "cloown", "lown", "clownx")] == [("clown", False)] * 5
    assert [matcher.match(w) for w in ("clw", "kloown", "bat", "ba", "", "crown" * 3)] == [None] * 6
    assert matcher.match("bad") == ("bad", True)


def test_held_out_toxic_documents_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).join(truth, "doc_id").where("held_out").select("toxic", "predicted").toPandas()
    toxic, clean = rows[rows.toxic == 1], rows[rows.toxic == 0]
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.01


def test_quotation_weighs_less_than_abuse(spark):
    # Made-up texts; "clown" stands for any abusive word.
    rows = [(i, "you are a clown and a clown", 1) for i in range(30)] + [(30 + i, "a fine day at the sea", 0) for i in range(30)]
    rows += [(60 + i, 'the report said "clown" in its title', 0) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(90, None), (91, ""), (92, "you clownn"), (93, 'he wrote "clown" there'), (None, "you clown")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert found[None].predicted == 1 and found[93].predicted == 0 and found[90].predicted == 0
    assert found[92].score > found[91].score == found[90].score
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_only_words_inside_a_quotation_are_quoted():
    matcher = Matcher({"scumbag": 2.0})
    exact, quoted = (lambda text: matcher.features(text)[0]), (lambda text: matcher.features(text)[2])
    for text in ('"fine" he went scumbag and left "good"', 'one "a b\nscumbag here" more', "scumbag"):
        assert exact(text) > 0 == quoted(text)
    for text in ('they heard "a scumbag he is" there', "„scumbag“ stand da", "«un scumbag» là"):
        assert quoted(text) > 0 == exact(text)


def test_numerals_are_no_letters():
    assert [has_letter(x) for x in ("½ 12 ²_", "½ é", "٣", "漢", "")] == [False, True, False, True, False]
