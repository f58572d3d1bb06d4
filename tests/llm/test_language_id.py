"""Held-out accuracy, and texts in no language."""

from __future__ import annotations

import random

from leadlane.llm import language_id as li
from leadlane.sources.tables import read_table

WORDS = {"aa": ["thing", "other", "with", "east"], "bb": ["être", "leçon", "août", "que"], "cc": ["über", "schön", "zeit", "ach"]}


def test_predicts_texts_it_has_not_seen(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=12)), lang) for i, lang in enumerate([*WORDS] * 60)]
    rows += [(900, None, "aa"), (901, "no label", None), (902, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = li.fit_language_model(docs.where("doc_id % 2 = 0 or doc_id >= 900"))
    tests = docs.where("doc_id % 2 = 1 and doc_id < 900")
    found = li.identify_languages(tests, model).collect()
    assert len(found) == 90 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)


def test_texts_without_letters_are_unknown(spark):
    rows = [(1, None), (2, ""), (3, "12 34 ?!"), (4, "schön über zeit")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as score_note", "7 as score")
    known = spark.createDataFrame([("schön über", "cc"), ("être que", "bb")] * 20, "text string, lang string")
    found = {r.doc_id: r for r in li.identify_languages(docs, li.fit_language_model(known)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[2].score == 0
    assert found[4].lang_pred == "cc" and found[4].score_note == "kept"
    empty = li.fit_language_model(known.limit(0))
    assert {r.lang_pred for r in li.identify_languages(docs, empty).collect()} == {"und"}


def test_held_out_accuracy_on_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = li.fit_language_model(docs.where("doc_id % 3 <> 1"))
    found = li.identify_languages(docs.where("doc_id % 3 = 1"), model)
    right, all_rows = found.selectExpr("avg(int(lang_pred = lang))", "count(*)").first()
    assert right > 0.95 and all_rows > 300


def test_a_language_of_many_copies_is_learned(spark):
    draw = random.Random(3)
    rows = [(" ".join(draw.choices(WORDS["aa"], k=12)), "aa") for _ in range(3000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for lang in ("bb", "cc"):
        one = spark.range(4000).selectExpr(f"'{' '.join(WORDS[lang] * 3)}' as text", f"'{lang}' as lang")
        docs = docs.union(one)
    model = li.fit_language_model(docs, sample_rows=900)
    tests = spark.createDataFrame([(" ".join(WORDS[lang]), lang) for lang in WORDS], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in li.identify_languages(tests, model).collect())


def test_without_labels_the_corpus_keeps_all_documents(spark):
    from leadlane.llm.jobs import keep_known_languages

    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(9)], "doc_id long, text string, lang string")
    assert keep_known_languages(spark, docs, "").count() == 9
