"""Stages of the corpus pipeline on rows made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, rows):
    """Documents from ``(doc_id, text, lang)``."""
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], SCHEMA).repartition(3)


def test_texts_in_unknown_languages_go(spark):
    rng = random.Random(4)
    words = {
        "de": "der die und nicht ein schön Haus Straße wird auch über mit sich".split(),
        "en": "the and of with this that house street would also over which".split(),
    }

    def text(lang, n):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    known = [(i, text(lang, rng.choice([6, 60])), lang) for i, lang in enumerate(["de", "en"] * 150)]
    unlabelled = [(1000, text("en", 8), None), (1001, text("de", 50), None)]
    foreign = [(2000, "Привет, как у вас дела сегодня", None), (2001, "这是一个很短的句子", "en"), (2002, "Zażółć gęślą jaźń, proszę państwa", None), (2003, "123", "en")]
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, table(spark, known + unlabelled + foreign), "").collect()}
    assert kept == {i: lang for i, _, lang in known} | {1000: "en", 1001: "de"}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_copy_stays_whatever_the_ids(spark, stage):
    texts = {c: " ".join(f"{c}{i}" for i in range(20)) for c in "abcd"}
    rows = [(7, "a"), (7, "a"), (None, "b"), (None, "b"), (3, "c"), (5, "c"), (5, "d"), (None, "c")]
    kept = stage(spark, table(spark, [(i, texts[c], "en") for i, c in rows]), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 7), ("b", None), ("c", 3), ("d", 5)]


def test_poor_texts_go_whatever_their_ids(spark, tmp_path):
    rng = random.Random(8)
    good = [" ".join(rng.choice("the house of my friend would also stand over there".split()) for _ in range(40)) + "." for _ in range(80)]
    poor = ["".join(rng.choice("#$%&*|0123456789") for _ in range(200)) for _ in range(80)]
    rows = [(i, text, "en") for i, text in enumerate(good + poor)]
    labels = [(i, int(i < 80)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(500, good[0], "en"), (500, poor[0], "en"), (None, good[1], "en"), (None, poor[1], "en")]
    kept = corpus_pipeline.keep_good(spark, table(spark, rows + odd), str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted([*good, good[0], good[1]])


def test_quality_stage_stores_no_texts(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stored, materialize = [], corpus_pipeline.materialize
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df, tag: stored.extend(df.columns) or materialize(df, tag))
    corpus_pipeline.keep_good(spark, table(spark, [(i, f"made up text {i}", "en") for i in range(40)]), str(tmp_path)).collect()
    assert stored and "text" not in stored
