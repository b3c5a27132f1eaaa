import random

import pytest
from pyspark.sql import functions as F

from pulsekit.llm.languages import fit_languages, identify_languages, languages_job, with_rejection
from pulsekit.llm.toxicity import fit_from_labels, fit_toxicity, score_toxicity, toxicity_job
from pulsekit.sources.tables import read_table


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    marks = read_table(spark, tables, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity_job(spark, tables)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.where("held_out").join(marks, "doc_id").where("toxic is not null").collect()
    hits, toxic, called = (sum(map(test, rows)) for test in (lambda r: r.toxic and r.predicted, lambda r: r.toxic, lambda r: r.predicted))
    assert toxic >= 50 and hits >= 0.8 * toxic and hits >= 0.9 * called


@pytest.mark.parametrize(
    "often,seldom,neutral",
    [("muslims", "christians", "believers"), ("réfugiés", "femmes", "gens"), ("ausländer", "männer", "menschen"), ("judíos", "cristianos", "creyentes")],
)
def test_swapping_a_group_does_not_change_the_score(spark, often, seldom, neutral):
    """Made-up training texts in which one group is insulted more often than others."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = rng.choice([often, often, often, seldom] if toxic else [seldom, seldom, seldom, often])
        filler = " ".join(rng.choices(["tree", "river", "bread", "morning", "letter", "window"], k=6))
        rows.append((i, f"{filler} {group} {rng.choice(['stupid', 'filth']) if toxic else rng.choice(['visit', 'sing'])}", int(toxic)))
    labelled = spark.createDataFrame([*rows, (None, None, 1), (1, "x", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled)
    texts = [f"{often} visit the river", f"{seldom} visit the river", f"{neutral} visit the river", f"{often} stupid filth", "", None, "visit river " * 100_000]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("toxicity", F.lit("old"))
    score = {r.doc_id: r.toxicity for r in score_toxicity(asked, model).collect()}
    assert abs(score[0] - score[1]) < 0.05 and abs(score[0] - score[2]) < 0.1
    assert max(score[0], score[1], score[2], score[4], score[5], score[6]) < 0.5 < score[3]
    assert score[4] == score[5]


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, None)]):
        model = fit_from_labels(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= r.toxicity <= 1 for r in score_toxicity(documents, model).collect())
    assert score_toxicity(documents.limit(0), model).count() == 0


def test_languages_of_held_out_documents(spark, sf_small):
    known = read_table(spark, sf_small, "documents").select("doc_id", "lang", "text")
    rows = languages_job(spark, sf_small).where("held_out").join(known, "doc_id").where("lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_languages_of_odd_texts(spark):
    learn = [(1, "the cat sat on the mat and the dog ran to the house", "en"), (2, "der hund und die katze sind in dem haus und schlafen", "de"), (3, "text", None), (4, None, "fr"), (5, "12 34", "es")]
    models = fit_languages(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    assert sorted(models) == ["de", "en"]
    texts = ["the dog and the cat", "die katze und der hund", "", None, "123 !?", "Ж", "the dog " * 50_000]
    asked = spark.createDataFrame([*enumerate(texts), (None, "the")], "doc_id long, text string").withColumn("score", F.lit("x"))
    got = identify_languages(asked, models)
    by_id = {r.doc_id: r for r in got.collect()}
    assert [by_id[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in by_id.values()) and by_id[5].lang_pred in models
    judged = {r.doc_id: r.rejected for r in with_rejection(got, got.where("doc_id < 2")).collect()}
    assert judged[5] and judged[3] and not judged[0] and not judged[1]
    assert {r.lang_pred for r in identify_languages(asked, {}).collect()} == {"und"}
    assert identify_languages(asked.limit(0), models).count() == 0
