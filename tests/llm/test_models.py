"""Held-out accuracy of the trained models."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.llm.language import train_language_model
from cohortkit.llm.queries import document_languages, document_toxicity
from cohortkit.llm.toxicity import counterfactual, train_toxicity_model


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, sf001):
    model = train_language_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = spark.createDataFrame([(None,), ("",), ("12 :-)",), ("the " * 400_000,)], "text string")
    assert [r[0] for r in rows.select(model.predict(F.col("text"))["lang"]).collect()] == ["und", "und", "und", "en"]
    assert [r[0] for r in rows.select(model.accepts(F.col("text"))).collect()] == [False, False, False, True]
    nothing = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert rows.select(nothing.predict(F.col("text"))["lang"]).distinct().count() == 1


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert held[held.predicted == 1].toxic.mean() > 0.9
    assert held[held.toxic == 1].score.mean() > 3 * held[held.toxic == 0].score.mean()


def test_swapped_identity_terms_keep_the_score(spark):
    # made-up sentences in which one group is mentioned in toxic texts only
    rows = [(i, f"those muslims are idiots number{i}" if i % 2 else f"a calm day by the sea number{i}", i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([("we met muslims there",), ("we met christians there",)], "text string")
    gaps = []
    for fairness in (0.0, 10.0):
        model = train_toxicity_model(docs, docs, fairness=fairness)
        a, b = (r[0] for r in neutral.select(model.score(F.col("text"))).collect())
        gaps.append(abs(a - b))
    assert gaps[1] < gaps[0] / 2


def test_counterfactuals_stay_in_their_language():
    assert counterfactual("Les Musulmans et une femme") == "Les chrétiens et une homme"
    assert counterfactual("die Flüchtlinge") == "die ausländer"
    assert counterfactual("dos mujeres") == "dos hombres"
    assert counterfactual("a calm day") is None
