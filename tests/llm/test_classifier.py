"""The quality classifier: held-out accuracy, odd rows, and no way for other columns or labels to leak in."""

import random

import numpy as np
from odd_rows import corpus, frame
from pyspark.sql import functions as F

from marketlens.llm.classifier import PIECE, buckets, probability, quality_scores, train


def _texts(n, seed):
    """Made-up texts: good ones of plain words, bad ones with a mark after each word or one word over and over."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioubcdlmnrst", k=draw.randint(2, 7))) for _ in range(400)]
    for i in range(n):
        own = draw.choices(words, k=draw.randint(20, 60))
        kind = draw.choice("gggab")
        yield (i, " ".join(own) if kind == "g" else " ".join(w + "$$" for w in own) if kind == "a" else " ".join([own[0]] * len(own)), int(kind == "g"))


def test_learns_marks_and_repetition(spark):
    rows = spark.createDataFrame(list(_texts(1200, 1)), "doc_id long, text string, label int")
    model = train(rows.select("doc_id", "text"), rows.where("doc_id < 800").select("doc_id", "label"))
    scored = rows.where("doc_id >= 800").select("label", probability(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in scored]) > 0.95


def test_given_labels_are_predicted_on_held_out_documents(spark, sf001):
    scores = quality_scores(spark, sf001)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    joined = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    right, n = joined.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.9
    assert scores.where("score BETWEEN 0 AND 1").count() == scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows_and_same_model_each_time(spark):
    docs = frame(spark, corpus() + corpus()[3:6] + [(None, "no id", None, None, None, "r", 0, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(3, 1), (31, None), (None, 1)], "doc_id long, label int")
    model = train(docs, labels)
    assert np.array_equal(model, train(docs.repartition(5), labels))
    scores = docs.select(probability(F.col("text"), model)).collect()
    assert len(scores) == 64 and all(0 <= r[0] <= 1 for r in scores)


def test_without_labels_every_text_scores_a_half(spark):
    docs = frame(spark, corpus())
    model = train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r[0] for r in docs.select(probability(F.col("text"), model)).collect()} == {0.5}


def test_whole_texts_are_hashed():
    text = "word " * (PIECE // 2)
    assert sum(len(b) for b in buckets(text)) > 3 * len(text)
    assert [b.tolist() for b in buckets(None)] == [[0]]
