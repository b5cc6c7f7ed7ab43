"""Small made-up corpora with the rows that break things: nulls, empty and long texts, repeats, clashing columns."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # names that the operators use themselves
    T.StructField("row", T.StringType()), T.StructField("size", T.LongType()), T.StructField("kept", T.BooleanType()),
])


def corpus(n=60, seed=3):
    """Texts of a small vocabulary, with exact and near copies, null and empty ones, and one very long one."""
    draw = random.Random(seed)
    vocabulary = ["the", "Été", "on", "ÀB", "of", "straße", "data", "x1", "Mañana", "and", "line", "word"]
    texts = [None, "", " \t\n", "one", "ONE", "É", "é", "same\nline " * 30, "w" * 5000 + " end", "a b " * 4000]
    while len(texts) < n:
        if draw.random() < 0.3:
            texts.append(draw.choice(texts))
        else:
            lines = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 25))) for _ in range(draw.randint(1, 5))]
            texts.append("\n".join([*lines, draw.choice(["Shared footer", " shared FOOTER\t", ""])]))
    sources = [None, "web", "books", "Web", "é"]
    return [(i, t, None, "web" if i % 3 else sources[i % 5], None, "r", i, None) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return (text or "").encode().lower()
