"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column, schema: str, end: Column) -> Column:
    """``text`` parsed as ``schema``, NULL unless all of it is one JSON value.

    Spark's parser stops after the first value and ignores what follows.  So
    the text is parsed as the first of two elements of an array, and counts
    only if the second one is ``end``, a value of the same schema.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    expected = F.from_json(end, schema)
    return F.when((F.size(both) == 2) & (F.get(both, 1) == expected), F.get(both, 0))
