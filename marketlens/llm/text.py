"""What every corpus operator means by a word, by lower case and by a row."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@F.arrow_udf(T.StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """Lower-case A to Z and leave every other character as it is."""
    return pc.ascii_lower(text)


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """The named columns beside ``row``, a struct of all input columns, so that
    no column an operator adds can clash with one that the table already has."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[c.alias(k) for k, c in columns.items()])
