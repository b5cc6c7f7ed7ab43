"""Time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_day(ts: str) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("long")
