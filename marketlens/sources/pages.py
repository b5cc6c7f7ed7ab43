"""Stored REST candle pages: validation, decoding and supersession.

A page is usable when its status is 200 and its payload is a JSON array
of rows of exactly six cells, each a JSON number, a text that reads fully
as a decimal number, or null.  One unusable status-200 page rejects its
whole series (symbol, market, interval); other series are unaffected.
Pages with another status are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.json import whole_json
from marketlens.schemas import PAGE_PAYLOAD

PAGE_SERIES = ["symbol", "market", "interval"]
# A number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; no spaces.
NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
CELLS = 6


def payload_rows(payload: str = "payload") -> Column:
    """Payload parsed to rows of cell texts; NULL when it is not one whole array of arrays."""
    return whole_json(F.col(payload), PAGE_PAYLOAD, F.lit('[["end of payload"]]'))


def _good_cell(c: Column) -> Column:
    return c.isNull() | c.rlike(NUMBER_TEXT)


def _good_row(r: Column) -> Column:
    return r.isNotNull() & (F.size(r) == CELLS) & F.forall(r, _good_cell)


def rows_usable(rows: Column) -> Column:
    """Every row has six cells and every cell is a number or null."""
    return F.coalesce(rows.isNotNull() & F.forall(rows, _good_row), F.lit(False))


def classify(pages: DataFrame) -> DataFrame:
    """Pages with ``rows`` (parsed) and ``bad`` (status 200 but unusable)."""
    parsed = pages.withColumn("rows", payload_rows())
    return parsed.withColumn("bad", (F.col("status") == 200) & ~rows_usable(F.col("rows")))


def rejects(pages: DataFrame) -> DataFrame:
    """Series with at least one unusable status-200 page."""
    c = classify(pages)
    agg = c.groupBy(*PAGE_SERIES).agg(
        F.sum(F.col("bad").cast("long")).alias("bad_pages"),
        F.min(F.when(F.col("bad"), F.col("fetched_at"))).alias("first_bad_at"),
        F.count("*").alias("pages"))
    return agg.where(F.col("bad_pages") > 0)


def _num(cell: Column) -> Column:
    return cell.try_cast("double")


def decode(pages: DataFrame) -> DataFrame:
    """Typed candles of every series without a rejected page.

    Per (series, ts) the candle of the latest page wins (ties: greatest
    page_id); candles with a null cell are dropped after that.
    """
    c = classify(pages)
    bad_series = c.where(F.col("bad")).select(*PAGE_SERIES).distinct()
    usable = (c.where(F.col("status") == 200)
              .join(bad_series, PAGE_SERIES, "left_anti")
              .select(*PAGE_SERIES, "page_id", "fetched_at", F.explode("rows").alias("cell")))
    typed = usable.select(
        *PAGE_SERIES, "page_id", "fetched_at",
        F.timestamp_millis(_num(F.get("cell", 0)).cast("long")).alias("ts"),
        *[_num(F.get("cell", k)).alias(name) for k, name in
          enumerate(["open", "high", "low", "close", "volume"], start=1)],
        F.exists("cell", lambda x: x.isNull()).alias("_has_null"))
    pick = F.max_by(F.struct("page_id", "fetched_at", "open", "high", "low", "close", "volume", "_has_null"),
                    F.struct("fetched_at", "page_id"))
    best = typed.groupBy(*PAGE_SERIES, "ts").agg(pick.alias("_w")).select(*PAGE_SERIES, "ts", "_w.*")
    return best.where(~F.col("_has_null")).select(*PAGE_SERIES, "ts", "open", "high", "low", "close", "volume",
                                                  "page_id", "fetched_at")
