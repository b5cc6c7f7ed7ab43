"""Declared schemas of the input tables and of the typed tables we write."""

from pyspark.sql import types as T

KLINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

KLINE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("requested_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("min_qty", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
])

ASSET_SECTORS = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("sector", T.StringType()),
])

NEWS_PULLS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SENT_ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tp", T.DoubleType()),
    T.StructField("sl", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

KLINE_ARCHIVES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("content", T.StringType()),
])

# The alert table a scan appends to: the stored-alert columns plus the scan
# (or micro-batch) that sent the alert, which is also its partition.
ALERT_TABLE = T.StructType(list(SENT_ALERTS.fields) + [T.StructField("scan_id", T.LongType())])

TABLES = {
    "klines": KLINES,
    "kline_pages": KLINE_PAGES,
    "instruments": INSTRUMENTS,
    "asset_sectors": ASSET_SECTORS,
    "news_pulls": NEWS_PULLS,
    "sent_alerts": SENT_ALERTS,
    "kline_archives": KLINE_ARCHIVES,
}

# The body of a stored news response: only the fields the sentiment and
# post steps read.  Anything that does not parse to an object with a
# 'results' array leaves 'results' NULL.
NEWS_BODY = "struct<results: array<string>>"
NEWS_POST = "struct<id: bigint, kind: string, title: string, published_at: string>"

# A REST candle page: an array of rows, every cell kept as text so that
# numbers sent as JSON strings and real JSON numbers decode the same way.
PAGE_PAYLOAD = "array<array<string>>"

# The fifteen model inputs, in the order the model sees them.
FEATURES = [
    "rsi", "macd", "ema9", "ema21", "ema50", "cci", "adx", "mfi", "obv",
    "bb_high", "bb_low", "atr", "roc", "vol_ratio", "hour",
]

# Every indicator column of the panel, in output order.
INDICATORS = [
    "rsi", "macd", "ema9", "ema21", "ema50", "cci", "adx", "mfi", "obv",
    "bb_high", "bb_low", "atr", "roc", "volume_ma", "vol_ratio",
]
