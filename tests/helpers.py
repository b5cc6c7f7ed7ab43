import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def bars_frame(spark, highs, lows, closes, volumes, symbol="AAA/USDT", market="spot", opens=None, step_minutes=15):
    opens = opens or closes
    rows = [(symbol, market, T0 + dt.timedelta(minutes=step_minutes * i), float(o), float(h), float(l), float(c), float(v))
            for i, (o, h, l, c, v) in enumerate(zip(opens, highs, lows, closes, volumes))]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))
