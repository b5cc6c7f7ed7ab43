"""The panel continued bar by bar or in pieces equals the panel of the whole series."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.operators.recursions import cci

SERIES = ["symbol", "market"]


def _bars(spark, n, seed=4):
    draw = np.random.default_rng(seed)
    rows = []
    for symbol in ("A", "B"):
        close = np.round(20 + np.cumsum(draw.normal(0, 0.2, n)), 2)
        for i, c in enumerate(close.tolist()):
            rows.append((symbol, "spot", 1_770_000_000 + 900 * i, c, c + int(draw.integers(0, 9)) / 100, c - int(draw.integers(0, 9)) / 100, c, float(draw.integers(0, 50))))
    return spark.createDataFrame(rows, "symbol string, market string, s long, open double, high double, low double, close double, volume double") \
        .withColumn("ts", F.timestamp_seconds("s")).drop("s")


@pytest.mark.parametrize("price", [0.07, 1.3, 3.33])
def test_channel_index_is_missing_on_flat_prices(price):
    flat = np.full(40, price)
    assert np.isnan(cci(flat, flat, flat)).all()
    flat[-1] += 0.01
    assert not np.isnan(cci(flat, flat, flat)[-1])
