"""The eight-bar worked example: every length 3, MACD = EMA-2 minus EMA-3."""

from marketlens.operators.indicators import Lengths, indicator_panel
from tests.helpers import bars_frame, close_to

HIGH = [11, 12, 13, 12, 14, 14, 13, 16]
LOW = [9, 10, 11, 10, 11, 12, 10, 12]
CLOSE = [10, 11, 12, 11, 13, 13, 11, 15]
VOLUME = [100, 200, 150, 300, 250, 100, 400, 500]
N = None
EXPECTED = {
    "ema9": [N, N, 11.25, 11.125, 12.0625, 12.53125, 11.765625, 13.382812],
    "macd": [N, N, 0.305556, 0.060185, 0.332562, 0.267104, -0.166174, 0.483671],
    "rsi": [N, N, 100, 52.631579, 80.434783, 80.434783, 34.660422, 75.865052],
    "cci": [N, N, 100, -50, 87.5, 63.636364, -100, 92.857143],
    "mfi": [N, N, 100, 54.794521, 60.080645, 57.51073, 49.62963, 65.128205],
    "obv": [100, 300, 450, 150, 400, 500, 100, 600],
    "bb_high": [N, N, 12.632993, 12.276142, 13.632993, 14.218951, 14.218951, 16.265986],
    "bb_low": [N, N, 9.367007, 10.390524, 10.367007, 10.447715, 10.447715, 9.734014],
    "atr": [0, 0, 2, 2, 2.333333, 2.222222, 2.481481, 3.320988],
    "adx": [0, 0, 0, 0, 0, 55.555556, 44.22658, 44.324058],
    "roc": [N, N, N, 0.1, 0.181818, 0.083333, 0, 0.153846],
    "vol_ratio": [N, N, 1, 1.384615, 1.071429, 0.461538, 1.6, 1.5],
}
THREE = Lengths(rsi=3, macd_fast=2, macd_slow=3, ema=(3, 3, 3), cci=3, adx=3, mfi=3,
                bollinger=3, atr=3, roc=3, volume_ma=3)


def test_worked_example(spark):
    bars = bars_frame(spark, HIGH, LOW, CLOSE, VOLUME)
    rows = indicator_panel(bars, n=THREE).orderBy("ts").collect()
    assert len(rows) == 8
    for name, expected in EXPECTED.items():
        got = [r[name] for r in rows]
        for i, (g, e) in enumerate(zip(got, expected)):
            assert close_to(g, e, 1e-5), (name, i, g, e)


def test_hour_is_utc(spark):
    bars = bars_frame(spark, HIGH, LOW, CLOSE, VOLUME, step_minutes=60)
    hours = [r["hour"] for r in indicator_panel(bars, n=THREE).orderBy("ts").collect()]
    assert hours == list(range(8))
