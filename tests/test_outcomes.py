"""Alert outcomes against a brute-force walk over the bars."""

import datetime as dt

from marketlens.operators.bars import with_position
from marketlens.operators.outcomes import alert_outcomes
from marketlens.schemas import SENT_ALERTS
from tests.helpers import T0, bars_frame


def brute(bars, alert):
    later = [b for b in bars if alert["sent_at"] <= b[0] < alert["sent_at"] + dt.timedelta(hours=4)]
    for k, (ts, high, low) in enumerate(later):
        if alert["side"] == "LONG":
            tp, sl = high >= alert["tp"], low <= alert["sl"]
        else:
            tp, sl = low <= alert["tp"], high >= alert["sl"]
        if sl:
            return "sl", ts, k + 1
        if tp:
            return "tp", ts, k + 1
    return "open", None, None


def test_outcomes_match_brute_force(spark):
    highs = [101, 102, 103, 104, 111, 100, 99, 98, 97, 120] + [100] * 20
    lows = [99, 100, 101, 100, 95, 89, 90, 91, 80, 99] + [95] * 20
    closes = [100] * 30
    b = bars_frame(spark, highs, lows, closes, [1] * 30, symbol="AAA/USDT", market="spot")
    step = dt.timedelta(minutes=15)
    # made up for the test: alerts at, between and after bars, both sides
    alerts = [
        (1, "AAA", "spot", T0, "LONG", 100.0, 110.0, 90.0, "m"),              # tp at bar 4
        (2, "AAA", "spot", T0 + step * 4, "LONG", 100.0, 110.0, 96.0, "m"),   # both in bar 4: stop first
        (3, "AAA", "spot", T0 + step * 5 - dt.timedelta(minutes=1), "SHORT", 100.0, 85.0, 112.0, "m"),  # tp at 8
        (4, "AAA", "spot", T0 + step * 12, "LONG", 100.0, 130.0, 50.0, "m"),  # open
        (5, "AAA", "spot", T0 + step * 40, "LONG", 100.0, 130.0, 50.0, "m"),  # no bars after it
        # its first bar opens more than four hours later, at a price that would be a profit
        (7, "AAA", "spot", T0 - dt.timedelta(hours=5), "LONG", 100.0, 100.5, 50.0, "m"),
        (6, "AAA", "futures", T0, "LONG", 100.0, 130.0, 50.0, "m"),           # no such series
    ]
    got = {r.alert_id: r for r in alert_outcomes(with_position(b), spark.createDataFrame(alerts, SENT_ALERTS)).collect()}
    rows = [(T0 + step * k, float(h), float(l)) for k, (h, l) in enumerate(zip(highs, lows))]
    for a in alerts:
        d = dict(zip(["alert_id", "base", "market", "sent_at", "side", "price", "tp", "sl"], a))
        series = rows if d["market"] == "spot" else []
        outcome, exit_ts, held = brute(series, d)
        r = got[d["alert_id"]]
        assert (r.outcome, r.exit_ts, r.bars_held) == (outcome, exit_ts, held), (d["alert_id"], r)
