"""The alert text, and a scan that really sends an alert."""

import datetime as dt
import os
from marketlens.plans.scan import run_scan
from marketlens.schemas import ASSET_SECTORS, INSTRUMENTS, KLINES, NEWS_PULLS, SENT_ALERTS
from tests.helpers import T0

LONG_TEXT = """LONG signal, spot market: AAAUSDT, sector Storage
last 2.67, most volume near 2.50, RSI 31.2
model is 84.5% sure
take profit 3.21 (+20%)
stop loss 2.4075 (-10%)
recent news positive"""

SHORT_TEXT = """SHORT signal, futures market: BBBUSDT, sector Other
last 100.00, most volume near 97.13, RSI 75.0
model is 90.0% sure
take profit 70.0 (-30%)
stop loss 110.0 (+10%)
recent news neutral"""


def dips(spark, folder: str, cycles: int = 25) -> None:
    """Made up for the test: a price that slides from 100 to 95 over 16 bars, ends the slide on
    three times the volume and recovers within four bars, again and again; the last bar ends a slide."""
    rows = []
    for i in range(20 * cycles):
        phase = i % 20
        close = 95 + 1.25 * (phase + 1) if phase < 4 else 100 - (phase - 3) * 5 / 16
        at = T0 + dt.timedelta(minutes=15 * i)
        rows.append((i, "AAA/USDT", "spot", "15m", int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), close, close * 1.001, close * 0.999,
                     close, 300_000.0 if phase == 19 else 100_000.0, 10, True, at + dt.timedelta(minutes=15)))
    tables = {"klines": (rows, KLINES), "asset_sectors": ([("AAA", "Storage")], ASSET_SECTORS), "news_pulls": ([], NEWS_PULLS),
              "instruments": ([("AAA/USDT", "spot", "AAA", "USDT", True, None, 0.01, 0.1, T0)], INSTRUMENTS), "sent_alerts": ([], SENT_ALERTS)}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_an_alert_is_sent_once_and_remembered(spark, scratch):
    data, alerts = os.path.join(scratch, "data"), os.path.join(scratch, "alerts")
    dips(spark, data)
    first = run_scan(spark, data, alerts).first()
    assert first.side == "LONG" and first.message.startswith("LONG signal, spot market: AAAUSDT, sector Storage\nlast 95.00,")
    assert (first.tp > first.price) and first.sl == 85.5
    stored = [r.message for r in spark.read.parquet(alerts).collect()]
    assert stored == [first.message]
    # a late row makes the same bar the latest one again: no second alert
    again = run_scan(spark, data, alerts).first()
    assert again.side is None and again.message is None
    assert spark.read.parquet(alerts).count() == 1
    # the first scan run again sees no later alert, not even its own, and replaces what it wrote
    assert run_scan(spark, data, alerts, scan_id=0).first().side == "LONG"
    assert spark.read.parquet(alerts).count() == 1


def test_a_scan_without_catalogue_visits_the_fallback_pairs(spark, scratch):
    import shutil

    data, outage = os.path.join(scratch, "data"), os.path.join(scratch, "outage")
    dips(spark, data)
    shutil.copytree(data, outage, ignore=shutil.ignore_patterns("instruments.parquet"))
    assert [r.symbol for r in run_scan(spark, outage, os.path.join(scratch, "alerts")).collect()] == ["AAA/USDT"]
