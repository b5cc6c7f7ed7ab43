"""The scan: latest-bar verdicts per series, and the every-bar rule jobs.

A scan takes the watchlist pairs, cuts each series to its lookback,
gates on history, liquidity and cooldown, finds levels and the point of
control, fits a model per surviving series, scores its latest complete
feature row, adjusts by news mood, applies the entry rules and renders an
alert.  All series run in the same jobs, keyed by (symbol, market).

Run as a scheduled job::

    python -m marketlens.plans.scan --data-dir DIR --alerts ALERT_TABLE --scan-id N

Each run appends its sent alerts to the alert table under its own scan id
(a retried scan replaces its partition) and reads the table back as the
cooldown state, so a restarted scan remembers every earlier alert.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.symbols import pair_base
from marketlens.operators.alerts import with_message
from marketlens.operators.bars import ANALYSE_MIN_BARS, by_series, recent_candles
from marketlens.operators.cooldown import allowed, gate, state_restore
from marketlens.operators.indicators import feature_rows, indicator_panel
from marketlens.operators.levels import near_any
from marketlens.operators.model import score, train_models
from marketlens.operators.sentiment import boost, news_sentiment
from marketlens.operators.signals import entry_side, signal_panel, with_trade_levels
from marketlens.operators.snapshot import latest_snapshot_frame
from marketlens.operators.universe import scan_universe, usdt_series, with_sector
from marketlens.plans.candles import HISTORY_GATE_SQL, LIQUIDITY_GATE_SQL, VOLUME_24H_SQL
from marketlens.plans.common import bars, readable_catalogue, table
from marketlens.plans.indicators import FEATURE_TABLE_SQL, INDICATOR_PANEL_SQL
from marketlens.plans.levels import LEVELS_ASOF_SQL, NEAR_LEVEL_SQL, POINT_OF_CONTROL_SQL
from marketlens.plans.model import model_inputs
from marketlens.schemas import ALERT_TABLE, INDICATORS, SENT_ALERTS
from marketlens.session import materialize, run_dir, work_dir
from marketlens.sinks.tables import exists, replace_partition
from marketlens.sources.klines import CLEAN_BARS_SQL, POSITIONED_BARS_SQL, clean_bars

SERIES = ["symbol", "market"]
KEY = ["base", "market"]


# ---------------------------------------------------------------- snapshots

def latest_snapshot_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar's price, RSI and volume ratio, and the latest complete feature row's time."""
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*INDICATORS, "hour"]])
    last = indicator_panel(bars(spark, data_dir)).groupBy(*SERIES).agg(
        F.max_by(F.struct("ts", F.col("close").alias("price"), "rsi", "vol_ratio"), "ts").alias("_l"),
        F.max(F.when(complete, F.col("ts"))).alias("feature_ts"))
    return last.select(*SERIES, "_l.ts", "_l.price", "_l.rsi", "_l.vol_ratio", "feature_ts")


def liquid_pair_snapshot_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For liquid USDT pairs with enough history: latest price, sector, 24h
    volume, volume ratio, point of control and nearness to levels."""
    cut = recent_candles(by_series(usdt_series(bars(spark, data_dir))), 3000).drop("i", "age")
    snap = latest_snapshot_frame(cut, min_bars=ANALYSE_MIN_BARS, partitioned=True)
    liquid = snap.where(F.col("vol_24h") >= F.lit(5_000_000.0)).withColumn("base", pair_base())
    out = with_sector(liquid, table(spark, data_dir, "asset_sectors"))
    return out.select(*SERIES, "ts", "price", "sector", "vol_24h", "vol_ratio", "poc",
                      near_any(F.col("price"), F.col("supports")).alias("near_support"),
                      near_any(F.col("price"), F.col("resistances")).alias("near_resistance"))


# ---------------------------------------------------------------- every-bar rules

def entry_candidates(clean: DataFrame) -> DataFrame:
    """Clean bars past the history and liquidity gates that meet every entry
    condition except model confidence."""
    panel = signal_panel(clean)
    gated = panel.where((F.col("i") >= ANALYSE_MIN_BARS - 1) & (F.col("vol_24h") >= F.lit(5_000_000.0)))
    return (gated.withColumn("candidate", entry_side()).where(F.col("candidate").isNotNull())
            .select(*SERIES, "ts", "candidate", "price", "rsi", "vol_ratio"))


def signal_candidate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars past the history and liquidity gates that meet every entry
    condition except model confidence."""
    return entry_candidates(bars(spark, data_dir))


def cooldown_gate_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each USDT-series bar against the last alert sent for its (base, market)."""
    b = usdt_series(bars(spark, data_dir))
    return gate(b, table(spark, data_dir, "sent_alerts")).select(*SERIES, "ts", "price", "last_ts", "allowed")


def signal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooldown state per (base, market) rebuilt from the alerts already sent."""
    return state_restore(table(spark, data_dir, "sent_alerts")).select(
        "base", "market", "last_price", "last_tp", "last_sl", "last_ts", "side")


_BASE = "CASE WHEN strpos(symbol, '/') > 0 THEN split_part(symbol, '/', 1) ELSE left(symbol, length(symbol) - 4) END"
_USDT = "CASE WHEN market = 'spot' THEN suffix(symbol, '/USDT') ELSE suffix(symbol, 'USDT') END"

LATEST_SNAPSHOT_SQL = f"""
WITH p AS ({INDICATOR_PANEL_SQL}),
last AS (SELECT symbol, market, max(ts) AS ts FROM p GROUP BY ALL),
f AS (SELECT symbol, market, max(ts) AS feature_ts FROM ({FEATURE_TABLE_SQL}) GROUP BY ALL)
SELECT p.symbol, p.market, p.ts, p.close AS price, p.rsi, p.vol_ratio, f.feature_ts
FROM p JOIN last USING (symbol, market, ts) LEFT JOIN f USING (symbol, market)
"""

LIQUID_PAIR_SNAPSHOT_SQL = f"""
WITH v AS (SELECT symbol, market, ts, vol_ratio FROM ({INDICATOR_PANEL_SQL}))
SELECT n.symbol, n.market, n.ts, n.price, coalesce(s.sector, 'Other') AS sector, l.vol_24h, v.vol_ratio, p.poc,
       n.near_support, n.near_resistance
FROM ({NEAR_LEVEL_SQL}) n
JOIN ({HISTORY_GATE_SQL}) h USING (symbol, market)
JOIN (SELECT symbol, market, vol_24h, liquid FROM ({LIQUIDITY_GATE_SQL})) l USING (symbol, market)
JOIN ({POINT_OF_CONTROL_SQL}) p USING (symbol, market)
JOIN v ON v.symbol = n.symbol AND v.market = n.market AND v.ts = n.ts
LEFT JOIN asset_sectors s ON s.base = {_BASE.replace('symbol', 'n.symbol')}
WHERE h.analysed AND l.liquid AND {_USDT.replace('symbol', 'n.symbol').replace('market', 'n.market')}
"""

SIGNAL_CANDIDATES_SQL = f"""
SELECT symbol, market, ts, candidate, price, rsi, vol_ratio FROM (
  SELECT p.symbol, p.market, p.ts, p.close AS price, p.rsi, p.vol_ratio, q.i, v.vol_24h,
    CASE WHEN len(list_filter(l.supports, lambda x: abs(p.close - x) / x <= 0.005)) > 0
              AND p.rsi < 35 AND p.vol_ratio > 1.5 THEN 'LONG'
         WHEN len(list_filter(l.resistances, lambda x: abs(p.close - x) / x <= 0.005)) > 0
              AND p.rsi > 70 AND p.vol_ratio > 1.5 THEN 'SHORT' END AS candidate
  FROM ({INDICATOR_PANEL_SQL}) p
  JOIN ({POSITIONED_BARS_SQL}) q USING (symbol, market, ts)
  JOIN ({VOLUME_24H_SQL}) v USING (symbol, market, ts)
  JOIN ({LEVELS_ASOF_SQL}) l USING (symbol, market, ts))
WHERE i >= 199 AND vol_24h >= 5000000 AND candidate IS NOT NULL
"""

COOLDOWN_GATE_SQL = f"""
WITH b AS (SELECT symbol, market, ts, close AS price, {_BASE} AS base FROM ({CLEAN_BARS_SQL}) WHERE {_USDT}),
m AS (
  SELECT b.*, a.sent_at::TIMESTAMP AS last_ts, a.price AS last_price, a.tp AS last_tp, a.sl AS last_sl,
         row_number() OVER (PARTITION BY b.symbol, b.market, b.ts ORDER BY a.sent_at DESC, a.alert_id DESC) AS rn
  FROM b JOIN sent_alerts a ON a.base = b.base AND a.market = b.market AND a.sent_at::TIMESTAMP <= b.ts
)
SELECT symbol, market, ts, price, last_ts,
  ts - last_ts > INTERVAL 4 HOUR OR price > last_tp OR price < last_sl
    OR abs(price - last_price) / last_price >= 0.03 AS allowed
FROM m WHERE rn = 1
"""

SIGNAL_STATE_RESTORE_SQL = """
SELECT base, market, price AS last_price, tp AS last_tp, sl AS last_sl, sent_at::TIMESTAMP AS last_ts, side
FROM (SELECT *, row_number() OVER (PARTITION BY base, market ORDER BY sent_at DESC, alert_id DESC) AS rn
      FROM sent_alerts) WHERE rn = 1
"""


# ---------------------------------------------------------------- latest-bar scan

VERDICT_COLUMNS = ["symbol", "market", "base", "sector", "ts", "price", "vol_24h", "liquid", "poc",
                   "near_support", "near_resistance", "rsi", "vol_ratio", "allowed", "sentiment", "proba",
                   "side", "tp", "sl", "message"]


def scan(klines: DataFrame, instruments: DataFrame | None, sectors: DataFrame, news: DataFrame,
         alerts: DataFrame, lookback: int = 3000) -> DataFrame:
    """One verdict per universe series with enough history, at its latest bar,
    from the raw feed."""
    return scan_bars(clean_bars(klines), instruments, sectors, news, alerts, lookback)


def scan_bars(clean: DataFrame, instruments: DataFrame | None, sectors: DataFrame, news: DataFrame,
              alerts: DataFrame, lookback: int = 3000) -> DataFrame:
    """One verdict per universe series with enough history, at its latest bar.

    ``clean`` holds clean bars (symbol, market, ts, OHLCV); ``alerts`` the
    alerts sent so far (sent_alerts columns); ``instruments`` is None when the
    catalogue cannot be read, and the fallback universe is scanned.  The model
    is fitted only for series that pass the liquidity and cooldown gates.  A
    bar that is not newer than the last alert gives no alert again.  The
    lookback feeds several branches, so it is written once to the work folder.
    """
    universe = scan_universe(instruments, sectors)
    watched = by_series(clean.join(universe.select(*SERIES), SERIES, "left_semi"))
    cut = recent_candles(watched, lookback)
    enough = (cut.withColumn("_n", F.count("*").over(Window.partitionBy(*SERIES)))
              .where(F.col("_n") >= ANALYSE_MIN_BARS).drop("_n", "i", "age"))
    # the panel feeds the snapshot, the training rows and the rows to score
    panel = materialize(indicator_panel(enough, partitioned=True), "scan_panel")
    snap = latest_snapshot_frame(panel, carry=("rsi",))
    state = state_restore(alerts)
    mood = news_sentiment(news).select("base", "sentiment")
    verdict = (snap.join(universe, SERIES)
               .join(state.select(*KEY, "last_price", "last_tp", "last_sl", "last_ts"), KEY, "left")
               .join(mood, "base", "left")
               .withColumn("sentiment", F.coalesce("sentiment", F.lit(0.0)))
               .withColumn("liquid", F.col("vol_24h") >= F.lit(5_000_000.0))
               .withColumn("allowed", allowed())
               .withColumn("near_support", near_any(F.col("price"), F.col("supports")))
               .withColumn("near_resistance", near_any(F.col("price"), F.col("resistances"))))
    verdict = materialize(verdict, "scan_verdicts")
    # cheap gates first: only liquid series out of cooldown get a model
    gated = verdict.where(F.col("liquid") & F.col("allowed")).select(*SERIES)
    features = feature_rows(panel).join(gated, SERIES, "left_semi")
    inputs = model_inputs(features)
    models = train_models(inputs)
    scored = score(inputs.where(F.col("role") == "score").select(*SERIES, "scaled"), models) \
        .select(*SERIES, F.col("proba").alias("_raw"))
    decided = (verdict.join(scored, SERIES, "left")
               .withColumn("proba", F.when(F.col("liquid") & F.col("allowed"),
                                           boost(F.col("_raw"), F.col("sentiment"))))
               .withColumn("side", F.when(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")),
                                          entry_side(F.col("proba")))))
    levels = with_trade_levels(decided, "proba")
    levels = (levels.withColumn("tp", F.when(F.col("side").isNotNull(), F.col("tp")))
              .withColumn("sl", F.when(F.col("side").isNotNull(), F.col("sl"))))
    rendered = with_message(levels, "proba")
    return rendered.withColumn("message", F.when(F.col("side").isNotNull(), F.col("message"))) \
        .select(*VERDICT_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str, catalogue_dir: str | None = None):
    return (table(spark, data_dir, "klines"), readable_catalogue(spark, catalogue_dir or data_dir),
            table(spark, data_dir, "asset_sectors"), table(spark, data_dir, "news_pulls"),
            table(spark, data_dir, "sent_alerts"))


def market_scan_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled scan over the whole universe from the stored tables:
    cooldown state restored from the alerts already sent, sent alerts
    appended to a fresh alert table in the work folder, verdicts returned."""
    return run_scan(spark, data_dir, run_dir(spark, "alert_table"), scan_id=0)


def pair_analysis_verdict(spark: SparkSession, data_dir: str, symbol: str, market: str,
                          alert_table: str | None = None, scan_id: int | None = None) -> DataFrame:
    """The scan's verdict for one pair alone: every input is cut to that pair
    (its symbol, its base) before anything else, so other pairs' data cannot
    change the result and the filters reach the Parquet scans.  A sent alert
    is appended to ``alert_table`` (a fresh one when not given)."""
    return run_scan(spark, data_dir, alert_table or run_dir(spark, "alert_table"), scan_id, symbol, market)


def alerts_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """Sent alerts of a scan, with the columns of sent_alerts."""
    sent = verdicts.where(F.col("side").isNotNull())
    alert_id = F.xxhash64("base", "market", "ts").cast("long")
    return sent.select(alert_id.alias("alert_id"), "base", "market", F.col("ts").alias("sent_at"), "side",
                       "price", "tp", "sl", "message")


def sent_before(spark: SparkSession, alert_table: str, scan_id: int) -> DataFrame:
    """Alerts that scans before ``scan_id`` wrote to the alert table."""
    names = [f.name for f in SENT_ALERTS.fields]
    if not exists(spark, alert_table):
        return spark.createDataFrame([], SENT_ALERTS)
    return spark.read.schema(ALERT_TABLE).parquet(alert_table).where(F.col("scan_id") < scan_id).select(*names)


def next_scan_id(spark: SparkSession, alert_table: str) -> int:
    """The id after the greatest one that has alerts in the table."""
    if not exists(spark, alert_table):
        return 0
    last = spark.read.schema(ALERT_TABLE).parquet(alert_table).agg(F.max("scan_id")).first()[0]
    return 0 if last is None else last + 1


def _pair_base(symbol: str) -> str:
    if "/" in symbol:
        return symbol.split("/")[0]
    return symbol[:-4] if symbol.endswith("USDT") else symbol


def run_scan(spark: SparkSession, data_dir: str, alert_table: str, scan_id: int | None = None,
             symbol: str | None = None, market: str | None = None, catalogue_dir: str | None = None) -> DataFrame:
    """A scan: verdicts against the stored alerts plus every alert that earlier
    scans sent.  A new scan takes the next free id; give ``scan_id`` to run an
    old one again, which replaces the alerts it wrote.  Only sent alerts enter
    the state, so suppressed ones change nothing.  With ``symbol`` and
    ``market`` only that pair is analysed, from inputs cut to it.  The catalogue
    is read from ``catalogue_dir`` if it is not kept with the other tables; while
    it is missing or unreadable the fallback universe is scanned."""
    work_dir(spark)
    klines, instruments, sectors, news, sent = _inputs(spark, data_dir, catalogue_dir)
    if scan_id is None:
        scan_id = next_scan_id(spark, alert_table)
    sent = sent.unionByName(sent_before(spark, alert_table, scan_id))
    if symbol is not None:
        pair = (F.col("symbol") == symbol) & (F.col("market") == market)
        base = _pair_base(symbol)
        klines = klines.where(pair)
        instruments = None if instruments is None else instruments.where(pair)
        sectors, news = sectors.where(F.col("base") == base), news.where(F.col("base") == base)
        sent = sent.where((F.col("base") == base) & (F.col("market") == market))
    verdicts = materialize(scan(klines, instruments, sectors, news, sent), "scan_run")
    replace_partition(alerts_from_verdicts(verdicts), alert_table, "scan_id", scan_id)
    return verdicts


def main(argv: list[str] | None = None) -> None:
    from marketlens.session import build_session

    ap = argparse.ArgumentParser(description="Run one market scan.")
    ap.add_argument("--data-dir", required=True)
    ap.add_argument("--alerts", required=True, help="alert table folder (state across scans)")
    ap.add_argument("--scan-id", type=int, help="run this earlier scan again; without it the scan is a new one")
    ap.add_argument("--symbol")
    ap.add_argument("--market")
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    verdicts = run_scan(spark, args.data_dir, args.alerts, args.scan_id, args.symbol, args.market)
    for alert in verdicts.where(F.col("side").isNotNull()).select("message").toLocalIterator():
        print(alert.message, end="\n\n")


if __name__ == "__main__":
    main()


def alert_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored alert: take-profit or stop-loss first within the
    four hours (16 bars) after it, or still open, with exit time and bars held."""
    from marketlens.operators.bars import with_position
    from marketlens.operators.outcomes import alert_outcomes

    return alert_outcomes(with_position(bars(spark, data_dir)), table(spark, data_dir, "sent_alerts"))


ALERT_OUTCOMES_SQL = f"""
WITH b AS ({POSITIONED_BARS_SQL}),
a AS (SELECT *, CASE WHEN market = 'spot' THEN base || '/USDT' ELSE base || 'USDT' END AS symbol FROM sent_alerts),
h AS (
  SELECT a.alert_id, a.base, a.market, a.side, a.sent_at::TIMESTAMP AS sent_at, a.tp, a.sl, b.ts, b.high, b.low,
         row_number() OVER (PARTITION BY a.alert_id ORDER BY b.ts) AS k
  FROM a LEFT JOIN b ON b.symbol = a.symbol AND b.market = a.market AND b.ts >= a.sent_at::TIMESTAMP
    AND b.ts < a.sent_at::TIMESTAMP + INTERVAL 4 HOUR
),
f AS (
  SELECT *, CASE WHEN side = 'LONG' THEN high >= tp ELSE low <= tp END AS tp_hit,
            CASE WHEN side = 'LONG' THEN low <= sl ELSE high >= sl END AS sl_hit
  FROM h WHERE k <= 16 AND ts IS NOT NULL
),
g AS (
  SELECT a.alert_id, a.base, a.market, a.side, a.sent_at::TIMESTAMP AS sent_at,
    min(f.k) FILTER (WHERE f.tp_hit) AS tp_k, min(f.k) FILTER (WHERE f.sl_hit) AS sl_k,
    min(f.ts) FILTER (WHERE f.tp_hit) AS tp_ts, min(f.ts) FILTER (WHERE f.sl_hit) AS sl_ts
  FROM a LEFT JOIN f ON f.alert_id = a.alert_id GROUP BY ALL
)
SELECT alert_id, base, market, side, sent_at,
  CASE WHEN sl_k IS NOT NULL AND (tp_k IS NULL OR sl_k <= tp_k) THEN 'sl' WHEN tp_k IS NOT NULL THEN 'tp' ELSE 'open' END
    AS outcome,
  CASE WHEN sl_k IS NOT NULL AND (tp_k IS NULL OR sl_k <= tp_k) THEN sl_ts ELSE tp_ts END AS exit_ts,
  (CASE WHEN sl_k IS NOT NULL AND (tp_k IS NULL OR sl_k <= tp_k) THEN sl_k ELSE tp_k END)::INTEGER AS bars_held
FROM g
"""
