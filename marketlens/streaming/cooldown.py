"""Alert cooldown over a stream of candidates, with durable per-series state.

Candidates arrive in micro-batches; per (base, market) each batch is later
than the one before, rows inside a batch in any order.  The state of a
key is its last sent alert (ts, price, tp, sl) in the checkpointed state
store.  A key's first state comes from the alerts sent before the stream
started, attached to each candidate by a stream-static join, and is used
only while the store has none.  Candidates not newer than the state are
ignored, so a replayed or late candidate never sends twice.  Sent rows go
to a file sink, which commits exactly once per batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from marketlens.operators.cooldown import HOURS, KEY, MOVE
from marketlens.streaming.runner import drain, start

STATE_SCHEMA = "last_ts timestamp, last_price double, last_tp double, last_sl double"


def _stateful_fold(names: list[str], hours: int, move: float):
    span = pd.Timedelta(hours=hours)

    def run(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="stable")
        if state.exists:
            last = tuple(state.get)
        else:
            first = rows.iloc[0]
            last = None if pd.isna(first["r_last_ts"]) else (
                first["r_last_ts"], first["r_last_price"], first["r_last_tp"], first["r_last_sl"])
        keep = []
        for pos, row in enumerate(rows.itertuples(index=False)):
            ts, price = row.ts, row.price
            if last is not None and ts <= pd.Timestamp(last[0]):
                continue
            ok = (last is None or (ts - pd.Timestamp(last[0])) > span or price > last[2] or price < last[3]
                  or abs(price - last[1]) / last[1] >= move)
            if ok:
                keep.append(pos)
                last = (ts, price, row.tp, row.sl)
        if last is not None:
            state.update((pd.Timestamp(last[0]).to_pydatetime(), float(last[1]), float(last[2]), float(last[3])))
        yield rows.iloc[keep][names]

    return run


def cooldown_stream(candidates: DataFrame, restored: DataFrame, hours: int = HOURS, move: float = MOVE) -> DataFrame:
    """Sent candidates of a candidate stream (needs base, market, ts, price, tp, sl)."""
    names = candidates.columns
    out_schema = T.StructType([f for f in candidates.schema.fields])
    initial = restored.select(*KEY, *[F.col(c).alias(f"r_{c}") for c in ["last_ts", "last_price", "last_tp",
                                                                          "last_sl"]])
    joined = candidates.join(initial, KEY, "left")
    return joined.groupBy(*KEY).applyInPandasWithState(
        _stateful_fold(names, hours, move), out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_cooldown(spark: SparkSession, source: str, schema: T.StructType, restored: DataFrame, out_dir: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = 1):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sent = cooldown_stream(reader.parquet(source), restored)
    writer = sent.writeStream.format("parquet").option("path", f"{out_dir}/sent_alerts").outputMode("append")
    return start(writer, f"{out_dir}/_checkpoints/cooldown", trigger)


def run_cooldown(spark: SparkSession, source: str, schema: T.StructType, restored: DataFrame, out_dir: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    drain(start_cooldown(spark, source, schema, restored, out_dir, None, max_files_per_trigger))
    return spark.read.schema(schema).parquet(f"{out_dir}/sent_alerts")
