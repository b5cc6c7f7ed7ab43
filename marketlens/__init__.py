"""marketlens: market-signal analytics on Spark.

The library turns raw exchange feeds (candle updates, stored REST candle
pages, the instrument catalogue, a sector map and stored news responses)
into technical indicators, price levels, per-series boosted-tree models,
entry signals with take-profit and stop-loss prices, a stateful alert
cooldown and rendered alert messages.  Every step is a DataFrame (or
Structured Streaming) transformation keyed by series, so the work spreads
over as many executors as there are series.
"""

__all__ = ["session"]
