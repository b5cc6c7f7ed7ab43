"""DataFrame-to-DataFrame operators over the long candle table.

All series share one table keyed by (symbol, market); every window is
partitioned by that key and ordered by bar time, so one hash exchange on
the series key serves a whole chain of operators.
"""
