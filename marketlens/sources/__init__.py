"""Readers of the raw inputs: candle feed, REST pages, catalogue, news."""
