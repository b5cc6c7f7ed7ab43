"""Structured Streaming jobs over the feed, the news responses and alert candidates.

Every job reads its source with a declared schema, keeps its progress in
a checkpoint folder, and writes through idempotent sinks (partition
overwrite by batch id, or keyed upsert), so a restart neither loses nor
repeats rows and a replayed micro-batch leaves the tables unchanged.
"""
