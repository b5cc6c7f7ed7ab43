"""Table writers: batch-partition overwrites and keyed upserts."""
