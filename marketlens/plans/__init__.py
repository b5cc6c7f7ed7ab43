"""Jobs: each reads the input tables from a data folder and returns one result.

Every job is a function of (spark, data_dir) composed from the operators,
so Catalyst sees one plan per result and pushes filters and projections
down to the Parquet scans.
"""
