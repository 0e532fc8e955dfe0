"""farebox: a Spark engine for monthly taxi-trip records.

It lands monthly Parquet files with file-level lineage, cleans, keys and
deduplicates the trips, joins them to a zone lookup, maintains two additive
marts with a lookback for late data, answers the dashboard's queries from
them and runs data-quality checks on what it builds.
"""
