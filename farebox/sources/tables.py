"""Input tables stored as one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "yellow_trips"
REVISED_TRIPS = "revised_trips"
MONTH_REVISIONS = "month_revisions"
ZONES = "taxi_zones"
RESUPPLIED_ZONES = "resupplied_zones"
LANDING_LISTING = "landing_files"
LEDGER = "loaded_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(folder, name))
