"""Staging: clean raw trips, project them to the staged columns, key and deduplicate.

The staged table has one row per trip key.  The key includes the landing
file's name, so deduplication never spans files; rows sharing a key differ at
most in payment code, fare and tolls, and the survivor is the row with the
lowest (payment code, fare, tolls), NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import trips as T
from farebox.schemas import STAGED_COLUMNS
from farebox.session import deal_by_key


def clean_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the four cleaning rules, unchanged and with repeats kept."""
    return raw.where(T.is_valid_trip())


def with_trip_id(raw: DataFrame, name: str = "trip_id") -> DataFrame:
    """Adds the surrogate trip key computed from the raw values."""
    return raw.withColumn(name, T.trip_id(dict(raw.dtypes)))


def trip_ids(raw: DataFrame) -> DataFrame:
    """The nine hashed raw columns of every raw row plus its trip key."""
    return with_trip_id(raw).select(*T.KEY_COLUMNS, "trip_id")


def project_trips(cleaned: DataFrame) -> DataFrame:
    """Cleaned raw rows as staged columns: renamed, cast to int, with derived columns."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return cleaned.select(
        T.trip_id(dict(cleaned.dtypes)).alias("trip_id"),
        F.col("source_file"),
        pickup.alias("pickup_at"),
        dropoff.alias("dropoff_at"),
        T.pickup_date(pickup).alias("pickup_date"),
        F.col("PULocationID").cast("int").alias("pickup_zone_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_zone_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("payment_type").cast("int").alias("payment_type_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        T.duration_minutes(pickup, dropoff).alias("duration_min"),
    )


SURVIVOR_COLUMNS = ["payment_type_id", "fare_amount", "tolls_amount"]


def survivor_order() -> list:
    """Lowest payment code, then fare, then tolls, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in SURVIVOR_COLUMNS]


def dedup_trips(projected: DataFrame) -> DataFrame:
    """One row per trip key, keeping the lowest (payment code, fare, tolls), NULLs last.

    ``row_number() == 1`` over the key is planned as a group limit on both
    sides of one shuffle: each map task first keeps one row per key, so a key
    repeated many times (a hot group of copies) ships one row per task, not
    all its copies.  The pickup date and time follow from the key; as window keys
    they let date and hour filters pass below the window to the scan.
    """
    w = Window.partitionBy("trip_id", "pickup_date", "pickup_at").orderBy(*survivor_order())
    return (
        projected.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*STAGED_COLUMNS)
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    """Clean, type, key and deduplicate raw trips into staged trips.

    Trips are dealt out before they get their keys, so that the tasks that sort them hold about as many
    each, however large the files' row groups are.  Dealing by fare as well as time leaves Spark free to
    split the copies of one trip among tasks; each task then passes on one of them.  Large tables are
    deduplicated by as many tasks as their rows need instead; there, all copies of a trip go to one task.
    """
    projected = project_trips(clean_trips(raw).hint("rebalance", "tpep_pickup_datetime", "fare_amount"))
    return dedup_trips(deal_by_key(projected, raw.count(), "trip_id"))
