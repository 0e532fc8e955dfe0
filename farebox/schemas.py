"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas rather than inferred ones, so an
empty table still has columns and a partitioned table keeps its column order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns of one monthly landing file, in publication order.
LANDING = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
)

# Raw trips: every landing column plus the landing file's base name as lineage.
RAW = StructType(LANDING.fields + [StructField("source_file", StringType(), True)])

RAW_COLUMNS = [f.name for f in RAW.fields]
LANDING_COLUMNS = [f.name for f in LANDING.fields]

STAGED = _schema(
    ("trip_id", StringType()),
    ("source_file", StringType()),
    ("pickup_at", TimestampNTZType()),
    ("dropoff_at", TimestampNTZType()),
    ("pickup_date", DateType()),
    ("pickup_zone_id", IntegerType()),
    ("dropoff_zone_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("payment_type_id", IntegerType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("duration_min", DoubleType()),
)
STAGED_COLUMNS = [f.name for f in STAGED.fields]

ZONES = _schema(
    ("LocationID", IntegerType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
)

LEDGER = _schema(
    ("file_name", StringType()),
    ("row_count", LongType()),
    ("loaded_at", TimestampType()),
)

LISTING = _schema(
    ("file_name", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
)

SUMMARY_KEYS = ["pickup_date", "hour_of_day", "day_of_week", "pickup_borough", "payment_type"]
SUMMARY = _schema(
    ("pickup_date", DateType()),
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("pickup_borough", StringType()),
    ("payment_type", StringType()),
    ("trips", LongType()),
    ("revenue", DoubleType()),
    ("fare_sum", DoubleType()),
    ("tip_sum", DoubleType()),
    ("distance_sum", DoubleType()),
    ("duration_sum", DoubleType()),
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

ZONE_METRICS_KEYS = ["pickup_date", "borough", "zone"]
ZONE_METRICS = _schema(
    ("pickup_date", DateType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("pickups", LongType()),
    ("revenue", DoubleType()),
    ("tip_sum", DoubleType()),
    ("fare_sum", DoubleType()),
)
ZONE_METRICS_COLUMNS = [f.name for f in ZONE_METRICS.fields]

# What each landing file adds to the zone metrics; sums stay exact, so that a file can be taken out again.
ZONE_SHARES = _schema(
    ("source_file", StringType()),
    ("pickup_date", DateType()),
    ("pickup_zone_id", IntegerType()),
    ("pickups", LongType()),
    ("revenue_u", DecimalType(38, 8)),
    ("tip_u", DecimalType(38, 8)),
    ("fare_u", DecimalType(38, 8)),
)

# Sketches of the different trips and routes of each landing file and date.
TRIP_SKETCHES = _schema(
    ("source_file", StringType()),
    ("pickup_date", DateType()),
    ("trips", BinaryType()),
    ("routes", BinaryType()),
)

TABLE_SIZES = _schema(("table_name", StringType()), ("row_count", LongType()))
TABLE_TOTALS = _schema(
    ("table_name", StringType()), ("row_count", LongType()), ("trips_total", LongType())
)
QUALITY = _schema(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("check_name", StringType()),
    ("failures", LongType()),
    ("passed", BooleanType()),
)
