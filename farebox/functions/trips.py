"""Row-level trip expressions: cleaning rules, the trip key, calendar parts,
duration and payment labels.  All are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.text import double_text, timestamp_text

# Cleaning limits; all comparisons are strict except the passenger range.
MAX_DISTANCE = 200
MAX_TOTAL = 1000
MIN_PASSENGERS = 1
MAX_PASSENGERS = 8

# Payment codes and the labels the marts use; any other code, NULL included, is "Other".
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
OTHER_PAYMENT = "Other"
ALL_PAYMENT_LABELS = ["Credit card", "Cash", "No charge", "Dispute", "Other"]

# Weekday labels for day_of_week 0 (Sunday) to 6 (Saturday).
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Raw columns hashed into the trip key, in key order after source_file.
KEY_COLUMNS = [
    "source_file",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
    "passenger_count",
    "trip_distance",
    "tip_amount",
]


def time_rule() -> Column:
    return F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")


def distance_rule() -> Column:
    d = F.col("trip_distance")
    return (d > 0) & (d < MAX_DISTANCE)


def total_rule() -> Column:
    t = F.col("total_amount")
    return (t > 0) & (t < MAX_TOTAL)


def passenger_rule() -> Column:
    return F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS)


def cleaning_rules() -> dict[str, Column]:
    """The four rules by name; each is NULL (a failure) when its column is NULL."""
    return {
        "bad_time": time_rule(),
        "bad_distance": distance_rule(),
        "bad_total": total_rule(),
        "bad_passengers": passenger_rule(),
    }


def is_valid_trip() -> Column:
    """True when a raw row passes all four cleaning rules; not true for NULL operands.

    Bare conditions, so that a filter by them reaches the Parquet scan.
    """
    return time_rule() & distance_rule() & total_rule() & passenger_rule()


def _key_text(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype == "double":
        return double_text(c)
    if dtype.startswith("timestamp"):
        return timestamp_text(c)
    return c.cast("string")


def trip_id(dtypes: dict[str, str]) -> Column:
    """Lower-case hex MD5 of the key columns joined by '|', NULLs skipped with their separator.

    ``dtypes`` maps raw column names to their Spark type names so each value
    gets its canonical text form.
    """
    parts = [_key_text(name, dtypes[name]) for name in KEY_COLUMNS]
    return F.md5(F.concat_ws("|", *parts))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, truncating the fraction.

    Built from the value's own date and time fields, so no time zone or
    daylight-saving rule can shift it.
    """
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long")


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Second boundaries crossed between pickup and dropoff."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def pickup_date(ts: Column) -> Column:
    return ts.cast("timestamp_ntz").cast("date")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts.cast("timestamp_ntz"))


def day_of_week(ts: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return F.dayofweek(ts.cast("timestamp_ntz").cast("date")) - 1


def payment_label(code: Column) -> Column:
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return expr.otherwise(F.lit(OTHER_PAYMENT))


def weekday_label(dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), dow + 1)
