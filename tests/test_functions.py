"""Column expressions: cleaning rules, trip keys, calendar parts, durations, labels, exact sums."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from farebox.functions import money
from farebox.functions import trips as T
from farebox.operators import staging

from trip_rows import raw_frame, raw_row, ts


def test_cleaning_rules_reject_null_and_out_of_range(spark):
    rows = [
        raw_row(),  # valid
        raw_row(tpep_dropoff_datetime=ts("2025-01-06 08:00:00")),  # dropoff == pickup
        raw_row(trip_distance=0.0),
        raw_row(trip_distance=200.0),
        raw_row(trip_distance=199.99),  # valid
        raw_row(total_amount=0.0),
        raw_row(total_amount=1000.0),
        raw_row(passenger_count=0),
        raw_row(passenger_count=9),
        raw_row(passenger_count=8),  # valid
        raw_row(passenger_count=None),
        raw_row(trip_distance=None),
        raw_row(total_amount=None),
        raw_row(tpep_dropoff_datetime=None),
    ]
    kept = staging.clean_trips(raw_frame(spark, rows)).count()
    assert kept == 3


def _expected_md5(parts):
    return hashlib.md5("|".join(p for p in parts if p is not None).encode()).hexdigest()


def test_trip_id_hashes_raw_text_and_skips_nulls(spark):
    rows = [raw_row(), raw_row(passenger_count=None, tip_amount=None)]
    got = [r["trip_id"] for r in staging.trip_ids(raw_frame(spark, rows)).collect()]
    base = [
        "yellow_tripdata_2025-01.parquet",
        "2025-01-06 08:00:00",
        "2025-01-06 08:10:30",
        "10",
        "20",
        "16.5",
        "1",
        "2.5",
        "3.0",
    ]
    assert got[0] == _expected_md5(base)
    assert got[1] == _expected_md5(base[:6] + [None, "2.5", None])
    assert got[0] != got[1]


def test_calendar_parts_use_sunday_as_zero(spark):
    df = spark.createDataFrame(
        [(ts("2025-01-05 23:59:59"),), (ts("2025-01-06 00:00:00"),), (ts("2025-01-11 13:30:00"),)],
        "t timestamp_ntz",
    )
    got = df.select(
        T.pickup_date(F.col("t")).alias("d"), T.hour_of_day(F.col("t")).alias("h"), T.day_of_week(F.col("t")).alias("w")
    ).collect()
    assert [(r.d, r.h, r.w) for r in got] == [
        (dt.date(2025, 1, 5), 23, 0),
        (dt.date(2025, 1, 6), 0, 1),
        (dt.date(2025, 1, 11), 13, 6),
    ]


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [
            (ts("2025-01-06 08:00:00.900"), ts("2025-01-06 08:00:01.100")),  # crosses one boundary
            (ts("2025-01-06 08:00:00"), ts("2025-01-06 08:01:30")),
            (ts("2025-01-06 23:59:30"), ts("2025-01-07 00:00:30")),
        ],
        "p timestamp_ntz, d timestamp_ntz",
    )
    got = [r[0] for r in df.select(T.duration_minutes(F.col("p"), F.col("d"))).collect()]
    assert got == [1 / 60.0, 1.5, 1.0]


def test_payment_labels_cover_codes_and_null(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (0,), (None,)], "c int")
    got = [r[0] for r in df.select(T.payment_label(F.col("c"))).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Other", "Other", "Other"]


def test_weekday_labels(spark):
    df = spark.range(7).select(F.col("id").cast("int").alias("w"))
    got = [r[0] for r in df.select(T.weekday_label(F.col("w"))).collect()]
    assert got == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def test_exact_sum_is_independent_of_order(spark):
    values = [0.1] * 10 + [0.2] * 5 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    one = df.coalesce(1).agg(money.exact_sum(F.col("v"))).first()[0]
    many = df.repartition(7).agg(money.exact_sum(F.col("v"))).first()[0]
    assert one == many == 2.0
    empty = spark.createDataFrame([(None,)], "v double").agg(money.exact_sum(F.col("v"))).first()[0]
    assert empty is None


def test_double_text_is_plain_at_every_size(spark):
    from farebox.functions.text import double_text

    cases = [
        (2.5, "2.5"),
        (100.0, "100.0"),
        (0.0005, "0.0005"),
        (1e-4, "0.0001"),
        (1.2345678901234567e-4, "0.00012345678901234567"),
        (1e-5, "0.00001"),
        (-1.5e-7, "-0.00000015"),
        (1e7, "10000000.0"),
        (-1e7, "-10000000.0"),
        (12345678.9, "12345678.9"),
        (1.5e15, "1500000000000000.0"),
        (1e16, "10000000000000000.0"),
        (1.25e30, "1250000000000000000000000000000.0"),
        (0.0, "0.0"),
        (-0.0, "-0.0"),
        (float("inf"), "inf"),
        (float("-inf"), "-inf"),
        (float("nan"), "nan"),
        (None, None),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(double_text(F.col("v"))).collect()]
    assert got == [want for _, want in cases]


def test_exact_sum_keeps_all_decimals_and_skips_nan(spark):
    df = spark.createDataFrame([(1.234,), (0.001,), (float("nan"),), (float("inf"),), (None,)], "v double")
    assert df.agg(money.exact_sum(F.col("v"))).first()[0] == 1.235


def test_keying_code_is_small_enough_to_be_compiled(spark):
    trips = staging.project_trips(staging.clean_trips(raw_frame(spark, [raw_row()])))
    code = trips._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # Java interprets longer methods
