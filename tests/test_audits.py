"""Checks and audits over small tables with faults, against rows written by hand."""

from __future__ import annotations

import datetime as dt
import re

from farebox import schemas
from farebox.operators import audits, sketches, staging

from trip_rows import raw_frame, raw_row, ts

JAN, FEB, MAR = (f"yellow_tripdata_2025-{m:02d}.parquet" for m in (1, 2, 3))
D = dt.date


def trip(day: str, source_file: str, **values) -> tuple:
    start = ts(f"{day} 08:00:00")
    return raw_row(**{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=12), "source_file": source_file} | values)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def faulty_trips(spark):
    return raw_frame(spark, [
        trip("2025-01-05", JAN), trip("2025-01-05", JAN), trip("2025-01-05", JAN, fare_amount=1.0),
        trip("2025-01-06", JAN, passenger_count=None), trip("2025-01-06", JAN, passenger_count=9), trip("2025-01-06", JAN, passenger_count=9),
        trip("2025-01-07", JAN, trip_distance=0.0, total_amount=-3.0),
        trip("2025-02-03", FEB, payment_type=7), trip("2025-01-31", FEB, payment_type=None), trip("2025-03-01", FEB),
        trip("2025-02-04", FEB, tpep_dropoff_datetime=ts("2025-02-04 08:00:00")),
    ])


def test_rejections_repeats_and_late_trips_by_file(spark):
    raw = faulty_trips(spark)
    assert rows(audits.rejection_counts_by_file(raw)) == [(JAN, 7, 0, 1, 1, 3, 3), (FEB, 4, 1, 0, 0, 0, 3)]
    assert rows(audits.duplicate_counts_by_file(raw)) == [(JAN, 3, 1, 2), (FEB, 3, 3, 0)]
    assert rows(audits.late_pickups_by_file(staging.stage_trips(raw))) == [(JAN, 0, 1, 0), (FEB, 1, 1, 1)]


def test_ledger_and_marts_are_compared_with_what_is_held(spark):
    ledger = spark.createDataFrame([(JAN, 7, None), (FEB, 9, None), (MAR, 0, None), ("gone.parquet", 2, None)], schemas.LEDGER)
    extra = raw_frame(spark, [trip("2025-04-01", "unrecorded.parquet")])
    expected = [(JAN, 7, 7, True), (FEB, 9, 4, False), (MAR, 0, 0, True), ("gone.parquet", 2, 0, False), ("unrecorded.parquet", None, 1, False)]
    assert rows(audits.ledger_reconciliation(ledger, faulty_trips(spark).union(extra))) == sorted(expected, key=str)

    staged = staging.stage_trips(raw_frame(spark, [trip("2025-01-05", JAN), trip("2025-01-05", FEB), trip("2025-01-06", JAN)]))
    summary = spark.createDataFrame([(D(2025, 1, d), h, 0, "Alderside", "Cash", n, 1.0, 1.0, 0.0, 1.0, 1.0) for d, h, n in ((5, 8, 1), (5, 9, 1), (7, 8, 4))], schemas.SUMMARY)
    zones = spark.createDataFrame([(D(2025, 1, 5), "Alderside", z, 1, 1.0, 1.0, 1.0) for z in "ab"], schemas.ZONE_METRICS)
    assert rows(audits.mart_reconciliation(staged, summary, zones)) == [(D(2025, 1, 5), 2, 2, 2, True), (D(2025, 1, 6), 1, 0, 0, False), (D(2025, 1, 7), 0, 4, 0, False)]


def test_missing_months(spark):
    raw = faulty_trips(spark)
    assert rows(audits.missing_months(raw, D(2024, 12, 20), D(2025, 5, 2))) == [("2024-12", "yellow_tripdata_2024-12.parquet"), ("2025-03", MAR)]
    assert rows(audits.missing_months(raw, D(2025, 5, 1), D(2025, 5, 2))) == []


def test_repeats_across_files_and_versions(spark):
    same = {"passenger_count": 2, "tip_amount": None}
    staged = staging.stage_trips(raw_frame(spark, [trip("2025-01-31", f, **same) for f in (JAN, FEB, MAR)] + [trip("2025-01-30", f) for f in (JAN, FEB, FEB)] + [trip("2025-01-29", JAN)]))
    assert rows(audits.cross_file_repeats(staged)) == sorted([(JAN, FEB, 2), (FEB, JAN, 2), (JAN, MAR, 1), (MAR, JAN, 1), (FEB, MAR, 1), (MAR, FEB, 1)])
    old = staging.stage_trips(raw_frame(spark, [trip("2025-01-05", JAN), trip("2025-01-06", JAN), trip("2025-01-07", JAN)]))
    new = staging.stage_trips(raw_frame(spark, [trip("2025-01-05", JAN), trip("2025-01-06", JAN, total_amount=9.0)]))
    assert rows(audits.revision_diff(old, new)) == [("added", 1), ("kept", 1), ("withdrawn", 2)]


def test_needed_lookback_catches_each_percentage(spark):
    days = ["2025-01-31"] * 5 + ["2025-01-30"] * 4 + ["2019-02-01", "2025-02-01", "2025-03-05"]
    staged = staging.stage_trips(raw_frame(spark, [trip(d, FEB, PULocationID=k) for k, d in enumerate(days)] + [trip("2025-01-31", "other.parquet")]))
    far = (D(2025, 1, 31) - D(2019, 2, 1)).days
    assert rows(audits.needed_lookback(staged)) == sorted([(50, 0, 5), (90, 1, 1), (95, far, 0), (99, far, 0), (100, far, 0)], key=str)
    assert {(r.lookback_days, r.missed_trips) for r in audits.needed_lookback(staged.limit(0)).collect()} == {(0, 0)}


def test_outages_and_events_are_unusual_and_quiet_days_are_not(spark):
    """Made-up pickups: about 40 a day, half on Sundays; one day without any, one very busy one."""
    found = []
    for k in range(140):
        day = D(2025, 1, 1) + dt.timedelta(days=k)
        n = {50: 0, 93: 170}.get(k, (20 if day.weekday() == 6 else 40) + k % 5)
        found += [(day, "Alderside", "Mill Row", n, 1.0, 1.0, 1.0)] if n else []
        found += [(day, "Airfield", "Shed", 1, 1.0, 1.0, 1.0)] if k % 9 == 0 else []
    metrics = spark.createDataFrame(found, schemas.ZONE_METRICS)
    got = audits.unusual_zone_days(metrics, D(2025, 1, 1), D(2025, 5, 20)).collect()
    assert sorted((r.pickup_date, r.zone, r.pickups) for r in got) == [(D(2025, 2, 20), "Mill Row", 0), (D(2025, 4, 4), "Mill Row", 170)]
    assert all(40 <= r.usual_pickups <= 44 for r in got)


def test_sketches_count_small_numbers_exactly_and_merge(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=k) for k in range(90)]
    raw = raw_frame(spark, [trip(str(d), JAN if k % 2 else FEB, PULocationID=n) for k, d in enumerate(days) for n in range(10)] + [trip("2025-01-01", MAR, PULocationID=n) for n in range(10)])
    estimates = sketches.approx_distinct_trips_by_day(staging.project_trips(raw)).collect()
    assert len(estimates) == 90 and {r.approx_trips for r in estimates} == {10.0, 20.0}
    stored = sketches.trip_sketches(staging.stage_trips(raw))
    found = {(r.first_date.month, r.last_date.month): (r.approx_trips, r.approx_routes) for r in sketches.distinct_by_month_range(stored, D(2025, 1, 1), D(2025, 4, 30)).collect()}
    assert len(found) == 10 and found[4, 4] == (0, 0)
    # Trips that another file repeats count once, and routes of several months aren't added up.
    assert all(abs(found[key][0] / n - 1) < 0.05 and found[key][1] == 10 for key, n in {(1, 1): 310, (1, 2): 590, (1, 4): 900, (3, 3): 310}.items())
