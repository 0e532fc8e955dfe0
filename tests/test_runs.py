"""Whole runs over small tables: staging in steps, monthly loads, reports and served copies."""

from __future__ import annotations

import datetime as dt
from threading import Barrier, Event

import pytest
from pyspark.sql import functions as F
from trip_rows import raw_frame, raw_row, ts, zones_frame

from farebox.operators import staging
from farebox.plans import warehouse_jobs as jobs
from farebox.sources.warehouse import Warehouse
from farebox.streaming import streams

JAN, FEB, MAR = (f"yellow_tripdata_2025-{m:02d}.parquet" for m in (1, 2, 3))


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def trip(day: str, source_file: str, **values) -> tuple:
    start = ts(f"{day} 08:00:00")
    return raw_row(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), source_file=source_file, **values)


def zones(spark):
    return zones_frame(spark, [(10, "Alderside", "Mill Row"), (20, "Airfield", "Terminal")])


#: February has a trip within a week of January's last date and one long before; March has a faulty trip only.
TRIPS = [
    trip("2025-01-10", JAN), trip("2025-01-31", JAN), trip("2025-01-31", JAN),
    trip("2025-01-10", FEB, tip_amount=1.0), trip("2025-01-28", FEB), trip("2025-02-20", FEB),
    trip("2025-03-05", MAR, trip_distance=-1.0),
]


def trips_by_date(df) -> dict[str, int]:
    return {str(r.pickup_date): r.n for r in df.groupBy("pickup_date").agg(F.sum("trips").alias("n")).collect()}


def test_rows_of_unstaged_files(spark):
    raw = raw_frame(spark, TRIPS)
    staged = staging.stage_trips(raw.where(F.col("source_file") == JAN))
    found = jobs.unstaged_raw_rows(raw, staged)
    assert found.columns == raw.columns
    assert sorted(r.source_file for r in found.collect()) == [FEB, FEB, FEB, MAR]
    assert jobs.unstaged_raw_rows(raw, staged.limit(0)).count() == len(TRIPS)


def test_lookback_includes_its_first_day(spark):
    staged = staging.stage_trips(raw_frame(spark, [trip(f"2025-01-{d}", JAN) for d in (22, 23, 24, 30, 31)]))
    summary = spark.createDataFrame([(dt.date(2025, 1, 30),), (dt.date(2025, 1, 2),)], "pickup_date date")
    assert sorted(r.pickup_date.day for r in jobs.lookback_slice(staged, summary).collect()) == [23, 24, 30, 31]
    assert jobs.lookback_slice(staged, summary, days=0).count() == 2


def test_monthly_loads_leave_out_late_trips_until_a_full_refresh(spark, wh):
    jobs.replay_monthly(wh, raw_frame(spark, TRIPS), zones(spark))
    assert trips_by_date(wh.read("trip_summary")) == {"2025-01-10": 1, "2025-01-31": 1, "2025-01-28": 1, "2025-02-20": 1}
    jobs.full_refresh(wh)
    assert trips_by_date(wh.read("trip_summary"))["2025-01-10"] == 2
    assert {tuple(r) for r in jobs.trip_totals(wh).collect()} == {("staged_trips", 5, 5), ("trip_summary", 4, 5), ("zone_metrics", 4, 5)}
    sizes = {r.table_name: r.row_count for r in jobs.table_sizes(wh, ["raw_trips", "loaded_files", "zones", "staged_trips"]).collect()}
    assert sizes == {"raw_trips": 7, "loaded_files": 3, "zones": 2, "staged_trips": 5}


def test_next_file_is_loaded_during_the_summary_refresh(spark, wh, monkeypatch):
    load, refresh, begun, met = jobs.load_raw_rows, jobs.refresh_summary, Event(), []

    def loading(wh, rows, names):
        if names == [FEB]:
            begun.set()
        load(wh, rows, names)

    def refreshing(wh, **options):
        met.append(begun.wait(30))
        refresh(wh, **options)

    monkeypatch.setattr(jobs, "load_raw_rows", loading)
    monkeypatch.setattr(jobs, "refresh_summary", refreshing)
    jobs.replay_monthly(wh, raw_frame(spark, TRIPS), zones(spark))
    assert met == [True, True, True]
    assert trips_by_date(wh.read("trip_summary")) == {"2025-01-10": 1, "2025-01-31": 1, "2025-01-28": 1, "2025-02-20": 1}


def test_both_marts_are_refreshed_at_once(spark, wh, monkeypatch):
    both = Barrier(2, timeout=30)
    for name in ("refresh_summary", "refresh_zone_metrics"):
        monkeypatch.setattr(jobs, name, lambda *args, step=getattr(jobs, name), **options: (both.wait(), step(*args, **options)))
    jobs.run_transformations(wh, raw_frame(spark, TRIPS), zones(spark))
    assert wh.read("trip_summary").agg(F.sum("trips")).first()[0] == wh.read("zone_metrics").agg(F.sum("pickups")).first()[0] == 5


def test_marts_are_served_from_the_warehouse_or_the_copy(spark, wh, tmp_path):
    jobs.load_zones(wh, zones(spark))
    jobs.run_transformations(wh, raw_frame(spark, TRIPS[:3]))
    dest = str(tmp_path / "serving")
    assert {tuple(r) for r in jobs.export_marts(wh, dest).collect()} == {("fct_trip_summary", 2), ("fct_zone_metrics", 2)}
    jobs.run_transformations(wh, raw_frame(spark, TRIPS))
    served = {root: jobs.read_mart(spark, root, dest, "fct_trip_summary") for root in (wh.root, None, str(tmp_path / "none"))}
    assert [df.count() for df in served.values()] == [4, 2, 2]
    assert {df.schema["pickup_date"].dataType.simpleString() for df in served.values()} == {"date"}
    jobs.export_marts(wh, dest)  # replaces the older copies
    assert jobs.read_mart(spark, None, dest, "fct_trip_summary").count() == 4
    assert jobs.read_mart(spark, None, dest, "fct_zone_metrics").agg(F.sum("pickups")).first()[0] == 5


def test_streamed_staging_and_trend_after_a_restart(spark, wh, tmp_path):
    out, trend = str(tmp_path / "trend"), {}
    for rows in (TRIPS[:3], TRIPS[3:] + TRIPS[:1]):  # a trip of January arrives again
        wh.append("raw_trips", raw_frame(spark, rows))
        streams.stream_stage(spark, wh, str(tmp_path / "stage"))
        streams.stream_daily_trend(spark, wh, out, str(tmp_path / "days"))
        trend = {str(r.pickup_date): (r.trips, r.revenue, r.avg_fare) for r in spark.read.parquet(out).collect()}
    expected = staging.stage_trips(raw_frame(spark, TRIPS))
    assert sorted(r.trip_id for r in wh.read("staged_trips").collect()) == sorted(r.trip_id for r in expected.collect())
    assert trend == {"2025-01-10": (2, 33.0, 16.5), "2025-01-28": (1, 16.5, 16.5), "2025-01-31": (1, 16.5, 16.5), "2025-02-20": (1, 16.5, 16.5)}
