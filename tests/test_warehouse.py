"""Warehouse tables: per-date replacement in the summary, the lookback refresh and a reload.

Each job's end state is compared with a direct computation over the same small rows.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox import schemas
from farebox.operators import marts, staging
from farebox.plans import warehouse_jobs as jobs
from farebox.session import shared_root
from farebox.sources.warehouse import Warehouse

from trip_rows import raw_frame, raw_row, ts, zones_frame

JAN = "yellow_tripdata_2025-01.parquet"
FEB = "yellow_tripdata_2025-02.parquet"

D = dt.date


def _summary_row(day, hour=8, trips=1):
    return (day, hour, day.isoweekday() % 7, "Alderside", "Cash", trips, 1.0, 1.0, 0.0, 1.0, 1.0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_replacing_dates_leaves_the_files_of_other_dates(spark, wh):
    before = [_summary_row(D(2025, 1, 30)), _summary_row(D(2025, 1, 31)), _summary_row(D(2025, 3, 5))]
    wh.write_whole("trip_summary", spark.createDataFrame(before, schemas.SUMMARY))
    table = Path(wh.path("trip_summary"))
    files = sorted((table / "pickup_date=2025-01-30").glob("*.parquet"))
    batch = [_summary_row(D(2025, 1, 31), 9, 10), _summary_row(D(2025, 1, 31), 10, 11), _summary_row(D(2025, 2, 2), 8, 5)]
    wh.replace_partitions("trip_summary", spark.createDataFrame(batch, schemas.SUMMARY))
    assert _rows(wh.read("trip_summary")) == sorted([before[0], before[2], *batch])
    assert sorted((table / "pickup_date=2025-01-30").glob("*.parquet")) == files
    assert all(len(list(d.glob("*.parquet"))) == 1 for d in table.glob("pickup_date=*"))


def test_replacing_keys_empties_those_without_rows(spark, wh):
    before = [_summary_row(D(2025, 1, 30)), _summary_row(D(2025, 1, 31)), _summary_row(D(2025, 3, 5))]
    wh.write_whole("trip_summary", spark.createDataFrame(before, schemas.SUMMARY))
    batch = spark.createDataFrame([_summary_row(D(2025, 1, 30), 7, 3)], schemas.SUMMARY)
    wh.replace_keys("trip_summary", batch, [D(2025, 1, 30), D(2025, 1, 31), D(2030, 1, 1)])
    assert _rows(wh.read("trip_summary")) == [_summary_row(D(2025, 1, 30), 7, 3), before[2]]
    assert wh.read("trip_summary").schema.names == schemas.SUMMARY_COLUMNS


def test_replacing_keys_stores_no_second_copy_of_the_rows(spark, wh):
    before = [_summary_row(D(2025, 1, 30), trips=2), _summary_row(D(2025, 1, 31)), _summary_row(D(2025, 3, 5))]
    wh.write_whole("trip_summary", spark.createDataFrame(before, schemas.SUMMARY))
    shared_root(spark)  # sets the session's own folder for copies
    copies = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    held = set(copies.rglob("rdd-*"))
    # the rows come from the table whose partitions they replace
    wh.replace_keys("trip_summary", wh.read("trip_summary").where("trips = 2").withColumn("trips", F.lit(7)), [D(2025, 1, 30), D(2025, 1, 31)])
    assert _rows(wh.read("trip_summary")) == [_summary_row(D(2025, 1, 30), trips=7), before[2]]
    assert set(copies.rglob("rdd-*")) <= held


def _trip(day: str, hour: int, source_file: str, **kw):
    start = ts(f"{day} {hour:02d}:00:00")
    return raw_row(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=12),
                   source_file=source_file, **kw)


def _zones(spark):
    return zones_frame(spark, [(10, "Alderside", "Mill Row"), (20, "Airfield", "Terminal")])


def test_lookback_refresh_reaggregates_only_recent_dates(spark, wh):
    first = [_trip("2025-01-05", 8, JAN), _trip("2025-01-20", 9, JAN), _trip("2025-01-30", 10, JAN)]
    # the next file holds late trips: one just inside the seven-day lookback, one before it
    second = [_trip("2025-02-03", 8, FEB), _trip("2025-01-25", 11, FEB), _trip("2025-01-06", 12, FEB),
              _trip("2025-01-30", 10, FEB, PULocationID=20)]
    zones = _zones(spark)
    jobs.load_zones(wh, zones)
    raw_first = raw_frame(spark, first)
    raw_all = raw_frame(spark, first + second)
    jobs.run_transformations(wh, raw_first)
    jobs.run_transformations(wh, raw_all)

    cutoff = D(2025, 1, 30) - dt.timedelta(days=jobs.LOOKBACK_DAYS)
    old = marts.trip_summary(staging.stage_trips(raw_first), zones).where(F.col("pickup_date") < cutoff)
    new = marts.trip_summary(staging.stage_trips(raw_all), zones).where(F.col("pickup_date") >= cutoff)
    assert _rows(wh.read("trip_summary")) == _rows(old.unionByName(new))
    # the trip of 2025-01-06 came too late for the lookback: the summary misses it
    summary_trips = wh.read("trip_summary").agg(F.sum("trips")).first()[0]
    assert summary_trips == wh.read("staged_trips").count() - 1
    # zone metrics are rebuilt in full every run
    assert _rows(wh.read("zone_metrics")) == _rows(marts.zone_metrics(staging.stage_trips(raw_all), zones))


def test_reload_replaces_a_file_everywhere(spark, wh):
    jan = [_trip("2025-01-05", 8, JAN), _trip("2025-01-20", 9, JAN)]
    feb = [_trip("2025-02-03", 8, FEB), _trip("2025-02-10", 9, FEB), _trip("2025-02-10", 10, FEB)]
    zones = _zones(spark)
    jobs.load_zones(wh, zones)
    raw = raw_frame(spark, jan + feb)
    jobs.load_raw_rows(wh, raw, [JAN, FEB])
    jobs.run_transformations(wh, full_refresh=True)

    # the republished file drops 2025-02-03, corrects a fare and adds a trip on a new date
    revised = [_trip("2025-02-10", 9, FEB, total_amount=21.5), _trip("2025-02-10", 10, FEB),
               _trip("2025-02-14", 7, FEB)]
    revised_rows = raw_frame(spark, revised).drop("source_file")
    jobs.reload_file(wh, revised_rows, FEB)

    expected_raw = raw_frame(spark, jan + revised)
    staged = staging.stage_trips(expected_raw)
    assert _rows(wh.read("staged_trips")) == _rows(staged)
    assert _rows(wh.read("trip_summary")) == _rows(marts.trip_summary(staged, zones))
    assert _rows(wh.read("zone_metrics")) == _rows(marts.zone_metrics(staged, zones))
    ledger = {r.file_name: r.row_count for r in wh.read("loaded_files").collect()}
    assert ledger == {JAN: 2, FEB: 3}


def test_reload_keeps_extra_columns_and_can_empty_a_file(spark, wh):
    jobs.load_zones(wh, _zones(spark))
    raw = raw_frame(spark, [_trip("2025-01-05", 8, JAN), _trip("2025-02-03", 8, FEB)])
    jobs.load_raw_rows(wh, raw, [JAN, FEB])
    jobs.run_transformations(wh, full_refresh=True)
    january = sorted(Path(wh.path("staged_trips"), f"source_file={JAN}").glob("*.parquet"))
    # the republished file has only a refund, which cleaning rejects
    revised = raw_frame(spark, [_trip("2025-02-03", 8, FEB, total_amount=-5.0)]).drop("source_file").withColumn("revision_seq", F.lit(2))
    jobs.reload_file(wh, revised, FEB)
    stored = {r.source_file: r.revision_seq for r in wh.read("raw_trips", extras=True).collect()}
    assert stored == {JAN: None, FEB: 2}
    assert [r.source_file for r in wh.read("staged_trips").collect()] == [JAN]
    assert sorted(Path(wh.path("staged_trips"), f"source_file={JAN}").glob("*.parquet")) == january
    assert [r.pickup_date for r in wh.read("trip_summary").collect()] == [D(2025, 1, 5)]


def test_stale_dates_are_repaired_once(spark, wh):
    zones = _zones(spark)
    staged = staging.stage_trips(raw_frame(spark, [_trip("2025-01-05", 8, JAN), _trip("2025-01-05", 9, FEB), _trip("2025-02-03", 8, FEB)]))
    wh.write_whole("staged_trips", staged)
    jobs.build_summary(wh, staged.where(F.col("source_file") == JAN), zones)
    found = [(r.pickup_date, r.trips_before, r.trips_after) for r in jobs.repair_stale_dates(wh, zones).orderBy("pickup_date").collect()]
    assert found == [(D(2025, 1, 5), 1, 2), (D(2025, 2, 3), 0, 1)]
    assert _rows(wh.read("trip_summary")) == _rows(marts.trip_summary(staged, zones))
    assert jobs.repair_stale_dates(wh, zones).count() == 0


def test_raw_rows_of_one_task_are_written_by_several(spark, wh, tmp_path):
    days = [ts("2025-01-01 08:00:00") + dt.timedelta(days=i) for i in range(28)]
    rows = raw_frame(spark, [raw_row(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=5)) for d in days])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.replace_partitions("raw_trips", rows.coalesce(1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(wh.path("raw_trips")).glob("*/part-*.parquet"))) > 1
    assert _rows(wh.read("raw_trips").select("tpep_pickup_datetime")) == [(d,) for d in days]
