"""Republished, withdrawn and late files: every end state is compared with a full build of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox import schemas
from farebox.operators import audits, marts, staging
from farebox.plans import warehouse_jobs as jobs
from farebox.sources.warehouse import Warehouse

from trip_rows import raw_frame, raw_row, ts, zones_frame

JAN, FEB, MAR = (f"yellow_tripdata_2025-{m:02d}.parquet" for m in (1, 2, 3))
ZONES = [(10, "Alderside", "Mill Row"), (20, "Airfield", "Terminal"), (21, "Airfield", "Terminal")]


def trip(day: str, source_file: str, **values) -> tuple:
    start = ts(f"{day} 08:00:00")
    return raw_row(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=12), source_file=source_file, **values)


def versions_frame(spark, versions):
    """Rows of published versions: (publication time, counter, trips)."""
    fields = "file_name string, published_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LANDING.fields) + ", revision_seq int"
    return spark.createDataFrame([(t[-1], ts(at), *t[:-1], seq) for at, seq, trips in versions for t in trips], fields)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def wh(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_zones(wh, zones_frame(spark, ZONES))
    return wh


def load(wh, rows, names):
    jobs.load_raw_rows(wh, raw_frame(wh.spark, rows), names)
    jobs.run_transformations(wh)


def assert_state(wh, rows):
    """Staged trips and both marts as a full build of ``rows`` gives them."""
    staged, zones = staging.stage_trips(raw_frame(wh.spark, rows)), wh.read("zones")
    assert sorted_rows(wh.read("raw_trips")) == sorted(rows, key=str)
    assert sorted_rows(wh.read("staged_trips")) == sorted_rows(staged)
    assert sorted_rows(wh.read("trip_summary")) == sorted_rows(marts.trip_summary(staged, zones))
    assert sorted_rows(wh.read("zone_metrics")) == sorted_rows(marts.zone_metrics(staged, zones))
    assert {r.file_name: r.row_count for r in wh.read("loaded_files").collect()} == Counter(r[-1] for r in rows)


def test_newest_version_replaces_a_file_whatever_its_counter(spark, wh):
    jan, feb, mar = [trip("2025-01-05", JAN)], [trip("2025-02-03", FEB), trip("2025-02-03", FEB)], [trip("2025-03-01", MAR, tip_amount=None)]
    load(wh, jan + feb + mar, [JAN, FEB, MAR])
    old = [trip("2025-02-20", FEB)]
    new = [trip("2025-02-04", FEB, total_amount=9.5), trip("2025-02-04", FEB, total_amount=9.5), trip("2025-01-05", FEB, PULocationID=20)]
    # The later version comes first and has the lower counter.
    versions = versions_frame(spark, [("2025-06-01", 2, new), ("2025-04-01", 7, old), ("2025-05-01", 1, [trip("2025-03-02", MAR)])])
    january = sorted(Path(wh.path("staged_trips"), f"source_file={JAN}").glob("*.parquet"))
    for _ in range(2):  # doing it again changes nothing
        assert jobs.reload_newest_versions(wh, versions) == [FEB, MAR]
        assert_state(wh, jan + new + [trip("2025-03-02", MAR)])
        extras = {(r.source_file, r.revision_seq, str(r.published_at)[:10]) for r in wh.read("raw_trips", extras=True).collect()}
        assert extras == {(JAN, None, "None"), (FEB, 2, "2025-06-01"), (MAR, 1, "2025-05-01")}
    assert sorted(Path(wh.path("staged_trips"), f"source_file={JAN}").glob("*.parquet")) == january


def test_reload_repairs_one_that_stopped_before_the_marts(spark, wh, monkeypatch):
    load(wh, [trip("2025-01-05", JAN), trip("2025-02-03", FEB)], [JAN, FEB])
    revised = [trip("2025-02-09", FEB)]
    with monkeypatch.context() as m:
        m.setattr(jobs.marts, "trip_summary", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.reload_files(wh, raw_frame(spark, revised), [FEB])
    # By now staging has forgotten that the file once had a trip on the third.
    jobs.reload_files(wh, raw_frame(spark, revised), [FEB])
    assert_state(wh, [trip("2025-01-05", JAN), *revised])


def test_withdrawn_file_leaves_nothing_and_can_come_back(spark, wh):
    jan = [trip("2025-01-05", JAN, tip_amount=None), trip("2025-01-06", JAN, total_amount=0.1)]
    feb = [trip("2025-01-05", FEB, total_amount=0.2), trip("2025-02-03", FEB, PULocationID=21)]
    load(wh, jan + feb, [JAN, FEB])
    for _ in range(2):
        jobs.withdraw_files(wh, [FEB])
        assert_state(wh, jan)
    assert wh.read("zone_metrics").where("tip_sum is null").count() == 1
    load(wh, feb, [FEB])
    assert sorted_rows(wh.read("zone_metrics")) == sorted_rows(marts.zone_metrics(staging.stage_trips(raw_frame(spark, jan + feb)), wh.read("zones")))


def test_zone_metrics_read_only_the_trips_of_changed_files(spark, wh):
    load(wh, [trip("2025-01-05", JAN)], [JAN])
    january = Path(wh.path("staged_trips"), f"source_file={JAN}")
    for f in january.glob("*.parquet"):
        f.write_bytes(b"can no longer be read")  # made up: any read of this file fails
    jobs.load_raw_rows(wh, raw_frame(spark, [trip("2025-01-05", FEB)]), [FEB])
    jobs.refresh_zone_metrics(wh, jobs.stage_incremental(wh))
    assert [r.pickups for r in wh.read("zone_metrics").collect()] == [2]


def test_correction_log_uses_each_row_once(spark):
    def fares(name, *amounts, **values):
        return [trip("2025-02-03", name, fare_amount=f, total_amount=t, **values) for f, t in amounts]

    loaded = fares(FEB, (5.0, 7.0), (5.0, 7.0), (6.0, 8.0)) + fares(FEB, (1.0, 2.0), tip_amount=None) + fares(JAN, (1.0, 1.0))
    first = fares(FEB, (5.0, 7.0), (5.5, 7.5), (6.5, 8.5), (9.0, 9.0)) + fares(FEB, (1.5, 2.5), tip_amount=None)
    second = fares(FEB, (5.0, 7.0), (9.0, 9.0))
    versions = versions_frame(spark, [("2025-05-02", 1, second), ("2025-05-01", 2, first)])
    found = audits.correction_log(raw_frame(spark, loaded), versions)
    got = sorted((r.published_at.day, r.status, r.old_fare_amount, r.new_fare_amount, r.old_total_amount, r.new_total_amount) for r in found.collect())
    expected = [
        # 5/7 stays once; the other 5/7 and 6/8 pair with 5.5/7.5 and 6.5/8.5 in this order; 9/9 is left over.
        (1, "corrected", 5.0, 5.5, 7.0, 7.5), (1, "corrected", 6.0, 6.5, 8.0, 8.5), (1, "added", None, 9.0, None, 9.0),
        (1, "corrected", 1.0, 1.5, 2.0, 2.5),
        (2, "withdrawn", 5.5, None, 7.5, None), (2, "withdrawn", 6.5, None, 8.5, None), (2, "withdrawn", 1.5, None, 2.5, None),
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.file_name for r in found.collect()} == {FEB}
    assert audits.correction_log(raw_frame(spark, loaded), versions.where(F.lit(False))).count() == 0
