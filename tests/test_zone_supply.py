"""A new supply of the zone lookup: contradictions set aside, both marts renamed for all dates."""

from __future__ import annotations

from farebox.operators import marts
from farebox.plans import warehouse_jobs as jobs
from farebox.sources.warehouse import Warehouse

from trip_rows import raw_frame, raw_row, ts, zones_frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_new_names_reach_both_marts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    trips = [raw_row(PULocationID=z, tpep_pickup_datetime=ts(f"{day} 08:00:00"), tpep_dropoff_datetime=ts(f"{day} 08:09:00"))
             for z in (1, 2, 3, 4, 5) for day in ("2024-11-02", "2025-01-06")]
    jobs.load_zones(wh, zones_frame(spark, [(1, "Old", "One"), (2, "Old", "Two"), (3, "Old", "Three"), (5, "Old", "Five")]))
    jobs.run_transformations(wh, raw_frame(spark, trips))
    supplied = spark.createDataFrame(
        [(1, "New", "One", "a"), (1, "New", "One", "b"), (2, "New", "Two", "a"), (2, "New", "two", "a"),
         (4, "New", None, "a"), (4, "New", None, "a"), (6, "New", "x", "a"), (6, None, "x", "a"), (None, "New", "y", "a")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    expected = zones_frame(spark, [(1, "New", "One"), (2, "Old", "Two"), (4, "New", None)])
    for _ in range(2):
        jobs.resupply_zones(wh, supplied)
        assert rows(wh.read("zones")) == rows(expected)
        assert rows(wh.read("zone_quarantine", extras=True)) == rows(supplied.where("LocationID is null or LocationID in (2, 6)"))
        staged = wh.read("staged_trips")
        assert rows(wh.read("zone_metrics")) == rows(marts.zone_metrics(staged, expected))
        assert rows(wh.read("trip_summary")) == rows(marts.trip_summary(staged, expected))
        assert sum(r.pickups for r in wh.read("zone_metrics").collect()) == staged.count() == 10
