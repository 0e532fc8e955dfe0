"""What reaches the scan, and checks and flows over small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import marts, staging
from farebox.plans import queries
from trip_rows import raw_frame, raw_row, zones_frame


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_rules_reach_the_scan(spark, small_dir):
    pushed = next(line for line in _plan(queries.clean_trip_rows(spark, small_dir)).splitlines() if "PushedFilters" in line)
    for condition in ("GreaterThan(trip_distance", "LessThan(total_amount", "GreaterThanOrEqual(passenger_count"):
        assert condition in pushed


def test_date_filter_comes_before_the_removal_of_repeats(spark, small_dir):
    lines = _plan(queries.kpis_filtered(spark, small_dir)).splitlines()
    window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("Filter" in line and "2024-10-01" in line for line in lines[window:])


@pytest.mark.parametrize("minutes, median", [([10, 20], 15.0), ([10, 20, 40], 20.0)])
def test_zone_flows_have_direction_and_an_exact_median(spark, minutes, median):
    raw = [raw_row(PULocationID=1, DOLocationID=9, tpep_dropoff_datetime=raw_row()[1].replace(minute=m)) for m in minutes]
    raw.append(raw_row(PULocationID=9, DOLocationID=1))
    flows = marts.zone_flows(staging.stage_trips(raw_frame(spark, raw)), zones_frame(spark, [(1, "A", "a")]))
    found = {(r.pickup_borough, r.dropoff_borough): (r.trips, r.median_duration) for r in flows.collect()}
    assert found == {("A", "Unknown"): (len(minutes), median), ("Unknown", "A"): (1, 10.5)}
    assert flows.agg(F.sum("trips")).first()[0] == len(raw)
