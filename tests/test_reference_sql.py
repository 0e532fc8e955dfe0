"""The batch queries against their reference SQL, run in DuckDB over the same Parquet tables.

Both sides run over the smallest scale and over the copy of the tables with
NULLs, repeated rows and repeated keys; rows are compared as multisets, with
doubles equal to 1e-9.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from farebox.plans import queries as q
from farebox.plans import reference_sql as sql

TABLES = ["yellow_trips", "taxi_zones", "landing_files", "loaded_files", "revised_trips", "month_revisions"]

CASES = {
    "clean_trip_rows": (q.clean_trip_rows, sql.CLEAN_TRIP_ROWS_SQL),
    "project_trip_columns": (q.project_trip_columns, sql.PROJECT_TRIP_COLUMNS_SQL),
    "trip_ids": (q.trip_ids, sql.TRIP_IDS_SQL),
    "stage_trips": (q.stage_trips, sql.STAGE_TRIPS_SQL),
    "calendar_parts": (q.calendar_parts, sql.CALENDAR_PARTS_SQL),
    "trip_durations": (q.trip_durations, sql.TRIP_DURATIONS_SQL),
    "payment_labels": (q.payment_labels, sql.PAYMENT_LABELS_SQL),
    "enrich_pickup_zones": (q.enrich_pickup_zones, sql.ENRICH_PICKUP_ZONES_SQL),
    "build_trip_summary": (q.build_trip_summary, sql.BUILD_TRIP_SUMMARY_SQL),
    "build_zone_metrics": (q.build_zone_metrics, sql.BUILD_ZONE_METRICS_SQL),
    "daily_trend_from_landing": (q.daily_trend_from_landing, sql.DAILY_TREND_FROM_LANDING_SQL),
    "dashboard_kpis": (q.dashboard_kpis, sql.DASHBOARD_KPIS_SQL),
    "kpis_filtered": (q.kpis_filtered, sql.KPIS_FILTERED_SQL),
    "filter_summary": (q.filter_summary, sql.FILTER_SUMMARY_SQL),
    "filter_zone_metrics": (q.filter_zone_metrics, sql.FILTER_ZONE_METRICS_SQL),
    "daily_trend_filtered": (q.daily_trend_filtered, sql.DAILY_TREND_FILTERED_SQL),
    "revenue_by_payment": (q.revenue_by_payment, sql.REVENUE_BY_PAYMENT_SQL),
    "revenue_by_payment_filtered": (q.revenue_by_payment_filtered, sql.REVENUE_BY_PAYMENT_FILTERED_SQL),
    "demand_heatmap": (q.demand_heatmap, sql.DEMAND_HEATMAP_SQL),
    "demand_heatmap_filtered": (q.demand_heatmap_filtered, sql.DEMAND_HEATMAP_FILTERED_SQL),
    "filter_domains": (q.filter_domains, sql.FILTER_DOMAINS_SQL),
    "top_zones": (q.top_zones, sql.TOP_ZONES_SQL),
    "reload_newest_revisions": (q.reload_newest_revisions, sql.RELOAD_NEWEST_REVISIONS_SQL),
    "needed_lookback": (q.needed_lookback, sql.NEEDED_LOOKBACK_SQL),
    "unusual_zone_days": (q.unusual_zone_days, sql.UNUSUAL_ZONE_DAYS_SQL),
    "top_zones_filtered": (q.top_zones_filtered, sql.TOP_ZONES_FILTERED_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


def _same(got: list[tuple], want: list[tuple]) -> str | None:
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    got = sorted(got, key=lambda r: tuple(str(x) for x in r))
    want = sorted(want, key=lambda r: tuple(str(x) for x in r))
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} vs {b}"
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return f"{a} vs {b}"
            elif x != y:
                return f"{a} vs {b}"
    return None


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables_dir, name):
    query, text = CASES[name]
    df = query(spark, tables_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    result = con.execute(text)
    assert [c[0] for c in result.description] == df.columns
    want = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    problem = _same(got, want)
    assert problem is None, problem
