"""Dashboard queries over the marts: filters, headline figures, trend, payment, heatmap, top zones."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox import schemas
from farebox.operators import analytics

D1, D2, D3 = dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 1, 7)


def _summary(spark):
    rows = [
        (D1, 8, 0, "Alderside", "Credit card", 3, 30.3, 24.0, 6.0, 9.0, 45.0),
        (D1, 23, 0, "Unknown", "Cash", 1, 10.1, 10.0, 0.0, 2.0, 12.5),
        (D2, 8, 1, "Alderside", "Cash", 2, 20.2, 18.0, 0.0, 4.0, 30.0),
        (D3, 6, 2, "Airfield", "Other", 4, 100.0, 80.0, 10.0, 40.0, 120.0),
    ]
    return spark.createDataFrame(rows, schemas.SUMMARY)


def _zone_metrics(spark):
    rows = [
        (D1, "Alderside", "Mill Row", 5, 50.0, 5.0, 40.0),
        (D2, "Alderside", "Mill Row", 5, 50.0, 5.0, 40.0),
        (D1, "Airfield", "Terminal", 10, 90.0, 9.0, 70.0),
        (D1, "Alderside", "Bank", 10, 80.0, 8.0, 60.0),  # ties Terminal: Bank comes first by name
        (D3, "Unknown", "Unknown", 1, 5.0, 0.0, 5.0),
    ]
    return spark.createDataFrame(rows, schemas.ZONE_METRICS)


def test_kpis(spark):
    r = analytics.kpis(_summary(spark)).first()
    assert r.trips == 10
    assert r.revenue == pytest.approx(160.6)
    assert r.avg_fare == pytest.approx(16.06)
    assert r.tip_pct == pytest.approx(16.0 / 132.0)
    assert r.avg_dist == pytest.approx(5.5)
    assert r.avg_dur == pytest.approx(20.75)


def test_kpis_empty_has_no_row(spark):
    empty = _summary(spark).where("trips < 0")
    assert analytics.kpis(empty).count() == 0


def test_filter_summary_bounds_and_empty_lists(spark):
    s = _summary(spark)
    assert analytics.filter_summary(s, D1, D2).count() == 3
    assert analytics.filter_summary(s, boroughs=[]).count() == 0
    assert analytics.filter_summary(s, payments=["Cash"], hours=(8, 23)).count() == 2
    assert analytics.filter_summary(s, hours=(6, 6)).count() == 1
    with pytest.raises(ValueError):
        analytics.filter_summary(s, D3, D1)


def test_filter_zone_metrics_ignores_payment_and_hours(spark):
    z = _zone_metrics(spark)
    assert analytics.filter_zone_metrics(z, D1, D1, ["Alderside"], payments=[], hours=(0, 0)).count() == 2


def test_daily_trend_and_payment(spark):
    s = _summary(spark)
    trend = {r.pickup_date: (r.trips, r.revenue) for r in analytics.daily_trend(s).collect()}
    assert trend[D1] == (4, pytest.approx(40.4))
    assert len(trend) == 3
    pay = {r.payment_type: r.revenue for r in analytics.revenue_by_payment(s).collect()}
    assert pay == {"Credit card": pytest.approx(30.3), "Cash": pytest.approx(30.3), "Other": pytest.approx(100.0)}


def test_heatmap_has_no_zero_fill(spark):
    rows = analytics.demand_heatmap(_summary(spark)).collect()
    got = sorted((r.day_of_week, r.hour_of_day, r.trips, r.weekday) for r in rows)
    assert got == [(0, 8, 3, "Sun"), (0, 23, 1, "Sun"), (1, 8, 2, "Mon"), (2, 6, 4, "Tue")]


def test_filter_domains(spark):
    got = {(r.dimension, r.value) for r in analytics.filter_domains(_summary(spark)).collect()}
    assert got == {
        ("start_date", "2025-01-05"), ("end_date", "2025-01-07"),
        ("borough", "Alderside"), ("borough", "Unknown"), ("borough", "Airfield"),
        ("payment_type", "Credit card"), ("payment_type", "Cash"), ("payment_type", "Other"),
    }


def test_top_zones_breaks_ties_by_name(spark):
    got = [(r.zone, r.borough, r.pickups) for r in analytics.top_zones(_zone_metrics(spark), 2).collect()]
    assert got == [("Bank", "Alderside", 10), ("Mill Row", "Alderside", 10)]
    got3 = [r.zone for r in analytics.top_zones(_zone_metrics(spark), 3).collect()]
    assert got3 == ["Bank", "Mill Row", "Terminal"]
