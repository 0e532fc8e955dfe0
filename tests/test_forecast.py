"""The hourly forecast: what it may learn from, and its error on made-up demand."""

from __future__ import annotations

import datetime as dt
import random

from farebox.operators.forecast import choose_settings, forecast_hourly_demand

D = dt.date
START, END, FIRST, LAST = D(2025, 1, 1), D(2025, 4, 30), D(2025, 5, 1), D(2025, 5, 7)


def demand(spark, rows):
    return spark.createDataFrame(rows, "pickup_borough string, pickup_date date, hour_of_day int, trips long")


def made_up_demand(growth: float = 0.0):
    """A weekly rhythm with noise; ``growth`` is added to the level each day."""
    rng = random.Random(3)
    for k in range((LAST - START).days + 1):
        day = START + dt.timedelta(days=k)
        for hour in (8, 17):
            level = (30 if day.weekday() < 5 else 10) * (2 if hour == 17 else 1) * (1 + growth * k)
            yield "Alderside", day, hour, max(0, round(rng.gauss(level, level**0.5)))


def test_forecast_covers_all_hours_and_beats_the_plain_mean(spark):
    rows = list(made_up_demand(growth=0.01))
    found = forecast_hourly_demand(demand(spark, rows), START, END, FIRST, LAST).collect()
    assert len({(r.pickup_date, r.hour_of_day, r.pickup_borough) for r in found}) == len(found) == 7 * 24
    assert all(r.predicted_trips >= 0 for r in found)
    actual = {(d, h): n for _, d, h, n in rows}
    trained = [r for r in rows if r[1] <= END]

    def mean(day, hour):
        same = [n for _, d, h, n in trained if h == hour and d.weekday() == day.weekday()]
        days = sum((START + dt.timedelta(days=k)).weekday() == day.weekday() for k in range((END - START).days + 1))
        return sum(same) / days

    error = sum((r.predicted_trips - actual.get((r.pickup_date, r.hour_of_day), 0)) ** 2 for r in found)
    plain = sum((mean(r.pickup_date, r.hour_of_day) - actual.get((r.pickup_date, r.hour_of_day), 0)) ** 2 for r in found)
    assert error < 0.6 * plain


def test_forecast_ignores_what_comes_after_training(spark):
    rows = list(made_up_demand())
    later = [(b, d, h, n * 50 if d > END else n) for b, d, h, n in rows] + [("Airfield", FIRST, 8, 9)]
    one, two = (sorted(map(tuple, forecast_hourly_demand(demand(spark, r), START, END, FIRST, LAST).collect())) for r in (rows, later))
    assert one == two


def test_no_demand_and_a_single_day(spark):
    assert forecast_hourly_demand(demand(spark, []), START, END, FIRST, LAST).count() == 0
    one = demand(spark, [("Alderside", END, 8, 7)])
    assert choose_settings(one, END, END) == (0.0, 0.0)
    found = {r.hour_of_day: r.predicted_trips for r in forecast_hourly_demand(one, END, END, END + dt.timedelta(days=7), END + dt.timedelta(days=7)).collect()}
    assert found[8] == 7 and sum(found.values()) == 7
