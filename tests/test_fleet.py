"""Trips underway at once, compared with a count at every moment at which something changes."""

from __future__ import annotations

import datetime as dt
import random

from farebox.operators.fleet import trips_underway

START = dt.datetime(2025, 3, 8, 22)  # clocks change in the following night in some time zones
HOUR = dt.timedelta(hours=1)


def peaks(spark, trips):
    found = trips_underway(spark.createDataFrame(trips, "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")).collect()
    result = {(r.day, r.hour_of_day): r.peak_trips for r in found}
    assert len(result) == len(found)
    return result


def counted(trips):
    """Counts the trips at each pickup and at each full hour; no other moment can have more."""
    out = {}
    hours = [START - 30 * HOUR + i * HOUR for i in range(200)]
    for moment in {a for a, _ in trips} | set(hours):
        n = sum(a <= moment < b for a, b in trips)
        if n:
            key = (moment.date(), moment.hour)
            out[key] = max(n, out.get(key, 0))
    return out


def test_peaks_equal_a_direct_count(spark):
    rng = random.Random(3)
    trips = []
    for _ in range(150):
        start = START + dt.timedelta(seconds=rng.choice([rng.randrange(40) * 900, rng.random() * 90000]))
        trips.append((start, start + dt.timedelta(seconds=rng.choice([900, 3600, rng.random() * 5000]))))
    trips += [(START, START + 60 * HOUR), trips[0], trips[0], (START, START)]
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert peaks(spark, trips) == counted(trips)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trips_that_touch_do_not_overlap(spark):
    half = dt.timedelta(microseconds=500_000)
    trips = [(START, START + half), (START + half, START + HOUR), (dt.datetime(1969, 12, 31, 23, 59), dt.datetime(1970, 1, 1, 0, 1))]
    assert peaks(spark, trips) == {(START.date(), 22): 1, (dt.date(1969, 12, 31), 23): 1, (dt.date(1970, 1, 1), 0): 1}
    assert peaks(spark, []) == {}
