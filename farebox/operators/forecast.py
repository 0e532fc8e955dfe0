"""Hourly demand forecast: a weekly profile per borough, fitted to the months already loaded.

The expected trips of a borough, weekday and hour are the mean over the days of training, drawn towards
what the hour and the weekday alone suggest, and scaled by how busy the last weeks were.  How strongly
to do either is chosen by the error on the last month of training, so sparse and busy boroughs, small and large
tables each get what suits them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import trips as T
from farebox.operators.marts import enrich_pickup_zones
from farebox.session import cut_lineage

#: Days that the profile of hour and weekday alone counts as, and how much of the last weeks' level is believed.
PRIOR_DAYS, LEVEL_SHARES = (0.0, 2.0, 8.0, 32.0, 128.0), (0.0, 0.5, 1.0)
RECENT_DAYS = 56
CELL = ["pickup_borough", "day_of_week", "hour_of_day"]


def hourly_demand(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough, date and hour; hours without trips are absent."""
    trips = enrich_pickup_zones(staged, zones).select("pickup_date", T.hour_of_day(F.col("pickup_at")).alias("hour_of_day"), F.col("borough").alias("pickup_borough"))
    return trips.groupBy("pickup_borough", "pickup_date", "hour_of_day").agg(F.count(F.lit(1)).alias("trips"))


def _weekday(date: Column) -> Column:
    return (F.dayofweek(date) - 1).alias("day_of_week")


def _weekdays(start: dt.date, end: dt.date) -> Column:
    """How often the weekday of a row occurs from ``start`` to ``end``, by ``day_of_week`` (0 is Sunday)."""
    first, days = start.isoweekday() % 7, (end - start).days + 1
    counts = [days // 7 + ((w - first) % 7 < days % 7) for w in range(7)]
    return F.element_at(F.array(*map(F.lit, counts)), F.col("day_of_week") + 1)


def _between(demand: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return demand.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))


def _profile(demand: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per borough, weekday and hour: trips and days of training, the mean that hour and weekday suggest, and the last level."""
    days, recent = (end - start).days + 1, min(RECENT_DAYS, (end - start).days + 1)
    trained = _between(demand, start, end)
    late = F.sum(F.when(F.col("pickup_date") > F.lit(end - dt.timedelta(days=recent)), F.col("trips")).otherwise(0))
    boroughs = trained.groupBy("pickup_borough").agg((late / recent).alias("recent"), (F.sum("trips") / days).alias("mean"))
    hours = boroughs.withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    held = trained.groupBy("pickup_borough", _weekday(F.col("pickup_date")), "hour_of_day").agg(F.sum("trips").alias("trips"))
    cells = hours.join(held, CELL, "left").fillna(0, ["trips"]).withColumn("days", _weekdays(start, end))
    by_hour, by_day = (F.sum("trips").over(Window.partitionBy("pickup_borough", c)) for c in ("hour_of_day", "day_of_week"))
    prior = by_hour / days * F.try_divide(by_day, F.col("days")) / F.col("mean")
    return cells.select(*CELL, "trips", "days", F.coalesce(prior, F.lit(0.0)).alias("prior"), (F.col("recent") / F.col("mean")).alias("level"))


def _expected(prior_days: Column, level_share: Column) -> Column:
    mean = F.try_divide(F.col("trips") + prior_days * F.col("prior"), F.col("days") + prior_days)
    return F.coalesce(mean, F.col("prior")) * (1 + level_share * (F.col("level") - 1))


def choose_settings(demand: DataFrame, start: dt.date, end: dt.date) -> tuple[float, float]:
    """The prior's days and the level's share with the least squared error on the last month up to ``end``."""
    tried = end.replace(day=1)
    if tried <= start:
        return 0.0, 0.0
    actual = _between(demand, tried, end).groupBy("pickup_borough", _weekday(F.col("pickup_date")), "hour_of_day").agg(F.sum("trips").alias("actual"))
    options = F.array(*(F.struct(F.lit(p).alias("prior_days"), F.lit(s).alias("level_share")) for p in PRIOR_DAYS for s in LEVEL_SHARES))
    cells = _profile(demand, start, tried - dt.timedelta(days=1)).join(actual, CELL, "left").fillna(0, ["actual"]).select("*", F.explode(options).alias("o"))
    guess = cells.withColumn("guess", _expected(F.col("o.prior_days"), F.col("o.level_share"))).withColumn("dates", _weekdays(tried, end))
    # The squares of the actual trips are the same for all options.
    error = F.sum(F.col("dates") * F.col("guess") ** 2 - 2 * F.col("guess") * F.col("actual"))
    best = guess.groupBy("o").agg(error.alias("error")).orderBy("error", "o").first()
    return (best["o"]["prior_days"], best["o"]["level_share"]) if best else (0.0, 0.0)


def forecast_hourly_demand(demand: DataFrame, start: dt.date, end: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """Expected trips of every date from ``first`` to ``last``, hour and pickup borough seen in training.

    Learns from the ``demand`` of ``start`` to ``end`` and nothing else.  Without demand there are no rows.
    """
    demand = cut_lineage(_between(demand, start, end))
    prior_days, level_share = choose_settings(demand, start, end)
    dates = demand.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    rows = _profile(demand, start, end).join(dates.select("pickup_date", _weekday(F.col("pickup_date"))), "day_of_week")
    return rows.select("pickup_date", "hour_of_day", "pickup_borough", _expected(F.lit(prior_days), F.lit(level_share)).alias("predicted_trips"))
