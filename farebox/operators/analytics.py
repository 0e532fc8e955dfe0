"""Dashboard queries over the marts.

They take a mart DataFrame (a table scan or a plan that builds it) and stay
lazy, so filters reach the Parquet scan.  Ratios are taken from re-summed
exact totals after filtering, never from averaged averages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import money
from farebox.functions import trips as T

DateLike = dt.date | str | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _in_list(c: Column, values: Sequence | None) -> Column | None:
    """None filters nothing; an empty list selects nothing; otherwise exact membership."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return c.isin(values)


def _date_range(c: Column, start: DateLike, end: DateLike) -> list[Column]:
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    conds = []
    if start is not None:
        conds.append(c >= F.lit(start))
    if end is not None:
        conds.append(c <= F.lit(end))
    return conds


def _apply(df: DataFrame, conds: list[Column | None]) -> DataFrame:
    conds = [c for c in conds if c is not None]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.where(cond)


def filter_summary(
    summary: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    boroughs: Sequence[str] | None = None,
    payments: Sequence[str] | None = None,
    hours: tuple[int, int] | None = None,
) -> DataFrame:
    """Summary rows in an inclusive date range, boroughs, payment labels and inclusive hours.

    An omitted parameter filters nothing; an empty list selects nothing;
    ``start`` after ``end`` raises ``ValueError``.  Names match exactly.
    """
    conds: list[Column | None] = list(_date_range(F.col("pickup_date"), start, end))
    conds.append(_in_list(F.col("pickup_borough"), boroughs))
    conds.append(_in_list(F.col("payment_type"), payments))
    if hours is not None:
        lo, hi = hours
        conds.append(F.col("hour_of_day").between(int(lo), int(hi)))
    return _apply(summary, conds)


def filter_zone_metrics(
    zone_metrics: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    boroughs: Sequence[str] | None = None,
    payments: Sequence[str] | None = None,
    hours: tuple[int, int] | None = None,
) -> DataFrame:
    """Zone-mart rows in an inclusive date range and boroughs.

    ``payments`` and ``hours`` are accepted so the dashboard can pass one set
    of filters to every panel, and are deliberately ignored: the zone mart
    has neither dimension.
    """
    conds: list[Column | None] = list(_date_range(F.col("pickup_date"), start, end))
    conds.append(_in_list(F.col("borough"), boroughs))
    return _apply(zone_metrics, conds)


def kpis(summary: DataFrame) -> DataFrame:
    """One row of headline figures; no row when the input is empty.

    ``avg_fare`` is revenue (total charged) per trip; ``tip_pct`` is total tips
    over total fares as a fraction, NULL tips counting as 0 and NULL when the
    fare total is 0; ``avg_dist`` and ``avg_dur`` are per trip.
    """
    totals = summary.agg(
        F.sum("trips").alias("trips"),
        F.sum(money.to_units(F.col("revenue"))).alias("revenue_u"),
        F.coalesce(F.sum(money.to_units(F.col("fare_sum"))), F.lit(0)).alias("fare_u"),
        F.coalesce(F.sum(money.to_units(F.col("tip_sum"))), F.lit(0)).alias("tip_u"),
        F.sum(money.to_units(F.col("distance_sum"))).alias("distance_u"),
        F.sum(F.rint(F.col("duration_sum") * F.lit(60.0)).cast("long")).alias("duration_s"),
    )
    revenue = money.from_units(F.col("revenue_u"))
    trips = F.col("trips").cast("double")
    return totals.where(F.col("trips") > 0).select(
        F.col("trips").cast("long").alias("trips"),
        revenue.alias("revenue"),
        F.try_divide(revenue, trips).alias("avg_fare"),
        F.try_divide(F.col("tip_u").cast("double"), F.col("fare_u").cast("double")).alias("tip_pct"),
        F.try_divide(money.from_units(F.col("distance_u")), trips).alias("avg_dist"),
        F.try_divide(F.col("duration_s").cast("double") / F.lit(60.0), trips).alias("avg_dur"),
    )


def daily_trend(summary: DataFrame) -> DataFrame:
    """Trips, revenue and revenue per trip for each pickup date that has trips."""
    per_day = summary.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"),
        F.sum(money.to_units(F.col("revenue"))).alias("revenue_u"),
    )
    revenue = money.from_units(F.col("revenue_u"))
    return per_day.select(
        "pickup_date",
        F.col("trips").cast("long").alias("trips"),
        revenue.alias("revenue"),
        F.try_divide(revenue, F.col("trips").cast("double")).alias("avg_fare"),
    )


def revenue_by_payment(summary: DataFrame) -> DataFrame:
    """Revenue per payment label present."""
    return summary.groupBy("payment_type").agg(
        money.from_units(F.sum(money.to_units(F.col("revenue")))).alias("revenue")
    )


def demand_heatmap(summary: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) pair that has trips, with a weekday label; no zero fill."""
    return (
        summary.groupBy("day_of_week", "hour_of_day")
        .agg(F.sum("trips").cast("long").alias("trips"))
        .select("day_of_week", "hour_of_day", "trips", T.weekday_label(F.col("day_of_week")).alias("weekday"))
    )


def filter_domains(summary: DataFrame) -> DataFrame:
    """The filter choices: first and last date (yyyy-MM-dd), distinct boroughs and labels.

    One scan and one small aggregation: every summary row contributes a date
    entry and one entry per dimension; the date entry shares a single key
    whose min and max are combined map-side.
    """
    entries = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("date").alias("dimension"), F.lit(None).cast("string").alias("value"),
                         F.col("pickup_date").alias("day")),
                F.struct(F.lit("borough").alias("dimension"), F.col("pickup_borough").alias("value"),
                         F.lit(None).cast("date").alias("day")),
                F.struct(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value"),
                         F.lit(None).cast("date").alias("day")),
            )
        ).alias("e")
    ).select("e.*")
    grouped = entries.groupBy("dimension", "value").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    dates = grouped.where(F.col("dimension") == "date").select(
        F.explode(
            F.array(
                F.struct(F.lit("start_date").alias("dimension"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("end_date").alias("dimension"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("value").isNotNull())
    others = grouped.where(F.col("dimension") != "date").select("dimension", "value")
    return dates.unionByName(others)


def top_zones(zone_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (zone, borough) groups with most pickups, with their revenue.

    Ties go to the group earlier in (zone, borough) code-point order, also
    at the cut.  Planned as a top-k over the per-zone groups.
    """
    grouped = zone_metrics.groupBy("zone", "borough").agg(
        F.sum("pickups").cast("long").alias("pickups"),
        money.from_units(F.sum(money.to_units(F.col("revenue")))).alias("revenue"),
    )
    return grouped.orderBy(F.desc("pickups"), F.asc("zone"), F.asc("borough")).limit(int(n))
