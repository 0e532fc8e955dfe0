"""The two marts: the trip summary and the zone metrics.

Both store counts and sums only, never averages, so that ratios taken after
any filter are correctly weighted.  Sums are exact (see ``functions.money``).
Zones are attached with a left join on the pickup zone; the lookup is a
dimension and is broadcast once a count has shown it small, which also keeps
a hot pickup zone (an airport) from landing in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import money
from farebox.functions import trips as T
from farebox.schemas import (
    SUMMARY_COLUMNS,
    SUMMARY_KEYS,
    ZONE_METRICS_COLUMNS,
    ZONE_METRICS_KEYS,
)
from farebox.session import broadcast_if_small

UNKNOWN = "Unknown"


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The three lookup columns the marts use, typed, values as supplied."""
    return zones.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
    )


def enrich_pickup_zones(staged: DataFrame, zones: DataFrame, small_zones: bool | None = None) -> DataFrame:
    """Staged trips plus ``borough`` and ``zone`` of their pickup zone, 'Unknown' when absent.

    Trips without a match are kept; a NULL name also becomes 'Unknown'.
    Names are copied as stored.  ``small_zones`` skips the size check when the
    caller already knows the lookup's size.
    """
    lookup = zone_lookup(zones).withColumnRenamed("LocationID", "_zone_key")
    lookup = F.broadcast(lookup) if small_zones else (lookup if small_zones is False else broadcast_if_small(lookup))
    joined = staged.join(lookup, staged["pickup_zone_id"] == lookup["_zone_key"], "left")
    return joined.select(
        *[staged[c] for c in staged.columns],
        F.coalesce(F.col("Borough"), F.lit(UNKNOWN)).alias("borough"),
        F.coalesce(F.col("Zone"), F.lit(UNKNOWN)).alias("zone"),
    )


def _duration_seconds(minutes: Column) -> Column:
    return F.rint(minutes * F.lit(60.0)).cast("long")


def summary_units(enriched: DataFrame) -> DataFrame:
    """Trip summary groups with sums kept as exact decimals and whole seconds (additive form)."""
    return (
        enriched.select(
            F.col("pickup_date"),
            T.hour_of_day(F.col("pickup_at")).alias("hour_of_day"),
            T.day_of_week(F.col("pickup_at")).alias("day_of_week"),
            F.col("borough").alias("pickup_borough"),
            T.payment_label(F.col("payment_type_id")).alias("payment_type"),
            money.to_units(F.col("total_amount")).alias("revenue_u"),
            money.to_units(F.col("fare_amount")).alias("fare_u"),
            money.to_units(F.col("tip_amount")).alias("tip_u"),
            money.to_units(F.col("trip_distance")).alias("distance_u"),
            _duration_seconds(F.col("duration_min")).alias("duration_s"),
        )
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("revenue_u").alias("revenue_u"),
            F.sum("fare_u").alias("fare_u"),
            F.sum("tip_u").alias("tip_u"),
            F.sum("distance_u").alias("distance_u"),
            F.sum("duration_s").alias("duration_s"),
        )
    )


def finish_summary(units: DataFrame) -> DataFrame:
    """Turns additive unit sums into the stored summary columns."""
    return units.select(
        *SUMMARY_KEYS,
        F.col("trips").cast("long").alias("trips"),
        money.from_units(F.col("revenue_u")).alias("revenue"),
        money.from_units(F.col("fare_u")).alias("fare_sum"),
        money.from_units(F.col("tip_u")).alias("tip_sum"),
        money.from_units(F.col("distance_u")).alias("distance_sum"),
        (F.col("duration_s").cast("double") / F.lit(60.0)).alias("duration_sum"),
    ).select(*SUMMARY_COLUMNS)


def trip_summary(staged: DataFrame, zones: DataFrame, small_zones: bool | None = None) -> DataFrame:
    """Trips and sums per pickup date, hour, weekday, pickup borough and payment label.

    A plain grouping: no subtotal rows, so re-aggregating the mart never
    counts a trip twice.
    """
    return finish_summary(summary_units(enrich_pickup_zones(staged, zones, small_zones)))


def zone_metrics_units(enriched: DataFrame) -> DataFrame:
    return (
        enriched.select(
            "pickup_date",
            "borough",
            "zone",
            money.to_units(F.col("total_amount")).alias("revenue_u"),
            money.to_units(F.col("tip_amount")).alias("tip_u"),
            money.to_units(F.col("fare_amount")).alias("fare_u"),
        )
        .groupBy(*ZONE_METRICS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.sum("revenue_u").alias("revenue_u"),
            F.sum("tip_u").alias("tip_u"),
            F.sum("fare_u").alias("fare_u"),
        )
    )


def finish_zone_metrics(units: DataFrame) -> DataFrame:
    return units.select(
        *ZONE_METRICS_KEYS,
        F.col("pickups").cast("long").alias("pickups"),
        money.from_units(F.col("revenue_u")).alias("revenue"),
        money.from_units(F.col("tip_u")).alias("tip_sum"),
        money.from_units(F.col("fare_u")).alias("fare_sum"),
    ).select(*ZONE_METRICS_COLUMNS)


def zone_metrics(staged: DataFrame, zones: DataFrame, small_zones: bool | None = None) -> DataFrame:
    """Daily pickups, revenue, tips and fares per pickup borough and zone name.

    Grouped by names, so zone ids sharing both names fall into one row.
    """
    return finish_zone_metrics(zone_metrics_units(enrich_pickup_zones(staged, zones, small_zones)))


def zone_shares(staged: DataFrame) -> DataFrame:
    """What each landing file adds to the zone metrics: trips and exact sums per file, date and pickup zone id."""
    amounts = {"revenue_u": "total_amount", "tip_u": "tip_amount", "fare_u": "fare_amount"}
    return staged.groupBy("source_file", "pickup_date", "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("pickups"), *(money.units_sum(F.col(c)).alias(name) for name, c in amounts.items())
    )


def zone_metrics_of_shares(shares: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone metrics as ``zone_metrics`` gives them, added up from the shares of all files.

    A sum is NULL when no share has an amount, so a file that is taken out leaves nothing behind.
    """
    sums = [F.sum(c).alias(c) for c in ("pickups", "revenue_u", "tip_u", "fare_u")]
    return finish_zone_metrics(enrich_pickup_zones(shares, zones).groupBy(*ZONE_METRICS_KEYS).agg(*sums))


def zone_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and exact median duration for each pair of pickup and dropoff zone names, by direction."""
    lookup = broadcast_if_small(zone_lookup(zones))
    trips = staged.select("pickup_zone_id", "dropoff_zone_id", "total_amount", "duration_min")
    for end in ("pickup", "dropoff"):
        names = lookup.select(F.col("LocationID").alias(f"{end}_zone_id"), F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        trips = trips.join(names, f"{end}_zone_id", "left")
    keys = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    named = trips.select(*(F.coalesce(k, F.lit(UNKNOWN)).alias(k) for k in keys), "total_amount", "duration_min")
    return named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), money.exact_sum(F.col("total_amount")).alias("revenue"), F.median("duration_min").alias("median_duration")
    )
