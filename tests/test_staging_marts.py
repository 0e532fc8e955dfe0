"""Staging (clean, key, dedup) and the two marts, checked against direct pandas computations."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from farebox import session
from farebox.operators import marts, staging

from trip_rows import raw_frame, raw_row, ts, zones_frame

JAN = "yellow_tripdata_2025-01.parquet"
FEB = "yellow_tripdata_2025-02.parquet"


def _raw_rows():
    return [
        raw_row(),
        raw_row(),  # exact repeat within the file: one survives
        raw_row(source_file=FEB),  # same trip in another file: both survive
        raw_row(payment_type=2, fare_amount=11.0),  # same key columns, other payment: dedup keeps code 1
        raw_row(PULocationID=30, tip_amount=None, total_amount=9.99, payment_type=None),
        raw_row(PULocationID=None, tpep_pickup_datetime=ts("2025-01-07 23:15:00"),
                tpep_dropoff_datetime=ts("2025-01-07 23:40:00")),
        raw_row(PULocationID=11, tpep_pickup_datetime=ts("2025-01-11 06:00:00"),
                tpep_dropoff_datetime=ts("2025-01-11 06:20:00"), payment_type=4),
        raw_row(PULocationID=99, total_amount=50.25, tpep_pickup_datetime=ts("2025-01-12 12:00:00"),
                tpep_dropoff_datetime=ts("2025-01-12 12:30:00"), payment_type=3),
        raw_row(passenger_count=None),  # rejected
        raw_row(trip_distance=-1.0),  # rejected
    ]


def _zones(spark):
    # 10 and 11 share both names, so the zone mart merges them; 30 has no names; 99 is absent.
    return zones_frame(spark, [(10, "Alderside", "Mill Row"), (11, "Alderside", "Mill Row"),
                               (20, "Airfield", "Terminal"), (30, None, None)])


def test_stage_trips_dedups_within_file_only(spark):
    staged = staging.stage_trips(raw_frame(spark, _raw_rows())).toPandas()
    assert len(staged) == 6
    assert staged["trip_id"].is_unique
    base = staged[(staged["pickup_zone_id"] == 10) & (staged["pickup_date"] == dt.date(2025, 1, 6))]
    assert sorted(base["source_file"]) == [JAN, FEB]
    jan = base[base["source_file"] == JAN].iloc[0]
    assert jan["payment_type_id"] == 1 and jan["fare_amount"] == 12.0
    assert staged["duration_min"].min() == 10.5


def _expected_summary(staged: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    z = zones.rename(columns={"LocationID": "pickup_zone_id"})
    e = staged.merge(z, on="pickup_zone_id", how="left")
    e["pickup_borough"] = e["Borough"].fillna("Unknown")
    e["hour_of_day"] = e["pickup_at"].dt.hour
    e["day_of_week"] = (e["pickup_at"].dt.dayofweek + 1) % 7
    labels = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
    e["payment_type"] = e["payment_type_id"].map(labels).fillna("Other")
    keys = ["pickup_date", "hour_of_day", "day_of_week", "pickup_borough", "payment_type"]
    g = e.groupby(keys, dropna=False).agg(
        trips=("trip_id", "size"),
        revenue=("total_amount", "sum"),
        tip_sum=("tip_amount", lambda v: v.sum(min_count=1)),  # SQL: all-NULL sums to NULL
    )
    return g.reset_index()


def test_trip_summary_matches_direct_grouping(spark):
    raw = raw_frame(spark, _raw_rows())
    zones = _zones(spark)
    staged = staging.stage_trips(raw)
    got = marts.trip_summary(staged, zones).toPandas()
    want = _expected_summary(staged.toPandas(), zones.toPandas())
    keys = ["pickup_date", "hour_of_day", "day_of_week", "pickup_borough", "payment_type"]
    m = got.merge(want, on=keys, suffixes=("", "_want"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["trips"] == m["trips_want"]).all()
    assert ((m["revenue"] - m["revenue_want"]).abs() < 1e-9).all()
    tips = m["tip_sum"].astype(float)
    tips_want = m["tip_sum_want"].astype(float)
    assert (tips.isna() == tips_want.isna()).all()
    assert ((tips - tips_want).abs().fillna(0) < 1e-9).all()
    assert got["trips"].sum() == 6
    assert set(got["pickup_borough"]) == {"Alderside", "Unknown"}
    assert set(got["payment_type"]) == {"Credit card", "Other", "Dispute", "No charge"}


def test_zone_metrics_merge_shared_names_and_fill_unknown(spark):
    staged = staging.stage_trips(raw_frame(spark, _raw_rows()))
    got = marts.zone_metrics(staged, _zones(spark)).toPandas()
    assert got["pickups"].sum() == 6
    unknown = got[(got["borough"] == "Unknown") & (got["zone"] == "Unknown")]
    assert unknown["pickups"].sum() == 3  # zone 30 with NULL names, NULL zone id, absent zone 99
    mill = got[got["zone"] == "Mill Row"]
    assert set(mill["pickup_date"]) == {dt.date(2025, 1, 6), dt.date(2025, 1, 11)}


def test_duplicate_zone_id_multiplies_trips(spark):
    staged = staging.stage_trips(raw_frame(spark, [raw_row()]))
    zones = zones_frame(spark, [(10, "Alderside", "Mill Row"), (10, "Alderside", "Mill Row East")])
    got = marts.zone_metrics(staged, zones).toPandas()
    assert got["pickups"].sum() == 2


def test_enrich_without_broadcast_gives_same_rows(spark):
    staged = staging.stage_trips(raw_frame(spark, _raw_rows()))
    a = marts.enrich_pickup_zones(staged, _zones(spark), small_zones=True).toPandas()
    b = marts.enrich_pickup_zones(staged, _zones(spark), small_zones=False).toPandas()
    key = ["trip_id"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))


def test_trips_are_dealt_out_before_they_are_sorted(spark):
    """Rows of one large row group would otherwise be sorted by the one task that reads them."""
    staged = staging.stage_trips(raw_frame(spark, [raw_row(), raw_row(), raw_row(source_file=FEB)]).coalesce(1))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("RebalancePartitions")  # the plan lists the last step first
    assert staged.count() == 2


def test_large_tables_are_deduplicated_by_more_tasks(spark, monkeypatch):
    """A fixed number of shuffle partitions would give each task ever more trips."""
    raw = raw_frame(spark, [raw_row(PULocationID=k % 15) for k in range(30)])
    small = staging.stage_trips(raw)
    monkeypatch.setattr(session, "KEYED_ROWS_PER_TASK", 2)
    large = staging.stage_trips(raw)
    assert (small.rdd.getNumPartitions(), large.rdd.getNumPartitions()) == (1, 15)
    assert sorted(large.collect()) == sorted(small.collect())
    assert large.count() == 15
