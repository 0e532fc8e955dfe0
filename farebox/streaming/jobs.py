"""Streaming jobs over the input tables, with data arriving in two loads.

The first load takes the monthly files up to 2025-03, the second the rest.
Each stream runs once per load with ``availableNow`` and stops; the second
run restarts from the checkpoint the first one left, as a scheduled job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import marts
from farebox.plans import warehouse_jobs as jobs
from farebox.session import new_work_dir
from farebox.sources import tables
from farebox.sources.warehouse import Warehouse
from farebox.streaming import streams

FIRST_ARRIVAL_LAST_FILE = "yellow_tripdata_2025-03.parquet"
TREND_SCHEMA = "pickup_date date, trips bigint, revenue double, avg_fare double"


def arrivals(raw: DataFrame) -> list[DataFrame]:
    """The raw rows split into the two loads, by file name."""
    first = F.col("source_file") <= F.lit(FIRST_ARRIVAL_LAST_FILE)
    return [raw.where(first), raw.where(~first)]


def _load(wh: Warehouse, rows: DataFrame) -> None:
    names = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    jobs.load_raw_rows(wh, rows, names)


def stream_staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips kept by the staging stream across two loads and a restart."""
    wh = Warehouse(spark, new_work_dir(spark, "stream-stage"))
    checkpoint = new_work_dir(spark, "stream-stage-checkpoint")
    for rows in arrivals(tables.read_table(spark, tables_dir, tables.TRIPS)):
        _load(wh, rows)
        streams.stream_stage(spark, wh, checkpoint)
    return wh.read("staged_trips")


def stream_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and average fare kept by two chained streams (staging, then trend)."""
    wh = Warehouse(spark, new_work_dir(spark, "stream-trend"))
    stage_checkpoint = new_work_dir(spark, "stream-trend-stage-checkpoint")
    trend_checkpoint = new_work_dir(spark, "stream-trend-checkpoint")
    out = f"{wh.root}/daily_trend"
    for rows in arrivals(tables.read_table(spark, tables_dir, tables.TRIPS)):
        _load(wh, rows)
        streams.stream_stage(spark, wh, stage_checkpoint)
        streams.stream_daily_trend(spark, wh, out, trend_checkpoint)
    return spark.read.schema(TREND_SCHEMA).parquet(out)


def _mart_over_staged_loads(spark: SparkSession, tables_dir: str, label: str, mart_stream) -> Warehouse:
    """Stages the two loads with the batch stager and runs ``mart_stream`` after each."""
    wh = Warehouse(spark, new_work_dir(spark, label))
    checkpoint = new_work_dir(spark, label + "-checkpoint")
    zones = marts.zone_lookup(tables.read_table(spark, tables_dir, tables.ZONES))
    raw = tables.read_table(spark, tables_dir, tables.TRIPS)
    first, _ = arrivals(raw)
    for run_raw in (first, raw):
        jobs.stage_incremental(wh, run_raw)
        mart_stream(spark, wh, zones, checkpoint)
    return wh


def stream_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip summary kept by a stream over the staged table, late trips included."""
    return _mart_over_staged_loads(spark, tables_dir, "stream-summary", streams.stream_summary).read("trip_summary")


def stream_zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone mart kept by a stream over the staged table joined to the static zones."""
    return _mart_over_staged_loads(spark, tables_dir, "stream-zones", streams.stream_zone_metrics).read("daily_zone_metrics")
