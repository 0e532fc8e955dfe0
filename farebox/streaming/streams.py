"""Structured Streaming versions of the load, staging and mart steps.

* ``stream_landing_files``: landing files -> raw table.  The file source's
  checkpoint records every file taken, so a restart resumes without loss or
  duplication and a file rewritten under a taken name is not taken again.
* ``stream_stage``: raw table -> staged table.  Each micro-batch is cleaned,
  keyed and deduplicated, then anti-joined with the staged rows already
  written for the same files before it is appended.  A trip key is never
  emitted twice, even when a batch is replayed after a failure, and no
  per-key state store is needed: keys include the file name, so the staged
  table itself is the state.
* ``stream_summary`` / ``stream_zone_metrics``: staged table -> mart.  A stateful
  aggregation keeps one additive row per mart group (bounded by dates x groups, not by
  trips).  Every trigger emits the groups that changed and replaces their dates; the
  files of all other dates stay as they are, and late trips update old dates.
* ``stream_daily_trend``: staged table -> one row per date, written whole.

Every stream runs with ``availableNow``: it takes what has arrived and stops,
which is how a scheduled job runs it; the checkpoint carries it to the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions import money
from farebox.operators import marts
from farebox.operators.staging import clean_trips, dedup_trips, project_trips
from farebox.session import broadcast_if_small
from farebox.sources import landing
from farebox.sources.warehouse import Warehouse, deal_by_date

# Keep every taken file in the source log: monthly files can be weeks apart.
MAX_FILE_AGE = "36500d"
# Files in one micro-batch, so that a backlog is worked off in bounded steps.
MAX_FILES = 200


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_landing_files(
    spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint: str, pattern: str = landing.TRIP_FILE_GLOB
) -> None:
    """Takes new landing files matching ``pattern`` into a raw table partitioned by file.

    Rows are dealt out before the write sorts them by file, as in the warehouse's tables: a task that reads
    a large file, or many, would have to sort all their rows.
    """
    source = (
        spark.readStream.schema(schemas.LANDING)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", MAX_FILES)
        .parquet(f"{landing_dir.rstrip('/')}/{pattern}")
    )
    tagged = source.select(*schemas.LANDING_COLUMNS, F.col("_metadata.file_name").alias("source_file"))
    dealt = deal_by_date(tagged, "source_file", "tpep_pickup_datetime")
    _run(dealt.writeStream.format("parquet").partitionBy("source_file").option("path", raw_dir), checkpoint)


def stream_file_ledger(spark: SparkSession, landing_dir: str, ledger_dir: str, checkpoint: str, pattern: str = landing.TRIP_FILE_GLOB) -> None:
    """Records every landing file that the stream takes: its micro-batch, rows and time.

    Each micro-batch replaces its own folder of the ledger, so a batch that is retried is recorded
    once.  Files are counted before anything is cleaned.  A file without rows gets no ledger row.
    """
    source = (
        spark.readStream.schema(schemas.LANDING)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", MAX_FILES)
        .parquet(f"{landing_dir.rstrip('/')}/{pattern}")
    )
    names = source.select(F.col("_metadata.file_name").alias("file_name"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name").agg(F.count("*").alias("row_count"))
        counts.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(f"{ledger_dir}/batch_id={batch_id}")

    _run(names.writeStream.foreachBatch(write_batch), checkpoint)


def read_file_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per file that the stream has taken."""
    rows = spark.read.schema("file_name string, row_count bigint, loaded_at timestamp, batch_id bigint").parquet(ledger_dir)
    return rows.select("batch_id", "file_name", "row_count", "loaded_at")


def read_stream_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A warehouse table folder read as a stream of newly written files."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", MAX_FILES).parquet(path)


def stream_stage(spark: SparkSession, wh: Warehouse, checkpoint: str) -> None:
    """Stages new raw-table files into ``staged_trips``; each trip key is written once."""
    raw = read_stream_table(spark, wh.path("raw_trips"), schemas.RAW)
    projected = project_trips(clean_trips(raw))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # dealt out as in ``staging.stage_trips``: no task sorts all rows of the files that it read
        batch = batch.hint("rebalance", "pickup_at", "fare_amount").persist()
        try:
            deduped = dedup_trips(batch)
            files = sorted(r.source_file for r in batch.select("source_file").distinct().collect())
            if not files:
                return
            if wh.exists("staged_trips"):
                seen = wh.read("staged_trips").where(F.col("source_file").isin(files)).select("trip_id")
                deduped = deduped.join(seen, "trip_id", "left_anti")
            wh.append("staged_trips", deduped)
        finally:
            batch.unpersist()

    _run(projected.writeStream.foreachBatch(write_batch), checkpoint)


def _staged_stream(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_stream_table(spark, wh.path("staged_trips"), schemas.STAGED).select(*schemas.STAGED_COLUMNS)


def stream_summary(spark: SparkSession, wh: Warehouse, zones: DataFrame, checkpoint: str) -> None:
    """Maintains ``trip_summary`` from the staged stream; every trigger replaces the dates with new trips."""
    enriched = marts.enrich_pickup_zones(_staged_stream(spark, wh), broadcast_if_small(zones), small_zones=False)
    units = marts.summary_units(enriched)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh.merge_groups("trip_summary", marts.finish_summary(batch), schemas.SUMMARY_KEYS, f"{checkpoint}/{batch_id}")

    _run(units.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def stream_zone_metrics(spark: SparkSession, wh: Warehouse, zones: DataFrame, checkpoint: str) -> None:
    """Maintains ``daily_zone_metrics``, the zone metrics stored by date, from the staged stream joined to the static zone table."""
    enriched = marts.enrich_pickup_zones(_staged_stream(spark, wh), broadcast_if_small(zones), small_zones=False)
    units = marts.zone_metrics_units(enriched)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh.merge_groups("daily_zone_metrics", marts.finish_zone_metrics(batch), schemas.ZONE_METRICS_KEYS, f"{checkpoint}/{batch_id}")

    _run(units.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def stream_daily_trend(spark: SparkSession, wh: Warehouse, out_dir: str, checkpoint: str) -> None:
    """Maintains trips, revenue and average fare per pickup date from the staged stream."""
    per_day = _staged_stream(spark, wh).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), money.units_sum(F.col("total_amount")).alias("revenue_u")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        revenue = money.from_units(F.col("revenue_u"))
        out = batch.select(
            "pickup_date",
            F.col("trips").cast("long").alias("trips"),
            revenue.alias("revenue"),
            F.try_divide(revenue, F.col("trips").cast("double")).alias("avg_fare"),
        )
        out.write.mode("overwrite").parquet(out_dir)

    _run(per_day.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
