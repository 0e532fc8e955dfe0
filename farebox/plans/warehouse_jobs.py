"""Warehouse jobs: loading files, staging, refreshing the marts, reloads, exports.

Every step is a Spark job over the warehouse tables.  The driver only sees
file names, one cutoff date and, for a reload, the dates a file touches; all
rows are read, shuffled and written by executors.  Steps that write return
nothing; callers read the tables back.

Retries are safe: raw rows and ledger rows are written per file with dynamic
partition overwrite and the ledger row is written after the file's rows, so a
load that stopped between the two is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions import money
from farebox.operators import marts, quality
from farebox.operators.staging import stage_trips
from farebox.session import broadcast_if_small, cut_lineage
from farebox.sources import landing
from farebox.sources.warehouse import Warehouse

LOOKBACK_DAYS = 7


def _start(pool: ThreadPoolExecutor, step: Callable, wh: Warehouse, *args) -> Future:
    """Starts a step beside others that don't touch the tables it writes; its jobs keep the caller's job group."""
    return pool.submit(inheritable_thread_target(wh.spark)(step), wh, *args)


# ---------------------------------------------------------------- loading


def ledger_rows(pending: DataFrame, raw: DataFrame) -> DataFrame:
    """Ledger rows for the pending file names: row count in ``raw`` (0 if none) and load time."""
    names = pending.select("file_name").distinct()
    # count first: a join would bring all rows of a file together
    counts = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count"),
        F.current_timestamp().alias("loaded_at"),
    )


def load_raw_rows(wh: Warehouse, rows: DataFrame, file_names: Sequence[str], replace: bool = False) -> None:
    """Writes the raw rows of the given files, then their ledger rows.

    The rows replace any earlier rows of the same files (a retry after a
    crash leaves one copy).  With ``replace`` a file that now has no rows
    also loses its old ones.  Counts come from the rows as stored.
    """
    names = sorted(set(file_names))
    if not names:
        return
    if replace:
        wh.replace_keys("raw_trips", rows, names)
    else:
        wh.replace_partitions("raw_trips", rows)
    stored = wh.read("raw_trips").where(F.col("source_file").isin(names))
    pending = wh.spark.createDataFrame([(n,) for n in names], "file_name string")
    wh.replace_partitions("loaded_files", ledger_rows(pending, stored).coalesce(1))


def load_new_files(
    wh: Warehouse, landing_dir: str, pattern: str = landing.TRIP_FILE_GLOB
) -> list[str]:
    """Appends every landing file matching ``pattern`` that the ledger lacks; returns their names."""
    spark = wh.spark
    listing = landing.list_landing(spark, landing_dir)
    pending = landing.pending_files(listing, wh.read("loaded_files"), pattern)
    names = sorted(r.file_name for r in pending.collect())
    if not names:
        return []
    root = landing_dir.rstrip("/")
    rows = landing.read_landing_files(spark, [f"{root}/{n}" for n in names])
    load_raw_rows(wh, rows, names)
    return names


def load_zones(wh: Warehouse, zones: DataFrame) -> None:
    wh.write_whole("zones", marts.zone_lookup(zones))


def resupply_zones(wh: Warehouse, supplied: DataFrame) -> None:
    """Puts a new supply of the zone lookup into use and carries its names into both marts, for all dates.

    Rows of one zone id that differ in borough or zone contradict each other: they go to
    ``zone_quarantine`` with all their columns, and the id keeps the row it has, if any.  Rows without
    an id go there, too.  Ids that the supply lacks leave the table.  Doing the same again changes nothing,
    and a run that stopped half-way is mended by another.
    """
    names = marts.zone_lookup(supplied).distinct().groupBy("LocationID")
    names = cut_lineage(names.agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("Borough", "Zone")).alias("names")))
    agreed = names.where("n = 1 and LocationID is not null").select("LocationID", "names.*")
    kept = wh.read("zones").join(names.where("n > 1"), "LocationID", "left_semi")
    zones = cut_lineage(agreed.unionByName(kept))  # the table is read and replaced
    wh.write_whole("zone_quarantine", supplied.join(agreed, supplied["LocationID"].cast("int") == agreed["LocationID"], "left_anti"))
    wh.write_whole("zones", zones)
    build_summary(wh, wh.read("staged_trips"), zones)
    refresh_zone_metrics(wh, [], zones)


# ---------------------------------------------------------------- staging


def unstaged_raw_rows(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw rows whose file has no staged row yet, compared by file name only."""
    staged_files = broadcast_if_small(staged.select("source_file").distinct())
    return raw.join(staged_files, "source_file", "left_anti").select(*raw.columns)


def stage_incremental(wh: Warehouse, raw: DataFrame | None = None, full_refresh: bool = False) -> list[str]:
    """Stages raw rows into ``staged_trips``; returns the files staged in this run.

    A first run or a full refresh stages all raw rows and replaces the table.
    Later runs clean only rows of files that have no staged row yet (the
    file list is a literal filter, so a partitioned raw table prunes the
    other files) and add their partitions; staged rows of other files stay.
    The names come from the table's folders, so no staged row is read.
    A file without valid rows stays unstaged and is looked at again next run.
    """
    raw = wh.read("raw_trips") if raw is None else raw
    if full_refresh or not wh.exists("staged_trips"):
        wh.write_whole("staged_trips", stage_trips(raw))
        return wh.partition_keys("staged_trips")
    done = wh.partition_keys("staged_trips")
    new_raw = raw.where(~F.col("source_file").isin(done)) if done else raw
    wh.replace_partitions("staged_trips", stage_trips(new_raw))
    return sorted(set(wh.partition_keys("staged_trips")) - set(done))


# ---------------------------------------------------------------- marts


def latest_summary_date(wh: Warehouse) -> dt.date | None:
    if not wh.exists("trip_summary"):
        return None
    return wh.read("trip_summary").agg(F.max("pickup_date").alias("d")).first()["d"]


def lookback_slice(staged: DataFrame, summary: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Staged trips dated on or after the summary's latest date minus ``days`` (lazy)."""
    cutoff = F.date_sub(summary.agg(F.max("pickup_date")).scalar(), int(days))
    return staged.where(F.col("pickup_date") >= cutoff)


def refresh_summary(
    wh: Warehouse, zones: DataFrame | None = None, days: int = LOOKBACK_DAYS, full_refresh: bool = False
) -> dt.date | None:
    """Refreshes ``trip_summary``; returns the cutoff used (None for a full build).

    With an existing, non-empty summary the cutoff is its latest date minus
    ``days``; every date from the cutoff on is re-aggregated from all staged
    trips and replaced, older dates keep their values.  A missing or empty
    summary, or ``full_refresh``, builds it in full.
    """
    zones = wh.read("zones") if zones is None else zones
    staged = wh.read("staged_trips")
    latest = None if full_refresh else latest_summary_date(wh)
    if latest is None:
        build_summary(wh, staged, zones)
        return None
    cutoff = latest - dt.timedelta(days=int(days))
    batch = marts.trip_summary(staged.where(F.col("pickup_date") >= F.lit(cutoff)), zones)
    wh.replace_partitions("trip_summary", batch)
    return cutoff


def replace_summary_dates(wh: Warehouse, batch: DataFrame) -> None:
    """Delete-then-insert by pickup date: dates in ``batch`` are replaced by its rows."""
    wh.replace_partitions("trip_summary", batch)


def repair_stale_dates(wh: Warehouse, zones: DataFrame | None = None) -> DataFrame:
    """Rebuilds the summary of dates whose trips it misses; returns their totals before and after."""
    zones, staged = wh.read("zones") if zones is None else zones, wh.read("staged_trips")

    def totals(when: str) -> DataFrame:
        per_date = wh.read("trip_summary").groupBy("pickup_date")
        return per_date.agg(F.sum("trips").alias(f"trips_{when}"), money.exact_sum(F.col("revenue")).alias(f"revenue_{when}"))

    held = staged.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("held")).join(totals("before"), "pickup_date", "left")
    stale = cut_lineage(held.fillna(0, ["trips_before", "revenue_before"]).where("held <> trips_before").drop("held"))
    dates = [r.pickup_date for r in stale.select("pickup_date").collect()]
    if dates:
        wh.replace_partitions("trip_summary", marts.trip_summary(staged.where(F.col("pickup_date").isin(dates)), zones))
    found = stale.join(totals("after"), "pickup_date")
    return found.select("pickup_date", "trips_before", "trips_after", "revenue_before", "revenue_after")


def refresh_zone_metrics(wh: Warehouse, changed: Sequence[str], zones: DataFrame | None = None) -> None:
    """Brings ``zone_metrics`` up to date after the staged trips of the ``changed`` files changed.

    Only the trips of these files are read.  Each file's share is stored, and the metrics are
    added up from the shares.  Files that have no share yet get one, and shares of files that are no longer
    staged go.
    """
    zones = wh.read("zones") if zones is None else zones
    staged, held = set(wh.partition_keys("staged_trips")), set(wh.partition_keys("zone_shares"))
    names = sorted(staged ^ held | set(changed))
    if names:
        trips = wh.read("staged_trips").where(F.col("source_file").isin(names))
        wh.replace_keys("zone_shares", marts.zone_shares(trips), names)
    wh.write_whole("zone_metrics", marts.zone_metrics_of_shares(wh.read("zone_shares"), zones))


def build_summary(wh: Warehouse, staged: DataFrame, zones: DataFrame) -> None:
    wh.write_whole("trip_summary", marts.trip_summary(staged, zones))


# ---------------------------------------------------------------- whole runs


def run_transformations(wh: Warehouse, raw: DataFrame | None = None, zones: DataFrame | None = None,
                        full_refresh: bool = False) -> None:
    """Stage new files, refresh the summary with its lookback, bring zone metrics up to date.

    Both marts only need the staged trips, so they are made side by side.
    """
    changed = stage_incremental(wh, raw, full_refresh=full_refresh)
    with ThreadPoolExecutor(1) as pool:
        metrics = _start(pool, refresh_zone_metrics, wh, changed, zones)
        refresh_summary(wh, zones, full_refresh=full_refresh)
        metrics.result()


def quality_report(wh: Warehouse) -> DataFrame:
    """The ten checks over the stored tables (run after the build; never raises)."""
    return quality.quality_report(
        wh.read("staged_trips"), wh.read("trip_summary"), wh.read("zone_metrics"), wh.read("zones")
    )


def refresh_warehouse(wh: Warehouse, landing_dir: str, zones: DataFrame, full_refresh: bool = False) -> DataFrame:
    """One scheduled run: load new files, load zones, stage, refresh both marts, check.

    Returns the quality report, computed after every table is written.
    """
    load_new_files(wh, landing_dir)
    load_zones(wh, zones)
    run_transformations(wh, full_refresh=full_refresh)
    return quality_report(wh)


def table_sizes(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) of each stored table."""
    parts = [wh.count(n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TRIP_TOTALS = {"staged_trips": None, "trip_summary": "trips", "zone_metrics": "pickups"}


def trip_totals(wh: Warehouse) -> DataFrame:
    """(table_name, row_count, trips_total) for the staged table and both marts."""
    parts = []
    for name, col in TRIP_TOTALS.items():
        total = F.count(F.lit(1)) if col is None else F.coalesce(F.sum(col), F.lit(0))
        parts.append(
            wh.read(name).agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("trips_total"))
            .select(F.lit(name).alias("table_name"), "row_count", "trips_total")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def full_refresh(wh: Warehouse, raw: DataFrame | None = None, zones: DataFrame | None = None) -> None:
    """Restage all raw rows and rebuild both marts, each table replaced whole."""
    run_transformations(wh, raw, zones, full_refresh=True)


def replay_monthly(wh: Warehouse, raw: DataFrame, zones: DataFrame, days: int = LOOKBACK_DAYS) -> None:
    """Replays one warehouse run per source file in name order: load, stage, refresh the summary.

    A refresh reads staged trips only, so the next file is loaded meanwhile; it is staged afterwards.
    """
    load_zones(wh, zones)
    names = sorted(r.source_file for r in raw.select("source_file").distinct().collect())

    def load(wh: Warehouse, name: str) -> None:
        load_raw_rows(wh, raw.where(F.col("source_file") == name), [name])

    with ThreadPoolExecutor(1) as pool:
        loading = _start(pool, load, wh, names[0]) if names else None
        for following in [*names[1:], None][: len(names)]:
            loading.result()
            stage_incremental(wh)
            loading = _start(pool, load, wh, following) if following else None
            refresh_summary(wh, days=days)


# ---------------------------------------------------------------- revisions


def _pickup_dates(wh: Warehouse, table: str, names: Sequence[str]) -> set[dt.date]:
    rows = wh.read(table).where(F.col("source_file").isin(list(names)))
    return {r.pickup_date for r in rows.select("pickup_date").distinct().collect()}


def _follow_raw(wh: Warehouse, names: Sequence[str], old_dates: set[dt.date], zones: DataFrame | None) -> None:
    """Restages files whose raw rows were replaced and brings both marts up to date.

    The files' zone shares are replaced last: until then they tell which dates the earlier versions
    had, so a run that stopped half-way can be repeated.
    """
    wh.replace_keys("staged_trips", stage_trips(wh.read("raw_trips").where(F.col("source_file").isin(list(names)))), list(names))
    zones = wh.read("zones") if zones is None else zones
    affected = sorted(old_dates | _pickup_dates(wh, "staged_trips", names))
    if affected and wh.exists("trip_summary"):
        staged = wh.read("staged_trips").where(F.col("pickup_date").isin(affected))
        wh.replace_keys("trip_summary", marts.trip_summary(staged, zones), affected)
    refresh_zone_metrics(wh, names, zones)


def reload_files(wh: Warehouse, rows: DataFrame, file_names: Sequence[str], zones: DataFrame | None = None) -> None:
    """Replaces republished files in raw, ledger and staging and brings both marts up to date.

    ``rows`` are the new rows of all these files in the raw schema, with ``source_file``; extra columns are
    kept in raw.  Summary dates that held old or new trips of the files are re-aggregated from the
    staged trips of these dates (a date left without trips disappears).  A summary that was never built
    is left alone.  Doing the same again changes nothing.
    """
    names = sorted(set(file_names))
    if not names:
        return
    old_dates = _pickup_dates(wh, "zone_shares", names) | _pickup_dates(wh, "staged_trips", names)
    load_raw_rows(wh, rows, names, replace=True)
    _follow_raw(wh, names, old_dates, zones)


def reload_file(wh: Warehouse, rows: DataFrame, file_name: str, zones: DataFrame | None = None) -> None:
    """Replaces one republished file; ``rows`` are as published, in any column order."""
    reload_files(wh, landing.tag_file(rows, file_name), [file_name], zones)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Rows of the version of each file that was published last.

    ``versions`` holds whole versions of landing files: ``file_name``, ``published_at`` and the trip
    columns.  All rows that share both belong to one version.  Neither the order of the rows nor any
    counter in them matters.  Rows without a file name or a publication time belong to no version.
    """
    last = versions.groupBy("file_name").agg(F.max("published_at").alias("published_at"))
    return versions.join(broadcast_if_small(last), ["file_name", "published_at"], "left_semi")


def reload_newest_versions(wh: Warehouse, versions: DataFrame, zones: DataFrame | None = None) -> list[str]:
    """Works off a backlog of republished files: the newest version of each replaces the loaded one everywhere.

    Returns the names of the files.  The raw table keeps ``published_at`` and all other extra columns;
    they are NULL for files that were never republished.
    """
    newest = newest_versions(versions)
    names = [r.file_name for r in versions.where("file_name is not null and published_at is not null").select("file_name").distinct().collect()]
    extras = [c for c in newest.columns if c not in schemas.RAW_COLUMNS and c != "file_name"]
    rows = landing.conform_schema(newest.withColumn("source_file", F.col("file_name"))).select(*schemas.RAW_COLUMNS, *extras)
    reload_files(wh, rows, names, zones)
    return sorted(names)


def withdraw_files(wh: Warehouse, file_names: Sequence[str], zones: DataFrame | None = None) -> None:
    """Takes landing files out of raw, ledger, staging and both marts, as if they had never been loaded."""
    names = sorted(set(file_names))
    old_dates = _pickup_dates(wh, "zone_shares", names) | _pickup_dates(wh, "staged_trips", names)
    for table in ("raw_trips", "loaded_files"):
        wh.replace_keys(table, wh.empty(table), names)
    _follow_raw(wh, names, old_dates, zones)


# ---------------------------------------------------------------- serving copies


SERVED_MARTS = {"fct_trip_summary": "trip_summary", "fct_zone_metrics": "zone_metrics"}


def export_marts(wh: Warehouse, dest: str) -> DataFrame:
    """Copies both marts to ``dest`` (each copy replaced in full); returns the copies' row counts."""
    dest = dest.rstrip("/")
    parts = []
    for served, name in SERVED_MARTS.items():
        wh.read(name).write.mode("overwrite").parquet(f"{dest}/{served}")
        parts.append(
            wh.spark.read.schema(wh.read(name).schema).parquet(f"{dest}/{served}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(served).alias("table_name"), "row_count")
        )
    return parts[0].unionByName(parts[1])


def read_mart(spark: SparkSession, warehouse_root: str | None, serving_root: str, name: str) -> DataFrame:
    """A mart for the dashboard: from the warehouse if present, else from the serving copy.

    ``name`` is the served name (``fct_trip_summary`` or ``fct_zone_metrics``);
    pickup dates come back as dates.
    """
    table = SERVED_MARTS[name]
    schema = schemas.SUMMARY if table == "trip_summary" else schemas.ZONE_METRICS
    if warehouse_root:
        wh = Warehouse(spark, warehouse_root)
        if wh.exists(table):
            return wh.read(table)
    df = spark.read.schema(schema).parquet(f"{serving_root.rstrip('/')}/{name}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
