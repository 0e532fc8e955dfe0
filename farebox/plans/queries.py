"""Named jobs over a folder of input tables, each a function of (spark, tables_dir).

The folder holds ``yellow_trips`` (raw trips with their landing file's name),
``taxi_zones``, ``landing_files`` (a listing of the landing folder),
``loaded_files`` (a load ledger from an earlier run) and ``revised_trips``
(a republished month).  Jobs that build warehouse state write it to a fresh
folder under the cluster's shared root (``spark.checkpoint.dir``) and return
the result read back from there; the rest are single lazy plans.

Scenario parameters below (the first run's files, the dashboard's sample
filter, the audit window) are the defaults the jobs document and test with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics, audits, fleet, forecast, marts, sketches
from farebox.operators import staging as stg
from farebox.plans import warehouse_jobs as jobs
from farebox.session import new_work_dir
from farebox.sources import tables
from farebox.sources.warehouse import Warehouse

# The first of two runs takes the files up to this month (names sort by month).
FIRST_RUN_LAST_FILE = "yellow_tripdata_2025-03.parquet"
REVISED_FILE = "yellow_tripdata_2025-03.parquet"

# The dashboard's sample filter.
SAMPLE_START = dt.date(2024, 10, 1)
SAMPLE_END = dt.date(2025, 2, 28)
SAMPLE_BOROUGHS = ["Alderside", "Airfield", "Unknown"]
SAMPLE_PAYMENTS = ["Credit card", "Cash"]
SAMPLE_HOURS = (6, 21)

# Coverage audit window and publication lag.
AUDIT_START = dt.date(2024, 5, 1)
AUDIT_AS_OF = dt.date(2025, 9, 15)
AUDIT_LAG_MONTHS = 2

# The year that the tables cover, and the month to forecast from the others.
YEAR_START, YEAR_END = dt.date(2024, 7, 1), dt.date(2025, 6, 30)
FORECAST_FIRST, FORECAST_LAST = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
FIRST_FILE, FORECAST_FILE, WITHDRAWN_FILE = "yellow_tripdata_2024-07.parquet", "yellow_tripdata_2025-06.parquet", "yellow_tripdata_2024-08.parquet"

# Batch of summary dates replaced in the delete-then-insert example.
REPLACE_FROM = dt.date(2025, 3, 25)
REPLACE_TO = dt.date(2025, 4, 10)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, tables.TRIPS)


def _zones(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, tables.ZONES)


def _first_run(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("source_file") <= F.lit(FIRST_RUN_LAST_FILE))


def _staged(spark: SparkSession, d: str) -> DataFrame:
    return stg.stage_trips(_raw(spark, d))


def _summary(spark: SparkSession, d: str) -> DataFrame:
    return marts.trip_summary(_staged(spark, d), _zones(spark, d))


def _zone_metrics(spark: SparkSession, d: str) -> DataFrame:
    return marts.zone_metrics(_staged(spark, d), _zones(spark, d))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _sample_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.filter_summary(
        _summary(spark, d), SAMPLE_START, SAMPLE_END, SAMPLE_BOROUGHS, SAMPLE_PAYMENTS, SAMPLE_HOURS
    )


def _sample_zone_metrics(spark: SparkSession, d: str) -> DataFrame:
    return analytics.filter_zone_metrics(
        _zone_metrics(spark, d), SAMPLE_START, SAMPLE_END, SAMPLE_BOROUGHS, SAMPLE_PAYMENTS, SAMPLE_HOURS
    )


# ---------------------------------------------------------------- checks on raw and staged rows


def rejection_counts_by_file(spark: SparkSession, d: str) -> DataFrame:
    return audits.rejection_counts_by_file(_raw(spark, d))


def duplicate_counts_by_file(spark: SparkSession, d: str) -> DataFrame:
    return audits.duplicate_counts_by_file(_raw(spark, d))


def ledger_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return audits.ledger_reconciliation(tables.read_table(spark, d, tables.LEDGER), _raw(spark, d))


def late_pickups_by_file(spark: SparkSession, d: str) -> DataFrame:
    return audits.late_pickups_by_file(_staged(spark, d))


def missing_months(spark: SparkSession, d: str) -> DataFrame:
    return audits.missing_months(_raw(spark, d), AUDIT_START, AUDIT_AS_OF, AUDIT_LAG_MONTHS)


def cross_file_repeats(spark: SparkSession, d: str) -> DataFrame:
    return audits.cross_file_repeats(_staged(spark, d))


def approx_distinct_trips_by_day(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_trips_by_day(stg.project_trips(stg.clean_trips(_raw(spark, d))))


# ---------------------------------------------------------------- staging steps


def clean_trip_rows(spark: SparkSession, d: str) -> DataFrame:
    return stg.clean_trips(_raw(spark, d))


def project_trip_columns(spark: SparkSession, d: str) -> DataFrame:
    return stg.project_trips(stg.clean_trips(_raw(spark, d)))


def trip_ids(spark: SparkSession, d: str) -> DataFrame:
    return stg.trip_ids(_raw(spark, d))


def calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    from farebox.functions import trips as T

    staged = _staged(spark, d)
    return staged.select(
        "trip_id",
        "pickup_date",
        T.hour_of_day(F.col("pickup_at")).alias("hour_of_day"),
        T.day_of_week(F.col("pickup_at")).alias("day_of_week"),
    )


def trip_durations(spark: SparkSession, d: str) -> DataFrame:
    return _staged(spark, d).select("trip_id", "duration_min")


def payment_labels(spark: SparkSession, d: str) -> DataFrame:
    from farebox.functions import trips as T

    return _staged(spark, d).select(
        "trip_id", "payment_type_id", T.payment_label(F.col("payment_type_id")).alias("payment_type")
    )


def enrich_pickup_zones(spark: SparkSession, d: str) -> DataFrame:
    return marts.enrich_pickup_zones(_staged(spark, d), _zones(spark, d)).select(
        "trip_id", "pickup_zone_id", "borough", "zone"
    )


# ---------------------------------------------------------------- the dashboard


def daily_trend_from_landing(spark: SparkSession, d: str) -> DataFrame:
    """Trips, revenue and average fare per pickup date, staged and summarized in one plan."""
    return analytics.daily_trend(_summary(spark, d))


def dashboard_kpis(spark: SparkSession, d: str) -> DataFrame:
    return analytics.kpis(_summary(spark, d))


def revenue_by_payment(spark: SparkSession, d: str) -> DataFrame:
    return analytics.revenue_by_payment(_summary(spark, d))


def demand_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return analytics.demand_heatmap(_summary(spark, d))


def filter_domains(spark: SparkSession, d: str) -> DataFrame:
    return analytics.filter_domains(_summary(spark, d))


def top_zones(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_zones(_zone_metrics(spark, d), 10)


def filter_summary(spark: SparkSession, d: str) -> DataFrame:
    return _sample_summary(spark, d)


def filter_zone_metrics(spark: SparkSession, d: str) -> DataFrame:
    return _sample_zone_metrics(spark, d)


def kpis_filtered(spark: SparkSession, d: str) -> DataFrame:
    return analytics.kpis(_sample_summary(spark, d))


def daily_trend_filtered(spark: SparkSession, d: str) -> DataFrame:
    return analytics.daily_trend(_sample_summary(spark, d))


def revenue_by_payment_filtered(spark: SparkSession, d: str) -> DataFrame:
    return analytics.revenue_by_payment(_sample_summary(spark, d))


def demand_heatmap_filtered(spark: SparkSession, d: str) -> DataFrame:
    return analytics.demand_heatmap(_sample_summary(spark, d))


def top_zones_filtered(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_zones(_sample_zone_metrics(spark, d), 5)


# ---------------------------------------------------------------- warehouse builds


def stage_trips(spark: SparkSession, d: str) -> DataFrame:
    """All raw trips staged and written as the staged table; returned as stored."""
    wh = _warehouse(spark, "stage")
    jobs.stage_incremental(wh, _raw(spark, d), full_refresh=True)
    return wh.read("staged_trips")


def stage_trips_incremental(spark: SparkSession, d: str) -> DataFrame:
    """Two staging runs (first-run files, then all); the second cleans only unstaged files."""
    wh = _warehouse(spark, "stage-incremental")
    raw = _raw(spark, d)
    jobs.stage_incremental(wh, _first_run(raw))
    jobs.stage_incremental(wh, raw)
    return wh.read("staged_trips")


def unstaged_raw_rows(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows of files with no staged row after staging the first run's files."""
    wh = _warehouse(spark, "unstaged")
    raw = _raw(spark, d)
    jobs.stage_incremental(wh, _first_run(raw))
    return jobs.unstaged_raw_rows(raw, wh.read("staged_trips"))


def build_trip_summary(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, "summary")
    jobs.build_summary(wh, _staged(spark, d), _zones(spark, d))
    return wh.read("trip_summary")


def build_zone_metrics(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, "zone-metrics")
    wh.write_whole("zone_metrics", _zone_metrics(spark, d))
    return wh.read("zone_metrics")


def load_zone_lookup(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, "zones")
    jobs.load_zones(wh, _zones(spark, d))
    return wh.read("zones")


def _two_run_warehouse(spark: SparkSession, d: str, label: str) -> Warehouse:
    """Warehouse after a transform run over the first-run files and one over all files."""
    wh = _warehouse(spark, label)
    raw = _raw(spark, d)
    jobs.load_zones(wh, _zones(spark, d))
    jobs.run_transformations(wh, _first_run(raw))
    jobs.run_transformations(wh, raw)
    return wh


def refresh_trip_summary_incremental(spark: SparkSession, d: str) -> DataFrame:
    return _two_run_warehouse(spark, d, "refresh").read("trip_summary")


def lookback_slice(spark: SparkSession, d: str) -> DataFrame:
    """Staged trips an incremental refresh re-aggregates after the first run's summary."""
    wh = _warehouse(spark, "lookback")
    staged_first = stg.stage_trips(_first_run(_raw(spark, d)))
    jobs.build_summary(wh, staged_first, _zones(spark, d))
    return jobs.lookback_slice(_staged(spark, d), wh.read("trip_summary"))


def replace_summary_dates(spark: SparkSession, d: str) -> DataFrame:
    """The first run's summary with a batch of full-data summary dates replaced by key."""
    wh = _warehouse(spark, "replace")
    zones = _zones(spark, d)
    jobs.build_summary(wh, stg.stage_trips(_first_run(_raw(spark, d))), zones)
    batch = _summary(spark, d).where(F.col("pickup_date").between(F.lit(REPLACE_FROM), F.lit(REPLACE_TO)))
    jobs.replace_summary_dates(wh, batch)
    return wh.read("trip_summary")


def mart_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    wh = _two_run_warehouse(spark, d, "reconcile")
    return audits.mart_reconciliation(wh.read("staged_trips"), wh.read("trip_summary"), wh.read("zone_metrics"))


def run_transformations(spark: SparkSession, d: str) -> DataFrame:
    """Sizes and trip totals after the second transform run (staged, summary, zone metrics)."""
    return jobs.trip_totals(_two_run_warehouse(spark, d, "transform"))


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    """The ten checks, run after staged trips, both marts and the zone table are written."""
    wh = _warehouse(spark, "quality")
    jobs.load_zones(wh, _zones(spark, d))
    jobs.run_transformations(wh, _raw(spark, d), full_refresh=True)
    return jobs.quality_report(wh)


def replay_monthly_loads(spark: SparkSession, d: str) -> DataFrame:
    """The summary after one load-stage-refresh run per monthly file, in name order."""
    wh = _warehouse(spark, "replay")
    jobs.replay_monthly(wh, _raw(spark, d), _zones(spark, d))
    return wh.read("trip_summary")


def full_refresh_marts(spark: SparkSession, d: str) -> DataFrame:
    """Sizes and trip totals after a full refresh over the replayed warehouse."""
    wh = _warehouse(spark, "full-refresh")
    jobs.replay_monthly(wh, _raw(spark, d), _zones(spark, d))
    jobs.full_refresh(wh)
    return jobs.trip_totals(wh)


def _file_names(raw: DataFrame) -> list[str]:
    return sorted(r.source_file for r in raw.select("source_file").distinct().collect())


def _loaded_warehouse(spark: SparkSession, d: str, label: str) -> Warehouse:
    """Warehouse with all files loaded, recorded in the ledger, staged and summarized."""
    wh = _warehouse(spark, label)
    raw = _raw(spark, d)
    jobs.load_zones(wh, _zones(spark, d))
    jobs.load_raw_rows(wh, raw, _file_names(raw))
    jobs.run_transformations(wh, full_refresh=True)
    return wh


def reload_revised_month(spark: SparkSession, d: str) -> DataFrame:
    """The summary after the republished month replaces its file everywhere."""
    wh = _loaded_warehouse(spark, d, "reload")
    jobs.reload_file(wh, tables.read_table(spark, d, tables.REVISED_TRIPS), REVISED_FILE)
    return wh.read("trip_summary")


def reload_newest_revisions(spark: SparkSession, d: str) -> DataFrame:
    """The raw table after the newest version of each republished file has replaced the loaded one everywhere."""
    wh = _loaded_warehouse(spark, d, "reload-newest")
    jobs.reload_newest_versions(wh, tables.read_table(spark, d, tables.MONTH_REVISIONS))
    return wh.read("raw_trips", extras=True).select(*wh.read("raw_trips").columns, "revision_seq", "published_at")


def maintain_zone_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Zone metrics after further files are loaded, one is replaced and one is withdrawn."""
    wh, raw = _warehouse(spark, "maintain-zones"), _raw(spark, d)
    jobs.load_zones(wh, _zones(spark, d))
    for rows in (_first_run(raw), raw.where(F.col("source_file") > FIRST_RUN_LAST_FILE)):
        jobs.load_raw_rows(wh, rows, _file_names(rows))
        jobs.refresh_zone_metrics(wh, jobs.stage_incremental(wh))
    jobs.reload_file(wh, tables.read_table(spark, d, tables.REVISED_TRIPS), REVISED_FILE)
    jobs.withdraw_files(wh, [WITHDRAWN_FILE])
    return wh.read("zone_metrics")


def correction_log(spark: SparkSession, d: str) -> DataFrame:
    """Every trip that republished months corrected, withdrew or added, version by version."""
    return audits.correction_log(_raw(spark, d), tables.read_table(spark, d, tables.MONTH_REVISIONS))


def distinct_trips_by_range(spark: SparkSession, d: str) -> DataFrame:
    """Different trips and routes of every range of months, from stored sketches."""
    wh = _warehouse(spark, "sketches")
    wh.write_whole("trip_sketches", sketches.trip_sketches(_staged(spark, d)))
    return sketches.distinct_by_month_range(wh.read("trip_sketches"), YEAR_START, YEAR_END)


def forecast_hourly_demand(spark: SparkSession, d: str) -> DataFrame:
    """Expected trips per borough, date and hour of the month after those in training."""
    trained = _raw(spark, d).where(F.col("source_file").between(FIRST_FILE, FORECAST_FILE) & (F.col("source_file") != FORECAST_FILE))
    demand = forecast.hourly_demand(stg.stage_trips(trained), _zones(spark, d))
    return forecast.forecast_hourly_demand(demand, YEAR_START, FORECAST_FIRST - dt.timedelta(days=1), FORECAST_FIRST, FORECAST_LAST)


def needed_lookback(spark: SparkSession, d: str) -> DataFrame:
    """Days of lookback that catch most late trips; the first file's load builds the summary in full."""
    return audits.needed_lookback(stg.stage_trips(_raw(spark, d).where(F.col("source_file") != FIRST_FILE)))


def unusual_zone_days(spark: SparkSession, d: str) -> DataFrame:
    """Days with far more or fewer pickups than is usual in a zone on that weekday."""
    return audits.unusual_zone_days(_zone_metrics(spark, d), YEAR_START, YEAR_END)


def export_marts(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, "export")
    zones = _zones(spark, d)
    staged = _staged(spark, d)
    jobs.build_summary(wh, staged, zones)
    wh.write_whole("zone_metrics", marts.zone_metrics(staged, zones))
    return jobs.export_marts(wh, new_work_dir(spark, "serving"))


def read_serving_marts(spark: SparkSession, d: str) -> DataFrame:
    """The trip summary read from the serving copy, the warehouse being absent."""
    wh = _warehouse(spark, "serve-src")
    zones = _zones(spark, d)
    staged = _staged(spark, d)
    jobs.build_summary(wh, staged, zones)
    wh.write_whole("zone_metrics", marts.zone_metrics(staged, zones))
    serving = new_work_dir(spark, "serving")
    jobs.export_marts(wh, serving).collect()
    absent = new_work_dir(spark, "absent-warehouse")
    return jobs.read_mart(spark, absent, serving, "fct_trip_summary")


def repair_stale_dates(spark: SparkSession, d: str) -> DataFrame:
    """Dates whose summary missed late trips after monthly loads, before and after their repair."""
    wh = _warehouse(spark, "repair")
    jobs.replay_monthly(wh, _raw(spark, d), _zones(spark, d))
    return jobs.repair_stale_dates(wh)


def table_row_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows of every warehouse table after a load that staging and marts have not followed yet."""
    wh, raw = _warehouse(spark, "row-counts"), _raw(spark, d)
    jobs.load_zones(wh, _zones(spark, d))
    names = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    first = [n for n in names if n <= FIRST_RUN_LAST_FILE]
    jobs.load_raw_rows(wh, _first_run(raw), first)
    jobs.run_transformations(wh, full_refresh=True)
    later = [n for n in names if n > FIRST_RUN_LAST_FILE]
    jobs.load_raw_rows(wh, raw.where(F.col("source_file") > FIRST_RUN_LAST_FILE), later)
    return jobs.table_sizes(wh, ["raw_trips", "loaded_files", "zones", "staged_trips", "trip_summary", "zone_metrics"])


def zone_flows(spark: SparkSession, d: str) -> DataFrame:
    """Trips, revenue and typical duration between every pair of zones."""
    return marts.zone_flows(_staged(spark, d), _zones(spark, d))


def trips_underway(spark: SparkSession, d: str) -> DataFrame:
    """The largest number of trips underway at once, for every date and hour."""
    return fleet.trips_underway(_staged(spark, d))


def apply_zone_resupply(spark: SparkSession, d: str) -> DataFrame:
    """Zone metrics after a new supply of the zone lookup has been put into use."""
    wh = _warehouse(spark, "resupply")
    jobs.load_zones(wh, _zones(spark, d))
    jobs.run_transformations(wh, _raw(spark, d), full_refresh=True)
    jobs.resupply_zones(wh, tables.read_table(spark, d, tables.RESUPPLIED_ZONES))
    return wh.read("zone_metrics")
