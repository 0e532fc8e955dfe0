"""Audits of the loaded data: per-file cleaning and dedup counts, ledger and mart
reconciliation, late pickups and the lookback they need, coverage gaps, cross-file
repeats, changes between published versions and unusual days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import trips as T
from farebox.operators.staging import clean_trips, project_trips
from farebox.schemas import LANDING_COLUMNS
from farebox.session import broadcast_if_small

TRIP_FILE_PREFIX = "yellow_tripdata_"
TRIP_FILE_SUFFIX = ".parquet"
FILE_MONTH_PATTERN = r"^yellow_tripdata_(\d{4}-\d{2})\.parquet$"


def rejection_counts_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows, failures of each cleaning rule and rows passing all four.

    A NULL in a tested column counts as a failure of that rule.
    """
    rules = T.cleaning_rules()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()],
        F.count_if(T.is_valid_trip()).alias("valid_rows"),
    )


def duplicate_counts_by_file(raw: DataFrame) -> DataFrame:
    """Per source file with valid rows: valid rows, distinct trip keys kept, rows removed."""
    projected = project_trips(clean_trips(raw))
    per_file = projected.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_distinct("trip_id").alias("staged_rows"),
    )
    return per_file.select(
        "source_file",
        "valid_rows",
        F.col("staged_rows").cast("long").alias("staged_rows"),
        (F.col("valid_rows") - F.col("staged_rows")).alias("removed"),
    )


def ledger_reconciliation(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Ledger row counts against the rows the raw table holds, per file name.

    Both sides are reduced to one row per file before the full outer join.
    """
    held = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("raw_rows"))
    recorded = ledger.select("file_name", F.col("row_count").cast("long").alias("ledger_rows"))
    joined = recorded.join(held, "file_name", "full_outer")
    return joined.select(
        "file_name",
        "ledger_rows",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.col("ledger_rows") == F.coalesce(F.col("raw_rows"), F.lit(0)), F.lit(False)).alias("matches"),
    )


def mart_reconciliation(staged: DataFrame, summary: DataFrame, zone_metrics: DataFrame) -> DataFrame:
    """Per pickup date: staged trips, summary trips and zone pickups, and whether all agree."""
    s = staged.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("staged_trips"))
    m = summary.groupBy("pickup_date").agg(F.sum("trips").alias("summary_trips"))
    z = zone_metrics.groupBy("pickup_date").agg(F.sum("pickups").alias("zone_pickups"))
    joined = s.join(m, "pickup_date", "full_outer").join(z, "pickup_date", "full_outer")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ["staged_trips", "summary_trips", "zone_pickups"]}
    return joined.select(
        "pickup_date",
        *[v.alias(k) for k, v in cols.items()],
        ((cols["staged_trips"] == cols["summary_trips"]) & (cols["staged_trips"] == cols["zone_pickups"])).alias(
            "consistent"
        ),
    )


def file_month_start(source_file) -> object:
    """First day of the month a trip file's name states (NULL for other names)."""
    month = F.regexp_extract(source_file, FILE_MONTH_PATTERN, 1)
    return F.when(month != "", F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"))


def late_pickups_by_file(staged: DataFrame) -> DataFrame:
    """Per source file: staged trips picked up before, within or after the file's month."""
    start = file_month_start(F.col("source_file"))
    end = F.last_day(start)
    d = F.col("pickup_date")
    return staged.groupBy("source_file").agg(
        F.count_if(d < start).alias("before_month"),
        F.count_if((d >= start) & (d <= end)).alias("in_month"),
        F.count_if(d > end).alias("after_month"),
    )


def missing_months(raw: DataFrame, start: dt.date | str, as_of: dt.date | str, lag: int = 2) -> DataFrame:
    """Expected months (start's month to as_of's month minus ``lag``) with no raw rows.

    A month is present when some raw row came from its monthly file.  An
    empty range gives no rows.  The month list is generated by Spark and
    compared with the raw table's distinct file names in an anti join.
    """
    first = F.trunc(F.lit(str(start)).cast("date"), "month")
    last = F.add_months(F.trunc(F.lit(str(as_of)).cast("date"), "month"), -int(lag))
    months = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    present = raw.select(F.col("source_file").alias("file_name")).distinct()
    expected = (
        present.sparkSession.range(1)
        .select(F.explode(months).alias("m"))
        .select(
            F.date_format("m", "yyyy-MM").alias("month"),
            F.concat(F.lit(TRIP_FILE_PREFIX), F.date_format("m", "yyyy-MM"), F.lit(TRIP_FILE_SUFFIX)).alias(
                "file_name"
            ),
        )
    )
    return expected.join(present, "file_name", "left_anti").select("month", "file_name")


REPEAT_COLUMNS = [
    "pickup_at",
    "dropoff_at",
    "pickup_zone_id",
    "dropoff_zone_id",
    "total_amount",
    "passenger_count",
    "trip_distance",
    "tip_amount",
]


def cross_file_repeats(staged: DataFrame) -> DataFrame:
    """Ordered file pairs (source_file, other_file) with trips staged in both, and how many.

    Trips are grouped by their values (NULL equals NULL in grouping); each
    group keeps the sorted set of files holding it, bounded by the number of
    landing files.  Groups are then counted per distinct file set, and only
    those few sets are expanded into file pairs, so no pair is ever emitted
    per trip.
    """
    per_trip = staged.groupBy(*REPEAT_COLUMNS).agg(F.array_sort(F.collect_set("source_file")).alias("files"))
    per_set = per_trip.where(F.size("files") > 1).groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        per_set.select(F.explode("files").alias("source_file"), "files", "n")
        .select("source_file", F.explode("files").alias("other_file"), "n")
        .where(F.col("source_file") != F.col("other_file"))
    )
    return pairs.groupBy("source_file", "other_file").agg(F.sum("n").cast("long").alias("trips"))


def revision_diff(old_staged: DataFrame, new_staged: DataFrame) -> DataFrame:
    """Trip keys only in the old version (withdrawn), only in the new (added) or in both (kept)."""
    tagged = old_staged.select("trip_id", F.lit(1).alias("in_old"), F.lit(0).alias("in_new")).unionByName(
        new_staged.select("trip_id", F.lit(0).alias("in_old"), F.lit(1).alias("in_new"))
    )
    per_key = tagged.groupBy("trip_id").agg(F.max("in_old").alias("o"), F.max("in_new").alias("n"))
    counts = per_key.agg(
        F.count_if((F.col("o") == 1) & (F.col("n") == 0)).alias("withdrawn"),
        F.count_if((F.col("o") == 0) & (F.col("n") == 1)).alias("added"),
        F.count_if((F.col("o") == 1) & (F.col("n") == 1)).alias("kept"),
    )
    return counts.selectExpr("stack(3, 'withdrawn', withdrawn, 'added', added, 'kept', kept) AS (status, trips)")


def needed_lookback(staged: DataFrame, percents: Sequence[int] = (50, 90, 95, 99, 100)) -> DataFrame:
    """The fewest days of lookback that catch each percentage of the late trips, and how many trips they miss.

    A trip is late when it was picked up before the month of its file; its delay counts from the last
    day before that month, which has delay 0.  Without late trips all numbers are 0.
    """
    start = file_month_start(F.col("source_file"))
    late = staged.where(F.col("pickup_date") < start).select(F.datediff(F.date_sub(start, 1), F.col("pickup_date")).alias("delay"))
    # One row for each delay, so the running sums go over days and not over trips.
    delays = late.groupBy("delay").agg(F.count(F.lit(1)).alias("n"))
    sums = delays.select("delay", F.sum("n").over(Window.orderBy("delay")).alias("caught"), F.sum("n").over(Window.partitionBy()).alias("late"))
    wanted = F.array(*map(F.lit, percents))
    reached = sums.select("*", F.explode(wanted).alias("percent")).where(F.col("caught") * 100 >= F.col("percent") * F.col("late"))
    fewest = reached.groupBy("percent").agg(F.min("delay").alias("lookback_days"), (F.max("late") - F.min("caught")).alias("missed_trips"))
    rows = staged.sparkSession.range(1).select(F.explode(wanted).alias("percent"))
    return rows.join(fewest, "percent", "left").fillna(0).select("percent", "lookback_days", "missed_trips")


def unusual_zone_days(zone_metrics: DataFrame, first: dt.date, last: dt.date, limit: float = 3.5) -> DataFrame:
    """Dates on which a zone had far more or fewer pickups than is usual there on that weekday.

    Usual is the median of the weekday, and the spread is the median deviation from it (times 1.4826,
    as for a normal distribution), so a few extreme days barely move either.  The spread is at least the
    square root of the median, which is what chance alone gives.  Dates without trips count as 0.
    """
    found = zone_metrics.where(F.col("pickup_date").between(F.lit(first), F.lit(last)))
    zones = found.select("borough", "zone").distinct()
    dates = zones.withColumn("pickup_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    keys = ["borough", "zone", "pickup_date"]
    counts = dates.join(found.select(*keys, "pickups"), keys, "left").fillna(0, ["pickups"])
    weekday = Window.partitionBy("borough", "zone", F.dayofweek("pickup_date"))
    usual = counts.withColumn("usual_pickups", F.median("pickups").over(weekday))
    away = F.abs(F.col("pickups") - F.col("usual_pickups"))
    spread = F.greatest(1.4826 * F.median(away).over(weekday), F.sqrt("usual_pickups"), F.lit(1.0))
    return usual.withColumn("spread", spread).where(away > limit * F.col("spread")).select("pickup_date", "borough", "zone", "pickups", "usual_pickups")


AMOUNTS = ["fare_amount", "total_amount"]


def correction_log(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """What each republished version of a landing file changed against the version before it, trip by trip.

    The loaded rows of a file are its first version.  Trips that agree in everything but the two amounts
    belong together.  Of those, equal ones are paired off first; the others are paired in the order of
    their amounts and count as corrected.  What is left was withdrawn or added.  Each row is used once,
    and rows are counted, not compared with each other.
    """
    columns = LANDING_COLUMNS
    keys = [c for c in columns if c not in AMOUNTS]
    published = versions.select("file_name", "published_at").distinct()
    order = Window.partitionBy("file_name").orderBy("published_at")
    # Each version is the later side of its own step and the earlier side of the next one.
    steps = published.withColumn("before", F.lag("published_at").over(order))
    later = versions.select("file_name", "published_at", *columns, F.lit(1).alias("side"))
    next_step = steps.where("before is not null").select("file_name", F.col("published_at").alias("step"), F.col("before").alias("published_at"))
    earlier = versions.join(broadcast_if_small(next_step), ["file_name", "published_at"]).select("file_name", F.col("step").alias("published_at"), *columns, F.lit(-1).alias("side"))
    first_step = steps.where("before is null").select(F.col("file_name").alias("source_file"), "published_at")
    loaded = raw.join(broadcast_if_small(first_step), "source_file").select(F.col("source_file").alias("file_name"), "published_at", *columns, F.lit(-1).alias("side"))
    step = ["file_name", "published_at", *keys]
    surplus = later.unionByName(earlier).unionByName(loaded).groupBy(*step, *AMOUNTS).agg(F.sum("side").alias("n")).where("n <> 0")
    left = surplus.withColumn("later", F.col("n") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("n"))))
    rank = F.row_number().over(Window.partitionBy(*step, "later").orderBy("total_amount", "fare_amount"))
    sides = [F.max(F.when(F.col("later") == is_new, F.col(c))).alias(f"{name}_{c}") for c in AMOUNTS for is_new, name in ((False, "old"), (True, "new"))]
    pairs = left.withColumn("rank", rank).groupBy(*step, "rank").agg(*sides, F.bool_or("later").alias("is_new"), F.bool_or(~F.col("later")).alias("is_old"))
    status = F.when(F.col("is_new") & F.col("is_old"), "corrected").when(F.col("is_new"), "added").otherwise("withdrawn")
    named = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    return pairs.select("file_name", "published_at", status.alias("status"), *named, *(f"{side}_{c}" for c in AMOUNTS for side in ("old", "new")))
