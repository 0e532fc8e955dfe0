"""Numbers of different trips and routes, from small summaries that can be merged.

Each landing file and pickup date gets a HyperLogLog sketch of its trips and one of its routes.
Sketches of any dates and files can be merged, so a range of dates is answered without its trips, and
what several files or months have in common counts once.  Small numbers are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.audits import REPEAT_COLUMNS

#: 2**14 registers: a standard error of 0.8%.
REGISTERS_LOG = 14
ROUTE_COLUMNS = ["pickup_zone_id", "dropoff_zone_id"]


def _value(columns: list[str], types: dict[str, str]) -> Column:
    """One text for equal values: NULL equals NULL, and -0.0 equals 0.0."""
    parts = [(F.col(c) + 0.0 if types[c] == "double" else F.col(c)).cast("string") for c in columns]
    return F.concat_ws("|", *(F.coalesce(p, F.lit("")) for p in parts))


def distinct_estimate(c: Column) -> Column:
    """Aggregate: about how many different values there are."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(REGISTERS_LOG)))


def trip_sketches(staged: DataFrame) -> DataFrame:
    """Sketches of the different trips and routes of each landing file and pickup date.

    Two rows are the same trip when all values but the file and the payment are equal.
    """
    types = dict(staged.dtypes)
    return staged.groupBy("source_file", "pickup_date").agg(
        F.hll_sketch_agg(_value(REPEAT_COLUMNS, types), F.lit(REGISTERS_LOG)).alias("trips"), F.hll_sketch_agg(_value(ROUTE_COLUMNS, types), F.lit(REGISTERS_LOG)).alias("routes")
    )


def distinct_by_month_range(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Different trips and routes of every range of whole months between the months of ``first`` and ``last``."""
    def months(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(start, end, F.expr("interval 1 month")))

    begin, end = F.lit(first.replace(day=1)), F.lit(last.replace(day=1))
    firsts = sketches.sparkSession.range(1).select(months(begin, end).alias("first_date"))
    ranges = firsts.select("first_date", months(F.col("first_date"), end).alias("last_month"))
    merged = {c: F.hll_union_agg(c) for c in ("trips", "routes")}
    per_month = sketches.groupBy(F.trunc("pickup_date", "month").alias("month")).agg(*(m.alias(c) for c, m in merged.items()))
    parts = ranges.select("*", months(F.col("first_date"), F.col("last_month")).alias("month")).join(per_month, "month", "left")
    counts = [F.coalesce(F.hll_sketch_estimate(m), F.lit(0)).cast("double").alias(f"approx_{c}") for c, m in merged.items()]
    return parts.groupBy("first_date", F.last_day("last_month").alias("last_date")).agg(*counts)


def approx_distinct_trips_by_day(projected: DataFrame) -> DataFrame:
    """Per pickup date, an estimate of the distinct trip keys from a sketch; small numbers are exact."""
    return projected.groupBy("pickup_date").agg(distinct_estimate(F.col("trip_id")).cast("double").alias("approx_trips"))
