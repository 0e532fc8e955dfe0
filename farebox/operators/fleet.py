"""How many trips are underway at once, which sizes the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.trips import epoch_seconds


def trips_underway(staged: DataFrame) -> DataFrame:
    """The largest number of trips underway at one moment of each date and hour; hours without any have no row.

    A trip lasts from its pickup up to, but not including, its dropoff.  Pickups count up and dropoffs
    down.  They are added up per moment before the shuffle, so a busy hour is no larger than its
    different moments.  Only one row for each hour goes on to the running total over all hours.
    """
    ends = F.explode(F.array(F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("step"))))
    second, fraction = epoch_seconds(F.col("end.at")), F.extract(F.lit("SECOND"), F.col("end.at")) % 1
    moments = (
        staged.select(ends.alias("end"))
        .select(F.floor(second / 3600).alias("hour"), (F.pmod(second, F.lit(3600)) + fraction).alias("moment"), "end.step")
        .groupBy("hour", "moment")
        .agg(F.sum("step").alias("step"))
    )
    so_far = F.sum("step").over(Window.partitionBy("hour").orderBy("moment"))
    # Before its first moment an hour has what the hours before it left.
    highest = F.greatest(F.max("sum"), F.when(F.min("moment") > 0, 0))
    hours = moments.withColumn("sum", so_far).groupBy("hour").agg(F.sum("step").alias("net"), highest.alias("highest"))
    by_hour = Window.orderBy("hour")  # one task: as many rows as the calendar has hours
    left = hours.select("hour", "net", "highest", F.sum("net").over(by_hour).alias("left"), F.lead("hour").over(by_hour).alias("next"))
    until = F.when(F.col("left") > 0, F.col("next") - 1).otherwise(F.col("hour"))
    peak = F.when(F.col("each") == F.col("hour"), F.col("left") - F.col("net") + F.col("highest")).otherwise(F.col("left"))
    return (
        left.withColumn("each", F.explode(F.sequence("hour", until)))
        .select(
            F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("each") / 24).cast("int")).alias("day"),
            F.pmod("each", F.lit(24)).cast("int").alias("hour_of_day"),
            peak.alias("peak_trips"),
        )
        .where("peak_trips > 0")
    )
