"""The zone lookup: a small dimension loaded from CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.marts import zone_lookup


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zones from a CSV file with a header; an empty field is NULL; names kept as written."""
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True).csv(path)
    return zone_lookup(df)


def read_zone_parquet(spark: SparkSession, path: str) -> DataFrame:
    return zone_lookup(spark.read.parquet(path))
