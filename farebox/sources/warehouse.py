"""The warehouse: plain partitioned Parquet tables under one root folder.

| table          | partitioned by | written by                                   |
|----------------|----------------|----------------------------------------------|
| raw_trips      | source_file    | per-file replace (a retry rewrites the file) |
| loaded_files   | file_name      | per-file replace (one ledger row per file)   |
| zones          | -              | whole                                        |
| zone_quarantine | -             | whole (supplied zones that contradict each other) |
| staged_trips   | source_file    | whole, or per-file replace                   |
| trip_summary   | pickup_date    | whole, or per-date replace (the lookback)    |
| zone_metrics   | -              | whole                                        |
| zone_shares    | source_file    | per-file replace (a file's part of zone_metrics) |
| trip_sketches  | source_file    | per-file replace (see ``operators.sketches``) |
| daily_zone_metrics | pickup_date | per-date replace (zone metrics kept by a stream) |

Per-key replacement uses Spark's dynamic partition overwrite, set as a
writer option so the session default stays untouched: only partitions that
receive rows are replaced, every other partition stays as it is.  Tables are
read with their declared schema, so an empty or missing partition never
changes the columns.  The raw table also keeps columns that only some landing
files have.

Rows are dealt out by partition and date before a write, so the number of
files follows the dates and not the tasks, and a large month still has
several tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.session import cut_lineage


# File that marks a partition without rows; Spark skips names like this, and new rows replace the whole folder.
EMPTIED = "_emptied"


@dataclass(frozen=True)
class TableSpec:
    schema: StructType
    partition: str | None
    sort: tuple[str, ...] = ()
    # Time by whose date the rows of a partition are dealt out, if the table has no date to sort by.
    time: str | None = None
    # Keep columns outside the schema, too.
    extras: bool = False


TABLES: dict[str, TableSpec] = {
    "raw_trips": TableSpec(schemas.RAW, "source_file", time="tpep_pickup_datetime", extras=True),
    "loaded_files": TableSpec(schemas.LEDGER, "file_name"),
    "zones": TableSpec(schemas.ZONES, None),
    "zone_quarantine": TableSpec(schemas.ZONES, None, extras=True),
    # clustered by date inside each file so date filters skip row groups
    "staged_trips": TableSpec(schemas.STAGED, "source_file", ("pickup_date",)),
    "trip_summary": TableSpec(schemas.SUMMARY, "pickup_date"),
    "zone_metrics": TableSpec(schemas.ZONE_METRICS, None),
    "zone_shares": TableSpec(schemas.ZONE_SHARES, "source_file"),
    "trip_sketches": TableSpec(schemas.TRIP_SKETCHES, "source_file"),
    "daily_zone_metrics": TableSpec(schemas.ZONE_METRICS, "pickup_date"),
}


def deal_by_date(df: DataFrame, partition: str, time: str) -> DataFrame:
    """Deals rows out by partition and date, so that the task that writes them sorts a bounded number."""
    return df.withColumn("_date", F.col(time).cast("date")).hint("rebalance", partition, "_date").drop("_date")


class Warehouse:
    """Named tables under ``root``; every method works on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table has been written (a file-system check, no listing job)."""
        return self._path_exists(self.path(name))

    def _open(self, path: str) -> tuple:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _path_exists(self, path: str) -> bool:
        fs, path = self._open(path)
        return bool(fs.exists(path))

    def partition_keys(self, name: str) -> list[str]:
        """Values of the partition column, from the table's folder names; no rows are read.

        Keys that ``replace_keys`` emptied are left out; it marks their folders.
        """
        if not self.exists(name):
            return []
        fs, path = self._open(self.path(name))
        start = f"{TABLES[name].partition}="
        folders = [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(start)]
        return sorted(unquote(f.getName().removeprefix(start)) for f in folders if not self._path_exists(f"{f}/{EMPTIED}"))

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[name].schema)

    def read(self, name: str, extras: bool = False) -> DataFrame:
        """The table with its declared schema and column order (empty if never written).

        ``extras`` adds the further columns that some of its files have.
        """
        schema = TABLES[name].schema
        if not self.exists(name):
            return self.empty(name)
        if extras:
            found = self.spark.read.option("mergeSchema", "true").parquet(self.path(name))
            more = [c for c in found.columns if c not in schema.names]
            return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *more)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def _prepared(self, name: str, df: DataFrame) -> DataFrame:
        spec = TABLES[name]
        more = [c for c in df.columns if c not in spec.schema.names] if spec.extras else []
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], *more)
        if spec.partition is None:
            return df
        df = deal_by_date(df, spec.partition, spec.time) if spec.time else df.hint("rebalance", spec.partition, *spec.sort)
        return df.sortWithinPartitions(spec.partition, *spec.sort)

    def _writer(self, name: str, df: DataFrame):
        spec = TABLES[name]
        w = self._prepared(name, df).write.format("parquet")
        return w.partitionBy(spec.partition) if spec.partition else w

    def write_whole(self, name: str, df: DataFrame) -> None:
        """Replaces the whole table (static overwrite)."""
        self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "static").save(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Delete-then-insert by the partition key: partitions present in ``df`` are replaced."""
        if TABLES[name].partition is None:
            raise ValueError(f"{name} is not partitioned")
        self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(self.path(name))

    def replace_keys(self, name: str, df: DataFrame, keys: list) -> None:
        """Replaces exactly the partitions ``keys`` by the rows of ``df``, which runs once.

        A key without rows (a revision emptied it) gets an empty partition;
        the partitions of other keys stay as they are.  Every write names its files anew, so a
        partition that keeps its files got no rows.
        """
        spec, keys = TABLES[name], sorted({str(k) for k in keys})
        before = {key: self._files(name, key) for key in keys if self._has_partition(name, key)}
        self.replace_partitions(name, df)
        empty = self.empty(name).drop(spec.partition)
        for key, files in before.items():
            if self._files(name, key) == files:
                empty.write.mode("overwrite").parquet(self._partition_path(name, key))
                fs, mark = self._open(f"{self._partition_path(name, key)}/{EMPTIED}")
                fs.create(mark, True).close()

    def merge_groups(self, name: str, groups: DataFrame, keys: Sequence[str], batch: str) -> None:
        """Puts changed groups of a micro-batch in place of those with the same keys; other partitions stay as they are.

        The partitions that change are written whole to a folder beside the table first.  A batch that is
        repeated after a crash takes them from there, since the table may have lost some by then.
        ``batch`` names the micro-batch, also among those of other streams.
        """
        partition, beside = TABLES[name].partition, f"{self.path(name)}_changes"
        groups = cut_lineage(groups)  # also when repeated: a stream's state is only kept if its batch runs
        done = self._path_exists(f"{beside}/_SUCCESS")
        if not done or self.spark.read.parquet(beside).where(F.col("_batch") == batch).isEmpty():
            changed = [r[0] for r in groups.select(partition).distinct().collect()]
            if not changed:
                return
            stored = self.read(name).where(F.col(partition).isin(changed))
            merged = stored.join(groups.select(*keys), list(keys), "left_anti").unionByName(groups)
            merged.withColumn("_batch", F.lit(batch)).write.mode("overwrite").parquet(beside)
        self.replace_partitions(name, self.spark.read.parquet(beside).drop("_batch"))

    def _partition_path(self, name: str, key: str) -> str:
        """Folder of a partition; Spark writes special characters of its value as %XX."""
        value = re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", key)
        return f"{self.path(name)}/{TABLES[name].partition}={value}"

    def _has_partition(self, name: str, key: str) -> bool:
        return self._path_exists(self._partition_path(name, key))

    def _files(self, name: str, key: str) -> set[str]:
        fs, path = self._open(self._partition_path(name, key))
        return {s.getPath().getName() for s in fs.listStatus(path)}

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df).mode("append").save(self.path(name))

    def count(self, name: str) -> DataFrame:
        """One row (table_name, row_count) for the table as stored."""
        return self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
