"""Session-level helpers: where jobs keep their working tables, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when a count proves it below both limits.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Rows that a task holds when rows are brought together by key: some 100 MB of trips.
KEYED_ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and working tables.

    This is ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode (tests, a laptop) a private temporary folder is set instead;
    on a cluster an unset value is an error, since a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared root for one job run."""
    return f"{shared_root(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and drop its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Hint a broadcast only after a count shows the side fits the limits.

    The size check is one small aggregate over the side itself; beyond the
    limits the side is returned unhinted and Spark plans a shuffle join.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    width = sum(8 for f in df.schema.fields if f.name not in text_cols)
    text_bytes = [F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in text_cols]
    total_text = F.lit(0)
    for t in text_bytes:
        total_text = total_text + t
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total_text).alias("b")).first()
    n = stats["n"] or 0
    est = (stats["b"] or 0) + n * (width + 16)
    if n <= max_rows and est <= max_bytes:
        return F.broadcast(df)
    return df


def deal_by_key(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Brings equal keys together in more tasks than ``spark.sql.shuffle.partitions`` if ``rows`` rows need more.

    Spark joins small tasks of a grouping by key but cannot split large ones, so with a fixed number
    of tasks the memory and the reads of each would grow with the table.  Smaller tables are left to Spark.
    The keys should be nearly unique: all rows of one key go to one task.
    """
    tasks = -(-rows // KEYED_ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
