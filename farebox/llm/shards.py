"""Shards of nearly equal size that keep equal texts together.

Groups that must stay whole are put in order, and the order is cut into one stretch for each shard.
A binary search finds the smallest capacity with which filling one shard after the other needs no
more shards than there are; each trial goes along the running sums of the group sizes.

Texts are dealt to ``CELLS`` cells by a hash, and a cell is a group: the sizes of all cells fit the
driver whatever the number of documents.  The order puts small cells after large ones again and again, so
that every cut finds small cells around it.  A cell with a very common text fills a shard of its own.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import broadcast_if_small, cut_lineage

CELLS = 1 << 16
#: Bytes that each document takes besides its text.
HEAD_BYTES = 16
#: Rows of a shard that are numbered at once.
PIECE_ROWS = 1_000_000


def even_order(sizes: np.ndarray, shards: int) -> np.ndarray:
    """An order of the groups in which stretches of equal size end with small groups.

    From the largest on, each group joins the lightest of ``shards`` rows, and the rows are put one after the other.
    """
    rows, row = [(0, k) for k in range(shards)], np.zeros(len(sizes), np.int64)
    largest_first = np.argsort(-sizes, kind="stable")
    for i in largest_first.tolist():
        held, k = rows[0]
        row[i] = k
        heapq.heapreplace(rows, (held + int(sizes[i]), k))
    return largest_first[np.argsort(row[largest_first], kind="stable")]


def _cuts(sums: np.ndarray, start: int, capacity: int, shards: int) -> list[int]:
    """Ends of the stretches from ``start`` on when each takes as much as fits."""
    ends = [start]
    while ends[-1] < len(sums) - 1 and len(ends) <= shards:
        ends.append(int(np.searchsorted(sums, sums[ends[-1]] + capacity, side="right")) - 1)
    return ends[1:]


def smallest_capacity(sums: np.ndarray, start: int, shards: int) -> int:
    """The smallest capacity with which ``shards`` stretches hold all groups from ``start`` on.

    ``sums`` are the running sums of the group sizes, with a zero before them.
    """
    total = int(sums[-1] - sums[start])
    low, high = max(-(-total // shards), int(np.diff(sums[start:]).max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        ends = _cuts(sums, start, middle, shards)
        if not ends or ends[-1] == len(sums) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def partition(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each group, given the sizes in order.

    The capacity is found anew after each cut, so that a large group does not leave later shards empty.
    """
    sums, start, out = np.append(0, np.cumsum(sizes, dtype=np.int64)), 0, np.zeros(len(sizes), np.int32)
    for shard in range(shards):
        if start == len(sizes):
            break
        end = _cuts(sums, start, smallest_capacity(sums, start, shards - shard), 1)[0]
        out[start:end] = shard
        start = end
    return out


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``, its number in the shard from 0 on.

    Documents with equal texts get the same shard.  A null text has no bytes and counts as equal to an
    empty one; null and repeated ids are rows like any other.  With fewer groups than shards, the
    last shards are empty.
    """
    spark, raw = docs.sparkSession, F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(raw) + HEAD_BYTES).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.pmod(F.xxhash64(raw), F.lit(CELLS)).cast("int").alias("cell")
    )
    rows = cut_lineage(rows)
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).toPandas()  # CELLS rows at most
    cells = cells.sort_values("cell", ignore_index=True)
    cells = cells.iloc[even_order(cells["bytes"].to_numpy(np.int64), shards)]
    cells["shard"] = partition(cells["bytes"].to_numpy(np.int64), shards)
    places = F.broadcast(spark.createDataFrame(cells[["cell", "shard"]], "cell int, shard int"))
    pieces = int(cells.groupby("shard")["n"].sum().max() // PIECE_ROWS + 1) if len(cells) else 1
    dealt = rows.join(places, "cell").withColumn("piece", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(pieces)))
    # A shard may hold a large part of all rows, so its pieces are numbered side by side.
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("id", "text_crc32"))
    found = dealt.withColumn("number", number).join(broadcast_if_small(starts), ["shard", "piece"])
    return found.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
