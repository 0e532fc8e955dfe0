"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that one step works on; bounds the memory of a task. A longer text is a step of its own.
CHUNK_CHARS = 500_000

#: Type of a column of places in a text.
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def text_chunks(texts: list, chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts that hold about ``chars`` characters together, one text at least."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def release_memory() -> None:
    """Gives memory that is free again back to the system, since Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def released(table: pa.Table) -> pa.Table:
    """The result of a group, after what made it has been given back."""
    release_memory()
    return table


def add_text_columns(
    df: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    compute: Callable[[list[str]], dict[str, pa.Array]],
    chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Adds columns that ``compute`` makes from lists of texts; null texts arrive as empty ones.

    All other columns stay, and columns already named like the new ones are replaced.
    """
    names = [f.name for f in fields]
    kept = [f for f in df.schema.fields if f.name not in names]

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            for part in text_chunks(texts, chars):
                rows = batch.slice(part.start, part.stop - part.start)
                new = compute(texts[part])
                yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in kept] + [new[n] for n in names], [f.name for f in kept] + names)
        release_memory()

    return df.mapInArrow(run, T.StructType(kept + fields))


def block_count(df: DataFrame, size: F.Column, per_block: int) -> int:
    """How many blocks of about ``per_block`` the sum of ``size`` makes."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return int(total // per_block) + 1


def add_ordered_blocks(df: DataFrame, id_col: str, blocks: int, block_col: str = "block") -> DataFrame:
    """Adds a block number that grows with ``id_col``; blocks have about equally many rows.

    Rows with equal ids are in one block.  The ids must not be null.
    """
    cuts = sorted(set(df.approxQuantile(id_col, [k / blocks for k in range(1, blocks)], 0.1 / blocks))) if blocks > 1 else []
    if not cuts:
        return df.withColumn(block_col, F.lit(0))
    found = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_id", outputCol="_block").transform(df.withColumn("_id", F.col(id_col).cast("double")))
    return found.withColumn(block_col, F.col("_block").cast("int")).drop("_id", "_block")


def add_next_row(df: DataFrame, id_col: str, columns: list[str], blocks: int) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next larger id; the last row gets the first one's.

    Every block of ids also gets a copy of the first row of the block after it.
    """
    rows = add_ordered_blocks(df, id_col, blocks)
    firsts = sorted((r["block"], r["id"]) for r in rows.groupBy("block").agg(F.min(id_col).alias("id")).collect())
    if not firsts:
        return rows.withColumn("next", F.struct(*columns)).drop("block")
    before = [(first, block) for (_, first), (block, _) in zip(firsts, [firsts[-1], *firsts[:-1]], strict=True)]
    copies = F.broadcast(df.sparkSession.createDataFrame(before, f"{id_col} long, before int"))  # one row for each block
    places = F.array(F.struct(F.lit(False).alias("copy"), F.col("block")), F.struct(F.lit(True).alias("copy"), F.col("before").alias("block")))
    dealt = rows.join(copies, id_col, "left").withColumn("place", F.explode(places)).where("place.block is not null")
    order = Window.partitionBy("place.block").orderBy("place.copy", id_col)
    return dealt.withColumn("next", F.struct(*(F.lead(c).over(order).alias(c) for c in columns))).where("not place.copy").drop("block", "before", "place")
