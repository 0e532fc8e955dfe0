"""Groups of near-duplicate documents with ProbMinHash signatures.

A document is a weighted set of shingles of five words.  Every shingle is a Poisson process whose
rate is its weight; each arrival falls on one component of the signature, and the earliest arrival
takes it.  Later arrivals than the latest component can't matter, so most shingles stop after one.
Two documents agree in a component with the probability Jaccard similarity of their shingles.

Bands of components give candidate pairs, and a pair is linked if its shingle sets have a Jaccard
similarity of at least ``SIMILARITY``.  Linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns
from farebox.llm.groups import group_by_links, shared_buckets
from farebox.llm.words import mix, shingle_hashes
from farebox.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Share of equal components below which two signatures can't belong to similar texts; for a text
#: at the limit of similarity this is eight standard deviations away.
MIN_AGREEMENT = 0.5
NO_ID = -(1 << 63)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: hash, number of the text, and weight by how often they occur."""
    hashes, text = shingle_hashes([t.encode() for t in texts], SHINGLE_WORDS)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))) if len(text) else text
    return hashes[first], text[first], 1 + np.log(np.diff(first, append=len(text)))


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The shingle that reaches each component first, ``size`` for each text; 0 without shingles."""
    times, taken = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    now, draw = np.zeros(len(hashes)), hashes
    while len(hashes):
        draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weights
        place = text * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, place, now)
        won = times[place] == now
        taken[place[won]] = hashes[won]
        latest = times.reshape(texts, size).max(axis=1)
        open_ = now < latest[text]
        hashes, text, weights, now, draw = (x[open_] for x in (hashes, text, weights, now, draw))
    return taken.reshape(texts, size)


def add_bands(docs: DataFrame, text_col: str, bands_col: str) -> DataFrame:
    """Adds the band keys of each text; a text without words has none."""

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        hashes, text, weights = weighted_shingles(texts)
        rows = signatures(hashes, text, weights, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
        keys = np.zeros((len(texts), BANDS), np.uint64)
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        some = np.isin(np.arange(len(texts)), text)
        offsets = np.append(0, np.cumsum(some * BANDS))
        return {bands_col: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[some].ravel().view(np.int64)))}

    return add_text_columns(docs, text_col, [T.StructField(bands_col, T.ArrayType(T.LongType()))], compute)


def _add_profiles(docs: DataFrame) -> DataFrame:
    """Shingles and signature of each text, half a hash for each entry."""

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        hashes, text, weights = weighted_shingles(texts)
        first = signatures(hashes, text, weights, len(texts), BANDS * ROWS).astype(np.uint32).view(np.int32)
        offsets = np.searchsorted(text, np.arange(len(texts) + 1))
        return {
            "shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.astype(np.uint32).view(np.int32))),
            "signature": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS * ROWS, pa.int32()), pa.array(first.ravel())),
        }

    fields = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("shingles", "signature")]
    return add_text_columns(docs, "text", fields, compute).drop("text")


def _similar(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough.

    Pairs whose signatures agree far too little are left out before their shingles meet.
    """

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        sides = [profiles.select(F.col("id").alias(s), F.col(column).alias(f"of_{s}")).join(broadcast_if_small(pairs), s) for s in "ab"]
        return sides[0].join(sides[1], ["a", "b"])

    agree = F.size(F.filter(F.arrays_zip("of_a", "of_b"), lambda x: x["of_a"] == x["of_b"]))
    likely = cut_lineage(with_both(pairs, "signature").where(agree >= MIN_AGREEMENT * BANDS * ROWS).select("a", "b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return with_both(likely, "shingles").where(both >= SIMILARITY * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _alike(shingles: np.ndarray, starts: np.ndarray) -> Callable[[int], np.ndarray]:
    """Compares the shingle set of one text with those of all."""
    distinct, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(starts)

    def like(x: int) -> np.ndarray:
        own = np.zeros(len(distinct), bool)
        own[codes[starts[x] : starts[x + 1]]] = True
        both = np.diff(np.append(0, np.cumsum(own[codes]))[starts])
        return both >= SIMILARITY * (sizes + sizes[x] - both)

    return like


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``group_id``, the smallest id of its group of near duplicates.

    Equal texts are always in one group, also without words.  A document with a null text is a
    group of its own; a null id counts as smaller than any other.  Rows with the same id get one
    group.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    # Equal texts meet by digest; from here on the smallest id stands for all of them.
    signed = add_bands(rows.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary")))), "text", "bands").drop("text")
    signed = cut_lineage(signed)
    texts = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = cut_lineage(shared_buckets(texts))
    wanted = broadcast_if_small(members.select("id"))
    profiles = cut_lineage(_add_profiles(rows.where("text is not null").join(wanted, "id", "left_semi").dropDuplicates(["id"])))
    copies = signed.join(texts.select("digest", F.col("id").alias("first_id")), "digest", "left").select("id", F.coalesce("first_id", "id").alias("first_id"))
    groups = group_by_links(members, lambda pairs: _similar(pairs, profiles), profiles.select("id", F.col("shingles").alias("profile")), _alike).toDF("first_id", "linked")
    found = copies.join(groups, "first_id", "left").select("id", F.coalesce("linked", "first_id").alias("group"))
    return found.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), F.nullif("group", F.lit(NO_ID)).alias("group_id"))
