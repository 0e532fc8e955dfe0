"""Document fingerprints by a randomised edit embedding.

A shared random walk reads each text from left to right.  At every step it notes the character
under it, and a random bit of that character and the step decides whether it moves on.  After an
edit, two walks over otherwise equal text soon meet again, so that few edits change few steps.

The fingerprint samples ``BITS`` steps.  Each sample takes the last record of its own random
sequence before the end of the walk, so texts of similar length are sampled at the same steps, and
every part of a text is equally likely to be seen.  Documents with few different bits are near.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns
from farebox.llm.groups import group_by_links, shared_buckets
from farebox.llm.words import mix
from farebox.session import cut_lineage

BITS = 256
#: Characters read at each sampled step.
READ = 5
#: Bits in a band, and bands; and the likeness from which on documents are near.
BAND_BITS, BANDS = 28, 16
NEAR = 0.9

_PHASES = 1 << 12
_CHUNK_CHARS = 3_000_000


@lru_cache(maxsize=1)
def _steps_on() -> np.ndarray:
    """Steps until the walk leaves a character, by kind of character and phase of the walk."""
    moves = mix(np.arange(256 * _PHASES, dtype=np.uint64) + np.uint64(1)).reshape(256, _PHASES) & np.uint64(1) == 1
    moves[:, -1] = True
    out = np.ones((256, _PHASES), np.int64)
    for p in range(_PHASES - 2, -1, -1):
        out[:, p] = np.where(moves[:, p], 1, out[:, p + 1] + 1)
    return out.ravel()


@lru_cache(maxsize=1)
def _records() -> list[np.ndarray]:
    """For each sample the steps at which its random sequence has a record."""
    draws = (mix(np.arange(BITS * 400, dtype=np.uint64) + np.uint64(7)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
    out = []
    for row in draws.reshape(BITS, 400):
        steps = [0]
        for u in row:  # after a record at step t, the next one is later than step n with probability (t + 1) / (n + 1)
            steps.append(int((steps[-1] + 1) / max(u, 1e-9)))
            if steps[-1] > 1 << 40:
                break
        out.append(np.array(steps))
    return out


def _walk(kinds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step at which the walk reaches each character, and the number of steps of each text."""
    on, starts = _steps_on(), np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    open_ = np.searchsorted(-left, -np.arange(1, left[0] + 1), side="right") if len(left) else []
    reached, now = np.zeros(len(kinds), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in enumerate(np.asarray(open_).tolist()):  # character i of all texts that are long enough
        here, step = at[:n] + i, now[:n]
        reached[here] = step
        step += on[kinds[here] + (step & (_PHASES - 1))]
    total = np.zeros(len(lengths), np.int64)
    total[order] = now
    return reached, total


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BITS / 64`` numbers for each text; all zero for an empty text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    kinds = (codes * np.uint32(2654435761) >> np.uint32(24)).astype(np.int32) * np.int32(_PHASES)
    reached, total = _walk(kinds, lengths)
    before, ends = np.cumsum(total) - total, np.cumsum(lengths)
    reached += np.repeat(before, lengths)
    some = np.flatnonzero(lengths)
    padded = np.append(codes, np.zeros(READ, np.uint32)).astype(np.uint64)
    bits = np.zeros((len(texts), BITS), np.uint8)
    for k, records in enumerate(_records()):
        step = records[np.searchsorted(records, total[some]) - 1]
        at = np.searchsorted(reached, before[some] + step, side="right") - 1
        seen = np.full(len(some), k + 1, np.uint64)
        for j in range(READ):
            seen = mix(seen + np.where(at + j < ends[some], padded[at + j], 0).astype(np.uint64))
        bits[some, k] = seen & np.uint64(1)
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64)


def add_fingerprint(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of each whole text as an array of longs; a null text counts as empty.

    All other columns stay; a column already named like the new one is replaced.
    """

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        rows = fingerprints(texts)
        offsets = np.arange(len(texts) + 1) * (BITS // 64)
        return {fingerprint_col: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel()))}

    return add_text_columns(docs, text_col, [T.StructField(fingerprint_col, T.ArrayType(T.LongType()))], compute, _CHUNK_CHARS)


def likeness(a: str, b: str) -> F.Column:
    """1 for equal fingerprints, about 0 for those of unrelated texts, which differ in half of the bits."""
    different = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BITS // 64)), F.lit(0))
    return F.greatest(F.lit(0.0), 1 - different * 2.0 / BITS)


def as_hex(fingerprint: str) -> F.Column:
    return F.lower(F.concat(*(F.lpad(F.hex(F.col(fingerprint)[k]), 16, "0") for k in range(BITS // 64))))


def _alike(numbers: np.ndarray, starts: np.ndarray) -> Callable[[int], np.ndarray]:
    """Compares one fingerprint with all."""
    rows = numbers.reshape(len(starts) - 1, BITS // 64)
    return lambda x: 1 - np.bitwise_count((rows ^ rows[x]).view(np.uint64)).sum(axis=1) * 2.0 / BITS >= NEAR


def group_near_fingerprints(rows: DataFrame, id_col: str = "doc_id", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Groups, as ``(id, group)``, of all ids; equal fingerprints are always in one group.

    Each band samples ``BAND_BITS`` random bits.  Ids that agree in a band are compared by all bits.
    """
    rng = np.random.default_rng(5)

    def band() -> F.Column:
        mask = np.zeros(BITS, np.uint8)
        mask[rng.choice(BITS, BAND_BITS, replace=False)] = 1
        return F.xxhash64(*(F.col("fingerprint")[k].bitwiseAND(F.lit(m)) for k, m in enumerate(np.packbits(mask).view(">i8").tolist())))

    rows = rows.select(F.col(id_col).alias("id"), F.col(fingerprint_col).alias("fingerprint"))
    first = cut_lineage(rows.groupBy("fingerprint").agg(F.min("id").alias("id")))
    members = cut_lineage(shared_buckets(first.withColumn("bands", F.array(*(band() for _ in range(BANDS))))))

    def near(pairs: DataFrame) -> DataFrame:
        both = pairs.join(first.toDF("of_a", "a"), "a").join(first.toDF("of_b", "b"), "b")
        return both.where(likeness("of_a", "of_b") >= NEAR).select("a", "b")

    profiles = first.join(members.select("id"), "id", "left_semi").select("id", F.col("fingerprint").alias("profile"))
    groups = group_by_links(members, near, profiles, _alike)
    found = rows.join(first.withColumnRenamed("id", "first"), "fingerprint").join(groups.toDF("first", "group"), "first", "left")
    return found.select("id", F.coalesce("group", "first").alias("group"))
