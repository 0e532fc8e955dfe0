"""Removal of passages that an earlier document already has, found with suffix arrays.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a document with a
smaller id.  One suffix array of the whole corpus would not fit anywhere, so equal strings are
first brought together.  Of the short strings inside a window, the one with the smallest hash is
its anchor; equal windows have equal anchors.  Neighbouring windows with one anchor form a segment.

1. Each block of documents reports its anchors once.  Only anchors of two or more documents matter.
2. Each block sends its distinct segments with such anchors, dealt by anchor.  Every bucket of
   segments gets a suffix array; neighbours with a common prefix of a whole window share it, and
   the smallest document id among them is sent back.
3. Each block removes the windows that have a smaller id elsewhere.

What is sent grows with the blocks that hold a passage, not with its copies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import SPANS, block_count, released, text_chunks
from farebox.llm.suffixes import common_prefixes, eight_bytes, join_texts, suffix_array
from farebox.llm.words import BYTE_VALUES, mix

WINDOW = 50
ANCHOR = 20
#: Text in one block of documents, and in one of the buckets that segments are dealt to.
BLOCK_BYTES, BUCKET_BYTES = 12_000_000, 6_000_000
NO_ID = -(1 << 63)

_LOW = np.uint64(0xFFFFFFFF)
_FACTORS = [np.uint64(0x9E3779B97F4A7C15 + 2 * k * k) for k in range(7)]


def _run_hashes(raw: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of the strings of 1, 2, 4 ... 32 bytes that start at each position."""
    out = {1: BYTE_VALUES[raw]}
    for k in range(5):
        h = out[1 << k]
        out[2 << k] = h[: -(1 << k)] * _FACTORS[k] + h[1 << k :]
    return out


@dataclass
class Segments:
    """Runs of neighbouring windows with one anchor: first and last window, document, hashes."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_segments(raw: np.ndarray, ends: np.ndarray) -> Segments:
    """Segments of texts that lie one after the other in ``raw`` and end at ``ends``."""
    if len(raw) < WINDOW + 32:
        raw = np.concatenate([raw, np.zeros(WINDOW + 32 - len(raw), np.uint8)])
    h = _run_hashes(raw)
    n = len(raw) - WINDOW + 1
    anchors = mix(h[16][: len(raw) - ANCHOR + 1] * _FACTORS[5] + h[4][16 : 16 + len(raw) - ANCHOR + 1])
    best = (anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64)
    reach = 1
    while reach < WINDOW - ANCHOR + 1:  # the smallest of so many neighbours, ties to the left
        step = min(reach, WINDOW - ANCHOR + 1 - reach)
        best, reach = np.minimum(best[:-step], best[step:]), reach + step
    at = (best & _LOW).astype(np.int64)
    valid = np.ones(n + 1, bool)
    valid[n] = False
    change = np.zeros(n + WINDOW + 1, np.int64)
    np.add.at(change, np.maximum(np.minimum(ends, n + WINDOW) - WINDOW + 1, np.append(0, ends[:-1])), 1)
    np.add.at(change, np.minimum(ends, n + WINDOW), -1)
    valid[:n] &= np.cumsum(change)[:n] == 0
    if len(ends):
        valid[ends[-1] :] = False
    new = np.append(True, at[1:] != at[:-1]) | ~np.append(False, valid[: n - 1])
    first = np.flatnonzero(new & valid[:n])
    cut = np.flatnonzero(np.append(new, True) | ~valid)
    last = cut[np.searchsorted(cut, first, side="right")] - 1
    whole = (h[32][:n] * _FACTORS[6] + h[16][32 : 32 + n]) * _FACTORS[5] + h[2][48 : 48 + n]
    key = mix(mix(whole[first]) * _FACTORS[1] + whole[last] + (last - first).astype(np.uint64))
    return Segments(first, last, np.searchsorted(ends, first, side="right"), anchors[at[first]], key)


def _ids_and_texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    return table.column("id").to_numpy(), table.column("raw").to_pylist()


def _parts(ids: np.ndarray, texts: list[bytes]):
    """Segments of a few texts at a time, with the bytes and ids that they are from."""
    for part in text_chunks(texts):
        ends = np.cumsum(np.fromiter(map(len, texts[part]), np.int64, part.stop - part.start))
        raw = np.frombuffer(b"".join(texts[part]), np.uint8)
        yield part, raw, ends, ids[part], find_segments(raw, ends)


def _groups(sorted_key: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, sorted_key[1:] != sorted_key[:-1])) if len(sorted_key) else np.zeros(0, np.int64)


def _rows(names: list[str], rows: list[tuple], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _split(bucket: np.ndarray, *columns: np.ndarray):
    """Bucket number and columns of each run of equal numbers, after sorting by them."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    starts = _groups(bucket[order])
    for a, b in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
        yield int(bucket[order[a]]), *(c[order[a:b]] for c in columns)


def _block_anchors(table: pa.Table, buckets: int) -> pa.Table:
    """Anchors of one block by bucket, half a hash each; twice if two of its documents have them."""
    ids, texts = _ids_and_texts(table)
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part, _, _, own, s in _parts(ids, texts):
        found.append(s.anchor)
        owner.append(s.doc + part.start)
    anchor, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(anchor, kind="stable")
    anchor, owner = anchor[order], owner[order]
    starts = _groups(anchor)
    if len(starts):
        shared = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        anchor = np.repeat(anchor[starts], 1 + shared)
    block = table.column("block")[0].as_py()
    rows = [(b, block, a.tobytes()) for b, a in _split((anchor >> np.uint64(32)) % np.uint64(buckets), (anchor & _LOW).astype(np.uint32))]
    return _rows(["bucket", "block", "anchors"], rows, [pa.int32(), pa.int32(), pa.binary()])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block those of its anchors that another document has, too."""
    lists = [np.frombuffer(a, np.uint32) for a in table.column("anchors").to_pylist()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    rows = []
    for block, own in zip(table.column("block").to_pylist(), lists, strict=True):
        kept = np.intersect1d(own, shared)
        if len(kept):
            rows.append((table.column("bucket")[0].as_py(), block, kept.tobytes()))
    return _rows(["bucket", "block", "anchors"], rows, [pa.int32(), pa.int32(), pa.binary()])


SEGMENT_COLUMNS = ["bucket", "block", "texts", "lengths", "keys", "first_ids", "last_ids"]
SEGMENT_KINDS = [pa.int32(), pa.int32(), *[pa.binary()] * 5]


def _block_segments(table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """Distinct segments of one block around shared anchors, with the smallest and largest id that have them."""
    if not len(table) or not len(shared):
        return _rows(SEGMENT_COLUMNS, [], SEGMENT_KINDS)
    wanted = np.sort(np.concatenate([np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, a in zip(shared.column("bucket").to_pylist(), shared.column("anchors").to_pylist(), strict=True)]))
    found = []
    for _, raw, _, own, s in _parts(*_ids_and_texts(table)):
        bucket = (s.anchor >> np.uint64(32)) % np.uint64(buckets)
        code = bucket << np.uint64(32) | s.anchor & _LOW
        at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)] == code)
        at = at[np.argsort(s.key[at], kind="stable")]
        starts = _groups(s.key[at])
        if len(starts):
            one, ids = at[starts], own[s.doc[at]]
            lengths = s.last[one] - s.first[one] + WINDOW
            text = raw[np.repeat(s.first[one] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            found.append((bucket[one], s.key[one], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts), lengths, text))
    if not found:
        return _rows(SEGMENT_COLUMNS, [], SEGMENT_KINDS)
    bucket, key, low, high, lengths, text = (np.concatenate(c) for c in zip(*found, strict=True))
    start = np.cumsum(lengths) - lengths
    order = np.argsort(key, kind="stable")
    starts = _groups(key[order])
    one, low, high = order[starts], np.minimum.reduceat(low[order], starts), np.maximum.reduceat(high[order], starts)
    block, rows = table.column("block")[0].as_py(), []
    for b, at, first, last in _split(bucket[one], one, low, high):
        n = lengths[at]
        held = text[np.repeat(start[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        rows.append((b, block, held.tobytes(), n.astype(np.uint8).tobytes(), key[at].tobytes(), first.tobytes(), last.tobytes()))
    return _rows(SEGMENT_COLUMNS, rows, SEGMENT_KINDS)


def _first_owners(table: pa.Table) -> pa.Table:
    """For each block the windows of its segments that a document with a smaller id has.

    Neighbours in the suffix array with a common prefix of a whole window have that window in common.
    """
    column = {n: [np.frombuffer(v, k) for v in table.column(n).to_pylist()] for n, k in (("texts", np.uint8), ("lengths", np.uint8), ("keys", np.uint64), ("first_ids", np.int64), ("last_ids", np.int64))}
    sizes = [len(k) for k in column["keys"]]
    block = np.repeat(table.column("block").to_numpy(), sizes)
    text, lengths, keys, first_ids, last_ids = (np.concatenate(c) for c in column.values())
    lengths = lengths.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    starts = _groups(keys[order])
    one, owner = order[starts], np.minimum.reduceat(first_ids[order], starts)
    ends = np.cumsum(lengths)
    codes, left = join_texts([text[a:b].tobytes() for a, b in zip((ends - lengths)[one].tolist(), ends[one].tolist(), strict=True)])
    words = eight_bytes(codes)
    suffixes = suffix_array(codes, left, words, WINDOW)
    suffixes = suffixes[left[suffixes] >= WINDOW]
    same = common_prefixes(words, suffixes[:-1], suffixes[1:], WINDOW) == WINDOW
    segment = np.cumsum(codes == 0) - (codes == 0)
    begin = np.flatnonzero(np.append(True, ~same))
    smallest = np.minimum.reduceat(owner[segment[suffixes]], begin)
    of_window = np.zeros(len(codes), np.int64)
    of_window[suffixes] = np.repeat(smallest, np.diff(begin, append=len(suffixes)))
    # Runs of neighbouring windows with the same smallest id.
    at = np.flatnonzero(left >= WINDOW)
    new = np.append(True, (np.diff(at) != 1) | (np.diff(of_window[at]) != 0))
    runs = at[new]
    count = np.diff(np.flatnonzero(new), append=len(at))
    run_segment, run_id = segment[runs], of_window[runs]
    segment_start = np.append(0, np.flatnonzero(codes == 0)[:-1] + 1)
    offset = runs - segment_start[run_segment]
    first_run = np.searchsorted(run_segment, np.arange(len(one) + 1))
    # Back to every block that sent the segment and has a document after the smallest.
    unique = np.zeros(len(keys), np.int64)
    unique[order] = np.repeat(np.arange(len(one)), np.diff(starts, append=len(keys)))
    per = np.diff(first_run)[unique]
    sent = np.repeat(np.arange(len(keys)), per)
    run = np.repeat(first_run[unique] - np.cumsum(per) + per, per) + np.arange(per.sum())
    later = run_id[run] < last_ids[sent]
    sent, run = sent[later], run[later]
    rows = [(b, k.tobytes(), o.astype(np.uint8).tobytes(), c.astype(np.uint8).tobytes(), i.tobytes()) for b, k, o, c, i in _split(block[sent], keys[sent], offset[run], count[run], run_id[run])]
    return _rows(["block", "keys", "offsets", "counts", "ids"], rows, [pa.int32(), *[pa.binary()] * 4])


def _remove(table: pa.Table, owners: pa.Table, whole_characters: bool) -> pa.Table:
    ids, texts = _ids_and_texts(table)
    column = {n: np.concatenate([np.zeros(0, k), *(np.frombuffer(v, k) for v in owners.column(n).to_pylist())]) for n, k in (("keys", np.uint64), ("offsets", np.uint8), ("counts", np.uint8), ("ids", np.int64))}
    order = np.argsort(column["keys"], kind="stable")
    keys, offsets, counts, owner = (c[order] for c in column.values())
    spans, kept = [], []
    for part, raw, ends, own, s in _parts(ids, texts):
        low = np.searchsorted(keys, s.key)
        per = np.searchsorted(keys, s.key, side="right") - low
        at, run = np.repeat(np.arange(len(per)), per), np.repeat(low - np.cumsum(per) + per, per) + np.arange(per.sum())
        earlier = owner[run] < own[s.doc[at]]
        at, run = at[earlier], run[earlier]
        change = np.zeros(len(raw) + 1, np.int32)
        start = s.first[at] + offsets[run]
        np.add.at(change, start, 1)
        np.add.at(change, start + counts[run].astype(np.int64) - 1 + WINDOW, -1)
        gone = np.cumsum(change)[:-1] > 0
        for a, b, text in zip(np.append(0, ends[:-1]), ends, texts[part], strict=True):
            own_gone = gone[a:b]
            if not own_gone.any():
                spans.append([])
                kept.append(text)
                continue
            if whole_characters:
                heads = np.flatnonzero((raw[a:b] & 0xC0) != 0x80)
                own_gone = np.repeat(np.maximum.reduceat(own_gone, heads), np.diff(heads, append=b - a))
            edges = np.flatnonzero(np.diff(own_gone, prepend=False, append=False)).reshape(-1, 2)
            spans.append([{"start": x, "end": y} for x, y in edges.tolist()])
            kept.append(raw[a:b][~own_gone].tobytes())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.table({"row": table.column("row"), "n_bytes": pa.array(list(map(len, texts)), pa.int64()), "removed": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Replaces the text by ``n_bytes``, the ``removed`` spans in bytes and the ``kept`` bytes.

    All other columns stay, and columns already named like the new ones are replaced.  A null text
    counts as empty, and a null id as smaller than any other.  Rows with the same id count as one
    document, so none of them takes text from another.  ``whole_characters`` also removes
    characters of which a part goes, so that the kept bytes are valid UTF-8.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "removed", "kept")]
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw"),
        F.struct(*others).alias("row"),
    )
    blocks = block_count(rows, F.octet_length("raw"), BLOCK_BYTES)
    buckets = blocks * BLOCK_BYTES // BUCKET_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    anchors = rows.groupBy("block").applyInArrow(lambda t: released(_block_anchors(t, buckets)), "bucket int, block int, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(lambda t: released(_shared_anchors(t)), "bucket int, block int, anchors binary")
    segments = (
        rows.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(lambda t, s: released(_block_segments(t, s, buckets)), "bucket int, block int, texts binary, lengths binary, keys binary, first_ids binary, last_ids binary")
    )
    owners = segments.groupBy("bucket").applyInArrow(lambda t: released(_first_owners(t)), "block int, keys binary, offsets binary, counts binary, ids binary")
    result = T.StructType([rows.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", SPANS), T.StructField("kept", T.BinaryType())])
    found = (
        rows.groupBy("block")
        .cogroup(owners.groupBy("block"))
        .applyInArrow(lambda t, o: released(_remove(t, o, whole_characters)), result)
    )
    return found.select("row.*", "n_bytes", "removed", "kept")
