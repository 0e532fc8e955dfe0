"""Benchmark decontamination with one Aho-Corasick automaton over the words of all test items.

An item gives one window for each run of ``WINDOW_WORDS`` words, a shorter item one window of all
its words.  The normalised text of a document is scanned once; matches are counted in words and
mapped back to character offsets of the original text.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import SPANS, add_text_columns, block_count
from farebox.llm.words import WORD_BYTES

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20
#: Text of the items in one automaton. Further items go to further automata, each with a scan of its own.
ITEM_BYTES = 16_000_000


def _normalised(raw: bytes) -> str:
    """Words between single blanks; one character stands for one byte."""
    return f" {b' '.join(raw.translate(WORD_BYTES).split()).decode('latin-1')} "


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...]) -> ahocorasick.Automaton:
    windows: dict[str, set[str]] = {}
    for item, text in items:
        words = _normalised(text.encode()).split()
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            windows.setdefault(" ".join(["", *words[i : i + WINDOW_WORDS], ""]), set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(text: str, items: tuple[tuple[str | None, str], ...]) -> tuple[int, list[int], list[str], list[dict]]:
    """Number of words, numbers of the words hit, ids of the items that occur, hit spans in characters."""
    raw = text.encode()
    normalised, automaton = _normalised(raw), _automaton(items)
    n_words = normalised.count(" ") - 1 if len(normalised) > 2 else 0
    matches = list(automaton.iter(normalised)) if len(automaton) else []
    if not matches:
        return n_words, [], [], []
    blanks = np.flatnonzero(np.frombuffer(normalised.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(blanks, [end for end, _ in matches])
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, ends, -1)
    np.add.at(change, ends - [n for _, (n, _) in matches], 1)
    hit = np.cumsum(change)[:n_words] > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    inside = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    starts, stops = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    chars = np.append(0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
    spans = [{"start": int(chars[starts[a]]), "end": int(chars[stops[b - 1]])} for a, b in edges.reshape(-1, 2)]
    return n_words, np.flatnonzero(hit).tolist(), sorted({i for _, (_, ids) in matches for i in ids}), spans


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` to each document.

    Null texts have no words.  Items without text have no windows, and items without id count as
    hits but are not listed.  Columns already named like the new ones are replaced.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where(F.length("text") > 0)
    groups = block_count(items, F.octet_length("text"), ITEM_BYTES)
    for k in range(groups):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == k)
        docs = _add_hits(docs, tuple(sorted(((r["id"], r["text"]) for r in part.collect()), key=str)), text_col, k)

    def every(name: str) -> F.Column:
        return reduce(F.array_union, [F.col(f"_{name}{k}") for k in range(groups)])

    found = docs.withColumns({"n_words": F.col("_n_words0"), "n_hit": F.size(every("hit_words")).cast("long"), "item_ids": F.array_sort(every("item_ids")), "hit_spans": every("hit_spans")})
    found = found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))
    return found.drop(*(f"_{name}{k}" for k in range(groups) for name in ("n_words", "hit_words", "item_ids", "hit_spans")))


def _add_hits(docs: DataFrame, items: tuple[tuple[str | None, str], ...], text_col: str, k: int) -> DataFrame:
    kinds = {"n_words": T.LongType(), "hit_words": T.ArrayType(T.IntegerType()), "item_ids": T.ArrayType(T.StringType()), "hit_spans": SPANS}
    arrow = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        columns = zip(*(scan(t, items) for t in texts), strict=True)
        return {f"_{name}{k}": pa.array(values, kind) for name, values, kind in zip(kinds, columns, arrow, strict=True)}

    return add_text_columns(docs, text_col, [T.StructField(f"_{name}{k}", kind) for name, kind in kinds.items()], compute)
