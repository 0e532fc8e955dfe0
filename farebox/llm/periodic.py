"""Periodic passages: stretches of words that repeat a shorter stretch over and over.

A run is a stretch of words with a smallest period that can't be made longer on either side.  Every
run holds Lyndon words as long as its period, under the usual order of the words or the reverse
one.  The grouping phase of a suffix sorter gives the longest Lyndon word that starts at each
place; equal ones side by side are extended as far as the period lasts.

Grouping takes groups of equal Lyndon words from the largest to the smallest.  The nearest open
place before a group's word takes that word over: it gets longer and moves to a new group just above its
old one.  So each place is looked at once for each order.

Only stretches where short strings of words come back soon enough can hold a run; the others are
left out first, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns
from farebox.llm.words import word_hashes

#: A run has so many words, and so many times its period, at least.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Words end at ASCII white space only, as with ``bytes.split``.
BLANKS = bytes(32 if 9 <= c <= 13 else c for c in range(256))
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "length", "period")]))


def lyndon_words(codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word that starts at each place, and a number for that word."""
    n = len(codes)
    letters = sorted(set(codes))
    number = {c: g for g, c in enumerate(letters)}
    group = [number[c] for c in codes]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(letters)
    below, above = list(range(-1, len(letters) - 1)), [*range(1, len(letters)), -1]
    # Open places in a ring; n stands for both ends of the text.
    left, right = [n, *range(n)], [*range(1, n + 1), 0]
    top = len(letters) - 1
    while top >= 0:
        taken: dict[int, int] = {}
        for i in sorted(i for i in members[top] if group[i] == top):
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            taken[before] = taken.get(before, 0) + 1
        taken.pop(n, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in taken.items():
            moved.setdefault((group[i], times), []).append(i)
        # Each new group goes right above the old one, so those with more repeats are placed first.
        for old, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, higher = len(length), above[old]
            length.append(length[old] + times * length[top])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            members.append(moved[old, times])
            for i in moved[old, times]:
                group[i] = new
        top = below[top]
    return np.array(length)[group], np.array(group)


def _common(codes: list[int], a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, where ``a`` is smaller."""
    same, step = 0, 1

    def equal() -> bool:
        return b + same + step <= len(codes) and codes[a + same : a + same + step] == codes[b + same : b + same + step]

    while equal():
        same, step = same + step, step * 2
    while step:
        if equal():
            same += step
        step //= 2
    return same


def find_runs(codes: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs that are long enough, in order."""
    n, back, found = len(codes), codes[::-1], set()
    for order in (codes, [-c for c in codes]):
        length, group = lyndon_words(order)
        place = np.arange(n)
        follows = (place + length < n) & (group[np.minimum(place + length, n - 1)] == group)
        first = follows & ~((place >= length) & (group[place - length] == group))
        for i in np.flatnonzero(first).tolist():
            period = int(length[i])
            start = i - _common(back, n - i - period, n - i)
            end = i + period + _common(codes, i, i + period)
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _stretches(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Text, first and last word of each stretch that may hold a run.

    In a run of period q, three words in a row come back within q words, at 3q-2 places in a row or more.
    """
    hashes, counts = word_hashes(texts, BLANKS)
    if len(hashes) < MIN_WORDS:
        return
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(texts)), counts)
    three = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
    order = np.argsort(three, kind="stable")
    here, later = order[:-1], order[1:]
    back = (three[here] == three[later]) & (text[here] == text[np.minimum(later + 2, len(text) - 1)])
    distance = np.zeros(len(three), np.int64)
    distance[here[back]] = later[back] - here[back]
    at = np.flatnonzero(distance)
    change = np.zeros(len(hashes) + 1, np.int64)
    period = 1  # the smallest of a range of periods that ends below its double
    while 3 * period - 2 <= len(at):
        near = at[distance[at] < 2 * period]
        starts = np.flatnonzero(np.diff(near, prepend=-2) != 1)
        lengths = np.diff(starts, append=len(near))
        kept = lengths >= 3 * period - 2
        first = near[starts[kept]]
        np.add.at(change, first, 1)
        np.add.at(change, np.minimum(first + lengths[kept] + 2 * period + 2, ends[text[first]]), -1)
        period *= 2
    inside = np.cumsum(change)[:-1] > 0
    new_text = np.append(True, text[1:] != text[:-1])
    starts = np.flatnonzero(inside & (new_text | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (np.append(new_text[1:], True) | ~np.append(inside[1:], False))) + 1
    first_word = ends - counts
    for a, b in zip(starts.tolist(), stops.tolist(), strict=True):
        yield int(text[a]), a - int(first_word[text[a]]), b - int(first_word[text[a]])


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])


def add_periodic_runs(df: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Adds the periodic runs of each whole text and the text with one period of each run left.

    Runs come as start, length and period in words, by start and then period.  Words of the
    collapsed text have one blank between them.  A text that is null or has no words gets no runs
    and an empty text.  All other columns and rows stay, and columns already named like the new
    ones are replaced.
    """

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        raw = [t.encode() for t in texts]
        runs: list[list[tuple[int, int, int]]] = [[] for _ in raw]
        split: dict[int, list[bytes]] = {}
        for k, first, last in _stretches(raw):
            words = split.setdefault(k, raw[k].split())
            numbers: dict[bytes, int] = {}
            runs[k] += [(first + start, length, period) for start, length, period in find_runs([numbers.setdefault(w, len(numbers)) for w in words[first:last]])]
        collapsed = [_collapse(split[k], r) if r else b" ".join(raw[k].split()) for k, r in enumerate(runs)]
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "length", "period")]))
        return {runs_col: pa.array(rows, kind), collapsed_col: pa.array(collapsed, pa.binary()).cast(pa.string())}

    return add_text_columns(df, text_col, [T.StructField(runs_col, RUNS), T.StructField(collapsed_col, T.StringType())], compute)


def summarise_runs(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Runs of every text: their number, the one with most repeats, and digests of all runs and of the collapsed text.

    Of equally often repeated runs the first one counts, then the one with the shorter period.  A text without runs has nulls there.
    """
    runs = add_periodic_runs(docs.select(id_col, "text")).drop("text")
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *(best[name].cast("long").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * best["length"].cast("long") / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
