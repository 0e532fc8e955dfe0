"""Suffix arrays by two-stage sorting.

Only suffixes that are smaller than their successors are sorted directly.  All others follow from
one scan over the buckets of first bytes: the suffix before a sorted one goes to the next free
place of its own bucket.
"""

from __future__ import annotations

import numpy as np

#: Bytes 0xFF never occur in UTF-8, so all bytes can be moved up by one to make room for the end mark.
END = 0


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts moved up by one, each with an end mark after it, and the distance from every byte to that mark."""
    codes = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)
    ends = np.flatnonzero(codes == END)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(codes))
    return codes, left


def eight_bytes(codes: np.ndarray) -> np.ndarray:
    """For each position the number that its next eight bytes make; their order is that of the bytes."""
    out = np.concatenate([codes, np.zeros(72, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out[:-step] = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def _sort_directly(at: np.ndarray, words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions sorted by their text up to the end mark; equal texts stay in the order of ``at``."""
    masks = np.array([0] + [((1 << 8 * k) - 1) << 8 * (8 - k) for k in range(1, 9)], np.uint64)
    key = words[at] & masks[np.minimum(left[at], 8)]
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    group = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    slots, depth = np.arange(len(at)), 8
    while len(slots):  # places whose text so far is that of a neighbour, and goes on
        same = np.diff(group) == 0
        tied = np.append(same, False) | np.append(False, same)
        slots, group = slots[tied], group[tied]
        here = at[slots]
        if (left[here] <= depth).all():
            break
        more = np.clip(left[here] - depth, 0, 8)
        key = words[np.where(more > 0, here + depth, 0)] & masks[more]
        order = np.lexsort((key, group))
        at[slots], key, group = here[order], key[order], group[order]
        new = (np.diff(key, prepend=key[:1]) != 0) | (np.diff(group, prepend=group[:1]) != 0)
        group, depth = np.cumsum(new), depth + 8
    return at


def suffix_array(codes: np.ndarray, left: np.ndarray, words: np.ndarray, shortest: int = 0) -> np.ndarray:
    """Positions in the order of their text up to the end mark, equal texts next to each other.

    Suffixes with fewer than ``shortest`` bytes are left out, but for the few that others follow from.
    """
    n = len(codes)
    differs = np.flatnonzero(np.append(codes[:-1] != codes[1:], True))
    next_different = np.repeat(differs, np.diff(differs, prepend=-1))
    smaller = codes < codes[np.minimum(next_different + 1, n - 1)]
    smaller |= codes == END
    # A suffix that isn't sorted directly follows from the next one that is.
    anchor = np.flatnonzero(smaller)
    limit = np.flatnonzero(left == shortest)
    needed = left >= shortest
    change = np.zeros(n + 1, np.int64)
    change[limit] += 1
    np.add.at(change, anchor[np.searchsorted(anchor, limit)] + 1, -1)
    needed |= np.cumsum(change)[:-1] > 0
    follows = needed & ~smaller
    direct = _sort_directly(np.flatnonzero(smaller & needed & (codes != END)), words, left)
    bounds = np.searchsorted(codes[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        induced = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        parts = [induced]
        while len(parts[-1]):  # repeats of this byte: suffixes that lead back to their own bucket
            before = parts[-1][parts[-1] > 0] - 1
            parts.append(before[(codes[before] == byte) & follows[before]])
        parts.append(np.flatnonzero(needed & (codes == END)) if byte == END else direct[bounds[byte] : bounds[byte + 1]])
        bucket = np.concatenate(parts)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(codes[before] > byte) & follows[before]]
        target = codes[before]
        order = np.argsort(target, kind="stable")
        before, cuts = before[order], np.searchsorted(target[order], np.arange(257))
        for b in np.unique(target):
            waiting[b].append(before[cuts[b] : cuts[b + 1]])
    return np.concatenate(out)


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each pair of positions, ``limit`` at most."""
    out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for depth in range(0, limit, 8):
        differ = words[a[open_] + depth] ^ words[b[open_] + depth]
        equal = sum((differ < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 9))
        out[open_] += equal
        open_ = open_[equal == 8]
    return np.minimum(out, limit)
