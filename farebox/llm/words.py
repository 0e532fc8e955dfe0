"""Words of UTF-8 texts: runs of letters, digits and non-ASCII characters, ASCII letters in lower case."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: For every byte the byte that stands for it in a word, or a blank outside words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0xD6E8FEB86659FD93
    up, down = np.full(length, base, np.uint64), np.full(length, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: list[bytes], table: bytes = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, in order, and how many words each text has.

    ``table`` gives for every byte the one that stands for it in a word, or a blank outside words.
    """
    raw = np.frombuffer(b" ".join(texts).translate(table) + b" ", np.uint8)
    inside = np.zeros(len(raw) + 1, bool)
    np.not_equal(raw, 32, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the number of the text each is from.

    A text with fewer words has one shingle of all of them, and a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), np.where(counts > 0, np.maximum(counts - words + 1, 1), 0))
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    at, left = first[text] + rank, counts[text] - rank
    out = np.minimum(left, words).astype(np.uint64)
    for k in range(words):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(k < left, hashes[np.minimum(at + k, len(hashes) - 1)], 0).astype(np.uint64) if len(out) else out
    return mix(out), text
