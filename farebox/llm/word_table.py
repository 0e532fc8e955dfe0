"""A table of encoded words, since texts repeat their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Ids that a table may hold before it is emptied.  Python workers keep their tables between tasks, so this bounds their memory.
MOST_IDS = 1_000_000


class WordTable:
    """Looks up the ids of words; ``encode`` gives those of new words and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.counts, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of words, one after the other, and how many each text has."""
        self._add(set().union(*texts))
        per_text = np.fromiter(map(len, texts), np.int64, len(texts))
        return self._gather(self._places(chain.from_iterable(texts), int(per_text.sum())), per_text)

    def ids_between_blanks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for whole texts, whose words are what stands between blanks."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._add(distinct)
        return self._gather(self._places(distinct, len(distinct))[coded.indices.to_numpy()], words.value_lengths().to_numpy())

    def _add(self, words: Iterable[str]) -> None:
        if len(self.flat) > MOST_IDS:
            self._clear()
        new = [w for w in words if w not in self.index]
        if new:
            flat, counts = self.encode(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(counts) - counts)
            self.counts, self.flat = np.append(self.counts, counts), np.append(self.flat, flat)

    def _places(self, words: Iterable[str], n: int) -> np.ndarray:
        return np.fromiter(map(self.index.__getitem__, words), np.int64, n)

    def _gather(self, at: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[at]
        ends = np.append(0, np.cumsum(counts))
        ids = self.flat[np.repeat(self.starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum(per_text)], prepend=0)
