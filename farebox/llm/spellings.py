"""Spelling variants: rare words that differ from a common one by a single letter.

Letters fall into ``GROUPS`` groups, and a word is described by how many letters it has of each.  One
inserted, deleted or replaced letter adds at most one to one count and takes at most one from
another.  The words are arranged in a trie by one count after the other, and a depth-first search for each word goes
along its own counts with one surplus and one deficit to spend.  The words at the leaves that it reaches are
compared letter by letter.

The first ``BRANCH_COUNTS`` counts name a branch, and each branch is searched by itself: a word is
stored in its own branch and visits the larger ones that its two deviations reach.  Large branches
are dealt into blocks, each of which meets all blocks of visitors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import release_memory, released, text_chunks
from farebox.session import broadcast_if_small, cut_lineage

#: For every Latin-1 character the letter that stands for it in a word, or a blank outside words: À to ÿ as they are, A to Z in lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 192 or 97 <= c <= 122 else 32 for c in range(256))
GROUPS = 11
BRANCH_COUNTS = 2
#: Words of a node of the trie that aren't arranged any further.
LEAF_WORDS = 24
#: Pairs that are compared at once, and letters of words that are compared side by side; longer ones are compared one by one.
PAIRS, SHORT = 200_000, 31
#: Make one number of the counts that name a branch.
BRANCH_FACTORS = np.array([1 << (32 * i) for i in range(BRANCH_COUNTS)][::-1], np.int64)
#: Different words that a task counts before it hands them on, and words in one block of a branch.
COUNTED_WORDS, BLOCK_WORDS = 200_000, 100_000
MIN_LETTERS, MIN_TIMES = 7, 2
#: A common spelling occurs so many times as often as its variant, at least.
MIN_RATIO = 10


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)`` for all runs of Latin letters, with A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            words = b"\n".join(found).decode("latin-1").split("\n") if found else []
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in text_chunks(texts):
                words = "\n".join(texts[part]).encode("latin-1", "replace").translate(LETTERS).split()
                found.update([w for w in words if len(w) >= min_letters])
                if len(found) > COUNTED_WORDS:
                    yield held()
                    found.clear()
        yield held()
        found.clear()
        release_memory()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each group each word has; words come as Latin-1."""
    letters = np.frombuffer(b"".join(words), np.uint8) % GROUPS
    word = np.repeat(np.arange(len(words)), list(map(len, words)))
    return np.bincount(word * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)  # the common prefix, by halves
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


class _Spelling:
    """The letters of many words side by side, to compare a lot of pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words, self.lengths = words, np.fromiter(map(len, words), np.int64, len(words))
        # A blank at the end of every word, so that words can be moved on by one letter.
        self.letters = np.array([w[:SHORT] for w in words], f"S{SHORT + 1}").view(np.uint8).reshape(len(words), SHORT + 1)
        # One changed letter leaves the first letters or the last ones as they are, up to half of the shortest word.
        k = min(3, int(self.lengths.min(initial=0)) // 2)
        self.ends = [np.array([int.from_bytes(w) for w in part], np.uint32) for part in ([w[:k] for w in words], [w[len(w) - k :] for w in words])]
        # It also adds one letter to those that a word has, and takes one away, at most.
        letters = np.uint64(1) << (np.frombuffer(b"".join(words), np.uint8) % 64).astype(np.uint64)
        self.has = np.bitwise_or.reduceat(letters, np.cumsum(self.lengths) - self.lengths)

    def meet(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one word of ``a`` and one of ``b`` that have nearly the same letters and begin or end alike."""
        first, last = self.ends
        alike = (first[a][:, None] == first[b]) | (last[a][:, None] == last[b])
        i, j = np.nonzero(alike & (np.bitwise_count(self.has[a][:, None] ^ self.has[b]) <= 2))
        return a[i], b[j]

    def one_letter_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of words whether one inserted, deleted or replaced letter makes one the other."""
        a, b = np.where(self.lengths[a] > self.lengths[b], b, a), np.where(self.lengths[a] > self.lengths[b], a, b)
        more, out = self.lengths[b] - self.lengths[a], np.zeros(len(a), bool)
        for i in np.flatnonzero((self.lengths[b] > SHORT) & (more < 2)).tolist():
            out[i] = one_letter_apart(*(self.words[w[i]].decode("latin-1") for w in (a, b)))
        at = np.flatnonzero((self.lengths[b] <= SHORT) & (more < 2))
        x, y = self.letters[a[at]], self.letters[b[at]]
        differ, moved = x != y, x[:, :-1] != y[:, 1:]
        last = np.where(moved.any(axis=1), SHORT - 1 - moved[:, ::-1].argmax(axis=1), -1)
        out[at] = np.where(more[at] == 0, differ.sum(axis=1) == 1, last < differ.argmax(axis=1))
        return out


def near_words(words: list[bytes], visitors: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a visitor and a stored word that are one letter apart, as numbers of words.

    The stored words in the order of their counts are the trie: a node is a stretch of words that
    have their first counts in common.  All visitors that can afford a node enter it together.
    """
    counts, spelling = letter_counts(words), _Spelling(words)
    stored = stored[np.lexsort(counts[stored].T[::-1])]
    leaves, held, found = [], 0, []

    def verify() -> None:
        a, b = (np.concatenate(x) for x in zip(*leaves, strict=True))
        near = spelling.one_letter_apart(a, b)
        found.append((a[near], b[near]))

    free = np.ones(len(visitors), bool)
    open_ = [(0, len(stored), 0, visitors, free, free)] if len(stored) and len(visitors) else []
    while open_:
        low, high, depth, who, surplus, deficit = open_.pop()
        if high - low <= LEAF_WORDS or depth == GROUPS:
            for some in np.array_split(who, len(who) * (high - low) // PAIRS + 1):
                leaves.append(spelling.meet(some, stored[low:high]))
                held += len(leaves[-1][0])
                if held > PAIRS:
                    verify()
                    leaves.clear()
                    held = 0
            continue
        level = counts[stored[low:high], depth]
        starts = np.flatnonzero(np.diff(level, prepend=-1))
        own = counts[who, depth]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), high - low], strict=True):
            step = level[start] - own
            enter = np.flatnonzero((step == 0) | (step == 1) & surplus | (step == -1) & deficit)
            if len(enter):
                step = step[enter]
                open_.append((low + start, low + end, depth + 1, who[enter], surplus[enter] & (step != 1), deficit[enter] & (step != -1)))
    if leaves:
        verify()
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own branch, stored, and as a visitor there and in the larger branches within reach."""
    steps = {(0,) * BRANCH_COUNTS}
    for i in range(BRANCH_COUNTS):
        steps |= {tuple((k == i) - (k == j) for k in range(BRANCH_COUNTS)) for j in range(BRANCH_COUNTS)}
        steps |= {tuple(sign * (k == i) for k in range(BRANCH_COUNTS)) for sign in (1, -1)}
    reach = sorted(s for s in steps if s >= (0,) * BRANCH_COUNTS)
    for batch in batches:
        words = batch.column("word")
        own = letter_counts([w.encode("latin-1") for w in words.to_pylist()])[:, :BRANCH_COUNTS] if len(words) else np.zeros((0, BRANCH_COUNTS), np.int32)
        for step, stored in ((reach[0], True), *((r, False) for r in reach)):
            branch = own + np.array(step, np.int32)
            rows = pa.array(np.flatnonzero(branch.min(axis=1, initial=0) >= 0))
            # One number for the counts of a branch.
            number = pc.take(pa.array(branch.astype(np.int64) @ BRANCH_FACTORS), rows)
            yield pa.RecordBatch.from_arrays([number, pa.array(np.full(len(rows), stored)), words.take(rows), batch.column("n").take(rows)], ["branch", "stored", "word", "n"])


def _search(cell: pa.Table) -> pa.Table:
    """For each word of a cell the number of its near words in it, and the most common of them."""
    column = cell.column("word").combine_chunks().dictionary_encode()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    words, number = column.dictionary.to_pylist(), column.indices.to_numpy()
    stored, n = cell.column("stored").to_numpy(), np.zeros(len(words), np.int64)
    n[number] = cell.column("n").to_numpy()
    latin = [w.encode("latin-1") for w in words]
    a, b = near_words(latin, number[~stored].astype(np.int64), number[stored].astype(np.int64))
    # A word from another branch is not visited by the words stored here, so the pair counts for both.
    own = letter_counts(latin)[:, :BRANCH_COUNTS].astype(np.int64) @ BRANCH_FACTORS if latin else n
    guest = own[a] != cell.column("branch")[0].as_py()
    a, b = np.append(a, b[guest]), np.append(b, a[guest])
    order = np.empty(len(words), np.int64)  # the most common word first
    order[np.lexsort((np.argsort(np.argsort(np.array(words, object))), -n))] = np.arange(len(words))
    by_word = np.lexsort((order[b], a))
    subject, first, near = np.unique(a[by_word], return_index=True, return_counts=True)
    best = b[by_word][first]
    return pa.table({"word": pa.array([words[i] for i in subject], pa.string()), "n_near": near, "less": -n[best], "other": pa.array([words[i] for i in best], pa.string())})


def find_near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, other_n, other)`` for every word that has near ones: how many, and the most common one.

    Of equally common near words the first in code-point order counts.  Words must be distinct.
    """
    places = cut_lineage(words.mapInArrow(_places, "branch long, stored boolean, word string, n long"))
    blocks = places.groupBy("branch").agg(*(F.ceil(F.count_if(F.col("stored") == s) / BLOCK_WORDS).alias(c) for s, c in ((True, "stores"), (False, "visits")))).where("stores > 0")
    own, other = F.when(F.col("stored"), F.col("stores")).otherwise(F.col("visits")), F.when(F.col("stored"), F.col("visits")).otherwise(F.col("stores"))
    dealt = places.join(broadcast_if_small(blocks), "branch").select("branch", "stored", "word", "n", F.pmod(F.xxhash64("word"), own).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("other"))
    cell = [F.when(F.col("stored"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own"))]
    cells = dealt.select("branch", "stored", "word", "n", cell[0].alias("store"), cell[1].alias("visit"))
    found = cells.groupBy("branch", "store", "visit").applyInArrow(lambda cell: released(_search(cell)), "word string, n_near long, less long, other string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "other")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.less")).alias("other_n"), F.col("best.other").alias("other"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: the last word that forms of forms lead to.  Each step is to a more common word."""
    links = cut_lineage(forms.toDF("word", "root"))
    while True:
        onward = links.join(broadcast_if_small(links.toDF("root", "next")), "root", "left")
        if onward.where("next is not null").isEmpty():
            return links
        links = cut_lineage(onward.select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of ``MIN_LETTERS`` letters that occurs ``MIN_TIMES`` times: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    ``form`` is the most common word one letter apart if it is ``MIN_RATIO`` times as common, else
    null; ``root`` is where forms of forms end, or the word itself.  Null and empty texts have no words.
    """
    words = cut_lineage(count_words(docs, text_col).where(F.col("n") >= MIN_TIMES))
    near = words.join(find_near_words(words), "word", "left")
    common = F.col("other_n") >= MIN_RATIO * F.col("n")
    formed = cut_lineage(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("other")).alias("form"), F.when(common, F.col("other_n")).alias("form_n")))
    roots = _roots(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
