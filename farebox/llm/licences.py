"""Licence texts and notices in documents, found by conditional compression.

Blocks of words around licence terms are compressed alone and with each known text as a zstandard
dictionary.  The texts that save much of their own size are ranked by it, and each is then compared
with the block word by word: it counts if hardly a word is missing, added or changed.  Line ends, case,
punctuation and comment marks don't matter.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns
from farebox.llm.licence_texts import TEXTS

#: Share of its own compressed size that a text must save in a block to be compared with it; short notices inside long blocks save 0.28 at least.
MIN_GAIN = 0.1
#: Words of a text for each one that may be missing; as many others and two more may stand between them.
WORDS_PER_CHANGE = 10
#: Words that tell names of licences apart, so none may be added.
NAME_WORDS = {"affero", "lesser", "library", "noncommercial", "sharealike", "noderivatives"}

_CUE = re.compile(r"licen[cs]|permi(?:ssion|tted)|copyright|domain|redistribut", re.IGNORECASE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")

_FIELDS = [
    ("licence", pa.string(), T.StringType()),
    ("start", pa.int32(), T.IntegerType()),
    ("end", pa.int32(), T.IntegerType()),
    ("gain", pa.float64(), T.DoubleType()),
    ("other_words", pa.int32(), T.IntegerType()),
    ("missing_words", pa.int32(), T.IntegerType()),
]
_ARROW = pa.list_(pa.struct([(name, kind) for name, kind, _ in _FIELDS]))
NOTICES = T.ArrayType(T.StructType([T.StructField(name, kind) for name, _, kind in _FIELDS]))


class Template(NamedTuple):
    licence: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    size: int  # compressed alone
    missing: int  # words that may be missing
    others: int  # words that may stand between them


#: Ends each dictionary, as zstandard doesn't look up its last bytes.  Alone, it is the dictionary of the plain compressor.
_FILLER = bytes(range(128, 144))


def _compressor(sample: bytes = b"") -> zstandard.ZstdCompressor:
    """Compressors differ in their dictionary only, so that their sizes can be compared."""
    sizes = zstandard.ZstdCompressionParameters.from_level(12, source_size=8192, dict_size=2048, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(sample + _FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=sizes)


@lru_cache(maxsize=1)
def _templates() -> tuple[zstandard.ZstdCompressor, list[tuple[int, list[Template]]]]:
    """Short texts and long ones, each with the most words that a notice of them can have."""
    alone, found = _compressor(), []
    for licence, texts in TEXTS.items():
        for text in texts:
            words = _WORD.findall(text.lower())
            raw, missing = " ".join(words).encode(), len(words) // WORDS_PER_CHANGE
            found.append(Template(licence, words, _compressor(raw), len(alone.compress(raw)), missing, missing + 2))
    sizes = [[t for t in found if len(t.words) <= 25], [t for t in found if len(t.words) > 25]]
    return alone, [(max(len(t.words) + t.others for t in some), some) for some in sizes]


def _blocks(cues: list[int], reach: int, n_words: int):
    """Ranges of words in which every notice of up to ``reach`` words around a cue lies whole."""
    covered = -1
    for cue in cues:
        if cue > covered:
            covered = cue + reach
            yield max(0, cue - reach), min(n_words, covered + reach)


def _compare(t: Template, own: list[str], lo: int, hi: int):
    """First word, end, other and missing words of each place between ``lo`` and ``hi`` that has the template's wording."""
    shortest = -(-(len(t.words) - t.missing) // (t.missing + t.others + 1))  # so long is a run of right words at least
    todo = [(lo, hi)]
    while todo:
        lo, hi = todo.pop()
        if hi - lo < shortest:
            continue
        run = SequenceMatcher(None, t.words, own[lo:hi], autojunk=False).find_longest_match()
        if run.size < shortest:
            continue
        begin = lo + run.b - run.a
        first, last = max(lo, begin - t.others), min(hi, begin + len(t.words) + t.others)
        same = SequenceMatcher(None, t.words, own[first:last], autojunk=False).get_matching_blocks()[:-1]
        right = {w for m in same for w in range(m.a, m.a + m.size)}
        start, end = first + same[0].b, first + same[-1].b + same[-1].size
        missing, others = len(t.words) - len(right), end - start - len(right)
        lost = [w for i, w in enumerate(t.words) if i not in right]
        if missing <= t.missing and others <= t.others and not any(c.isdigit() for w in lost for c in w):
            if not NAME_WORDS.intersection(own[start:end]) - set(t.words):
                yield start, end, others, missing
        else:
            start, end = lo + run.b, lo + run.b + run.size
        todo += [(lo, start), (end, hi)]


def find_notices(text: str) -> list[dict]:
    """Licence, place, gain, added and missing words of each notice in a text, in their order.

    ``gain`` is the share of its compressed size that the licence's wording saved.  Of notices that
    overlap, the one with most words right counts.
    """
    if not _CUE.search(text):
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    own = [text[a:b].lower() for a, b in spans]
    cues = [i for i, w in enumerate(own) if _CUE.search(w)]
    alone, sizes = _templates()
    found = set()
    for reach, templates in sizes:
        for lo, hi in _blocks(cues, reach, len(own)):
            raw = " ".join(own[lo:hi]).encode()
            size = len(alone.compress(raw))
            gains = sorted((((size - len(t.compressor.compress(raw))) / t.size, i) for i, t in enumerate(templates)), reverse=True)
            for gain, i in gains:
                if gain < MIN_GAIN:
                    break
                t = templates[i]
                for start, end, others, missing in _compare(t, own, lo, hi):
                    found.add((2 * (others + missing) - len(t.words), -gain, t.licence, start, end, others, missing))
    kept: list[dict] = []
    taken: set[int] = set()
    for _, gain, licence, start, end, others, missing in sorted(found):
        if taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            kept.append({"licence": licence, "start": spans[start][0], "end": spans[end - 1][1], "gain": -gain, "other_words": others, "missing_words": missing})
    return sorted(kept, key=lambda n: n["start"])


def add_licence_notices(docs: DataFrame, text_col: str = "text", notices_col: str = "notices") -> DataFrame:
    """Adds the licence notices of each whole text; null and empty texts have none.

    All other columns stay; a column already named like the new one is replaced.
    """

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        return {notices_col: pa.array([find_notices(t) for t in texts], _ARROW)}

    return add_text_columns(docs, text_col, [T.StructField(notices_col, NOTICES)], compute)
