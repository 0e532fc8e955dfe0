"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is cut into short blocks,
each block is compressed with every dictionary, and the language with the smallest sum wins.
The relative lead over the runner-up is the margin; a narrow one rejects the text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns

UNKNOWN = "und"
#: The sample that dictionaries are made from: so many texts of a language, and so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 1024
#: Bytes compressed at once. In longer runs a text explains itself and the dictionary counts for less.
BLOCK = 2048
LEVEL = 6
#: Texts whose margin is below this are rejected.
MIN_MARGIN = 0.01

_NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw sample text by language, the most common language first."""

    samples: tuple[tuple[str, bytes], ...]


def _letters(text: str) -> bytes:
    """Lower-case words with single blanks between them."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageDictionaries:
    """Dictionaries from a bounded sample of labelled texts.

    Of each language, the ``SAMPLE_TEXTS`` different texts with the smallest hashes are taken, and the first
    ``SAMPLE_CHARS`` characters of each.  Rows without text or label are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("piece"), F.xxhash64(text_col).alias("order")
    )
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    # Copies count once: they are numbered by the hash of their piece, and only the pieces that are taken are read.
    rows = rows.withColumn("key", F.xxhash64("piece"))
    numbered = rows.groupBy("lang", "key").agg(F.min("order").alias("order")).withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "key")))
    taken = F.broadcast(numbered.where(F.col("n") <= SAMPLE_TEXTS).select("lang", "key"))  # a few rows for each language
    pieces: dict[str, set[str]] = {r["lang"]: set() for r in common}
    for r in rows.join(taken, ["lang", "key"]).groupBy("lang", "key").agg(F.min("piece").alias("piece")).collect():
        pieces[r["lang"]].add(r["piece"])
    return LanguageDictionaries(tuple((lang, b"\n".join(sorted(map(_letters, p)))) for lang, p in pieces.items()))


@lru_cache(maxsize=2)
def _compressors(dictionaries: LanguageDictionaries) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, sample in dictionaries.samples:
        data = zstandard.ZstdCompressionDict(sample or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)))
    return out


def identify(text: str, dictionaries: LanguageDictionaries) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether the margin is wide enough to accept it."""
    if not dictionaries.samples or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    raw = _letters(text)
    sizes = []
    for lang, compressor in _compressors(dictionaries):
        sizes.append((sum(len(compressor.compress(raw[i : i + BLOCK])) for i in range(0, len(raw), BLOCK)), lang))
    best, lang = min(sizes, key=lambda s: s[0])
    others = [size for size, other in sizes if other != lang]
    margin = (min(others) - best) / min(others) if others else 1.0
    return lang, 1 - 0.5 * math.exp(-30 * margin), margin >= MIN_MARGIN


def add_language(df: DataFrame, dictionaries: LanguageDictionaries, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score", accepted_col: str = "accepted") -> DataFrame:
    """Adds the language of each whole text, its score and whether it is accepted.

    A text that is null, empty or without letters gets ``und``, score 0 and is not accepted.
    Equal sizes go to the language that is more common in the labelled rows.
    """

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        lang, score, accepted = zip(*(identify(t, dictionaries) for t in texts), strict=True)
        return {lang_col: pa.array(lang, pa.string()), score_col: pa.array(score, pa.float64()), accepted_col: pa.array(accepted, pa.bool_())}

    fields = [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType()), T.StructField(accepted_col, T.BooleanType())]
    return add_text_columns(df, text_col, fields, compute)
