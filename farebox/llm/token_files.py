"""Token ids in files of directly addressable codes.

An id is cut into bytes, the lowest first.  Level 0 holds the lowest byte of every id, level 1 the
next byte of those ids that have one, and so on.  A bitmap for each level says which ids go on, and
a directory of ranks says how many did before each run of 512.  So any token is found with one
look at each level, without decoding a block.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import add_ordered_blocks, block_count, text_chunks
from farebox.llm.files import open_folder, write_file
from farebox.llm.word_table import WordTable

RANK_BITS = 512
BLOCK_CHARS = 8_000_000
NO_ID = -(1 << 63)


def encode_levels(ids: np.ndarray) -> list[tuple[str, np.ndarray]]:
    """Named arrays: ``level``, ``more`` and ``rank`` with the number of each level."""
    rest, out = ids.astype(np.uint32), []
    for level in range(4):
        more = rest > 0xFF
        padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, bool)
        padded[: len(rest)] = more
        ranks = np.append(0, np.cumsum(padded.reshape(-1, RANK_BITS).sum(axis=1))).astype(np.uint32)
        out += [(f"level{level}", rest.astype(np.uint8)), (f"more{level}", np.packbits(padded)), (f"rank{level}", ranks)]
        rest = rest[more] >> 8
        if not len(rest):
            break
    return out


def file_parts(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """Head length, head with the place of each array, arrays."""
    arrays = [("doc_ids", doc_ids.astype("<i8")), ("ends", np.cumsum(counts).astype("<i8")), *encode_levels(ids)]
    places, at = {}, 0
    for name, a in arrays:
        places[name] = [at, a.nbytes, a.dtype.str]
        at += a.nbytes
    head = json.dumps(places).encode()
    return [len(head).to_bytes(8, "little"), head, *(a.tobytes() for _, a in arrays)]


class TokenFile:
    """Reads single tokens or runs of them with range reads."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = int.from_bytes(self.file.read_at(8, 0), "little")
        self.places, self.base = json.loads(self.file.read_at(size, 8)), 8 + size
        self.doc_ids, self.ends = self._read("doc_ids"), self._read("ends")

    def _read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        at, size, kind = self.places[name]
        width = np.dtype(kind).itemsize
        stop = size // width if stop is None else stop
        return np.frombuffer(self.file.read_at((stop - start) * width, self.base + at + start * width), kind)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` of the file."""
        out = np.zeros(stop - start, np.uint32)
        places, level = np.arange(stop - start), 0
        while start < stop:
            out[places] |= self._read(f"level{level}", start, stop).astype(np.uint32) << np.uint32(8 * level)
            run = start // RANK_BITS
            bits = np.unpackbits(self._read(f"more{level}", run * RANK_BITS // 8, -(-stop // 8)))
            more = bits[start - run * RANK_BITS : stop - run * RANK_BITS] == 1
            before = int(self._read(f"rank{level}", run, run + 1)[0] + bits[: start - run * RANK_BITS].sum())
            places, start, stop, level = places[more], before, before + int(more.sum()), level + 1
        return out


#: Words that are encoded in one go.
WORDS_AT_ONCE = 400


#: ASCII punctuation at the end of a word, right behind a letter or digit; a small \u0130 ends in a mark.
_TAIL = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W_\u0130].)[!-/:-@\[-`{-~]*$", re.MULTILINE)


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> WordTable:
    """Words between blanks are encoded alone, which the tokenizer does, too, as it drops white space.

    It also parts letters from punctuation, so a word is encoded once for all marks that follow it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    marks = [(t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.array([i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)], np.int32)

    def ids_of(words: list[str], after: str) -> np.ndarray:
        """Ids of many words, each with ``after`` behind it."""
        texts = ["".join([w + after for w in words[k : k + WORDS_AT_ONCE]]) for k in range(0, len(words), WORDS_AT_ONCE)]
        return np.fromiter(chain.from_iterable(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), np.int32)

    def encode_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Each word of letters has one id at least that ends a word; None if one has more."""
        ids = ids_of(words, " ")
        ends = np.flatnonzero(np.isin(ids, last, kind="table"))
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else None

    def encode_any(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if marks and not any(min(marks)[0] in w for w in words):
            mark, mark_id = min(marks)
            ids = ids_of(words, mark)
            ends = np.flatnonzero(ids == mark_id)
            if len(ends) == len(words):
                return ids[ids != mark_id], np.diff(ends, prepend=-1) - 1
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        some = list(compress(words, letters))
        found = encode_letters(some) if suffix and some else None
        if found is None:
            return encode_any(words)
        rest = encode_any(list(compress(words, ~letters)))
        counts = np.zeros(len(words), np.int64)
        counts[letters], counts[~letters] = found[1], rest[1]
        ids, from_letters = np.zeros(int(counts.sum()), np.int32), np.repeat(letters, counts)
        ids[from_letters], ids[~from_letters] = found[0], rest[0]
        return ids, counts

    parts = WordTable(encode)

    def encode_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "\n".join(words)
        if not any(mark in joined for mark, _ in marks):
            joined = _TAIL.sub(r" \g<0>", joined)
        return parts.ids_between_blanks(joined.split("\n"))

    return WordTable(encode_parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes all texts and writes their ids in ascending order of documents.

    The tokenizer must drop white space and part letters and digits from punctuation.

    ``end_id`` follows each document.  A null text counts as empty, and a null id comes first.
    Each file holds a range of ids; ``folder/files`` lists them with the number of tokens before each.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = f.read()
    tokens_folder = f"{folder}/tokens"

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        texts, ids, counts = table.column("text").to_pylist(), [], []
        for part in text_chunks(texts):
            found, n = _tokenizer(model).ids_between_blanks([t.replace("\n", " ") for t in texts[part]])
            ids.append(np.insert(found, np.cumsum(n), end_id))
            counts.append(n + 1)
        name = f"{table.column('block')[0].as_py():08d}.tokens"
        write_file(tokens_folder, name, file_parts(table.column("id").to_numpy(), np.concatenate(counts), np.concatenate(ids)))
        return pa.table({"file": [name], "n_tokens": pa.array([sum(int(n.sum()) for n in counts)], pa.int64())})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = add_ordered_blocks(rows, "id", block_count(rows, F.length("text"), BLOCK_CHARS))
    start, listed = 0, []
    for r in sorted(blocks.groupBy("block").applyInArrow(write, "file string, n_tokens long").collect()):  # one row for each file
        listed.append((r["file"], start, r["n_tokens"]))
        start += r["n_tokens"]
    docs.sparkSession.createDataFrame(listed, "file string, start long, n_tokens long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, the number of tokens before it, and ``tokens``.

    The tokens are binary, four bytes each, the lowest first.
    """
    tokens_folder = f"{folder}/tokens"

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                f = TokenFile(tokens_folder, row["file"])
                starts = np.append(0, f.ends[:-1])
                for a in range(0, len(starts), 256):
                    some, ends = starts[a : a + 256], f.ends[a : a + 256]
                    ids = f.tokens(int(some[0]), int(ends[-1])).astype("<u4")
                    texts = [ids[x - some[0] : y - some[0]].tobytes() for x, y in zip(some, ends, strict=True)]
                    yield pa.RecordBatch.from_pydict({"id": pa.array(f.doc_ids[a : a + 256]), "start": pa.array(some + row["start"]), "tokens": pa.array(texts, pa.binary())})

    files = spark.read.parquet(f"{folder}/files")
    found = files.repartition(max(1, files.count()), "file").mapInArrow(read, "id long, start long, tokens binary")
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start", "tokens")
