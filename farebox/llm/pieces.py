"""SentencePiece BPE encoding and decoding with merge rounds over flat numpy arrays.

A text becomes symbols, one per character.  In each round every word merges its best-ranked
neighbouring pair, all words at once, and the arrays are compacted, until no pair is left.
Words are encoded once per Python worker and then looked up, since texts repeat their words.

Ids and decoded texts equal those of the ``sentencepiece`` library for BPE models with byte
fallback and the identity normaliser, without begin and end ids.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.llm.common import add_text_columns
from farebox.llm.word_table import WordTable

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """The tables of one model file, and a growing table of encoded words."""

    def __init__(self, model_file: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model_file)
        spec, kinds = proto.normalizer_spec, pb.ModelProto.SentencePiece
        plain = spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
        if proto.trainer_spec.model_type != pb.TrainerSpec.BPE or spec.precompiled_charsmap or not plain:
            raise ValueError("only BPE models with the identity normaliser and a leading space are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.size = len(proto.pieces)
        self.bytes_id = np.zeros(256, np.int32)
        self.text_of: list[bytes] = []
        ids, scores = {}, np.full(self.size, -np.inf)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes_id[int(p.piece[3:5], 16)] = i
                self.text_of.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kinds.NORMAL:
                ids[p.piece], scores[i] = i, p.score
                self.text_of.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.text_of.append(" ⁇ ".encode() if p.type == kinds.UNKNOWN else b"")
        self._pairs(ids, scores)
        self.barrier = re.compile(self._words_pattern(ids))
        self.words = WordTable(self.merge)

    def _pairs(self, ids: dict[str, int], scores: np.ndarray) -> None:
        """Every split of a piece into two symbols, sorted by the key of the pair."""
        symbols = dict(ids)
        for piece in ids:
            for c in piece:  # a character of a piece need not be a piece itself
                symbols.setdefault(c, self.size + len(symbols) - len(ids))
        self.chars = np.full(0x110000, -1, np.int32)
        self.extra = np.zeros(len(symbols) - len(ids), np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.chars[ord(s)] = i
                if i >= self.size:
                    self.extra[i - self.size] = ord(s)
        self.first_unknown = self.size + len(self.extra)
        splits = [
            (symbols[p[:k]], symbols[p[k:]], i)
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        left, right, merged = np.array(splits, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.keys, self.merged = (left << 32 | right)[order], merged[order].astype(np.int32)
        values, rank, count = np.unique(-scores, return_inverse=True, return_counts=True)
        self.rank = rank.astype(np.int32)
        # All occurrences of a pair may merge at once if no pair with the merged symbol comes
        # before it or shares its rank; otherwise only the leftmost one does.
        self.at_once = np.append(count[rank] == 1, np.zeros(len(self.extra), bool))
        ranks = np.append(self.rank, np.full(len(self.extra), -1, np.int32))
        for part in (left, right):
            self.at_once[part[ranks[merged] <= ranks[part]]] = False

    def _words_pattern(self, ids: dict[str, int]) -> str:
        """Cuts that no piece crosses: before a space after another character, and at line ends."""
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            return r"(?s).+"
        line = "" if any("\n" in p for p in ids if len(p) > 1) else "\n"
        return f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (f"|{line}" if line else "")

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged piece of each pair, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sym = self.chars[code]
        sym = np.where(sym < 0, self.first_unknown + code, sym)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        to = np.full(len(sym), -1, np.int32)  # what a symbol and the next one of its word merge into
        inside = np.flatnonzero(word[:-1] == word[1:])
        to[inside] = self._look_up(sym[inside], sym[inside + 1])
        done_word, done_sym = [], []
        while len(sym):
            rank = np.where(to >= 0, self.rank[to], NO_PAIR)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(word))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == NO_PAIR, lengths)
            if over.any():  # finished words leave the arrays
                done_word.append(word[over])
                done_sym.append(sym[over])
                sym, word, to, rank = (x[~over] for x in (sym, word, to, rank))
                lengths, best = lengths[best != NO_PAIR], best[best != NO_PAIR]
                if not len(sym):
                    break
            at = np.flatnonzero(rank == np.repeat(best, lengths))
            leftmost = np.diff(word[at], prepend=-1) != 0
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            run = np.maximum(run, np.maximum.accumulate(np.where(leftmost, np.arange(len(at)), 0)))
            at = at[leftmost | self.at_once[to[at]] & ((np.arange(len(at)) - run) % 2 == 0)]
            sym[at] = to[at]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            sym, word, to = sym[keep], word[keep], to[keep]
            for i in (at, at[at > 0] - 1):
                i = i[i < len(sym)]
                next_one = np.minimum(i + 1, len(sym) - 1)
                same = (word[i] == word[next_one]) & (next_one > i)
                to[i] = np.where(same, self._look_up(sym[i], sym[next_one]), -1)
        word, sym = np.concatenate(done_word or [word]), np.concatenate(done_sym or [sym])
        order = np.argsort(word, kind="stable")
        return self._with_bytes(sym[order], word[order], len(words))

    def _with_bytes(self, sym: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(sym >= self.size)
        if len(odd):
            known = sym[odd] < self.first_unknown
            code = sym[odd].astype(np.int64) - self.first_unknown
            code[known] = self.extra[sym[odd[known]] - self.size]
            each = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            spread = np.ones(len(sym), np.int64)
            spread[odd] = each
            raw = np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)
            is_byte = np.repeat(sym >= self.size, spread)
            sym, word = np.repeat(sym, spread), np.repeat(word, spread)
            sym[is_byte] = self.bytes_id[raw]
        return sym.astype(np.int32), np.bincount(word, minlength=n)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        return self.words.ids([self.barrier.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD, one each."""
        raw = b"".join([self.text_of[i] for i in ids])
        raw = raw.removeprefix(b" ")
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _decode_broken(raw)


def _decode_broken(raw: bytes) -> str:
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as e:
            out += [raw[at : at + e.start].decode(), "�"]
            at += e.start + 1
    return "".join(out)


_MODELS: dict[bytes, PieceModel] = {}


def piece_model(model_file: bytes) -> PieceModel:
    """The model, built once per Python worker."""
    key = hashlib.sha256(model_file).digest()
    if key not in _MODELS:
        _MODELS[key] = PieceModel(model_file)
    return _MODELS[key]


def encode_texts(df: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """Adds the piece ids of each text and, if ``decoded_col`` is given, the text decoded from them.

    All other columns stay; columns already named like the new ones are replaced.  A null text
    counts as empty and has no ids.  The model file is read where the job is started.
    """
    with open(model_path, "rb") as f:
        model_file = f.read()

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        model = piece_model(model_file)
        ids, counts = model.encode(texts)
        offsets = np.append(0, np.cumsum(counts))
        new = {ids_col: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))}
        if decoded_col:
            new[decoded_col] = pa.array([model.decode(ids[a:b].tolist()) for a, b in pairwise(offsets)], pa.string())
        return new

    fields = [T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded_col, T.StringType())] if decoded_col else []
    return add_text_columns(df, text_col, fields, compute)
