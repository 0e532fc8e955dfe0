"""Chat formatting in windows of a token budget.

A turn is written as ``<s>role``, its text and ``</s>``.  Control strings inside texts get a
backslash, and one more if they have some already, so that every text can be read back exactly.

Running sums of the turns' tokens choose the windows: each begins with the system turn and some
history that is repeated, and goes on with new turns as far as the budget allows.  Only assistant
texts count in the loss, and only in the window where they are new.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET, HISTORY = 2048, 512

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.DOTALL)
_WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
WINDOW_COLUMNS = "conv_id long, window long, text string, repeated long, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> str:
    return f"<s>{quote(role, safe=' ')}\n{escape(text)}</s>\n"


def rough_tokens(text: str) -> int:
    """Tokens of a text at four bytes each, for use without a tokenizer; windows can then exceed their budget."""
    return len(text.encode()) // 4 + 1


@lru_cache(maxsize=1)
def _pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def piece_counter(model_path: str) -> Callable[[str], int]:
    """Counts the tokens of a text by a SentencePiece model."""
    with open(model_path, "rb") as f:
        model = f.read()
    return lambda text: len(_pieces(model).encode(text, num_threads=1))


def windows(turns: Iterable[tuple[str, str]], budget: int = BUDGET, history: int = HISTORY, count: Callable[[str], int] = rough_tokens) -> Iterator[dict]:
    """Windows of one conversation; only the turns of the current one are held.

    A turn that doesn't fit into the budget gets a window without history.
    """
    system: list[tuple[str, str]] = []
    held: list[tuple[str, str]] = []  # history, then new turns
    sums, new, fixed = [0], 0, 0  # running token sums of ``held``, number of its first new turn, tokens of the system turn
    number = 0

    def window() -> dict:
        text, loss = "".join(t for _, t in system), []
        for i, (role, turn) in enumerate(held):
            if role == "assistant" and i >= new:
                loss.append({"start": len(text) + turn.index("\n") + 1, "end": len(text) + len(turn) - len("</s>\n")})
            text += turn
        return {"window": number, "text": text, "repeated": new + (len(system) if number else 0), "loss": loss}

    for place, (role, text) in enumerate(turns):
        turn = format_turn(role, text)
        size = count(turn)
        if len(held) > new and fixed + sums[-1] - sums[0] + size > budget:
            yield window()
            number += 1
            # The earliest turn from which history and the next turn fit.
            first = bisect_left(sums, sums[-1] - max(0, min(history, budget - fixed - size)))
            held, sums = held[first:], sums[first:]
            new = len(held)
        if role == "system" and place == 0:
            system, fixed = [(role, turn)], size
            continue
        held.append((role, turn))
        sums.append(sums[-1] + size)
    if system or held:
        yield window()


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, count: Callable[[str], int] = rough_tokens) -> DataFrame:
    """Windows of all conversations, from columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``count`` gives the tokens of a formatted turn, as ``piece_counter`` does for the tokenizer of a model.

    Turns are in the order of their number, those without one last, and those with equal numbers by role and text.  A null
    role or text counts as empty; rows with a null conversation id form one conversation.  Each
    window says how many of its first turns an earlier one has, and which characters count in the loss.
    """

    def run(batches):
        rows = (r for batch in batches for r in batch.to_pylist())
        out = []
        for conv, own in groupby(rows, key=lambda r: r["conv_id"]):
            for w in windows(((r["role"], r["text"]) for r in own), budget, history, count):
                out.append({"conv_id": conv, **w})
                if len(out) == 500:
                    yield pa.RecordBatch.from_pylist(out, _WINDOW)
                    out = []
        yield pa.RecordBatch.from_pylist(out, _WINDOW)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text").mapInArrow(run, WINDOW_COLUMNS)


def read_turns(window: dict) -> list[tuple[str, str]]:
    """Role and text of the turns that are new in a window."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(window["text"])[window["repeated"] :]]


def summarise_chats(formatted: DataFrame) -> DataFrame:
    """Reads all windows back: turns, characters and digests of each conversation and of its loss text."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        rows, out = (r for batch in batches for r in batch.to_pylist()), []
        for conv, own in groupby(rows, key=lambda r: r["conv_id"]):
            n_turns = loss_chars = formatted = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for w in own:
                formatted += len(w["text"])
                for role, text in read_turns(w):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    text = unescape(w["text"][span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            out.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], columns)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
