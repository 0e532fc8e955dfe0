"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

from corpus_rows import no_documents, odd_documents
from farebox.llm.periodic import add_periodic_runs, find_runs, lyndon_words, summarise_runs


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(3) for _ in range(rng.randint(0, 40))]
    loop, at = [rng.randrange(4) for _ in range(rng.randint(1, 7))], rng.randint(0, len(words))
    return words[:at] + loop * rng.randint(0, 7) + loop[: rng.randint(0, len(loop))] + words[at:]


def test_lyndon_words_are_smaller_than_their_rests():
    rng = random.Random(1)
    for _ in range(500):
        words = random_words(rng) or [0]
        expected = []
        for i in range(len(words)):
            j = i + 1
            while j < len(words) and words[i:] < words[j:]:
                j += 1
            expected.append(j - i)
        assert lyndon_words(words)[0].tolist() == expected


def test_runs_equal_those_by_trial(spark):
    rng = random.Random(2)
    cases = [random_words(rng) for _ in range(1500)]
    assert [find_runs(c) if c else [] for c in cases] == [runs_by_trial(c) for c in cases]
    # Whole texts of one table, so that stretches of many texts lie next to each other.
    rows = spark.createDataFrame([(k, " \n".join(map(str, c))) for k, c in enumerate(cases)], "doc_id long, text string")
    for r in add_periodic_runs(rows).collect():
        words = cases[r["doc_id"]]
        runs = runs_by_trial(words)
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(str(w) for i, w in enumerate(words) if i not in dropped)


def test_run_with_most_repeats(spark):
    text = "a b " * 5 + "x " * 7 + "y " * 7 + "end"
    rows = {r["doc_id"]: r for r in summarise_runs(spark.createDataFrame([(1, text), (2, None), (3, "a b c")], "doc_id long, text string")).collect()}
    assert [rows[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 10, 7, 1, 7000]
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,10,2\n10,7,1\n17,7,1\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b x y end").hexdigest()
    assert rows[2]["n_runs"] == 0 and rows[2]["start"] is None and rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_odd_documents_keep_their_other_columns(spark):
    found = add_periodic_runs(odd_documents(spark), runs_col="bands", collapsed_col="lang").collect()
    assert len(found) == 11 and {r["n_bytes"] for r in found} == {7}
    assert all(r["lang"].encode() == b" ".join((r["text"] or "").encode().split()) for r in found)
    assert add_periodic_runs(no_documents(spark)).count() == 0
