"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from corpus_rows import no_documents, odd_documents
from farebox.llm import spellings
from farebox.llm.spellings import count_words, group_spellings, near_words, one_letter_apart


def apart(a: str, b: str) -> int:
    """Edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def made_up_words(seed: int) -> list[str]:
    """Common words, rarer slips of them and slips of those, with letters from both groups of the alphabet."""
    rng, out = random.Random(seed), []
    for _ in range(25):
        word = "".join(rng.choice("abcnoyé") for _ in range(rng.randint(6, 9)))
        for times in (200, 20, 2, 2):
            out += [word] * times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "z", "ab"]) + word[at + 1 :]
    return out


def test_one_letter_apart():
    rng = random.Random(1)
    for _ in range(5000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 6))) for _ in range(2))
        assert one_letter_apart(a, b) == (apart(a, b) == 1)


def test_near_words_of_any_length():
    rng, words = random.Random(5), set()
    while len(words) < 400:
        word = "".join(rng.choice("ab\u00e9") for _ in range(rng.choice([1, 2, 7, 31, 32, 33, 90])))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + rng.choice(["c", "aa"]) + word[at + 1 :]}
    latin, every = [w.encode("latin-1") for w in sorted(words)], np.arange(len(words))
    found = set(zip(*(x.tolist() for x in near_words(latin, every, every)), strict=True))
    assert found == {(i, j) for i, a in enumerate(sorted(words)) for j, b in enumerate(sorted(words)) if abs(len(a) - len(b)) < 2 and apart(a, b) == 1}


@pytest.mark.parametrize("block", [150_000, 5])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block)
    words = made_up_words(3)
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if apart(v, w) == 1] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    rows = spark.createDataFrame([(" ".join(words[k::9]).replace("a", "A"),) for k in range(9)], "text string")
    found = {r["word"]: r for r in group_spellings(rows).collect()}
    assert found.keys() == n.keys() and any(form.get(v) for v in form.values())
    for w, r in found.items():
        root = w
        while root in form:
            root = form[root]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root)


def test_words_of_odd_documents(spark):
    found = {r["word"]: r["n"] for r in count_words(odd_documents(spark)).collect()}
    assert found["x" * 5000] == 1 and all(len(w) >= 7 for w in found)
    assert group_spellings(odd_documents(spark)).where("n < 2").isEmpty()
    assert group_spellings(no_documents(spark)).count() == 0
    texts = spark.createDataFrame([("ÉCOLIER Écolier, ecolier3ecolier_ecolier",)], "text string")
    assert {(r["word"], r["n"]) for r in count_words(texts).collect()} == {("Écolier", 2), ("ecolier", 3)}
