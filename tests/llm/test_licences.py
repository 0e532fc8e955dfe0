"""Whole licence texts and notices, wrapped, reworded and placed in long texts."""

from __future__ import annotations

import random
import textwrap

import pytest

from farebox.llm.licence_texts import TEXTS
from farebox.llm.licences import _CUE, find_notices

from corpus_rows import sentence

ALL = [(licence, text) for licence, texts in TEXTS.items() for text in texts]


def names(text):
    return [n["licence"] for n in find_notices(text)]


@pytest.mark.parametrize("licence, text", ALL)
def test_each_text_is_found_in_a_long_comment(licence, text):
    assert _CUE.search(text)
    comment = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 60))
    for before, after in ((0, 0), (700, 900)):
        found = find_notices(f"{sentence(1, before)}\n{comment}\n{sentence(2, after)}")
        assert [(n["licence"], n["other_words"], n["missing_words"]) for n in found] == [(licence, 0, 0)]


@pytest.mark.parametrize("licence", ["MIT", "BSD-3-Clause", "BSD-2-Clause", "ISC", "Zlib"])
def test_small_changes_are_counted(licence):
    words = TEXTS[licence][0].split()
    del words[next(i for i in range(60, 80) if words[i].isalpha())]
    words[90:90] = ["really", "indeed"]
    found = find_notices(" ".join(words))
    assert [(n["licence"], n["other_words"], n["missing_words"]) for n in found] == [(licence, 2, 1)]


def test_other_versions_and_names_do_not_count():
    assert names("licensed under the GNU General Public License, version 1") == []
    assert names(TEXTS["GPL-3.0"][0].replace("version 3", "version 9")) == []
    assert names("licensed under the GNU Library General Public License, version 2") == []


def test_all_of_many_notices_are_found():
    rng = random.Random(5)
    short = [(licence, text) for licence, text in ALL if len(text) < 90]
    chosen = [rng.choice(short) for _ in range(300)]
    text = " ".join(f"{t}. {sentence(i, rng.choice([1, 3, 40]))}" for i, (_, t) in enumerate(chosen))
    assert names(text) == [licence for licence, _ in chosen]
