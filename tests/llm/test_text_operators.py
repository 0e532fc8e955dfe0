"""Operators that add columns to single texts."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece

from corpus_rows import no_documents, odd_documents, sentence
from farebox.llm import contamination
from farebox.llm.contamination import find_contamination
from farebox.llm.fingerprints import BITS, add_fingerprint, fingerprints, group_near_fingerprints
from farebox.llm.languages import add_language, fit_dictionaries
from farebox.llm.licences import add_licence_notices, find_notices
from farebox.llm.pieces import PieceModel, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library():
    with open(MODEL, "rb") as f:
        raw = f.read()
    ours, library, rng = PieceModel(raw), sentencepiece.SentencePieceProcessor(model_proto=raw), random.Random(4)
    texts = ["", " ", "a  b   ", "=====" * 40, "<s> </s> <0x41>", "日本😀 ▁x", "ab" * 500 + " " * 99]
    texts += ["".join(rng.choice("abcde  nti gher\n=.▁é😀") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    ids, counts = ours.encode(texts)
    start = 0
    for text, n in zip(texts, counts, strict=True):
        own, start = ids[start : start + n].tolist(), start + n
        assert own == library.encode(text)
        assert ours.decode(own) == library.decode(own)


def test_piece_columns_of_odd_documents(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = encode_texts(odd_documents(spark), MODEL, ids_col="n_bytes", decoded_col="decoded").collect()
    assert len(found) == 11 and {r["bands"] for r in found} == {"kept"}
    assert all(r["n_bytes"] == library.encode(r["text"] or "") for r in found)
    assert encode_texts(no_documents(spark), MODEL).count() == 0


def test_languages_of_held_out_texts(spark):
    rows = [(sentence(k, 60, lang), lang) for k in range(60) for lang in ("en", "fr")]
    model = fit_dictionaries(spark.createDataFrame([*rows[:80], (None, "en"), ("text", None)], "text string, lang string"))
    found = add_language(spark.createDataFrame(rows[80:], "text string, lang string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] and 0 <= r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in add_language(odd_documents(spark), model).collect()}
    assert [odd[i] for i in (2, 3, 9)] == ["und"] * 3
    nothing = fit_dictionaries(no_documents(spark))
    assert {r["lang_pred"] for r in add_language(odd_documents(spark), nothing).collect()} == {"und"}


def test_narrow_margins_are_rejected_at_any_length(spark):
    """Made-up texts of two languages; the odd ones are in neither."""
    rows = [(sentence(k, 60, lang), lang) for k in range(40) for lang in ("en", "fr")]
    model = fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    texts = [("42 zz",), ("qzk",), ("jkx vwb " * 300,), (sentence(90, 8),), (sentence(91, 400, "fr"),)]
    found = {r["text"]: r["accepted"] for r in add_language(spark.createDataFrame(texts, "text string"), model).collect()}
    assert [found[t] for t, in texts] == [False, False, False, True, True]


def test_copies_do_not_fill_the_sample_of_a_language(spark):
    texts = [sentence(k, 20) for k in range(10)]
    labelled = spark.createDataFrame([(t, "en") for t in texts for _ in range(70)], "text string, lang string")
    (_, sample), = fit_dictionaries(labelled).samples
    assert sorted(sample.decode().split("\n")) == sorted(texts)


def test_contamination_counts_words_and_maps_spans(spark):
    item = " ".join(f"w{k}" for k in range(20))
    items = spark.createDataFrame([(1, item), (2, "Short One"), (2, "short one"), (3, None), (None, "!!")], "item_id int, text string")
    texts = ["é, " + item.upper().replace(" ", " - "), "a short-one b", "one short", " ".join(item.split()[:12]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_contamination(docs, items).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"], found[i]["contaminated"]) for i in range(5)] == [
        (21, 20, ["1"], True), (4, 2, ["2"], True), (2, 0, [], False), (12, 0, [], False), (0, 0, [], False),
    ]
    assert [texts[1][s["start"] : s["end"]] for s in found[1]["hit_spans"]] == ["short-one"]
    assert texts[0][found[0]["hit_spans"][0]["start"] :].startswith("W0 - W1")
    assert find_contamination(odd_documents(spark), items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("item_bytes", [16_000_000, 500])
def test_contamination_equals_a_search_for_every_window(spark, monkeypatch, item_bytes):
    """Made-up texts of few words, so that windows overlap; the items fill one automaton or many."""
    monkeypatch.setattr(contamination, "ITEM_BYTES", item_bytes)
    rng = random.Random(6)

    def made(words: int) -> str:
        return "".join(rng.choice(["a", "B", "é", "c3"]) + rng.choice([" ", ", ", "\n"]) for _ in range(words))

    def words(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    items = [(k, made(rng.choice([0, 3, 5, 13, 20]))) for k in range(40)]
    docs = [(k, made(rng.randint(0, 60)) + rng.choice(items)[1] + made(rng.randint(0, 60))) for k in range(60)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        own, hit, ids = words(r["text"]), set(), set()
        for item, text in items:
            w = words(text)
            size = min(13, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(own), len(hit), sorted(ids))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_fingerprints_follow_edits(spark):
    text = sentence(5, 400)
    changed = text[:500] + "xyz" + text[504:]
    rows = fingerprints([text, changed, sentence(6, 400), "", text])
    differ = [sum(bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") for a, b in zip(rows[0], r, strict=True)) for r in rows]
    assert differ[0] == differ[4] == 0 and differ[1] < BITS / 10 and differ[2] > BITS / 3 and not rows[3].any()
    signed = add_fingerprint(spark.createDataFrame(enumerate([text, changed, sentence(6, 400), text]), "doc_id long, text string"))
    groups = dict(tuple(r) for r in group_near_fingerprints(signed).collect())
    assert groups[0] == groups[3] == 0 and groups[2] == 2
    assert add_fingerprint(odd_documents(spark)).count() == 11


@pytest.mark.parametrize(
    "text, licence",
    [
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("words\nThis work is licensed under the GNU General Public License, version 3.\nwords", "GPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("A licence to drive, and permission to park.", None),
        ("", None),
    ],
)
def test_licence_notices(text, licence):
    found = find_notices(text)
    assert [n["licence"] for n in found] == ([licence] if licence else [])
    assert all("icensed" in text[n["start"] : n["end"]] and n["other_words"] == 0 for n in found)


@pytest.mark.parametrize(
    "text, licence",
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated files", "MIT"),
        (" * Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted", "ISC"),
        ("// Use of this source code is governed by a BSD-style\n// license that can be found in a file", "BSD-3-Clause"),
        (" * under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License", "GPL-2.0"),
    ],
)
def test_notices_run_over_line_ends(text, licence):
    assert [n["licence"] for n in find_notices(text)] == [licence]


def test_text_around_a_notice_does_not_matter():
    prose = sentence(8, 200)
    assert [n["licence"] for n in find_notices(f"{prose} licensed under CC BY 4.0 {prose}")] == ["CC-BY-4.0"]


def test_all_notices_of_a_line_are_found():
    text = "Code is licensed under the MIT License, text is licensed under CC BY 4.0"
    found = [(n["licence"], text[n["start"] : n["end"]]) for n in find_notices(text)]
    assert found == [("MIT", "licensed under the MIT License"), ("CC-BY-4.0", "licensed under CC BY 4.0")]


def test_licences_of_odd_documents(spark):
    assert all(r["notices"] == [] for r in add_licence_notices(odd_documents(spark)).collect())
