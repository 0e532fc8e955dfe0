"""Operators that compare documents or write files."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import no_documents, odd_documents, sentence
from farebox.llm import repeats, token_files
from farebox.llm.archives import CaptureIndex, read_archives, write_archives
from farebox.llm.chats import escape, format_chats, piece_counter, read_turns, summarise_chats, unescape, windows
from farebox.llm.groups import link_groups
from farebox.llm.near_duplicates import group_near_duplicates
from farebox.llm.repeats import remove_repeats
from farebox.llm.suffixes import eight_bytes, join_texts, suffix_array
from farebox.llm.token_files import TokenFile, encode_levels, read_token_files, write_token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_suffix_array_is_sorted():
    rng = random.Random(3)
    for _ in range(300):
        texts = [bytes(rng.choice(b"aab\x00\xf4") for _ in range(rng.choice([0, 1, 5, 30, 90]))) for _ in range(rng.randint(1, 8))]
        codes, left = join_texts(texts)
        found = [bytes(codes[i : i + left[i]]) for i in suffix_array(codes, left, eight_bytes(codes))]
        assert found == sorted(bytes(codes[i : i + left[i]]) for i in range(len(codes)))


def _without_repeats(rows):
    """Kept bytes by a look at every window."""
    owners, out = {}, []
    for i, text in rows:
        for k in range(len(text) - 49):
            owners[text[k : k + 50]] = min(owners.get(text[k : k + 50], i), i)
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if owners[text[k : k + 50]] < i:
                gone[k : k + 50] = True
        out.append((i, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(out)


def test_repeated_passages_go_from_later_documents(spark):
    rng, passages = random.Random(8), [sentence(k, 12, "fr") for k in range(6)]
    rows = [(i, " ".join(rng.choice(passages)[: rng.choice([49, 50, 51, 200])] + rng.choice("abé") for _ in range(rng.randint(0, 5)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeats(docs).collect())
    assert found == _without_repeats([(i, t.encode()) for i, t in rows])
    for r in remove_repeats(docs, whole_characters=True).collect():
        bytes(r["kept"]).decode()


@pytest.mark.parametrize("block", [64_000_000, 700])
def test_nothing_repeats(spark, monkeypatch, block):
    """Short texts only, then long ones without a common passage, then copies in some blocks alone."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    short, long = ["tiny", "", "also tiny"], [sentence(k, 40) for k in range(6)]
    for texts in (short, short + long, short + long + short * 3 + [long[5]]):
        found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        assert sorted(found.items()) == _without_repeats([(i, t.encode()) for i, t in enumerate(texts)])


def test_repeats_in_odd_documents(spark):
    docs = odd_documents(spark)
    rows = [(-1 if r["doc_id"] is None else r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    found = remove_repeats(docs).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], bytes(r["kept"])) for r in found) == _without_repeats(rows)
    assert {r["bands"] for r in found} == {"kept"}
    assert remove_repeats(no_documents(spark)).count() == 0


def test_near_duplicates_form_groups(spark):
    text = sentence(1, 300).split()
    near, far = text[:150] + ["changed"] + text[151:], text[:150] + sentence(2, 150).split()
    texts = [" ".join(t) for t in (text, near, far)] + [" ".join(text), "!!", "!!", "", None, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in group_near_duplicates(docs).orderBy("doc_id").collect()] == [
        (0, 0), (1, 0), (2, 2), (3, 0), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8),
    ]
    assert group_near_duplicates(odd_documents(spark)).count() == 11
    assert group_near_duplicates(no_documents(spark)).count() == 0


def test_no_near_duplicate_is_lost_in_a_large_family(spark):
    rng, base = random.Random(4), sentence(1, 400).split()
    texts = []
    for family in range(40):  # each has a changed part of its own, and its members differ a little
        at, changed = rng.randrange(300), sentence(100 + family, rng.randint(30, 60)).split()
        own = base[:at] + changed + base[at + len(changed) :]
        for _ in range(4):
            text = list(own)
            for _ in range(rng.randint(2, 6)):
                text[rng.randrange(400)] = f"x{rng.randrange(10**9)}"
            texts.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(396)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = dict(tuple(r) for r in group_near_duplicates(docs).collect())
    assert len(set(group)) > 5
    assert [found[i] for i in range(len(texts))] == group


def test_links_become_groups(spark):
    chain = [(k, k + 1) for k in range(10, 30)] + [(5, 20), (40, 41), (42, 41), (7, 7)]
    found = dict(tuple(r) for r in link_groups(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {k: 5 for k in range(10, 31)} | {41: 40, 42: 40}


@pytest.mark.parametrize("other", [[], ["a<|startoftext|>b", "<|endoftext|>"]])
def test_words_encoded_together_equal_those_encoded_alone(monkeypatch, other):
    monkeypatch.setattr(token_files, "WORDS_AT_ONCE", 7)
    library, texts = Tokenizer.from_file(WORDS), [[*sentence(k, 30, "fr").split(" "), "", "e\u0301t\u00e9", "\u65e5\u672c\u8a9e", "<|", "|>", "don't", "x" * 300, "end.", "(end).", "5%", "_.", "\u0130~", "\u0958", "e\u0301!", "\t", *other] for k in range(5)]
    with open(WORDS, encoding="utf-8") as f:
        ids, counts = token_files._tokenizer(f.read() + " " * len(other)).ids_between_blanks([" ".join(t) for t in texts])
    expected = [library.encode(" ".join(t), add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_token_files_give_back_every_token(spark, tmp_path):
    docs, folder, library = odd_documents(spark), str(tmp_path / "tokens"), Tokenizer.from_file(WORDS)
    write_token_files(docs, folder, WORDS, end_id=1)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    texts, start = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    for r in found:
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], np.frombuffer(r["tokens"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    name = next(f for f in os.listdir(f"{folder}/tokens") if f.endswith(".tokens"))
    file = TokenFile(f"{folder}/tokens", name)
    every = file.tokens(0, int(file.ends[-1]))
    assert all(file.tokens(k, k + 1)[0] == every[k] for k in range(0, len(every), 37))
    assert len(encode_levels(np.array([1, 300, 70000]))) == 9


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>é</p>" * 200  # made up
    rows = [(1, "http://a.example/x?q=1#top", page), (2, None, page), (3, "http://b.a.example:80/", "small"), (4, "http://a.example/x?q=1", "small"), (5, "bad\nurl", None), (6, "http://a.example/", page)]
    folder = str(tmp_path / "pages")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in read_archives(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
    index = CaptureIndex(spark, folder)
    assert sorted(r["page_id"] for r in index.captures("https://a.example/x?q=1")) == [1, 4]
    assert index.captures("http://none.example/") == []


def test_pages_with_one_id_keep_their_payloads(spark, tmp_path):
    pages = [letter * 2000 for letter in "abc"]  # made up
    rows = [(None, pages[0]), (None, pages[1]), (None, pages[2]), (1, pages[0]), (2, pages[1])]
    folder = str(tmp_path / "pages")
    write_archives(spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://a.example/' url", "html"), folder)
    found = [(r["page_id"] or 0, r["payload_digest"], r["refers_to"] or 0) for r in read_archives(spark, folder).collect()]
    a, b, c = (hashlib.sha1(p.encode()).hexdigest() for p in pages)
    assert sorted(found) == sorted([(0, a, 1), (0, b, 2), (0, c, 0), (1, a, 0), (2, b, 0)])


def test_chat_windows_give_back_every_turn(spark):
    rng = random.Random(1)  # made-up turns with control strings
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "system", "x\ny", ""]), "".join(rng.choice(["a b ", "</s>\n", "<s>", "<\\/s>", "[INST]"]) for _ in range(rng.randint(0, 30)))) for _ in range(rng.randint(0, 12))]
        made = list(windows(turns, budget=60, history=20))
        assert [t for w in made for t in read_turns(w)] == turns
        assert [unescape(w["text"][s["start"] : s["end"]]) for w in made for s in w["loss"]] == [t for role, t in turns if role == "assistant"]
        assert all("</s>" not in escape(t) and "[INST]" not in escape(t) for _, t in turns)
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "user", "c")]
    found = {r["conv_id"]: r for r in summarise_chats(format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    assert {i: (r["n_turns"], r["loss_chars"]) for i, r in found.items()} == {1: (2, 1), 2: (1, 0), None: (1, 0)}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()


def test_chat_windows_keep_to_the_tokens_of_a_tokenizer(spark):
    """Made-up turns of digits, which take more tokens than their length suggests."""
    count = piece_counter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(1, k, "user" if k % 2 else "assistant", str(3**90)[: 10 + k]) for k in range(30)]
    made = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=200, history=60, count=count).collect()
    assert len(made) > 5 and all(count(w["text"]) <= 200 for w in made)
    assert [t for w in sorted(made, key=lambda w: w["window"]) for t in read_turns(w.asDict())] == [(r[2], r[3]) for r in rows]


def test_token_files_of_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_CHARS", 900)
    library, texts = Tokenizer.from_file(WORDS), [sentence(k, k % 50) for k in range(60)]
    write_token_files(spark.createDataFrame([(7 * k, t) for k, t in enumerate(texts)], "doc_id long, text string"), str(tmp_path / "t"), WORDS, end_id=1)
    found = read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    expected = [[*library.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [np.frombuffer(r["tokens"], "<u4").tolist() for r in found] == expected
    assert [r["start"] for r in found] == [sum(map(len, expected[:k])) for k in range(60)]
    assert len(os.listdir(tmp_path / "t" / "tokens")) > 5
