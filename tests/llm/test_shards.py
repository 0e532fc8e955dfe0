"""Shards: the capacity against all possible cuts, and the documents of each shard."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from corpus_rows import no_documents, odd_documents
from farebox.llm import shards
from farebox.llm.shards import assign_shards, even_order, partition, smallest_capacity


def test_capacity_is_the_smallest_of_all_cuts():
    rng = random.Random(1)
    for _ in range(300):
        sizes, k = [rng.choice([1, 2, 5, 30]) for _ in range(rng.randint(1, 8))], rng.randint(1, 4)
        cuts = (c for n in range(k) for c in combinations(range(1, len(sizes)), n))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True)) for c in cuts)
        assert smallest_capacity(np.append(0, np.cumsum(sizes)), 0, k) == best
        dealt = partition(np.array(sizes), k)
        assert (np.diff(dealt) >= 0).all() and dealt.max() < k and np.bincount(dealt, sizes).max() == best


def test_order_lets_cuts_come_out_even():
    rng = random.Random(4)
    sizes = np.array([rng.randint(400, 900) for _ in range(15)] + [rng.randint(1, 60) for _ in range(400)])
    order = even_order(sizes, 10)
    assert sorted(order.tolist()) == list(range(len(sizes)))
    held = np.bincount(partition(sizes[order], 10), sizes[order])
    assert len(held) == 10 and held.max() - held.min() <= 60


@pytest.mark.parametrize("piece", [1_000_000, 7])
def test_shards_are_even_and_keep_copies_together(spark, monkeypatch, piece):
    monkeypatch.setattr(shards, "PIECE_ROWS", piece)
    rng = random.Random(2)
    texts = [f"é{k}" * rng.randint(0, 40) for k in range(600)] + ["copy" * 9] * 300  # a third of all rows are copies
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).toPandas()
    assert sorted(rows["doc_id"]) == list(range(900))
    assert all(s == len(texts[i].encode()) + 16 and c == zlib.crc32(texts[i].encode()) for i, s, c in zip(rows["doc_id"], rows["size"], rows["text_crc32"]))
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    others = rows[rows["shard"] != rows.loc[rows["doc_id"] == 899, "shard"].item()].groupby("shard")["size"].sum()
    assert len(others) == 4 and others.max() - others.min() < 300


def test_odd_documents_and_none(spark):
    found = assign_shards(odd_documents(spark), 4).collect()
    assert len(found) == 11 and {r["size"] for r in found if r["doc_id"] in (2, 3)} == {16}
    assert len({r["shard"] for r in found if r["doc_id"] in (1, 4)}) == 1
    assert assign_shards(no_documents(spark), 4).count() == 0
