"""The corpus pipeline over the smallest tables and over odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_rows import sentence


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_but_the_last(spark, data_root, tmp_path, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, f"{data_root}/{folder}").write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
        assert 0.8 * rows < docs.count() <= rows
        rows = docs.count()
    assert docs.where("size(piece_ids) > 0").count() > 0


def test_each_stage_takes_out_what_it_should(spark, data_root):
    """Made-up documents behind those of the tables: noise, a near copy, a common passage and a benchmark item."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = max((r["text"] or "" for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    text, passage = sentence(1, 200), sentence(2, 30)
    near = text.replace(" ", " more ", 1)
    texts = ["42 7!", text, near, f"{sentence(3, 50)} {passage}", f"{sentence(4, 50)} {passage}", item]
    last, stages = docs.agg({"doc_id": "max"}).first()[0], dict(corpus_pipeline.STAGES)
    blank = docs.limit(1).drop("doc_id", "text")
    added = spark.createDataFrame([(last + 1 + k, t) for k, t in enumerate(texts)], "doc_id long, text string").crossJoin(blank)
    added = added.select(*(added[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))

    def kept(stage: str, rows) -> dict[int, str]:
        return {r["doc_id"] - last - 1: r["text"] for r in stages[stage](spark, rows, folder).collect() if r["doc_id"] > last}

    assert 0 not in kept("language identification", docs.union(added))
    assert sorted(kept("near duplicates", added)) == [0, 1, 3, 4, 5]
    rest = kept("repeated passages", added.where("text <> '" + near + "'"))
    assert rest[3] == texts[3] and passage not in rest[4] and rest[4].startswith(sentence(4, 50)[:-1])
    assert sorted(kept("benchmark passages", added)) == [0, 1, 2, 3, 4]
