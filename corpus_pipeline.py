"""From raw documents to token ids: every stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.contamination import find_contamination
from farebox.llm.languages import add_language, fit_dictionaries
from farebox.llm.near_duplicates import group_near_duplicates
from farebox.llm.pieces import encode_texts
from farebox.llm.queries import tokenizer_file
from farebox.llm.repeats import remove_repeats
from farebox.session import broadcast_if_small, cut_lineage, new_work_dir
from farebox.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that is told apart clearly; texts without letters go."""
    found = add_language(docs.select("text", F.struct(*docs.columns).alias("row")), fit_dictionaries(docs))
    return found.where("accepted").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    extra = cut_lineage(group_near_duplicates(docs).where("doc_id <> group_id").select("doc_id").distinct())
    return docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has. A document without a rest stays with an empty text."""
    rest = remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a notable share stands in a benchmark item."""
    found = find_contamination(docs.select("text", F.struct(*docs.columns).alias("row")), read_table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of what is left of each document, and the text that they decode to."""
    return encode_texts(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"), decoded_col="decoded").drop("text")


#: Name and function of each stage, in order. A function takes the session, the documents and the folder of tables.
STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
