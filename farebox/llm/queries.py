"""Corpus queries: each runs one operator over its whole table and reports its result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.archives import read_archives, write_archives
from farebox.llm.contamination import find_contamination
from farebox.llm.languages import add_language, fit_dictionaries
from farebox.llm.licences import add_licence_notices
from farebox.llm.near_duplicates import group_near_duplicates
from farebox.llm.pieces import encode_texts
from farebox.llm.repeats import remove_repeats
from farebox.llm.shards import assign_shards
from farebox.llm.token_files import read_token_files, write_token_files
from farebox.session import new_work_dir
from farebox.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> F.Column:
    """One id in three, by its checksum: rows that no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels of the documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    dictionaries = fit_dictionaries(docs.where(~held_out("doc_id")))
    found = add_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them, as counts and digests."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded_col="decoded")
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and the verdict."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda s: (s["end"] - s["start"]).cast("long"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest document id."""
    found = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def write_and_read_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of the tokens of every document, as read back from token files."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, size and digest of the archive record of every page, as read back from the archives."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scan_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document, with their places and differences from the usual wording."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = add_licence_notices(docs)
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")


#: Shards that the documents are dealt to.
SHARDS = 40


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal bytes and keep equal texts together."""
    found = assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
