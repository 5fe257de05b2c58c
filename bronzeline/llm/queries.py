"""The operators of this package applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.llm import (decontaminate, embedding_dedup, language, minhash_dedup, mixture, shards,
                            substring_dedup, toxicity, warc)
from bronzeline.session import new_checkpoint_dir
from bronzeline.sources.tables import read_table

#: A score from which a text counts as toxic.
TOXIC_SCORE = 0.3


def fold(parts: int) -> Column:
    """A document's fold by the CRC-32 of its id, for held-out figures."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components among the vectors of each label."""
    return embedding_dedup.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three of four folds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(fold(4) != 2))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives that hold each payload once, as read back."""
    path = new_checkpoint_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return minhash_dedup.near_copy_classes(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items."""
    return decontaminate.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of its sources takes."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of 16, and the slot in it, of every document after a shuffle; shards differ by one document at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.shard_rows(docs, ["doc_id", "size", "text_crc32"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
