"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents with the columns they came with; the
last adds how often each document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.llm import decontaminate, minhash_dedup, mixture, substring_dedup, toxicity
from bronzeline.llm.queries import TOXIC_SCORE
from bronzeline.llm.tables import saved
from bronzeline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by what the labelled ones among them teach."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-copies."""
    copies = minhash_dedup.near_copy_classes(docs).where("not kept").select("doc_id")
    return docs.join(saved(copies, "near-copies").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else go."""
    cut = substring_dedup.remove_repeated_passages(docs, carry=docs.columns)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("carried.text")),
           "n_chars": F.when(changed, F.char_length("kept_text")).otherwise(F.col("carried.n_chars")).cast("bigint")}
    return left.select(*[new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    leaks = decontaminate.contained_items(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(saved(leaks.distinct(), "leaks").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, each once, with the number of times it is taken.

    A column ``repeats`` of the documents is replaced.  Rows that share a
    doc_id, or lack one, are taken as often as the most taken of them.
    """
    mix = mixture.mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("repeats"))
    taken = saved(mix, "mix").hint("shuffle_hash")
    return docs.drop("repeats").join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
