"""Synthetic data jobs shaped by the store's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators import synth
from bronzeline.operators.ordering import top_k
from bronzeline.session import ship_package
from bronzeline.sources.tables import read_table

# Value rules for tb_lower's columns beyond what their Spark types say.
TB_LOWER_RULES = {
    "unsigned_int": {"kind": "range", "max": 4294967295},
    "float1": {"kind": "fixed_digits", "int_digits": 4, "frac_digits": 2},
    "double1": {"kind": "fixed_digits", "int_digits": 6, "frac_digits": 3},
    "char36": {"kind": "text", "max_chars": 36},
    "varchar36": {"kind": "text", "max_chars": 36},
    "text1": {"kind": "text", "max_chars": 1000},
    "blob1": {"bytes": 1024},
    "time1": {"time_of_day": True},
}

TICKS_START = "2026-03-02 00:00:00"


def synthetic_rows(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Seeded rows in tb_lower's schema, one per id 1..n (default: tb_lower's row count)."""
    src = read_table(spark, tables_dir, "tb_lower")
    count = src.count() if n is None else n
    return synth.synthetic_rows(spark, src.schema, count, seed, ("id",), TB_LOWER_RULES)


def synthetic_changes(spark: SparkSession, tables_dir: str, seed: int = 42, n: int = 10_000,
                      rates=(0.6, 0.3, 0.1)) -> DataFrame:
    """A seeded change log of n actions each for tb_lower (by id) and tb_nokey (inserts)."""
    ship_package(spark)
    ids = read_table(spark, tables_dir, "tb_lower").select("id")
    return synth.synthetic_changes(spark, {"tb_lower": ids}, ["tb_nokey"], n, seed, rates)


def synthetic_ticks(spark: SparkSession, tables_dir: str, start: str = TICKS_START,
                    seconds: int = 3600, seed: int = 42) -> DataFrame:
    """The scheduled source events over one hour: inserts every 5 s, increments every 7 s."""
    return synth.synthetic_ticks(spark, read_table(spark, tables_dir, "tb_lower"), start, seconds, seed)


def random_key_sample(spark: SparkSession, tables_dir: str, seed: str = "42", k: int = 5) -> DataFrame:
    """k tb_lower ids with the smallest MD5 of ``seed|id``, ranked."""
    ids = read_table(spark, tables_dir, "tb_lower").select("id").distinct()
    hashed = ids.select("id", F.md5(F.concat(F.lit(f"{seed}|"), F.col("id").cast("string"))).alias("h"))
    return top_k(hashed, [F.col("h").asc(), F.col("id").asc()], k).select("rank", "id", "h")


# Reference SQL (DuckDB) for the key sample.
RANDOM_KEY_SAMPLE_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, h FROM (
  SELECT id, h, row_number() OVER (ORDER BY h, id) AS rank
  FROM (SELECT DISTINCT id, md5('42|' || CAST(id AS VARCHAR)) AS h FROM tb_lower))
WHERE rank <= 5
"""
