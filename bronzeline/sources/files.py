"""File-based sources: tables laid out as dated Parquet folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.sinks.lake import _fs

DATE_PARTS = ["year", "month", "day"]


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the table folders directly under ``root``."""
    fs, jpath, _ = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def read_dated_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>`` with ``year``, ``month`` and ``day`` from its folder names."""
    path = f"{root.rstrip('/')}/{table}"
    return spark.read.option("basePath", path).parquet(path)


def dated_folder_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table, year, month, day) folder under ``root``: rows and files read."""
    parts = []
    for t in list_tables(spark, root):
        df = read_dated_table(spark, root, t)
        parts.append(df.groupBy(*[F.col(c).cast("int").alias(c) for c in DATE_PARTS])
                     .agg(F.count("*").alias("rows"),
                          F.countDistinct(F.col("_metadata.file_path")).alias("files"))
                     .select(F.lit(t).alias("table_name"), *DATE_PARTS, "rows", "files"))
    if not parts:
        return spark.createDataFrame([], "table_name string, year int, month int, day int, "
                                     "rows bigint, files bigint")
    return reduce(DataFrame.unionByName, parts)
