"""Reading the source tables of a folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Days, hours and timestamp literals in these jobs are UTC: pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; column names keep their case."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
