"""Intermediate tables, kept in the shared checkpoint folder so that lost executors cost no recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bronzeline.session import new_checkpoint_dir

#: Bytes of a table that a Python worker gets at once; its memory, and Spark's beside it, follow from this.
BATCH_BYTES = 4 << 20


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session setting ``name`` is ``value`` inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows reads files that every executor can see.
    """
    spark: SparkSession = df.sparkSession
    path = new_checkpoint_dir(spark, name)
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
