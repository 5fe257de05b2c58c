"""Order-dependent operators that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.session import new_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order``, without one big task.

    A window over the whole table would move every row into a single task.
    Instead the rows are range-partitioned and sorted within partitions; each
    row's index inside its partition comes from ``monotonically_increasing_id``,
    and each partition's starting offset from a count per partition (a table
    with one row per partition, so tiny) summed in partition order.

    The indexed rows are written once under the checkpoint folder, and both the
    counts and the result read that copy: planned twice, the range bounds would
    be sampled twice and the offsets would not fit the rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    path = new_checkpoint_dir(df.sparkSession, "row-numbers")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local") + 1)
            .drop("_mid", "_pid", "_local", "_start"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_name, F.row_number().over(w).cast("int"))
