"""Ranges of about equal size over a column of any ordered type, for parallel reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ACCURACY = 10_000  # ranks of the bounds are off by one row in so many at most


def _as_text(value: Column, dtype: T.DataType) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(dtype, T.TimestampType) else value.cast("string")


def range_bounds(table: DataFrame, column: str, ranges: int) -> list:
    """At most ``ranges`` - 1 rising values of ``column``, near its quantiles and above its smallest value."""
    if ranges < 2:
        return []
    value = F.col(f"`{column}`")
    found = table.agg(F.min(value).alias("least"), F.percentile_approx(value, [i / ranges for i in range(1, ranges)], _ACCURACY).alias("bounds"))
    # The smallest value is no bound: nothing would come before it.
    return found.select(F.array_sort(F.array_distinct(F.filter("bounds", lambda b: b > F.col("least")))).alias("b")).first()["b"] or []


def range_number(table: DataFrame, column: str, bounds: list) -> Column:
    """The range of each row from 1 on; nulls belong to the first."""
    dtype, value = table.schema[column].dataType, F.col(f"`{column}`")
    listed = F.array(*[F.lit(b).cast(dtype) for b in bounds]).cast(T.ArrayType(dtype))
    return F.when(value.isNull(), 1).otherwise(F.size(F.filter(listed, lambda b: b <= value)) + 1)


def balanced_ranges(table: DataFrame, column: str, ranges: int = 20) -> DataFrame:
    """(range_no, lower_bound, upper_bound, row_count) of at most ``ranges`` ranges that hold every row of ``table`` once.

    Bounds are values of the column near its quantiles, as text: a range starts
    with its lower bound and ends before its upper one, the first and the last
    are open.  A value isn't split, so one that fills several ranges makes them
    one.  Rows with a null belong to the first range; an empty table has one
    range without rows.  Only the bounds reach the Spark driver.
    """
    dtype = table.schema[column].dataType
    bounds = range_bounds(table, column, ranges)
    spark = table.sparkSession
    edges = spark.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate(zip([None, *bounds], [*bounds, None]))],
                                  T.StructType([T.StructField("range_no", T.IntegerType()), T.StructField("low", dtype), T.StructField("high", dtype)]))
    counts = table.groupBy(range_number(table, column, bounds).alias("range_no")).agg(F.count("*").alias("row_count"))
    return edges.join(counts, "range_no", "left").select(
        "range_no", _as_text(F.col("low"), dtype).alias("lower_bound"), _as_text(F.col("high"), dtype).alias("upper_bound"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
