"""Figures that describe each column of a table, from one pass over its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Distinct values are counted by sketches of 2 ** 16 registers: off by 0.4% as a rule, exact for few values.
_SKETCH_LOG2 = 16

_FIGURES = {"min_number": "double", "max_number": "double", "mean": "double", "min_time": "timestamp",
            "max_time": "timestamp", "min_length": "int", "max_length": "int"}


def _figures(field: T.StructField, value: Column) -> dict[str, Column]:
    """The aggregates that suit the column's type."""
    kind = field.dataType
    if isinstance(kind, T.NumericType):
        number = F.when(~F.isnan(value), value) if isinstance(kind, (T.DoubleType, T.FloatType)) else value
        return {"min_number": F.min(number), "max_number": F.max(number), "mean": F.avg(number)}
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return {"min_time": F.min(value), "max_time": F.max(value)}
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return {"min_length": F.min(F.length(value)), "max_length": F.max(F.length(value))}
    return {}


def profiled_columns(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: nulls, distinct values, extremes, mean and lengths.

    Figures that don't suit a column's type are null, as are those of a column
    without values.  NaN is a distinct value but no extreme.
    """
    columns = []
    for field in table.schema.fields:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_LOG2))
        figures = _figures(field, value)
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("null_count"),
            F.coalesce(distinct, F.lit(0)).cast("bigint").alias("distinct_count"),
            *[figures.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _FIGURES.items()]))
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
