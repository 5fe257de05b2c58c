"""Ranges for parallel reads hold every row once and about equally many, also on skewed columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bronzeline.operators.ranges import balanced_ranges
from bronzeline.plans import snapshot_jobs
from bronzeline.sources.tables import read_table


@pytest.mark.parametrize("kind", ["bigint", "date", "timestamp", "decimal(12,2)"])
def test_ranges_of_a_skewed_column(spark, kind):
    # A third of the rows share one value, a tenth have none, and the others crowd at the low end.
    n = F.when(F.col("id") % 3 == 0, 500).when(F.col("id") % 10 == 1, None).otherwise((F.pow(F.rand(4), 3) * 9000).cast("int"))
    value = {"date": F.date_add(F.lit("2020-01-01"), n), "timestamp": F.timestamp_seconds(n * 3601)}.get(kind, n.cast("bigint"))
    table = spark.range(0, 30_000, 1, 4).select(value.cast(kind).alias("Split At"))
    got = balanced_ranges(table, "Split At").orderBy("range_no").collect()
    assert [r.range_no for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
    assert got[0].lower_bound is None and got[-1].upper_bound is None and all(a.upper_bound == b.lower_bound for a, b in zip(got, got[1:]))
    held = F.col("`Split At`")
    often = table.where(held.isNotNull()).groupBy(held.alias("v")).count().orderBy(F.desc("count")).first()["v"]
    for r in got:
        inside = F.lit(True) if r.lower_bound is None else held >= F.lit(r.lower_bound).cast(kind)
        inside &= F.lit(True) if r.upper_bound is None else held < F.lit(r.upper_bound).cast(kind)
        rows = table.where(inside | held.isNull() if r.range_no == 1 else inside)
        assert r.row_count == rows.count() > 0
        assert rows.where(held.isNotNull() & (held != F.lit(often))).count() <= (1 / 20 + 0.01) * 30_000


def test_tables_without_values(spark):
    empty = spark.createDataFrame([], "v date")
    assert [tuple(r) for r in balanced_ranges(empty, "v").collect()] == [(1, None, None, 0)]
    nulls = spark.createDataFrame([(None,), (None,)], "v date")
    assert [tuple(r) for r in balanced_ranges(nulls, "v").collect()] == [(1, None, None, 2)]


def test_source_tables_are_covered(spark, small_dir):
    plan = snapshot_jobs.balanced_ranges(spark, small_dir).groupBy("table_name", "column_name").agg(F.sum("row_count")).collect()
    assert len(plan) == 3 and all(r[2] == read_table(spark, small_dir, r.table_name).count() for r in plan)
