"""Distributed row numbering against a sort in Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bronzeline.operators.ordering import global_row_number


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "B", "c", "é"]), st.integers(0, 5)), min_size=1,
                     max_size=60),
       partitions=st.integers(1, 7))
def test_row_numbers_follow_the_total_order(spark, keys, partitions):
    # Rows made up for the test, with repeated keys.
    rows = [(k, n, i) for i, (k, n) in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, n int, i int").repartition(3)
    got = sorted((r.row_no, r.k, r.n) for r in global_row_number(df, ["k", "n"], partitions=partitions).collect())
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    want = sorted((k.encode("utf-8"), n) for k, n, _ in rows)
    assert [(k.encode("utf-8"), n) for _, k, n in got] == want


def test_row_numbers_have_no_gap_on_many_rows_with_other_columns(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("row "), "id").alias("other"))
    got = global_row_number(df.repartition(7), ["k"], partitions=5)
    only = got.select("row_no")
    assert only.distinct().count() == 300_000
    assert only.agg(F.min("row_no"), F.max("row_no")).first()[:] == (1, 300_000)
