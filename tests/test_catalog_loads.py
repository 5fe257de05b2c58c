"""Planned reads of whole databases, column profiles and dataset searches against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F
from bronzeline.operators.profile import profiled_columns
from bronzeline.plans.snapshot_jobs import snapshot_database
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources.database import FolderSource, JdbcSource, cut_predicates, even_cuts, range_scan
from bronzeline.sources.tables import read_table


def test_every_type_of_split_column_reads_each_row_once(spark, tmp_path):
    # Half of the rows share one day, and a name needs quoting.
    rows = spark.range(2000).select(
        "id", F.when(F.col("id") % 9 > 0, F.expr("date_add(DATE'2024-01-01', int(greatest(id - 1000, 0)))")).alias("the day"),
        F.timestamp_seconds(F.col("id") * 977).alias("at"), (F.col("id") / 7).cast("decimal(20,6)").alias("amount"))
    rows.write.parquet(f"{tmp_path}/t.parquet")
    source = FolderSource(spark, str(tmp_path))
    for column in rows.columns:
        cuts = source.cuts("db.T", column, 20)
        assert 5 < len(cuts) < 20
        read = range_scan(source, "db.T", column)
        assert read.count() == 2000 and read.select("id").distinct().count() == 2000
    parts = [rows.where(p).count() for p in cut_predicates("`the day`", source.cuts("t", "the day", 20))]
    assert sum(parts) == 2000 and max(parts[1:]) < 150


def test_even_cuts_and_quoting(spark):
    assert even_cuts(0, 10, 2) == [5]
    assert even_cuts(2**62, 2**62 + 1, 20) == []
    assert even_cuts(dt.date(2024, 1, 1), dt.date(2024, 1, 3), 2) == [dt.date(2024, 1, 2)]
    assert even_cuts(Decimal("0"), Decimal("1"), 4) == [Decimal("0.25"), Decimal("0.5"), Decimal("0.75")]
    assert even_cuts(None, None, 20) == even_cuts("a", "b", 20) == []
    assert cut_predicates("d", [dt.datetime(2024, 1, 2)]) == ["d < '2024-01-02T00:00:00' OR d IS NULL", "d >= '2024-01-02T00:00:00'"]
    assert [JdbcSource(spark, f"jdbc:{kind}://h").quoted("a b") for kind in ("mysql", "sqlserver", "postgresql")] == ["`a b`", "[a b]", '"a b"']


def test_a_database_loads_by_its_plan(spark, tmp_path):
    spark.range(50).select("id", F.lit("x").alias("v")).write.parquet(f"{tmp_path}/a.parquet")
    plan = spark.createDataFrame(
        [("Db.a", "db_bronze.a", ["id"], "id", 2, 0), ("Db.missing", "db_bronze.missing", [], None, 1, 0),
         ("Db.B", "db_bronze.b", [], None, 1, 1), ("Db.b", "db_bronze.b", [], None, 1, 1)],
        "source_name string, target_name string, key_columns array<string>, split_column string, column_count int, clashes bigint")
    report = {r.source_table: r for r in snapshot_database(FolderSource(spark, str(tmp_path)), plan, f"{tmp_path}/lake").collect()}
    assert {name: (r.status, r.row_count) for name, r in report.items()} == {
        "Db.a": ("ok", 50), "Db.missing": ("failed", None), "Db.B": ("failed", None), "Db.b": ("failed", None)}
    assert all(r.error for r in report.values() if r.status == "failed")
    loaded = LakeTable(spark, f"{tmp_path}/lake", "db_bronze.a").read()
    assert loaded.columns == ["id", "v", "last_applied_date", "id_iceberg"] and loaded.count() == 50


def test_column_profiles(spark):
    rows = spark.createDataFrame(
        [(1, float("nan"), "é", b"", dt.date(2024, 1, 2), None), (1, 2.0, "É", b"abc", None, None),
         (None, -4.0, "", None, dt.date(2023, 1, 2), None), (1, 2.0, None, None, None, None)],
        "`a b` int, d double, s string, x binary, day date, none string")
    got = {r.column_name: tuple(r)[1:] for r in profiled_columns(rows).withColumns(
        {c: F.col(c).cast("string") for c in ("min_time", "max_time")}).collect()}
    assert got == {
        "a b": (1, 1, 1.0, 1.0, 1.0, None, None, None, None), "d": (0, 3, -4.0, 2.0, 0.0, None, None, None, None),
        "s": (1, 3, None, None, None, None, None, 0, 1), "x": (2, 2, None, None, None, None, None, 0, 3),
        "day": (2, 2, None, None, None, "2023-01-02 00:00:00", "2024-01-02 00:00:00", None, None),
        "none": (4, 0, None, None, None, None, None, None, None)}
    empty = profiled_columns(rows.limit(0)).where("null_count = 0 and distinct_count = 0 and mean is null and max_length is null")
    assert empty.count() == 6
