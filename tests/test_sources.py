"""Range planning for parallel source reads, checked against every row it must cover."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from bronzeline.sources.database import range_predicates


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 150)), min_size=1, max_size=40),
       st.integers(1, 25))
def test_ranges_cover_every_row_once(values, partitions):
    present = [v for v in values if v is not None]
    lower, upper = (min(present), max(present)) if present else (0, 0)
    preds = range_predicates("c", lower, upper, partitions)
    assert 1 <= len(preds) <= partitions
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, c INTEGER)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    hits = {}
    for p in preds:
        for (i,) in con.execute(f"SELECT i FROM t WHERE {p}").fetchall():
            hits[i] = hits.get(i, 0) + 1
    assert hits == {i: 1 for i in range(len(values))}


def test_dated_file_scan_reads_every_row_once(spark, small_dir):
    from collections import Counter

    import pyarrow.parquet as pq

    from bronzeline.plans import snapshot_jobs
    rows = snapshot_jobs.dated_file_scan(spark, small_dir).collect()
    assert all(r.files >= 1 for r in rows)
    for table, ts in (("metric_lines", "ts"), ("yarn_responses", "fetched_at")):
        days = Counter()
        for r in pq.read_table(f"{small_dir}/{table}.parquet").to_pylist():
            t = r[ts]
            d = (t.astimezone(__import__("datetime").timezone.utc) if t.tzinfo else t).date()
            days[(d.year, d.month, d.day)] += 1
        got = {(r.year, r.month, r.day): r.rows for r in rows if r.table_name == table}
        assert got == dict(days)


def test_keyed_snapshot_records_table_properties(spark, small_dir, tmp_path):
    from bronzeline.plans.snapshot_jobs import KEYED_PROPERTIES, snapshot_table
    from bronzeline.plans.store import TB_COMPOSITE_KEY
    from bronzeline.sinks.lake import LakeTable
    from bronzeline.sources.database import FolderSource
    lake = str(tmp_path / "lake")
    n = snapshot_table(FolderSource(spark, small_dir), TB_COMPOSITE_KEY, lake)
    table = LakeTable(spark, lake, TB_COMPOSITE_KEY.target)
    assert table.properties() == KEYED_PROPERTIES
    assert table.read().count() == n
    # A second load replaces the table in one step: a new complete version.
    snapshot_table(FolderSource(spark, small_dir), TB_COMPOSITE_KEY, lake)
    assert table.versions() == [0, 1] and table.read().count() == n


def test_half_written_versions_are_ignored_and_kept(spark, tmp_path):
    import os

    from bronzeline.sinks.lake import LakeTable
    table = LakeTable(spark, str(tmp_path / "lake"), "db.t")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert table.write_version(df, 0) == 0
    # An attempt left by a failed run: data files but no commit marker (made up for the test).
    broken = tmp_path / "lake" / "db" / "t" / "v=0000000001.deadbeef0000"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert table.versions() == [0]
    assert table.write_version(spark.createDataFrame([(2, "b")], df.schema), 1) == 1
    assert table.versions() == [0, 1]
    assert [r.id for r in table.read().collect()] == [2]
    assert os.path.exists(broken / "part-00000.parquet")
    # Writing a version that is complete changes nothing.
    assert table.write_version(spark.createDataFrame([(3, "c")], df.schema), 1) == 1
    assert [r.id for r in table.read(1).collect()] == [2]


def test_a_version_is_found_without_looking_at_the_others(spark, tmp_path):
    from bronzeline.sinks.lake import LakeTable
    table = LakeTable(spark, f"{tmp_path}/lake [1] {{a}}", "db.t")
    for name in ("v=0000000001.a/_SUCCESS", "v=0000000002.b/_SUCCESS", "v=0000000003.c/part", "v=0000000002.a/part"):
        path = tmp_path / "lake [1] {a}" / "db" / "t" / name
        path.parent.mkdir(parents=True)
        path.touch()
    assert table.versions() == [1, 2] and [table.has_version(v) for v in (1, 2, 3, 4)] == [True, True, False, False]
    assert list(table._complete(2)) == [2] and table._complete(2)[2].endswith("/v=0000000002.b")
