"""Synthetic data laws: repeatable, in range, valid change logs and tick replays."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from bronzeline.operators.synth import keyed_changes, running_counts
from bronzeline.plans import synth_jobs
from bronzeline.sources.tables import read_table


def test_rows_are_repeatable_and_in_range(spark, small_dir):
    a = synth_jobs.synthetic_rows(spark, small_dir)
    b = synth_jobs.synthetic_rows(spark, small_dir).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = read_table(spark, small_dir, "tb_lower").count()
    rows = a.collect()
    assert sorted(r.id for r in rows) == list(range(1, n + 1))
    for r in rows:
        assert r.unsigned_int is None or 0 <= r.unsigned_int <= 4294967295
        assert r.float1 is None or 0 < r.float1 < 10000
        assert r.double1 is None or 0 < r.double1 < 1_000_000
        assert r.blob1 is None or len(r.blob1) == 1024
        assert r.char36 is None or len(r.char36) <= 36
        assert r.text1 is None or len(r.text1) <= 1000
        assert r.date1 is None or dt.date(2020, 1, 1) <= r.date1 <= dt.date(2029, 12, 31)
        assert r.time1 is None or r.time1.date() == dt.date(1970, 1, 1)
        assert r.integer1 is None or 0 <= r.integer1 <= 2147483647


def test_null_rate_is_about_a_tenth(spark, mid_dir):
    df = synth_jobs.synthetic_rows(spark, mid_dir)
    n = df.count()
    nulls = df.select(F.sum(F.col("text1").isNull().cast("int"))).first()[0]
    assert 0.05 * n < nulls < 0.15 * n


def test_change_log_is_valid_and_repeatable(spark, small_dir):
    log = synth_jobs.synthetic_changes(spark, small_dir, n=2000)
    again = synth_jobs.synthetic_changes(spark, small_dir, n=2000)
    assert log.exceptAll(again).count() == 0
    rows = sorted(log.filter(F.col("table_name") == "tb_lower").collect(), key=lambda r: r.seq)
    live = {r.id for r in read_table(spark, small_dir, "tb_lower").select("id").collect()}
    top = max(live)
    for r in rows:
        if r.op == "c":
            assert r.id > top and r.id not in live
            top = r.id
            live.add(r.id)
        else:
            assert r.id in live
            if r.op == "d":
                live.remove(r.id)
    ops = [r.op for r in rows]
    assert 0.5 < ops.count("c") / len(ops) < 0.7
    nokey = log.filter(F.col("table_name") == "tb_nokey").collect()
    assert len(nokey) == 2000 and {r.op for r in nokey} == {"c"} and all(r.id is None for r in nokey)


def test_log_stays_valid_when_ids_run_out(spark):
    ids = spark.createDataFrame([(7,), (3,), (3,), (None,)], "id bigint")
    for start in (ids, ids.where("false")):
        live = {r.id for r in start.collect()} - {None}
        top, ops = max(live, default=0), []
        for r in keyed_changes(start, 400, "x", (0.2, 0.3, 0.5)).orderBy("seq").collect():
            ops.append(r.op)
            if r.op == "c":
                top += 1
                assert r.id == top
                live.add(r.id)
            else:
                assert r.id in live
                live -= {r.id} if r.op == "d" else set()
        assert len(ops) == 400 and {"c", "u", "d"} == set(ops)


def test_running_counts_cross_blocks(spark):
    ops = ["cud"[i * i % 3] for i in range(1, 101)]
    actions = spark.createDataFrame(list(enumerate(ops, 1)), "seq bigint, op string")
    for r in running_counts(actions, block=7).collect():
        assert (r.inserts, r.deletes) == (ops[:r.seq - 1].count("c"), ops[:r.seq - 1].count("d"))


def test_every_source_id_can_be_drawn(spark):
    log = keyed_changes(spark.range(1, 51), 2000, "y", (0.1, 0.8, 0.1))
    assert {r.id for r in log.collect()} >= set(range(1, 51))


def test_ticks_replay(spark, small_dir):
    ticks = sorted(synth_jobs.synthetic_ticks(spark, small_dir).collect(),
                   key=lambda r: (r.tick_ts, r.action != "insert"))
    inserts = [t for t in ticks if t.action == "insert"]
    updates = [t for t in ticks if t.action == "update"]
    assert len(inserts) == 720 and len(updates) == 515
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(uuid4.match(t.char36) for t in inserts)
    value = {r.id: r.integer1 for r in read_table(spark, small_dir, "tb_lower").collect()}
    for t in ticks:
        if t.action == "insert":
            assert t.id not in value
            value[t.id] = 1
        else:
            assert t.id in value
            value[t.id] = None if value[t.id] is None else value[t.id] + 1
            assert t.integer1 == value[t.id]
