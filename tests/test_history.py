"""Row versions, missing messages and changed rows against message-by-message versions in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bronzeline.operators import cdc
from bronzeline.operators.apply import TIME_SEQ, snapshot_state
from bronzeline.plans import cdc_jobs, history_jobs
from bronzeline.sources.tables import read_table
from tests import replay
from tests.conftest import data_dir
from tests.test_cdc_apply import LOAD_TIME, same_float, spark_rows

TOPIC = "local.store.tb_lower"


def ident(message):
    return (message["key"] or message["image"])["id"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_a_replay(spark, scale):
    tables = data_dir(scale)
    load_ms = int(LOAD_TIME.timestamp() * 1000)
    states = {(r["id"], load_ms): (-1, None) for r in replay.read(f"{tables}/tb_lower.parquet")}
    for m in replay.decode_messages(tables, TOPIC):
        key = (ident(m), m["ts_ms"])
        if m["offset"] > states.get(key, (-2,))[0]:
            states[key] = (m["offset"], m)
    want = {}
    starts = sorted(states)
    for (row, start), after in zip(starts, [*starts[1:], (None, None)]):
        message = states[row, start][1]
        if message is None or message["op"] != "d":
            want[row, start * 1000] = (after[1] * 1000 if after[0] == row else None, message and replay.conform_lower(message["image"]))
    got = history_jobs.row_history(spark, tables).select(
        "id", *[F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to", "datetime1")], "text1", "blob1", "float1", "integer1").collect()
    assert len(got) == len(want)
    for r in got:
        end, image = want[r.id, r.valid_from]
        assert r.valid_to == end
        if image:
            assert (r.datetime1, r.text1, r.blob1, r.integer1) == (image["datetime1"], image["text1"], image["blob1"], image["integer1"])
            assert same_float(r.float1, image["float1"])


def test_open_spans_are_the_guarded_table(spark, mid_dir):
    now = history_jobs.row_history(spark, mid_dir).where("valid_to is null").drop("valid_from", "valid_to")
    table = cdc_jobs.guarded_cdc_apply(spark, mid_dir).drop(cdc.AUDIT, cdc.KEY_HASH)
    assert now.exceptAll(table).isEmpty() and table.exceptAll(now).isEmpty()


def plain_gaps(messages):
    first = {}
    for m in sorted(messages, key=lambda m: m["offset"]):
        first.setdefault(m["bytes"], m)
    last, gaps = {}, set()
    for m in sorted(first.values(), key=lambda m: m["offset"]):
        if m["op"] == "r":
            continue
        row = (m["after"] or m["before"])["id"]
        if row in last:
            old, found = last[row], m["before"]
            left = None if old["op"] == "d" else old["after"]
            # A message's images have the fields of its own writer schema.
            names = sorted(n for n in found if n in left and found[n] != left[n]) if found and left else []
            if names or (found is None) != (left is None):
                gaps.add((m["partition"], m["offset"], row, m["op"], old["offset"], tuple(names)))
        last[row] = m
    return gaps


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_gaps_equal_a_replay(spark, scale):
    got = {(*r[:5], tuple(r[5])) for r in history_jobs.change_gap_audit(spark, data_dir(scale)).collect()}
    assert got == plain_gaps(replay.decode_messages(data_dir(scale), TOPIC))


def test_a_lost_message_is_reported_and_a_retry_is_not(spark, small_dir, tmp_path):
    messages = [m for m in replay.decode_messages(small_dir, TOPIC) if m["op"] == "u" and ident(m) == 1]
    lost = sorted(m["offset"] for m in messages)[len(messages) // 2]
    log = read_table(spark, small_dir, "change_records")
    lower = F.col("topic") == TOPIC
    again = log.where(lower).withColumn("offset", F.col("offset") + 1_000_000)
    log.where(~lower | (F.col("offset") != lost)).unionByName(again.where(F.col("offset") != lost + 1_000_000)).write.parquet(f"{tmp_path}/change_records.parquet")
    read_table(spark, small_dir, "schema_registry").write.parquet(f"{tmp_path}/schema_registry.parquet")
    before = {r.offset for r in history_jobs.change_gap_audit(spark, small_dir).collect()}
    found = history_jobs.change_gap_audit(spark, str(tmp_path)).where("id = 1").collect()
    assert [r for r in found if r.offset not in before and r.previous_offset < lost < r.offset]
    assert all(r.offset < 1_000_000 for r in found)


def test_changelog_equals_a_replay(spark, mid_dir):
    got = {r.id_iceberg: (r.change, r.changed_columns) for r in
           history_jobs.bronze_changelog(spark, mid_dir).where("table_name = 'store_bronze.tb_lower'").collect()}
    source = {str(r): row for r, row in spark_rows(read_table(spark, mid_dir, "tb_lower")).items()}
    now = {str(r): row for r, row in replay.replay_lower(mid_dir, LOAD_TIME).items()}
    hashes = dict(spark.createDataFrame([(k,) for k in {*source, *now}], "id string").select("id", F.md5(F.col("id").cast("binary"))).collect())
    want = {}
    for key in {*source, *now}:
        old, new = source.get(key), now.get(key)
        changed = [c for c in old if not (same_float(old[c], new[c]) if c == "float1" else old[c] == new[c])] if old and new else []
        if changed or old is None or new is None:
            want[hashes[key]] = ("insert" if old is None else "delete" if new is None else "update", changed)
    assert got == want


def test_snapshot_rows_count_from_their_load_time(spark):
    """Made-up changes from before, at and after the load time of their rows."""
    load = 1_000_000
    rows = spark.createDataFrame([(i, "old") for i in range(4)], "id bigint, v string")
    state = snapshot_state(cdc.bronze_rows(rows, ["id"], F.timestamp_millis(F.lit(load))), TIME_SEQ)
    changes = spark.createDataFrame([(0, "new", "u", load - 1, 5, 0), (1, "new", "u", load, 6, 0), (2, None, "d", load + 1, 7, 0),
                                     (3, None, "d", load - 1, 8, 0), (9, "new", "c", load - 9, 9, 0)],
                                    "id bigint, v string, __op string, __ts_ms bigint, __offset bigint, __partition int")
    latest = cdc.latest_per_key(changes, ["id"], cdc.source_time_sequence())
    got = {r.id: r.v for r in cdc.public(cdc.merge_latest(state, latest, ["id"])).collect()}
    assert got == {0: "old", 1: "new", 3: "old", 9: "new"}
