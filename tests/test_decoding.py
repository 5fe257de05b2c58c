"""Decoding jobs against the message-by-message decode of the replay, and fixed examples."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bronzeline.functions import keys, temporal
from bronzeline.plans import cdc_jobs
from tests import replay
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request):
    return data_dir(request.param)


def test_temporal_examples(spark):
    row = spark.createDataFrame([(18641, 18291000000, 1758712669000, 1758712669557813,
                                  "2025-09-24T02:17:49.557813Z")],
                                "d int, t bigint, ms bigint, us bigint, z string").select(
        temporal.decode_date(F.col("d")).alias("d"),
        F.date_format(temporal.decode_micro_time(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("t"),
        F.date_format(temporal.decode_timestamp(F.col("ms")), "yyyy-MM-dd HH:mm:ss").alias("ms"),
        F.date_format(temporal.decode_micro_timestamp(F.col("us")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("us"),
        F.date_format(temporal.decode_zoned_timestamp(F.col("z")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("z"),
        temporal.event_time(F.lit(1772969844147)).alias("e")).first()
    assert row.d == dt.date(2021, 1, 14)
    assert row.t == "1970-01-01 05:04:51"
    assert row.ms == "2025-09-24 02:17:49"
    assert row.us == "2025-09-24 02:17:49.557813"
    assert row.z == "2025-09-24 02:17:49.557813"
    # Event time is milliseconds since 1970, kept to the millisecond.
    assert row.e.replace(tzinfo=None) == dt.datetime(2026, 3, 8, 11, 37, 24, 147000)


def test_bytes_to_int_law(spark):
    # Frames made up for the test: magic byte, four id bytes, body.
    df = spark.createDataFrame([(bytes([0, 1, 2, 3, 4, 9]),), (bytes([0, 255, 255, 255, 255]),)], "b binary")
    got = [r[0] for r in df.select(keys.bytes_to_int(F.col("b"))).collect()]
    assert got == [1 * 16777216 + 2 * 65536 + 3 * 256 + 4, 4294967295]


def test_surrogate_key_is_the_same_from_both_paths(spark):
    # Key rows made up for the test.
    typed = spark.createDataFrame([(7, dt.date(2021, 1, 14), 5, "a|b")],
                                  "id bigint, DATE1 date, integer1 int, char36 string")
    encoded = spark.createDataFrame([(7, 18641, 5, "a|b")], "id bigint, DATE1 int, integer1 int, char36 string")
    decoded = encoded.withColumn("DATE1", temporal.decode_date(F.col("DATE1")))
    k = ["id", "DATE1", "integer1", "char36"]
    a = typed.select(keys.surrogate_key(typed.schema, k)).first()[0]
    b = decoded.select(keys.surrogate_key(decoded.schema, k)).first()[0]
    import hashlib
    assert a == b == hashlib.md5(b"7|2021-01-14|5|a|b").hexdigest()


def reasons(d):
    reg = replay.registry(d)
    out = {}
    from bronzeline.sources import avro
    for r in pq.read_table(f"{d}/change_records.parquet").to_pylist():
        if not r["topic"].startswith("local.") or r["value"] is None:
            continue
        v = r["value"]
        key = (r["topic"], r["partition"], r["offset"])
        if len(v) < 5:
            out[key] = (None, "short_frame")
            continue
        sid = int.from_bytes(v[1:5], "big")
        if v[0] != 0:
            out[key] = (sid, "bad_magic")
        elif sid not in reg:
            out[key] = (sid, "unknown_schema")
        else:
            try:
                avro.compile_reader(avro.parse_schema(reg[sid]))(v[5:])
            except avro.AvroDecodeError:
                out[key] = (sid, "undecodable")
    return out


def test_change_rejects(spark, d):
    got = {(r.topic, r.partition, r.offset): (r.schema_id, r.reason)
           for r in cdc_jobs.change_rejects(spark, d).collect()}
    assert got == reasons(d)


def test_conform_to_target(spark, d):
    want = {}
    for m in replay.decode_messages(d, "local.store.tb_lower"):
        row = replay.conform_lower(m["image"] or {})
        key_id = (m["key"] or {}).get("id")
        if key_id is not None:
            row["id"] = key_id
        want[(m["partition"], m["offset"])] = (row, m["op"], m["ts_ms"])
    df = cdc_jobs.conform_to_target(spark, d)
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    got = {(r["__partition"], r["__offset"]): r.asDict() for r in df.select(*cols).collect()}
    assert got.keys() == want.keys()
    for k, (row, op, ts) in want.items():
        g = got[k]
        assert (g["__op"], g["__ts_ms"]) == (op, ts)
        for c, v in row.items():
            if isinstance(v, float) and isinstance(g[c], float):
                assert math.isclose(g[c], v, rel_tol=1e-7), (k, c)
            else:
                assert g[c] == v, (k, c, g[c], v)


def test_envelope_flatten_keeps_encodings(spark, d):
    msgs = {(m["partition"], m["offset"]): m for m in replay.decode_messages(d, "local.store.tb_lower")}
    got = {(r["__partition"], r["__offset"]): r for r in cdc_jobs.envelope_flatten(spark, d).collect()}
    assert got.keys() == msgs.keys()
    for k, m in msgs.items():
        img = m["image"] or {}
        assert (got[k].date1, got[k].datetime1, got[k].update_timestamp, got[k].memo) == (
            img.get("date1"), img.get("datetime1"), img.get("update_timestamp"), img.get("memo"))


def test_json_decode(spark, d):
    want = {}
    seen = set()
    for r in pq.read_table(f"{d}/change_records.parquet").to_pylist():
        if r["topic"] != "json.store.tb_nokey" or r["value"] is None or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        p = json.loads(r["value"])["payload"]
        img = (p["before"] if p["op"] == "d" else p["after"]) or {}
        want[(r["partition"], r["offset"])] = (p["op"], p["ts_ms"], img.get("text1"), img.get("integer1"),
                                                None if img.get("date1") is None
                                                else dt.date(1970, 1, 1) + dt.timedelta(days=img["date1"]))
    got = {(r.partition, r.offset): (r.op, r.ts_ms, r.text1, r.integer1, r.date1)
           for r in cdc_jobs.json_decode(spark, d).collect()}
    assert got == want


def test_replication_lag_quantiles_rank_error(spark, mid_dir):
    groups = {}
    for topic in ("local.store.tb_lower", "local.store.TB_COMPOSITE_KEY"):
        for m in replay.decode_messages(mid_dir, topic):
            hour = m["ts_ms"] // 3_600_000 * 3_600_000
            groups.setdefault((topic, hour), []).append(m["broker_ms"] - m["ts_ms"])
    got = cdc_jobs.replication_lag_quantiles(spark, mid_dir).select(
        "topic", (F.unix_millis("hour")).alias("hour"), "messages", "p50_ms", "p95_ms", "p99_ms").collect()
    assert {(r.topic, r.hour) for r in got} == set(groups)
    for r in got:
        lags = sorted(groups[(r.topic, r.hour)])
        n = len(lags)
        assert r.messages == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, q)


def test_changed_keys_estimate_within_five_percent(spark, mid_dir):
    rows = pq.read_table(f"{mid_dir}/change_records.parquet").to_pylist()
    exact = {}
    for r in rows:
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        exact.setdefault((r["topic"], day), set())
        if r["key"] is not None:
            exact[(r["topic"], day)].add(r["key"])
    got = {(r.topic, r.day): r.keys_estimate for r in cdc_jobs.changed_keys_estimate(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for k, keys_seen in exact.items():
        assert abs(got[k] - len(keys_seen)) <= 0.05 * len(keys_seen), k


def test_quarantine_summary(spark, d):
    from collections import Counter
    stamp = {(r["topic"], r["partition"], r["offset"]): r["timestamp"]
             for r in pq.read_table(f"{d}/change_records.parquet").to_pylist()}
    want = Counter()
    for k, (_, reason) in reasons(d).items():
        t = stamp[k] if stamp[k].tzinfo else stamp[k].replace(tzinfo=dt.timezone.utc)
        want[(k[0], reason, t.astimezone(dt.timezone.utc).date())] += 1
    got = {(r.topic, r.reason, r.day): r.records for r in cdc_jobs.quarantine_summary(spark, d).collect()}
    assert got == dict(want)


def test_bronze_freshness(spark, small_dir):
    df = cdc_jobs.bronze_freshness(spark, small_dir).select(
        "table_name", "rows", F.unix_micros("newest_applied").alias("applied"),
        F.unix_micros("newest_broker").alias("broker"), "lag_ms")
    rows = {r.table_name: r for r in df.collect()}
    state = replay.replay_lower(small_dir, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    lower = rows["store_bronze.tb_lower"]
    assert lower.rows == len(state)
    assert lower.applied == max(r["last_applied_date"] for r in state.values())
    broker = max(replay.micros(r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=replay.UTC))
                 for r in replay.read(f"{small_dir}/change_records.parquet") if r["topic"] == "local.store.tb_lower")
    assert lower.broker == broker
    assert lower.lag_ms == broker // 1000 - lower.applied // 1000


def test_op_split_counts(spark, d):
    from collections import Counter
    want = Counter()
    for topic in ("local.store.tb_lower", "local.store.TB_COMPOSITE_KEY"):
        for m in replay.decode_messages(d, topic):
            if m["op"] is not None:
                want[(topic, "delete" if m["op"] == "d" else "upsert")] += 1
    got = {(r.topic, r.action): r.messages for r in cdc_jobs.op_split(spark, d).collect()}
    assert got == dict(want)


def test_avro_decode_statuses_match(spark, d):
    got = {(r.partition, r.offset): r.status for r in cdc_jobs.avro_decode(spark, d).collect()}
    bad = {(p, o): reason for (t, p, o), (_, reason) in reasons(d).items() if t == "local.store.tb_lower"}
    valid = {(m["partition"], m["offset"]) for m in replay.decode_messages(d, "local.store.tb_lower")}
    assert {k for k, v in got.items() if v == "ok"} == valid
    assert {k: v for k, v in got.items() if v not in ("ok", "tombstone")} == bad


def test_apply_quarantines_rejected_bytes(spark, d, tmp_path):
    from bronzeline.operators.apply import quarantined
    from bronzeline.plans.store import TB_LOWER
    lake = str(tmp_path / "lake")
    cdc_jobs.run_batch_apply(spark, d, lake)
    got = {(r.partition, r.offset): (r.reason, bytes(r.value), None if r.key is None else bytes(r.key))
           for r in quarantined(spark, lake, TB_LOWER.target).collect()}
    raw = {(r["partition"], r["offset"]): (r["value"], r["key"])
           for r in pq.read_table(f"{d}/change_records.parquet").to_pylist() if r["topic"] == TB_LOWER.topic}
    want = {(p, o): (reason,) + raw[(p, o)] for (t, p, o), (_, reason) in reasons(d).items()
            if t == TB_LOWER.topic}
    assert got == want


def test_keyless_topic_is_refused_without_stopping_the_others(spark, small_dir, tmp_path):
    results = {r.topic: r for r in cdc_jobs.run_batch_apply(spark, small_dir, str(tmp_path / "lake"))}
    assert results["json.store.tb_nokey"].status == "refused"
    assert "json.store.tb_nokey" in results["json.store.tb_nokey"].error
    assert results["local.store.tb_lower"].status == "applied"
    assert results["local.store.TB_COMPOSITE_KEY"].status == "applied"


def test_schema_drift(spark, mid_dir):
    rows = {(r.topic, r.schema_id): r for r in cdc_jobs.schema_drift(spark, mid_dir).collect()}
    lower = {sid: r for (t, sid), r in rows.items() if t == "local.store.tb_lower"}
    reg = replay.registry(mid_dir)
    names = {}
    for sid in (3, 8, 12):
        env = json.loads(reg[sid])
        before = next(f for f in env["fields"] if f["name"] == "before")
        names[sid] = [f["name"] for f in before["type"][1]["fields"]]
    assert lower[3].fields_added == [] and lower[8].fields_added == [n for n in names[8] if n not in names[3]]
    assert lower[12].fields_added == ["memo"] and lower[12].not_in_lake == ["memo"]
    counts = {}
    seen = set()
    for r in pq.read_table(f"{mid_dir}/change_records.parquet").to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if r["topic"].startswith("local.") and r["value"] is not None and len(r["value"]) >= 5 and k not in seen:
            seen.add(k)
            key = (r["topic"], int.from_bytes(r["value"][1:5], "big"))
            counts[key] = counts.get(key, 0) + 1
    assert {k: r.records for k, r in rows.items()} == counts
