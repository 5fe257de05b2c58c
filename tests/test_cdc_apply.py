"""The distributed change apply against a one-message-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.plans import cdc_jobs
from tests import replay

LOAD_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def spark_rows(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(f.name))
    return {r["id"]: r.asDict() for r in df.select(*cols).collect()}


def same_float(a, b):
    if a is None or b is None:
        return a is b
    return struct.pack("<f", a) == struct.pack("<f", b) or a == b


def assert_same_tables(got, want):
    assert set(got) == set(want)
    for ident, row in want.items():
        g = got[ident]
        for k, v in row.items():
            if k == "float1":
                assert same_float(g[k], v), (ident, k, g[k], v)
            else:
                assert g[k] == v, (ident, k, g[k], v)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_batch_apply_equals_replay(spark, scale):
    d = replay_dir(scale)
    got = spark_rows(cdc_jobs.cdc_batch_apply(spark, d))
    assert_same_tables(got, replay.replay_lower(d, LOAD_TIME))


def test_guarded_apply_equals_replay(spark, small_dir):
    got = spark_rows(cdc_jobs.guarded_cdc_apply(spark, small_dir))
    assert_same_tables(got, replay.replay_lower(small_dir, LOAD_TIME, order="source_time"))


def test_latest_per_key_matches_replay(spark, small_dir):
    msgs = replay.decode_messages(small_dir, "local.store.tb_lower")
    want = {}
    for m in msgs:
        ident = (m["key"] or {}).get("id") or (m["image"] or {}).get("id")
        if ident not in want or m["offset"] > want[ident]["offset"]:
            want[ident] = m
    got = {r.id: r for r in cdc_jobs.latest_per_key(spark, small_dir).collect()}
    assert set(got) == set(want)
    for ident, m in want.items():
        assert (got[ident].offset, got[ident].op, got[ident].ts_ms) == (m["offset"], m["op"], m["ts_ms"])


def replay_dir(scale):
    from tests.conftest import data_dir
    return data_dir(scale)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, upserts, deletes", [(cdc_jobs.cdc_upsert, True, False),
                                                   (cdc_jobs.cdc_delete, False, True)])
def test_composite_merges_equal_replay(spark, scale, job, upserts, deletes):
    small_dir = replay_dir(scale)
    df = job(spark, small_dir)
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    got = {(r["id"], r["DATE1"], r["integer1"], r["char36"]): r.asDict() for r in df.select(*cols).collect()}
    want = replay.replay_composite(small_dir, LOAD_TIME, upserts, deletes)
    assert set(got) == set(want)
    for key, row in want.items():
        for k, v in row.items():
            if k == "float1":
                assert same_float(got[key][k], v), (key, k)
            else:
                assert got[key][k] == v, (key, k, got[key][k], v)
