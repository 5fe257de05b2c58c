"""Applying a growing log in several runs, and fields that widen between schema versions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.types import wider_type
from bronzeline.operators.apply import (QUARANTINE_NAMESPACE,
                                        side_rows)
from bronzeline.plans import cdc_jobs
from bronzeline.plans.store import TB_COMPOSITE_KEY, TB_LOWER, TB_NOKEY
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources import changes as ch
from bronzeline.sources.json_changes import image_layout
from bronzeline.sources.tables import read_table

RECORD = ["partition", "offset", "reason"]


def rows(df):
    return sorted(map(repr, df.collect()))


def test_each_run_applies_only_new_records(spark, small_dir, tmp_path):
    early = tmp_path / "early"
    early.mkdir()
    for name in os.listdir(small_dir):
        if name != "change_records.parquet":
            os.symlink(f"{small_dir}/{name}", early / name)
    log = read_table(spark, small_dir, "change_records")
    middle = log.groupBy("topic", "partition").agg(F.expr("percentile_disc(0.5) within group (order by offset)").alias("m"))
    log.join(middle, ["topic", "partition"]).where("offset <= m").select(log.columns).write.parquet(
        str(early / "change_records.parquet"))
    lake, whole = str(tmp_path / "lake"), str(tmp_path / "whole")
    first = {r.target: r for r in cdc_jobs.run_batch_apply(spark, str(early), lake)}
    second = {r.target: r for r in cdc_jobs.run_batch_apply(spark, small_dir, lake)}
    cdc_jobs.run_batch_apply(spark, small_dir, whole)
    for spec in (TB_LOWER, TB_COMPOSITE_KEY):
        assert first[spec.target].records + second[spec.target].records == log.where(F.col("topic") == spec.topic).count()
        assert rows(cdc_jobs.bronze_table(spark, lake, spec.target)) == rows(cdc_jobs.bronze_table(spark, whole, spec.target))
    again = cdc_jobs.run_batch_apply(spark, small_dir, lake)
    assert {r.status for r in again if r.target in first and r.target != "store_bronze.tb_nokey"} == {"skipped"}
    assert LakeTable(spark, lake, TB_LOWER.target).versions() == [0, 1, 2]


def envelope(kind: str) -> str:
    image = {"type": "record", "name": "Row", "fields": [{"name": "n", "type": kind}]}
    return json.dumps({"type": "record", "name": "Envelope", "fields": [
        {"name": "before", "type": ["null", image]}, {"name": "after", "type": ["null", "Row"]},
        {"name": "op", "type": "string"}, {"name": "ts_ms", "type": "long"}]})


def test_widened_fields_decode(spark):
    # Messages made up for the test: no image before, n = 5 after (an int, then a long), op c, ts_ms 0.
    registry = {1: envelope("int"), 2: envelope("long")}
    layout = ch.topic_layout(registry, [(1, "t-value", 1), (2, "t-value", 2)], "t")
    assert layout.image["n"].dataType == T.LongType()
    body = bytes([0, 2, 10, 2]) + b"c" + bytes([0])
    log = spark.createDataFrame([("t", 0, i, None, 0, None, bytearray(bytes([0, 0, 0, 0, i]) + body)) for i in (1, 2)],
                                ch.CHANGE_RECORD_SCHEMA)
    got = ch.decode_topic(log, registry, layout).orderBy("offset").collect()
    assert [(r.status, r.after.n) for r in got] == [("ok", 5), ("ok", 5)]


def test_widened_json_fields_take_the_wider_type():
    texts = [json.dumps({"fields": [{"field": "after", "type": "struct", "fields": [{"field": "n", "type": kind}]}]})
             for kind in ("int64", "int32")]
    for order in (texts, texts[::-1]):
        assert image_layout(order)[0]["n"].dataType == T.LongType()


def test_wider_type():
    assert wider_type(T.FloatType(), T.DoubleType(), "f") == T.DoubleType()
    assert wider_type(T.DecimalType(5, 2), T.DecimalType(6, 1), "f") == T.DecimalType(7, 2)
    with pytest.raises(ValueError, match="field x changes"):
        wider_type(T.StringType(), T.LongType(), "field x")


def test_inserts_without_a_key_are_added_once(spark, mid_dir, tmp_path):
    lake, log = str(tmp_path / "lake"), read_table(spark, mid_dir, "change_records")
    source = read_table(spark, mid_dir, "tb_nokey")
    inserts = cdc_jobs.json_decode(spark, mid_dir).where("op = 'c'")
    got = cdc_jobs.keyless_apply(spark, mid_dir).drop("last_applied_date")
    want = source.unionByName(inserts.select(source.columns))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    # Made-up messages after the last one: a delete, no envelope, no image, a null value, and an insert seen before.
    last = log.where(F.col("topic") == TB_NOKEY.topic).orderBy(F.desc("offset")).first()
    values = [last.value.replace(b'"op":"c"', b'"op":"d"').replace(b'"op": "c"', b'"op": "d"'), b"no json", b'{"payload": {"op": "c", "after": null, "ts_ms": 1}}', None, last.value]
    more = spark.createDataFrame([{**last.asDict(), "offset": last.offset + 1 + i, "value": v} for i, v in enumerate(values)], log.schema)
    grown = tmp_path / "grown"
    log.unionByName(more).write.parquet(f"{grown}/change_records.parquet")
    source.write.parquet(f"{grown}/tb_nokey.parquet")
    counts = [(cdc_jobs.run_keyless_apply(spark, tables, lake).status, LakeTable(spark, lake, TB_NOKEY.target).read().count())
              for tables in (mid_dir, mid_dir, str(grown))]
    n = want.count()
    assert counts == [("applied", n), ("skipped", n), ("applied", n + 1)]
    rejected = side_rows(spark, lake, QUARANTINE_NAMESPACE, TB_NOKEY.target).where(F.col("offset") > last.offset)
    assert {r.offset - last.offset: r.reason for r in rejected.collect()} == {1: "not_an_insert", 2: "not_an_envelope", 3: "no_after_image"}
