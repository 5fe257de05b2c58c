"""Change sequences for one key, built as framed Avro messages made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.operators import cdc
from bronzeline.operators.apply import OFFSET_SEQ, snapshot_state, winning_changes
from bronzeline.sources import changes as ch
from bronzeline.spec import TableSpec, bronze_name

TOPIC = "test.shop.items"
KEY_SCHEMA = {"type": "record", "name": "Key", "namespace": TOPIC,
              "fields": [{"name": "id", "type": "long"}, {"name": "code", "type": "string"}]}
ROW_FIELDS = [{"name": "id", "type": "long"}, {"name": "code", "type": "string"},
              {"name": "qty", "type": ["null", "int"], "default": None},
              {"name": "day", "type": ["null", {"type": "int", "connect.name": "io.debezium.time.Date"}],
               "default": None}]


def envelope(fields):
    return {"type": "record", "name": "Envelope", "namespace": TOPIC, "fields": [
        {"name": "before", "type": ["null", {"type": "record", "name": "Value", "fields": fields}]},
        {"name": "after", "type": ["null", "Value"]},
        {"name": "op", "type": "string"},
        {"name": "ts_ms", "type": ["null", "long"]}]}


V1 = envelope(ROW_FIELDS)
V2 = envelope(ROW_FIELDS + [{"name": "note", "type": ["null", "string"], "default": None}])
REGISTRY = {1: json.dumps(KEY_SCHEMA), 2: json.dumps(V1), 3: json.dumps(V2)}
SUBJECTS = [(1, f"{TOPIC}-key", 1), (2, f"{TOPIC}-value", 1), (3, f"{TOPIC}-value", 2)]


def zz(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def s(text):
    b = text.encode()
    return zz(len(b)) + b


def opt(value, enc):
    return b"\x00" if value is None else b"\x02" + enc(value)


def row(r, with_note):
    out = zz(r["id"]) + s(r["code"]) + opt(r.get("qty"), zz) + opt(r.get("day"), zz)
    if with_note:
        out += opt(r.get("note"), s)
    return out


def frame(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def message(offset, op, key, before=None, after=None, version=2, ts=None, partition=0):
    with_note = version == 3
    body = (opt(before, lambda r: row(r, with_note)) + opt(after, lambda r: row(r, with_note))
            + s(op) + opt(ts if ts is not None else 1_000 + offset, zz))
    return (TOPIC, partition, offset, frame(1, zz(key[0]) + s(key[1])), frame(version, body))


TARGET = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType()),
                       T.StructField("qty", T.IntegerType()), T.StructField("day", T.DateType())])
SPEC = TableSpec("shop.items", ("id", "code"), TOPIC)


def apply(spark, messages, snapshot=(), state=None):
    records = spark.createDataFrame(
        [(t, p, o, None, 0, k, v) for t, p, o, k, v in messages], ch.CHANGE_RECORD_SCHEMA)
    layout = ch.topic_layout(REGISTRY, SUBJECTS, TOPIC)
    if state is None:
        src = spark.createDataFrame(list(snapshot), TARGET)
        state = snapshot_state(cdc.bronze_rows(src, SPEC.keys, F.lit("2026-03-01 00:00:00")), OFFSET_SEQ)
    decoded = ch.decode_topic(records, REGISTRY, layout)
    merged = cdc.merge_latest(state, winning_changes(decoded, layout, TARGET, SPEC), SPEC.keys)
    return merged


def live(df):
    return {(r.id, r.code): (r.qty, r.day) for r in cdc.public(df).collect()}


def test_insert_update_update_keeps_the_last(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    out = live(apply(spark, [message(0, "c", (1, "a"), after=a),
                             message(1, "u", (1, "a"), before=a, after={**a, "qty": 2}),
                             message(2, "u", (1, "a"), before=a, after={**a, "qty": 3})]))
    assert out == {(1, "a"): (3, None)}


def test_delete_with_null_after_removes_the_row(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    out = live(apply(spark, [message(0, "c", (1, "a"), after=a), message(1, "d", (1, "a"), before=a)]))
    assert out == {}


def test_delete_then_insert_ends_as_insert(spark):
    a = {"id": 1, "code": "a", "qty": 5}
    out = live(apply(spark, [message(0, "d", (1, "a"), before=a), message(1, "c", (1, "a"), after=a)],
                     snapshot=[(1, "a", 1, None)]))
    assert out == {(1, "a"): (5, None)}


def test_unknown_keys(spark):
    a = {"id": 9, "code": "z", "qty": 1}
    out = live(apply(spark, [message(0, "u", (9, "z"), before=a, after=a),
                             message(1, "d", (8, "y"), before={"id": 8, "code": "y"})],
                     snapshot=[(1, "a", 1, None)]))
    assert out == {(1, "a"): (1, None), (9, "z"): (1, None)}


def test_update_to_null_stores_null(spark):
    a = {"id": 1, "code": "a", "qty": None, "day": 18641}
    out = live(apply(spark, [message(0, "u", (1, "a"), after=a)], snapshot=[(1, "a", 7, None)]))
    import datetime as dt
    assert out == {(1, "a"): (None, dt.date(2021, 1, 14))}


def test_two_schema_versions_in_one_batch_higher_offset_wins(spark):
    a = {"id": 1, "code": "a", "qty": 1, "note": "x"}
    out = live(apply(spark, [message(5, "u", (1, "a"), after={**a, "qty": 50}, version=2),
                             message(7, "u", (1, "a"), after={**a, "qty": 70}, version=3),
                             message(6, "u", (1, "a"), after={**a, "qty": 60}, version=2)]))
    assert out == {(1, "a"): (70, None)}


def test_tombstones_and_bad_frames_are_skipped(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    good = message(0, "c", (1, "a"), after=a)
    tomb = (TOPIC, 0, 1, good[3], None)
    bad_magic = (TOPIC, 0, 2, good[3], b"\x01" + good[4][1:])
    truncated = (TOPIC, 0, 3, good[3], good[4][:-2])
    short = (TOPIC, 0, 4, good[3], b"\x00\x00")
    merged = apply(spark, [good, tomb, bad_magic, truncated, short])
    assert live(merged) == {(1, "a"): (1, None)}
    records = spark.createDataFrame([(t, p, o, None, 0, k, v) for t, p, o, k, v in [good, tomb, bad_magic,
                                                                                  truncated, short]],
                                    ch.CHANGE_RECORD_SCHEMA)
    statuses = {r.offset: r.status for r in ch.decode_status(records, REGISTRY).collect()}
    assert statuses == {0: "ok", 1: "tombstone", 2: "bad_magic", 3: "undecodable", 4: "short_frame"}


def test_same_batch_twice_changes_nothing(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    batch = [message(3, "u", (1, "a"), after={**a, "qty": 2}), message(4, "d", (2, "b"), before={"id": 2, "code": "b"})]
    once = apply(spark, batch, snapshot=[(1, "a", 1, None), (2, "b", 1, None)])
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = apply(spark, batch, state=once)
    assert live(twice) == live(once) == {(1, "a"): (2, None)}


def test_older_change_in_a_later_batch_loses(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    first = apply(spark, [message(9, "d", (1, "a"), before=a)], snapshot=[(1, "a", 1, None)])
    first = spark.createDataFrame(first.collect(), first.schema)
    later = apply(spark, [message(4, "u", (1, "a"), after={**a, "qty": 4})], state=first)
    assert live(later) == {}


def test_separator_inside_key_values_does_not_merge_keys(spark):
    # The key text "1|a|b" could also be read as three parts; merging compares the key columns.
    x = {"id": 1, "code": "a|b", "qty": 1}
    y = {"id": 1, "code": "a", "qty": 2}
    out = live(apply(spark, [message(0, "c", (1, "a|b"), after=x), message(1, "c", (1, "a"), after=y)]))
    assert out == {(1, "a|b"): (1, None), (1, "a"): (2, None)}


@pytest.mark.parametrize("name, bronze", [("store.tb_lower", "store_bronze.tb_lower"),
                                          ("erp.dbo.TB_X", "dbo_bronze.tb_x"),
                                          (" Shop.Orders ", "shop_bronze.orders")])
def test_bronze_names_accept_two_and_three_parts(name, bronze):
    assert bronze_name(name) == bronze



def test_merge_keeps_the_table_column_order(spark):
    a = {"id": 1, "code": "a", "qty": 1}
    merged = apply(spark, [message(0, "c", (1, "a"), after=a)], snapshot=[(1, "x", 2, None)])
    assert cdc.public(merged).columns == ["id", "code", "qty", "day", "last_applied_date", "id_iceberg"]
