"""The Avro reader against byte strings worked out by hand from the Avro specification."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from bronzeline.sources import avro


def decode(schema, data: bytes):
    return avro.compile_reader(avro.parse_schema(json.dumps(schema)))(data)


@pytest.mark.parametrize("value, data", [(0, b"\x00"), (-1, b"\x01"), (1, b"\x02"), (-64, b"\x7f"),
                                         (64, b"\x80\x01"), (-65, b"\x81\x01"), (8192, b"\x80\x80\x01")])
def test_zigzag_longs(value, data):
    assert decode("long", data) == value


def test_strings_bytes_floats():
    assert decode("string", b"\x06foo") == "foo"
    assert decode("bytes", b"\x04\x00\xff") == b"\x00\xff"
    assert decode("float", b"\x00\x00\xc0\x3f") == 1.5
    assert decode("double", b"\x00\x00\x00\x00\x00\x00\xf8\x3f") == 1.5
    assert decode("boolean", b"\x01") is True


def test_union_and_record_with_named_reference():
    schema = {"type": "record", "name": "Envelope", "namespace": "n", "fields": [
        {"name": "before", "type": ["null", {"type": "record", "name": "Value", "fields": [
            {"name": "id", "type": "long"}, {"name": "s", "type": ["null", "string"]}]}]},
        {"name": "after", "type": ["null", "Value"]},
        {"name": "op", "type": "string"}]}
    # before = null; after = Value(id=3, s="a"); op = "u"
    data = b"\x00" + b"\x02" + b"\x06" + b"\x02\x02a" + b"\x02u"
    assert decode(schema, data) == {"before": None, "after": {"id": 3, "s": "a"}, "op": "u"}


def test_decimal_is_twos_complement():
    schema = {"type": "bytes", "logicalType": "decimal", "precision": 5, "scale": 2}
    assert decode(schema, b"\x02\x85") == Decimal("-1.23")
    assert decode(schema, b"\x04\x01\x00") == Decimal("2.56")


def test_arrays_and_maps_in_blocks():
    assert decode({"type": "array", "items": "long"}, b"\x04\x02\x04\x00") == [1, 2]
    # a block with a negative count carries its byte size
    assert decode({"type": "array", "items": "long"}, b"\x03\x04\x02\x04\x00") == [1, 2]
    assert decode({"type": "map", "values": "long"}, b"\x02\x02k\x0a\x00") == {"k": 5}


@pytest.mark.parametrize("data", [b"", b"\x06fo", b"\x02\x02a\x00", b"\x80"])
def test_bad_bytes_are_undecodable(data):
    with pytest.raises(avro.AvroDecodeError):
        decode(["null", "string"] if data[:1] == b"\x02" else "string", data)


def test_bad_union_branch():
    with pytest.raises(avro.AvroDecodeError):
        decode(["null", "long"], b"\x04\x02")


def test_spark_types_of_schema():
    from pyspark.sql import types as T
    node = avro.parse_schema(json.dumps(["null", {"type": "bytes", "logicalType": "decimal",
                                                  "precision": 12, "scale": 8}]))
    assert avro.spark_type(node) == T.DecimalType(12, 8)
    assert avro.spark_type(avro.parse_schema('"float"')) == T.FloatType()
