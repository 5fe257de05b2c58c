"""Avro binary decoding for framed change messages, run inside Spark tasks.

This session has no ``from_avro`` (the spark-avro module is not on the class
path), so decoding runs as an Arrow-batched ``mapInArrow`` job: Spark splits
and schedules the records, and each task decodes its batch many messages at once
(see ``avro_columns``) or, where that does not work, singly with the small reader below.  Only the writer schemas travel to the tasks; they are tiny and
keyed by schema id.

The reader follows the Avro 1.x binary encoding: zig-zag variable-length
integers, little-endian IEEE floats, length-prefixed bytes and strings,
records as their fields in order, unions as a branch index then the value,
enums as an index, arrays and maps as blocks, fixed as raw bytes.  Named types
may be referenced by full or short name.  A value must use up its buffer
exactly; running short, bytes left over, a bad union branch or bad UTF-8 all
make the message undecodable.
"""

from __future__ import annotations

import json
import struct
from decimal import Decimal

from pyspark.sql import types as T

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class AvroDecodeError(ValueError):
    """The bytes are not exactly one value of the writer schema."""


# ---------------------------------------------------------------- schema parsing

class Node:
    """A parsed schema node.  ``kind`` is the Avro type; ``logical`` the logical
    or connector type name (``connect.name``) when one is given."""

    __slots__ = ("kind", "name", "fields", "branches", "items", "values", "symbols",
                 "size", "precision", "scale", "logical")

    def __init__(self, kind, **kw):
        self.kind = kind
        self.name = kw.get("name")
        self.fields = kw.get("fields")
        self.branches = kw.get("branches")
        self.items = kw.get("items")
        self.values = kw.get("values")
        self.symbols = kw.get("symbols")
        self.size = kw.get("size")
        self.precision = kw.get("precision")
        self.scale = kw.get("scale")
        self.logical = kw.get("logical")


def parse_schema(text_or_obj) -> Node:
    """Parse Avro schema JSON (text or already loaded) into a ``Node`` tree."""
    obj = json.loads(text_or_obj) if isinstance(text_or_obj, str) else text_or_obj
    names: dict[str, Node] = {}
    return _parse(obj, None, names)


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _parse(obj, namespace, names) -> Node:
    if isinstance(obj, list):
        return Node("union", branches=[_parse(b, namespace, names) for b in obj])
    if isinstance(obj, str):
        if obj in PRIMITIVES:
            return Node(obj)
        for candidate in (_full_name(obj, namespace), obj):
            if candidate in names:
                return names[candidate]
        raise ValueError(f"unknown Avro type name {obj!r}")
    kind = obj["type"]
    logical = obj.get("connect.name") or obj.get("logicalType")
    if kind in ("record", "error"):
        ns = obj.get("namespace", namespace)
        full = _full_name(obj["name"], ns)
        ns = full.rsplit(".", 1)[0] if "." in full else ns
        node = Node("record", name=full, fields=[], logical=logical)
        names[full] = node
        names.setdefault(obj["name"], node)
        for f in obj["fields"]:
            node.fields.append((f["name"], _parse(f["type"], ns, names)))
        return node
    if kind == "enum":
        full = _full_name(obj["name"], obj.get("namespace", namespace))
        node = Node("enum", name=full, symbols=list(obj["symbols"]), logical=logical)
        names[full] = node
        names.setdefault(obj["name"], node)
        return node
    if kind == "fixed":
        full = _full_name(obj["name"], obj.get("namespace", namespace))
        node = Node("fixed", name=full, size=int(obj["size"]), logical=logical,
                    precision=obj.get("precision"), scale=obj.get("scale"))
        names[full] = node
        names.setdefault(obj["name"], node)
        return node
    if kind == "array":
        return Node("array", items=_parse(obj["items"], namespace, names))
    if kind == "map":
        return Node("map", values=_parse(obj["values"], namespace, names))
    if isinstance(kind, (dict, list)):
        return _parse(kind, namespace, names)
    if kind in PRIMITIVES:
        node = Node(kind, logical=logical)
        if obj.get("logicalType") == "decimal":
            node.precision = int(obj.get("precision", 38))
            node.scale = int(obj.get("scale", 0))
        return node
    return _parse(kind, namespace, names)


def non_null(node: Node) -> Node:
    """The value branch of a ``[null, X]`` union, else the node itself."""
    if node.kind == "union":
        rest = [b for b in node.branches if b.kind != "null"]
        if len(rest) == 1:
            return rest[0]
    return node


def spark_type(node: Node) -> T.DataType:
    """Spark type that holds the decoded (still encoded, for temporals) value."""
    node = non_null(node)
    k = node.kind
    if k in ("bytes", "fixed") and node.precision is not None:
        return T.DecimalType(int(node.precision), int(node.scale or 0))
    simple = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
              "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
              "string": T.StringType(), "enum": T.StringType(), "fixed": T.BinaryType(),
              "null": T.NullType()}
    if k in simple:
        return simple[k]
    if k == "record":
        return T.StructType([T.StructField(n, spark_type(f), True) for n, f in node.fields])
    if k == "array":
        return T.ArrayType(spark_type(node.items), True)
    if k == "map":
        return T.MapType(T.StringType(), spark_type(node.values), True)
    raise ValueError(f"Avro union {[b.kind for b in node.branches]} has no single Spark type")


def logical_name(node: Node) -> str | None:
    return non_null(node).logical


# ---------------------------------------------------------------- binary reading

def _read_long(buf: bytes, pos: int):
    b = buf[pos]
    if b < 0x80:
        return (b >> 1) ^ -(b & 1), pos + 1
    acc = b & 0x7F
    shift = 7
    pos += 1
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _reader(node: Node, cache: dict):
    """Compile ``node`` into a function ``(buf, pos) -> (value, pos)``."""
    key = id(node)
    if key in cache:
        return cache[key]
    k = node.kind

    if k == "null":
        def read(buf, pos):
            return None, pos
    elif k == "boolean":
        def read(buf, pos):
            b = buf[pos]
            if b > 1:
                raise AvroDecodeError("bad boolean")
            return b == 1, pos + 1
    elif k == "int":
        def read(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -2147483648 <= v <= 2147483647:
                raise AvroDecodeError("int out of range")
            return v, pos
    elif k == "long":
        def read(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -9223372036854775808 <= v <= 9223372036854775807:
                raise AvroDecodeError("long out of range")
            return v, pos
    elif k == "float":
        unpack_f = struct.Struct("<f").unpack_from

        def read(buf, pos):
            if pos + 4 > len(buf):
                raise AvroDecodeError("short float")
            return unpack_f(buf, pos)[0], pos + 4
    elif k == "double":
        unpack_d = struct.Struct("<d").unpack_from

        def read(buf, pos):
            if pos + 8 > len(buf):
                raise AvroDecodeError("short double")
            return unpack_d(buf, pos)[0], pos + 8
    elif k in ("bytes", "string", "fixed"):
        size = node.size
        precision, scale = node.precision, node.scale
        is_string = k == "string"

        def read(buf, pos):
            if size is None:
                n, pos = _read_long(buf, pos)
            else:
                n = size
            end = pos + n
            if n < 0 or end > len(buf):
                raise AvroDecodeError("short bytes")
            raw = bytes(buf[pos:end])
            if is_string:
                return raw.decode("utf-8"), end
            if precision is not None:
                unscaled = int.from_bytes(raw, "big", signed=True)
                if abs(unscaled) >= 10 ** int(precision):
                    raise AvroDecodeError("decimal out of precision")
                return Decimal(f"{unscaled}e-{int(scale or 0)}"), end
            return raw, end
    elif k == "enum":
        symbols = node.symbols

        def read(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(symbols):
                raise AvroDecodeError("bad enum index")
            return symbols[i], pos
    elif k == "union":
        readers = [_reader(b, cache) for b in node.branches]
        if len(readers) == 2 and node.branches[0].kind == "null":
            value_reader = readers[1]

            def read(buf, pos):
                # [null, X]: branch 0 is one zero byte, branch 1 one byte 0x02.
                b = buf[pos]
                if b == 0:
                    return None, pos + 1
                if b == 2:
                    return value_reader(buf, pos + 1)
                raise AvroDecodeError("bad union branch")
        else:
            def read(buf, pos):
                i, pos = _read_long(buf, pos)
                if not 0 <= i < len(readers):
                    raise AvroDecodeError("bad union branch")
                return readers[i](buf, pos)
    elif k == "record":
        fields: list = []

        def read(buf, pos):
            out = {}
            for name, r in fields:
                out[name], pos = r(buf, pos)
            return out, pos
        cache[key] = read
        fields.extend((n, _reader(f, cache)) for n, f in node.fields)
        return read
    elif k in ("array", "map"):
        inner = _reader(node.items if k == "array" else node.values, cache)
        is_map = k == "map"

        def read(buf, pos):
            out = {} if is_map else []
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)
                for _ in range(count):
                    if is_map:
                        klen, pos = _read_long(buf, pos)
                        name = bytes(buf[pos:pos + klen]).decode("utf-8")
                        pos += klen
                        out[name], pos = inner(buf, pos)
                    else:
                        v, pos = inner(buf, pos)
                        out.append(v)
    else:
        raise ValueError(f"unsupported Avro type {k}")
    cache[key] = read
    return read


def compile_reader(node: Node):
    """A function ``bytes -> value`` that insists on consuming every byte."""
    read = _reader(node, {})

    def decode(body: bytes):
        try:
            value, pos = read(body, 0)
        except AvroDecodeError:
            raise
        except (IndexError, struct.error, UnicodeDecodeError, ValueError, RecursionError) as exc:
            raise AvroDecodeError(str(exc)) from exc
        if pos != len(body):
            raise AvroDecodeError("bytes left over")
        return value
    return decode
