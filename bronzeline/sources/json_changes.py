"""Change messages written by the JSON converter, with their schema embedded.

Each value is the text ``{"schema": ..., "payload": {"before", "after", "op",
"ts_ms"}}``.  The distinct embedded schemas (a handful per topic) are read
first; from them Spark gets one struct type for ``from_json`` and the logical
type of each field, so decoding runs entirely on the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.temporal import DEFAULT_SOURCE_ZONE, decode_logical
from bronzeline.functions.types import wider_type

# Distinct embedded schemas are versions of one table; more than this is not a schema set.
MAX_EMBEDDED_SCHEMAS = 1_000

CONNECT_TYPES = {
    "int8": T.ByteType(), "int16": T.ShortType(), "int32": T.IntegerType(),
    "int64": T.LongType(), "float32": T.FloatType(), "float64": T.DoubleType(),
    "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType(),
    "string": T.StringType(), "bytes": T.StringType(),
}


def _connect_type(field: dict) -> T.DataType:
    kind = field.get("type")
    if kind == "struct":
        return T.StructType([T.StructField(f["field"], _connect_type(f), True)
                             for f in field.get("fields", [])])
    if kind == "array":
        return T.ArrayType(_connect_type(field.get("items", {})), True)
    if kind == "map":
        return T.MapType(_connect_type(field.get("keys", {})), _connect_type(field.get("values", {})))
    return CONNECT_TYPES.get(kind, T.StringType())


def image_layout(schema_texts: list[str]) -> tuple[T.StructType, dict[str, str | None]]:
    """Union of row-image fields over embedded schemas, and each field's logical type."""
    fields: dict[str, T.DataType] = {}
    logical: dict[str, str | None] = {}
    for text in sorted(schema_texts):
        env = json.loads(text)
        for side in env.get("fields", []):
            if side.get("field") not in ("before", "after") or side.get("type") != "struct":
                continue
            for f in side.get("fields", []):
                name = f["field"]
                dtype = _connect_type(f)
                fields[name] = wider_type(fields.get(name, dtype), dtype, f"field {name}")
                if logical.get(name) is None:
                    logical[name] = f.get("name")
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()]), logical


def decode_json_topic(records: DataFrame, target: T.StructType,
                      zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Decode JSON change records onto ``target``'s columns plus op, ts_ms and whether there is an image.

    The image is ``before`` for deletes, else ``after``.  JSON nulls and
    missing fields give null; dates and wall-clock timestamps are decoded by
    the logical type the embedded schema names.
    """
    text = F.col("value").cast("string")
    rows = (records.select(F.get_json_object(text, "$.schema").alias("s"))
            .filter(F.col("s").isNotNull()).distinct()
            .limit(MAX_EMBEDDED_SCHEMAS + 1).collect())
    if len(rows) > MAX_EMBEDDED_SCHEMAS:
        raise ValueError("too many distinct embedded schemas")
    image_type, logical = image_layout([r.s for r in rows])
    payload = T.StructType([
        T.StructField("before", image_type), T.StructField("after", image_type),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])
    envelope = T.StructType([T.StructField("payload", payload)])
    parsed = records.select("partition", "offset",
                            F.from_json(text, envelope).getField("payload").alias("p"))
    img = F.when(F.col("p.op") == "d", F.col("p.before")).otherwise(F.col("p.after"))
    names = set(image_type.fieldNames())
    cols = []
    for f in target.fields:
        if f.name in names:
            raw = img.getField(f.name)
            decoded = decode_logical(raw, logical.get(f.name), zone)
            cols.append((raw if decoded is None else decoded).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return parsed.select("partition", "offset", F.col("p.op").alias("op"),
                         F.col("p.ts_ms").alias("ts_ms"), img.isNotNull().alias("has_image"), *cols)
