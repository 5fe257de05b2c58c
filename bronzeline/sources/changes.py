"""Change records as read from the broker, their wire frames and their decoding.

A change record carries ``topic, partition, offset, timestamp, timestampType,
key, value``.  Binary topics frame key and value as one magic byte (0), a
4-byte big-endian schema id, then an Avro body written with that schema.
``(topic, partition, offset)`` names one message; exact copies of a record may
occur and count once wherever counts matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bronzeline.functions.keys import bytes_to_int
from bronzeline.functions.types import wider_type
from bronzeline.session import ship_package
from bronzeline.sources import avro, avro_columns
from bronzeline.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]

CHANGE_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Frame checks in the order they are applied; the first failing one is the reason.
OK, TOMBSTONE = "ok", "tombstone"
SHORT_FRAME, BAD_MAGIC, UNKNOWN_SCHEMA, UNDECODABLE = (
    "short_frame", "bad_magic", "unknown_schema", "undecodable")

# A registry holds one row per writer schema; more than this many rows is not a registry.
MAX_REGISTRY_ROWS = 100_000


def read_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; exact copies count once."""
    return records.dropDuplicates(RECORD_ID)


def binary_topics(records: DataFrame, prefix: str = "local.") -> DataFrame:
    return records.filter(F.col("topic").startswith(prefix))


# ---------------------------------------------------------------- wire frames

def frame_magic(b: Column) -> Column:
    """Byte 1 as 0-255, null when the frame is null or shorter than 5 bytes."""
    return F.when(F.length(b) >= 5, F.conv(F.hex(F.substring(b, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(b: Column) -> Column:
    """Bytes 2-5 as a big-endian unsigned number, null for null or short frames."""
    return F.when(F.length(b) >= 5, bytes_to_int(b, 2, 4))


def frame_body(b: Column) -> Column:
    """Byte 6 onward (possibly empty), null for null or short frames."""
    return F.when(F.length(b) >= 5, F.substring(b, 6, 2147483647))


def unframe(records: DataFrame) -> DataFrame:
    """Add magic byte, schema id and body of the value, and the key's schema id."""
    return records.select(
        "*",
        frame_magic(F.col("value")).alias("value_magic"),
        frame_schema_id(F.col("value")).alias("value_schema_id"),
        frame_body(F.col("value")).alias("value_body"),
        frame_schema_id(F.col("key")).alias("key_schema_id"),
    )


# ---------------------------------------------------------------- registry

def load_registry(registry: DataFrame, max_rows: int = MAX_REGISTRY_ROWS) -> dict[int, str]:
    """Writer schemas by id, brought to the Spark driver after a size check.

    The registry grows with schema versions, not with data, so it is small;
    the check makes that assumption explicit instead of silent.
    """
    rows = registry.select("schema_id", "schema_text").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"schema registry has more than {max_rows} rows")
    return {int(r.schema_id): r.schema_text for r in rows}


def read_registry(spark: SparkSession, tables_dir: str) -> dict[int, str]:
    return load_registry(read_table(spark, tables_dir, "schema_registry"))


@dataclass
class TopicLayout:
    """What the writer schemas of one topic decode to.

    ``image`` is the union of the row-image fields over all value schema
    versions (newest version first, then fields only older versions have);
    ``logical`` records per field and schema id the connector's logical type.
    """

    topic: str
    key: T.StructType
    image: T.StructType
    logical: dict[str, dict[int, str | None]] = field(default_factory=dict)
    value_ids: list[int] = field(default_factory=list)


def _envelope_image(node: avro.Node) -> avro.Node | None:
    node = avro.non_null(node)
    if node.kind != "record":
        return None
    fields = dict(node.fields)
    for side in ("after", "before"):
        if side in fields:
            image = avro.non_null(fields[side])
            if image.kind == "record":
                return image
    return None


def topic_layout(registry: dict[int, str], subjects: list[tuple[int, str, int]], topic: str) -> TopicLayout:
    """Build the decoded layout of ``topic`` from its registered subjects."""
    value_ids = sorted(
        [(v, sid) for sid, subj, v in subjects if subj == f"{topic}-value"], reverse=True)
    key_ids = sorted(
        [(v, sid) for sid, subj, v in subjects if subj == f"{topic}-key"], reverse=True)
    image_fields: dict[str, T.DataType] = {}
    logical: dict[str, dict[int, str | None]] = {}
    for _, sid in value_ids:
        image = _envelope_image(avro.parse_schema(registry[sid]))
        if image is None:
            continue
        for name, node in image.fields:
            dtype = avro.spark_type(node)
            image_fields[name] = wider_type(image_fields.get(name, dtype), dtype, f"{topic}: field {name}")
            logical.setdefault(name, {})[sid] = avro.logical_name(node)
    key_fields: dict[str, T.DataType] = {}
    for _, sid in key_ids:
        node = avro.non_null(avro.parse_schema(registry[sid]))
        if node.kind == "record":
            for name, fnode in node.fields:
                dtype = avro.spark_type(fnode)
                key_fields[name] = wider_type(key_fields.get(name, dtype), dtype, f"{topic}: key {name}")
                logical.setdefault(f"key.{name}", {})[sid] = avro.logical_name(fnode)
    return TopicLayout(
        topic=topic,
        key=T.StructType([T.StructField(n, t, True) for n, t in key_fields.items()]),
        image=T.StructType([T.StructField(n, t, True) for n, t in image_fields.items()]),
        logical=logical,
        value_ids=[sid for _, sid in value_ids],
    )


def decoded_schema(layout: TopicLayout) -> T.StructType:
    fields = [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key_schema_id", T.LongType()),
        T.StructField("value_schema_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("key_image", layout.key),
        T.StructField("before", layout.image),
        T.StructField("after", layout.image),
        # Original bytes, kept only for rejected frames (null for every other row).
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
    return T.StructType(fields)


def _frame_id(b):
    if b is None or len(b) < 5:
        return None
    return int.from_bytes(b[1:5], "big")


class _StructBuilder:
    """Collects row images and builds one Arrow struct column, field by field."""

    def __init__(self, arrow_type: pa.StructType):
        self.type = arrow_type
        self.records: list = []

    def add(self, record):
        self.records.append(record)

    def finish(self) -> pa.Array:
        recs = self.records
        if self.type.num_fields == 0:
            return pa.nulls(len(recs), type=self.type)
        arrays = []
        for i in range(self.type.num_fields):
            name = self.type.field(i).name
            arrays.append(pa.array([None if r is None else r.get(name) for r in recs],
                                   type=self.type.field(i).type))
        mask = pa.array([r is None for r in recs], type=pa.bool_())
        return pa.StructArray.from_arrays(arrays, fields=list(self.type), mask=mask)


def _frames(column: pa.Array):
    """The bytes that a binary column's frames lie in, each one's start and end, and its schema id.

    The id is -1 for null and short frames and -2 for those with a wrong magic byte.
    """
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    start, end = at[:-1], at[1:]
    ids = np.full(len(column), -1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    framed = np.flatnonzero((end - start >= 5) & column.is_valid().to_numpy(zero_copy_only=False))
    if len(framed):
        head = data[start[framed][:, None] + np.arange(5)].astype(np.int64)
        number = head[:, 1] << 24 | head[:, 2] << 16 | head[:, 3] << 8 | head[:, 4]
        ids[framed] = np.where(head[:, 0] == 0, number, -2)
    return data, start + 5, end, ids


STATUS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key_schema_id", T.LongType()), T.StructField("value_schema_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType())])


def make_batch_decoder(registry: dict[int, str], layout: TopicLayout | None):
    """The function each task runs over its Arrow batches of change records.

    Without a ``layout`` only the status, op and ts_ms of each message are
    returned (the envelope is still decoded in full to validate it), which
    serves every topic in one pass.

    Messages that share their schemas are decoded together, column by column.
    The others, and those that do not decode that way, are read one by one,
    which also finds the reason why a message is invalid.
    """
    with_images = layout is not None
    out_schema = to_arrow_schema(decoded_schema(layout) if with_images else STATUS_SCHEMA)
    key_type = out_schema.field("key_image").type if with_images else None
    image_type = out_schema.field("before").type if with_images else None
    envelope_type = pa.struct([out_schema.field(name) for name in ("op", "ts_ms", *(("before", "after") if with_images else ()))])

    def decode_batches(batches):
        readers: dict[int, object] = {}

        def reader(sid):
            if sid not in readers:
                try:
                    readers[sid] = avro.compile_reader(avro.parse_schema(registry[sid]))
                except (ValueError, KeyError):
                    readers[sid] = None
            return readers[sid]

        column_readers: dict[int, object] = {}

        def column_reader(sid):
            if sid not in column_readers:
                try:
                    column_readers[sid] = avro_columns.column_reader(avro.parse_schema(registry[sid]))
                except (ValueError, KeyError):
                    column_readers[sid] = None
            return column_readers[sid]

        def envelope_reader(sid):
            """The column reader of an envelope whose fields have the types of the result, else None."""
            found = column_reader(sid)
            return found if found and avro_columns.fits(found[0], envelope_type) else None

        def read_together(batch):
            """Decoded batches of messages with the same schemas, then the rows that are left over."""
            left = np.ones(batch.num_rows, bool)
            data, start, end, vids = _frames(batch.column("value"))
            key_data, key_start, key_end, kids = _frames(batch.column("key"))
            for vid, kid in np.unique(np.stack([vids, kids], axis=1), axis=0).tolist():
                envelope = envelope_reader(vid) if vid in registry else None
                key = column_reader(kid) if with_images and kid in registry else None
                key_fits = kid == -1 or kid >= 0 and (not with_images or key and avro_columns.fits(key[0], key_type))
                if not envelope or not key_fits:
                    continue
                rows = np.flatnonzero((vids == vid) & (kids == kid))
                found, good = envelope[1](data, start[rows], end[rows])
                found = avro_columns.conform(found, envelope_type)
                n = len(rows)
                images = []
                if with_images:
                    images = [pa.nulls(n, key_type), found.field("before"), found.field("after")]
                    if key:
                        key_values, key_good = key[1](key_data, key_start[rows], key_end[rows])
                        images[0], good = avro_columns.conform(key_values, key_type), good & key_good
                own = batch.take(pa.array(rows))
                cols = [own.column(name).cast(out_schema.field(name).type) for name in ("topic", "partition", "offset", "timestamp")]
                # Short and null keys name no schema.
                cols += [pa.array([None if kid < 0 else kid], pa.int64()).take(pa.array(np.zeros(n, np.int64))),
                         pa.array(np.full(n, vid)), pa.array([OK]).take(pa.array(np.zeros(n, np.int64))),
                         found.field("op"), found.field("ts_ms"), *images, pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())]
                yield pa.RecordBatch.from_arrays(cols, schema=out_schema).filter(pa.array(good))
                left[rows[good]] = False
            if left.any():
                yield from read_singly(batch.filter(pa.array(left)))

        def read_singly(batch):
            keys = batch.column("key").to_pylist()
            values = batch.column("value").to_pylist()
            n = len(values)
            kids, vids, status, ops, ts = ([None] * n for _ in range(5))
            if with_images:
                kimg, before, after = (_StructBuilder(key_type), _StructBuilder(image_type),
                                       _StructBuilder(image_type))
            for i in range(n):
                k, v = keys[i], values[i]
                kid = _frame_id(k)
                kids[i] = kid
                key_value = None
                if with_images and kid is not None and k[0] == 0 and kid in registry:
                    r = reader(kid)
                    if r is not None:
                        try:
                            key_value = r(k[5:])
                        except avro.AvroDecodeError:
                            key_value = None
                if with_images:
                    kimg.add(key_value if isinstance(key_value, dict) else None)
                env = None
                if v is None:
                    status[i] = TOMBSTONE
                elif len(v) < 5:
                    status[i] = SHORT_FRAME
                else:
                    vid = int.from_bytes(v[1:5], "big")
                    vids[i] = vid
                    if v[0] != 0:
                        status[i] = BAD_MAGIC
                    elif vid not in registry:
                        status[i] = UNKNOWN_SCHEMA
                    else:
                        r = reader(vid)
                        try:
                            if r is None:
                                raise avro.AvroDecodeError("schema does not parse")
                            env = r(v[5:])
                            status[i] = OK
                        except avro.AvroDecodeError:
                            status[i] = UNDECODABLE
                if isinstance(env, dict):
                    ops[i] = env.get("op")
                    ts[i] = env.get("ts_ms")
                if with_images:
                    b = env.get("before") if isinstance(env, dict) else None
                    a = env.get("after") if isinstance(env, dict) else None
                    before.add(b if isinstance(b, dict) else None)
                    after.add(a if isinstance(a, dict) else None)
            cols = [batch.column("topic"), batch.column("partition"), batch.column("offset"),
                    batch.column("timestamp")]
            cols = [c.cast(out_schema.field(j).type) for j, c in enumerate(cols)]
            cols += [pa.array(kids, pa.int64()), pa.array(vids, pa.int64()),
                     pa.array(status, pa.string()), pa.array(ops, pa.string()),
                     pa.array(ts, pa.int64())]
            if with_images:
                cols += [kimg.finish(), before.finish(), after.finish()]
            rejected = pa.array([st not in (OK, TOMBSTONE) for st in status], pa.bool_())
            cols += [pc.if_else(rejected, batch.column("key"), pa.scalar(None, pa.binary())),
                     pc.if_else(rejected, batch.column("value"), pa.scalar(None, pa.binary()))]
            yield pa.RecordBatch.from_arrays(cols, schema=out_schema)

        for batch in batches:
            yield from read_together(batch)

    return decode_batches


def decode_topic(records: DataFrame, registry: dict[int, str], layout: TopicLayout) -> DataFrame:
    """Decode the framed records of one topic in Arrow batches on the executors.

    Every input row gives one output row with a ``status``: ``ok`` for a
    decoded message, ``tombstone`` for a null value, or the reason the value
    is invalid.  ``key_image`` is the decoded message key (null when it cannot
    be decoded); ``before`` and ``after`` are the envelope's row images in the
    topic's layout, still in the connector's encodings.  ``key`` and ``value``
    carry the original bytes of rejected frames only.
    """
    ship_package(records.sparkSession)
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    fn = make_batch_decoder(registry, layout)
    topic_rows = spread_for_decoding(records.filter(F.col("topic") == layout.topic).select(*cols))
    return topic_rows.mapInArrow(fn, decoded_schema(layout))


def load_registry_entries(registry: DataFrame, max_rows: int = MAX_REGISTRY_ROWS):
    """Schema texts by id and (id, subject, version) triples, after one size-checked read."""
    rows = (registry.select("schema_id", "subject", "version", "schema_text")
            .limit(max_rows + 1).collect())
    if len(rows) > max_rows:
        raise ValueError(f"schema registry has more than {max_rows} rows")
    texts = {int(r.schema_id): r.schema_text for r in rows}
    subjects = [(int(r.schema_id), r.subject, int(r.version)) for r in rows]
    return texts, subjects


# Most splits a few-file input is spread over before decoding; a micro-batch is
# small next to a large cluster, so using every core would only make tiny tasks.
MAX_DECODE_SPREAD = 64


def spread_for_decoding(rows: DataFrame) -> DataFrame:
    """Decoding is CPU work in Python: when the input arrives in fewer splits than
    there are cores (one large file), spread it first; many files need no shuffle."""
    target = min(rows.sparkSession.sparkContext.defaultParallelism, MAX_DECODE_SPREAD)
    if rows.rdd.getNumPartitions() < target:
        return rows.repartition(target)
    return rows


def decode_status(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Status, op and ts_ms of every framed message of all topics, in one pass.

    Rejected frames keep their key and value bytes; images are not built.
    """
    ship_package(records.sparkSession)
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    fn = make_batch_decoder(registry, None)
    return spread_for_decoding(records.select(*cols)).mapInArrow(fn, STATUS_SCHEMA)


def prepare_topics(spark: SparkSession, tables_dir: str, topics):
    """Registry and the layout of each topic, from the registry table of ``tables_dir``."""
    registry, subjects = load_registry_entries(read_table(spark, tables_dir, "schema_registry"))
    return registry, {t: topic_layout(registry, subjects, t) for t in topics}


def prepare_topic(spark: SparkSession, tables_dir: str, topic: str):
    """Registry and layout for ``topic`` from the registry table of ``tables_dir``."""
    registry, layouts = prepare_topics(spark, tables_dir, [topic])
    return registry, layouts[topic]


def decoded_changes(spark: SparkSession, tables_dir: str, topic: str) -> tuple[DataFrame, TopicLayout]:
    registry, layout = prepare_topic(spark, tables_dir, topic)
    records = read_change_records(spark, tables_dir)
    return decode_topic(records, registry, layout), layout
