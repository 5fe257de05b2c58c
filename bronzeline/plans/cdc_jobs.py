"""Change-data-capture jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``: the folder holds the source tables
(``tb_lower``, ``tb_composite_key``, ``tb_nokey``), the broker's
``change_records`` and the ``schema_registry``.  Jobs that write tables do so
in a fresh run folder under the lake root, so reruns never interfere.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions import temporal
from bronzeline.functions.keys import surrogate_key
from bronzeline.operators import cdc
from bronzeline.operators.apply import (OFFSET_SEQ, REJECT_REASONS, TIME_SEQ, apply_change_batch, apply_inserts,
                                        fold_changes, next_batch, rejects, snapshot_state, unread_records,
                                        winning_changes)
from bronzeline.plans.store import (LOAD_TIME, STORE_TABLES, TB_COMPOSITE_KEY, TB_LOWER, TB_NOKEY,
                                    snapshot_bronze, source_rows, write_snapshot_states)
from bronzeline.session import new_run_dir, run_concurrently
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources import changes as ch
from bronzeline.sources.json_changes import decode_json_topic
from bronzeline.sources.tables import read_table

log = logging.getLogger(__name__)

def _records(spark, tables_dir):
    return ch.read_change_records(spark, tables_dir)


def _decoded(spark, tables_dir, topic):
    return ch.decoded_changes(spark, tables_dir, topic)


def decode_binary_topics(spark: SparkSession, tables_dir: str, prefix: str = "local.") -> DataFrame:
    """Status, op and ts_ms of every message of the binary topics, decoded in one pass."""
    records = ch.binary_topics(_records(spark, tables_dir), prefix)
    registry = ch.read_registry(spark, tables_dir)
    return ch.decode_status(records, registry)


# ---------------------------------------------------------------- frames, ids and counts

def wire_unframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magic byte, schema id and body of each framed value, and the key's schema id."""
    recs = ch.distinct_records(ch.binary_topics(_records(spark, tables_dir)))
    return ch.unframe(recs).select("topic", "partition", "offset", "value_magic",
                                   "value_schema_id", "value_body", "key_schema_id")


def bytes_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema id of each framed value: bytes 2-5 as one unsigned big-endian number."""
    recs = ch.distinct_records(ch.binary_topics(_records(spark, tables_dir)))
    return (recs.filter(F.length("value") >= 5)
            .select("topic", "partition", "offset",
                    ch.frame_schema_id(F.col("value")).alias("schema_id")))


def schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key schema id, value schema id) per topic with their record counts."""
    # Only the ids are shuffled to drop copies, not the messages.
    ids = ch.binary_topics(_records(spark, tables_dir)).select(
        *ch.RECORD_ID, ch.frame_schema_id(F.col("key")).alias("key_schema_id"),
        ch.frame_schema_id(F.col("value")).alias("value_schema_id"))
    return (ch.distinct_records(ids)
            .groupBy("topic", "key_schema_id", "value_schema_id")
            .agg(F.count("*").alias("records")))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, tombstones and distinct keys per topic, and whether the table has work."""
    recs = ch.distinct_records(_records(spark, tables_dir).select(
        *ch.RECORD_ID, "key", F.col("value").isNull().alias("tombstone")))
    return (recs.groupBy("topic")
            .agg(F.count("*").alias("records"),
                 F.count_if("tombstone").alias("tombstones"),
                 F.countDistinct("key").alias("distinct_keys"))
            .withColumn("has_work", (F.col("records") - F.col("tombstones")) > 0))


def topic_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and bronze table each topic feeds, with its record count."""
    recs = ch.distinct_records(_records(spark, tables_dir))
    parts = F.split(F.col("topic"), r"\.")
    n = F.size(parts)
    db, table = F.element_at(parts, n - 1), F.element_at(parts, n)
    return (recs.groupBy("topic").agg(F.count("*").alias("records"))
            .select("topic",
                    F.concat_ws(".", db, table).alias("source_table"),
                    F.concat(F.lower(db), F.lit("_bronze."), F.lower(table)).alias("target_table"),
                    "records"))


# ---------------------------------------------------------------- decoding

def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tb_lower message decoded with the writer schema its frame names.

    One row per distinct record: the frame's schema ids, the decode status
    (``ok``, ``tombstone`` or the reject reason), and for valid messages the
    envelope's op, ts_ms and both row images in the connector's encodings.
    """
    decoded, _ = _decoded(spark, tables_dir, TB_LOWER.topic)
    return (decoded.dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "key_schema_id", "value_schema_id", "status", "op", "ts_ms",
                    "key_image", "before", "after"))


def envelope_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid tb_lower message as its row image (encoded) plus change metadata."""
    decoded, layout = _decoded(spark, tables_dir, TB_LOWER.topic)
    decoded = cdc.valid(decoded).dropDuplicates(["partition", "offset"])
    return cdc.envelope_flatten(decoded, layout)


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid tb_lower message projected onto the lake table's columns and types."""
    decoded, layout = _decoded(spark, tables_dir, TB_LOWER.topic)
    decoded = cdc.valid(decoded).dropDuplicates(["partition", "offset"])
    target = source_rows(spark, tables_dir, TB_LOWER).schema
    return cdc.conform(decoded, layout, target, TB_LOWER.keys, TB_LOWER.zone)


def _decode_field(spark, tables_dir, name, decoder):
    decoded, _ = _decoded(spark, tables_dir, TB_LOWER.topic)
    raw = F.col("after").getField(name)
    return (cdc.valid(decoded).dropDuplicates(["partition", "offset"])
            .filter(raw.isNotNull())
            .select("partition", "offset", raw.alias("raw"), decoder(raw).alias("value")))


def decode_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """date1 of each tb_lower after image: days since 1970 to a date."""
    return _decode_field(spark, tables_dir, "date1", temporal.decode_date)


def decode_micro_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """time1: microseconds after midnight to a timestamp on 1970-01-01."""
    return _decode_field(spark, tables_dir, "time1", temporal.decode_micro_time)


def decode_timestamp(spark: SparkSession, tables_dir: str, zone: str = temporal.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """datetime1: source wall-clock milliseconds to the UTC instant."""
    return _decode_field(spark, tables_dir, "datetime1", lambda c: temporal.decode_timestamp(c, zone))


def decode_micro_timestamp(spark: SparkSession, tables_dir: str, zone: str = temporal.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """create_datetime: source wall-clock microseconds to the UTC instant."""
    return _decode_field(spark, tables_dir, "create_datetime",
                         lambda c: temporal.decode_micro_timestamp(c, zone))


def decode_zoned_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """update_timestamp: ISO-8601 text with zone to its instant."""
    return _decode_field(spark, tables_dir, "update_timestamp", temporal.decode_zoned_timestamp)


def audit_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply time of each valid tb_lower change: its source event time, in milliseconds."""
    decoded, _ = _decoded(spark, tables_dir, TB_LOWER.topic)
    return (cdc.valid(decoded).dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "ts_ms",
                    temporal.event_time(F.col("ts_ms")).alias(cdc.AUDIT)))


def change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of binary topics whose value cannot be decoded, with the first reason.

    The rejected records, key and value bytes included, are written to a
    quarantine table so they can be inspected or replayed.
    """
    decoded = decode_binary_topics(spark, tables_dir)
    quarantine = LakeTable(spark, new_run_dir(spark, "change_rejects"), "_quarantine.change_records")
    quarantine.replace(rejects(decoded).dropDuplicates(["topic", "partition", "offset"]))
    return quarantine.read().select("topic", "partition", "offset", "schema_id", "reason")


def op_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per topic counted as deletes (op d) and upserts (other ops)."""
    messages = (cdc.valid(decode_binary_topics(spark, tables_dir)).where("op is not null")
                .select(*ch.RECORD_ID, F.when(F.col("op") == "d", "delete").otherwise("upsert").alias("action")))
    return (ch.distinct_records(messages)
            .groupBy("topic", "action").agg(F.count("*").alias("messages")))


def json_decode(spark: SparkSession, tables_dir: str, topic: str = "json.store.tb_nokey",
                zone: str = temporal.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Changes written as JSON with an embedded schema, decoded onto tb_nokey's columns."""
    recs = ch.distinct_records(_records(spark, tables_dir).filter(F.col("topic") == topic))
    target = read_table(spark, tables_dir, "tb_nokey").schema
    rows = decode_json_topic(recs.filter(F.col("value").isNotNull()), target, zone)
    return rows.select("partition", "offset", "op", "ts_ms", *target.fieldNames())


# ---------------------------------------------------------------- latest change and merges

def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-offset valid change per tb_lower id."""
    decoded, layout = _decoded(spark, tables_dir, TB_LOWER.topic)
    target = source_rows(spark, tables_dir, TB_LOWER).schema
    key_only = T.StructType([target["id"]])
    rows = cdc.conform(decoded, layout, key_only, TB_LOWER.keys, TB_LOWER.zone)
    latest = cdc.latest_per_key(rows, TB_LOWER.keys)
    return latest.select("id", F.col("__partition").alias("partition"),
                         F.col("__offset").alias("offset"), F.col("__op").alias("op"),
                         F.col("__ts_ms").alias("ts_ms"))


def _composite_merge(spark, tables_dir, upserts, deletes, load_time=LOAD_TIME):
    spec = TB_COMPOSITE_KEY
    decoded, layout = _decoded(spark, tables_dir, spec.topic)
    state = snapshot_state(snapshot_bronze(spark, tables_dir, spec, load_time), OFFSET_SEQ)
    target = source_rows(spark, tables_dir, spec).schema
    # The merge reads the winners several times: decode the log once.
    path = f"{new_run_dir(spark, 'winning_changes')}/winners"
    winning_changes(decoded, layout, target, spec).write.parquet(path)
    latest = spark.read.parquet(path)
    return cdc.public(cdc.merge_latest(state, latest, spec.keys, upserts=upserts, deletes=deletes))


def cdc_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze TB_COMPOSITE_KEY after merging the latest non-delete change per key."""
    return _composite_merge(spark, tables_dir, upserts=True, deletes=False)


def cdc_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze TB_COMPOSITE_KEY after removing keys whose latest change is a delete."""
    return _composite_merge(spark, tables_dir, upserts=False, deletes=True)


def run_batch_apply(spark: SparkSession, tables_dir: str, lake: str, specs=STORE_TABLES,
                    load_time: str = LOAD_TIME, sequence_kind: str = "offset"):
    """Snapshot every keyed table that the lake lacks, then apply the change records not applied yet.

    On a new lake that is the whole log; a rerun without new records writes nothing.
    """
    seq_type = OFFSET_SEQ if sequence_kind == "offset" else TIME_SEQ
    write_snapshot_states(spark, tables_dir, lake, specs, load_time, seq_type)
    registry, layouts = ch.prepare_topics(spark, tables_dir, [s.topic for s in specs if s.keyed])
    records = unread_records(spark, lake, _records(spark, tables_dir), specs)
    results = apply_change_batch(spark, lake, records, next_batch(spark, lake, specs), specs,
                                 registry, layouts, sequence_kind)
    for r in results:
        if r.error:
            log.warning("change apply refused: %s", r.error)
    run_concurrently([lambda spec=spec: fold_changes(spark, lake, spec) for spec in specs if spec.keyed])
    return results


def bronze_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return cdc.public(LakeTable(spark, lake, name).read())


def cdc_batch_apply(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze tb_lower after applying every change message to the keyed store tables."""
    lake = new_run_dir(spark, "cdc_batch_apply")
    run_batch_apply(spark, tables_dir, lake, STORE_TABLES, load_time)
    return bronze_table(spark, lake, TB_LOWER.target)


def run_keyless_apply(spark: SparkSession, tables_dir: str, lake: str, spec=TB_NOKEY, load_time: str = LOAD_TIME):
    """Snapshot a table without a key if the lake lacks it, then add the inserts not applied yet."""
    table = LakeTable(spark, lake, spec.target)
    if not table.exists():
        table.write_version(snapshot_bronze(spark, tables_dir, spec, load_time), 0)
    records = unread_records(spark, lake, _records(spark, tables_dir), [spec])
    result = apply_inserts(spark, lake, records, next_batch(spark, lake, [spec]), spec)
    fold_changes(spark, lake, spec)
    return result


def keyless_apply(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze tb_nokey with the inserts captured since its snapshot; identical rows stay separate."""
    lake = new_run_dir(spark, "keyless_apply")
    run_keyless_apply(spark, tables_dir, lake, TB_NOKEY, load_time)
    return LakeTable(spark, lake, TB_NOKEY.target).read()


def guarded_cdc_apply(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze tb_lower where the change with the latest source time wins per key."""
    lake = new_run_dir(spark, "guarded_cdc_apply")
    run_batch_apply(spark, tables_dir, lake, (TB_LOWER,), load_time, sequence_kind="source_time")
    return bronze_table(spark, lake, TB_LOWER.target)


def key_audit(table_name: str, bronze: DataFrame, keys) -> DataFrame:
    """Rows, distinct keys, repeated keys and hashes that disagree with the key columns."""
    key_cols = [F.col(f"`{k}`") for k in keys]
    expected = surrogate_key(bronze.schema, keys)
    per_key = (bronze.groupBy(*key_cols)
               .agg(F.count("*").alias("n"),
                    F.count_if(F.col(cdc.KEY_HASH).isNull()
                               | (F.col(cdc.KEY_HASH) != expected)).alias("bad")))
    return per_key.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("bad").cast("long").alias("bad_hashes"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "distinct_keys",
             "repeated_keys", F.coalesce("bad_hashes", F.lit(0).cast("long")).alias("bad_hashes"))


def bronze_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key health of the bronze tables after snapshot and change apply."""
    lake = new_run_dir(spark, "bronze_key_audit")
    run_batch_apply(spark, tables_dir, lake, STORE_TABLES)
    audits = [key_audit(s.target, bronze_table(spark, lake, s.target), s.keys)
              for s in STORE_TABLES if s.keyed]
    return reduce(DataFrame.unionByName, audits)


def version_fields(registry: dict[int, str], subjects, topic: str) -> list[tuple[int, int, list[str]]]:
    """(schema id, version, row-image field names) of each registered value version of ``topic``."""
    out = []
    for sid, subject, version in sorted(subjects, key=lambda s: s[2]):
        if subject == f"{topic}-value":
            layout = ch.topic_layout({sid: registry[sid]}, [(sid, subject, version)], topic)
            out.append((sid, version, layout.image.fieldNames()))
    return out


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and value schema id: messages written with it, and the row-image fields it
    adds or drops against the previous version and those the lake table lacks.

    The field lists come from the registry (small); the message counts from the log.
    """
    registry, subjects = ch.load_registry_entries(read_table(spark, tables_dir, "schema_registry"))
    rows = []
    for spec in STORE_TABLES:
        if not spec.keyed:
            continue
        lake_cols = set(source_rows(spark, tables_dir, spec).columns)
        previous: list[str] | None = None
        for sid, version, fields in version_fields(registry, subjects, spec.topic):
            added = [f for f in fields if previous is not None and f not in previous]
            dropped = [f for f in (previous or []) if f not in fields]
            rows.append((spec.topic, sid, version, added, dropped, [f for f in fields if f not in lake_cols]))
            previous = fields
    versions = spark.createDataFrame(rows, "topic string, schema_id bigint, version int, "
                                           "fields_added array<string>, fields_dropped array<string>, "
                                           "not_in_lake array<string>")
    counts = (ch.distinct_records(ch.binary_topics(_records(spark, tables_dir)))
              .filter(F.col("value").isNotNull())
              .groupBy("topic", ch.frame_schema_id(F.col("value")).alias("schema_id"))
              .agg(F.count("*").alias("records")))
    # The version table has one row per registered schema: a bounded broadcast.
    return (counts.join(F.broadcast(versions), ["topic", "schema_id"], "left")
            .select("topic", "schema_id", "version", "records", "fields_added", "fields_dropped",
                    "not_in_lake"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected frames per topic, reason and UTC broker day, to watch producer health."""
    rejected = (decode_binary_topics(spark, tables_dir).where(F.col("status").isin(REJECT_REASONS))
                .select(*ch.RECORD_ID, F.col("status").alias("reason"), F.to_date("timestamp").alias("day")))
    return (ch.distinct_records(rejected).groupBy("topic", "reason", "day")
            .agg(F.count("*").alias("records")))


def bronze_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyed bronze table after the apply: rows, newest applied change, newest broker
    record of its topic, and how far the table trails the topic in milliseconds."""
    lake = new_run_dir(spark, "bronze_freshness")
    run_batch_apply(spark, tables_dir, lake, STORE_TABLES)
    newest = (_records(spark, tables_dir).groupBy("topic")
              .agg(F.max("timestamp").alias("newest_broker")))
    parts = []
    for spec in STORE_TABLES:
        if not spec.keyed:
            continue
        stats = bronze_table(spark, lake, spec.target).agg(
            F.count("*").alias("rows"), F.max(cdc.AUDIT).alias("newest_applied"))
        parts.append(stats.select(F.lit(spec.target).alias("table_name"), F.lit(spec.topic).alias("topic"),
                                  "rows", "newest_applied"))
    out = reduce(DataFrame.unionByName, parts)
    return (out.join(newest, "topic", "left")
            .select("table_name", "rows", "newest_applied", "newest_broker",
                    (F.unix_millis("newest_broker") - F.unix_millis("newest_applied")).alias("lag_ms")))


# ---------------------------------------------------------------- approximate reports

def replication_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of capture-to-broker delay per topic and hour."""
    decoded = cdc.valid(decode_binary_topics(spark, tables_dir))
    lag = F.unix_millis(F.col("timestamp")) - F.col("ts_ms")
    hour = F.date_trunc("hour", temporal.event_time(F.col("ts_ms")))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (decoded.dropDuplicates(["topic", "partition", "offset"])
            .filter(F.col("ts_ms").isNotNull())
            .groupBy("topic", hour.alias("hour"))
            .agg(F.count("*").alias("messages"), q.alias("_q"))
            .select("topic", "hour", "messages",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def changed_keys_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys changed per topic and broker day (HyperLogLog++)."""
    recs = ch.distinct_records(_records(spark, tables_dir))
    return (recs.groupBy("topic", F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("records"),
                 F.approx_count_distinct("key", rsd).cast("double").alias("keys_estimate")))



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Frames are read through hex text: byte i of a blob is hex characters 2i-1 and 2i.

WIRE_UNFRAME_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
           WHERE starts_with(topic, 'local.'))
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS value_magic,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS value_schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS value_body,
       CASE WHEN octet_length(key) >= 5 THEN ('0x' || substr(hex(key), 3, 8))::BIGINT END AS key_schema_id
FROM r
"""

BYTES_TO_INT_SQL = """
SELECT DISTINCT topic, "partition", "offset", ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id
FROM change_records
WHERE starts_with(topic, 'local.') AND octet_length(value) >= 5
"""

SCHEMA_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
           WHERE starts_with(topic, 'local.'))
SELECT topic,
       CASE WHEN octet_length(key) >= 5 THEN ('0x' || substr(hex(key), 3, 8))::BIGINT END AS key_schema_id,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS value_schema_id,
       count(*) AS records
FROM r GROUP BY ALL
"""

BATCH_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(DISTINCT key) AS distinct_keys,
       count(*) - count(*) FILTER (WHERE value IS NULL) > 0 AS has_work
FROM r GROUP BY topic
"""

TOPIC_ROUTE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records),
p AS (SELECT topic, string_split(topic, '.') AS s, count(*) AS records FROM r GROUP BY topic)
SELECT topic, s[len(s) - 1] || '.' || s[len(s)] AS source_table,
       lower(s[len(s) - 1]) || '_bronze.' || lower(s[len(s)]) AS target_table, records
FROM p
"""


JSON_DECODE_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM change_records
           WHERE topic = 'json.store.tb_nokey' AND value IS NOT NULL),
p AS (SELECT "partition", "offset", json_extract_string(v, '$.payload.op') AS op,
             CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
             CASE WHEN json_extract_string(v, '$.payload.op') = 'd'
                  THEN json_extract(v, '$.payload.before') ELSE json_extract(v, '$.payload.after') END AS img
      FROM r)
SELECT "partition", "offset", op, ts_ms,
       json_extract_string(img, '$.event_code') AS event_code,
       json_extract_string(img, '$.char36') AS char36,
       CAST(json_extract(img, '$.integer1') AS INTEGER) AS integer1,
       CAST(json_extract(img, '$.double1') AS DOUBLE) AS double1,
       json_extract_string(img, '$.text1') AS text1,
       DATE '1970-01-01' + CAST(json_extract(img, '$.date1') AS INTEGER) AS date1,
       make_timestamp(CAST(json_extract(img, '$.datetime1') AS BIGINT) * 1000) - INTERVAL 9 HOUR AS datetime1
FROM p
"""
