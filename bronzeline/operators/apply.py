"""Applying a batch of change records to the bronze tables of a lake.

One function, ``apply_change_batch``, serves the one-shot batch apply and each
streaming micro-batch.  Per table and batch it decodes the topic's records,
conforms them to the bronze schema, keeps the winning change per key and writes
those as version ``n + 1`` of the table's change log, so a batch writes about as
much as it changes.  The table itself is the newest full version with the
changes since merged in (``current_state``); ``fold_changes`` writes that as the
next full version once the changes make up a fair share of the table.

The change log is written after the batch's quarantine and consumed-offsets
tables, so its version means a complete batch.  A complete version is never
rewritten, so replaying a batch after a failure has no further effect.  Invalid
frames go to a quarantine table with their bytes, exact copies included;
``quarantined`` reads those of all batches, once each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.temporal import event_time
from bronzeline.operators import cdc
from bronzeline.session import run_concurrently
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources.changes import (BAD_MAGIC, RECORD_ID, SHORT_FRAME, UNDECODABLE, UNKNOWN_SCHEMA,
                                        TopicLayout, decode_topic, distinct_records)
from bronzeline.sources.json_changes import decode_json_topic
from bronzeline.spec import TableSpec

REJECT_REASONS = [SHORT_FRAME, BAD_MAGIC, UNKNOWN_SCHEMA, UNDECODABLE]
QUARANTINE_NAMESPACE = "_quarantine"
OFFSETS_NAMESPACE = "_offsets"
CHANGES_NAMESPACE = "_changes"

# Changes since the last full version, as a share of its rows, from which a stream writes the next one.
FOLD_SHARE = 0.5


def side_table(namespace: str, target: str) -> str:
    """Name of a bookkeeping table kept beside bronze table ``target``."""
    return f"{namespace}.{target.replace('.', '__')}"

OFFSET_SEQ = T.StructType([T.StructField("offset", T.LongType()),
                           T.StructField("partition", T.IntegerType())])
TIME_SEQ = T.StructType([T.StructField("ts_ms", T.LongType()),
                         T.StructField("offset", T.LongType()),
                         T.StructField("partition", T.IntegerType())])


@dataclass
class TableResult:
    topic: str
    target: str
    status: str
    records: int
    version: int | None = None
    error: str | None = None


def sequence_for(kind: str):
    if kind == "offset":
        return cdc.offset_sequence(), OFFSET_SEQ
    if kind == "source_time":
        return cdc.source_time_sequence(), TIME_SEQ
    raise ValueError(f"unknown sequence kind {kind!r}")


def snapshot_state(bronze: DataFrame, seq_type: T.StructType) -> DataFrame:
    """Version 0 of a bronze table: snapshot rows, none deleted.

    Where source time decides, a snapshot row counts from its load time, before
    any change of that moment; by offset every change is newer than it.
    """
    seq = F.lit(None)
    if seq_type == TIME_SEQ:
        seq = F.struct(F.unix_millis(F.col(cdc.AUDIT)), F.lit(-1), F.lit(-1))
    return (bronze.withColumn(cdc.SEQ, seq.cast(seq_type))
            .withColumn(cdc.DELETED, F.lit(False)))


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid frames with their reason; tombstones are not rejects."""
    return (decoded.filter(F.col("status").isin(REJECT_REASONS))
            .select("topic", "partition", "offset",
                    F.col("value_schema_id").alias("schema_id"),
                    F.col("status").alias("reason"),
                    *[c for c in ("key", "value") if c in decoded.columns]))


def winning_changes(decoded: DataFrame, layout: TopicLayout, target: T.StructType,
                    spec: TableSpec, sequence_kind: str = "offset") -> DataFrame:
    seq, _ = sequence_for(sequence_kind)
    rows = cdc.conform(decoded, layout, target, spec.keys, spec.zone)
    return cdc.latest_per_key(rows, spec.keys, seq)


def source_schema(bronze_schema: T.StructType) -> T.StructType:
    drop = {cdc.AUDIT, cdc.KEY_HASH, cdc.SEQ, cdc.DELETED}
    return T.StructType([f for f in bronze_schema.fields if f.name not in drop])


def change_log(spark: SparkSession, lake: str, target: str) -> LakeTable:
    """The winning changes of each applied batch of ``target``; batch n is version n + 1."""
    return LakeTable(spark, lake, side_table(CHANGES_NAMESPACE, target))


def current_state(spark: SparkSession, lake: str, spec: TableSpec) -> DataFrame:
    """The table with all applied changes, those since its last full version merged in as it is read."""
    table, log = LakeTable(spark, lake, spec.target), change_log(spark, lake, spec.target)
    base = table.latest_version()
    later = [v for v in log.versions() if v > base]
    if not later:
        return table.read(base)
    changes = log.read_all(later)
    if not spec.keyed:
        return table.read(base).unionByName(changes)
    latest = cdc.latest_per_key(changes, spec.keys, F.col(cdc.SEQ)) if len(later) > 1 else changes
    return cdc.merge_latest(table.read(base), latest, spec.keys)


def changes_until_fold(spark: SparkSession, lake: str, spec: TableSpec, least_share: float) -> float:
    """How many more changes the table takes until ``fold_changes`` has something to do."""
    table, log = LakeTable(spark, lake, spec.target), change_log(spark, lake, spec.target)
    base = table.latest_version()
    later = [v for v in log.versions() if v > base]
    return least_share * table.read(base).count() - (log.read_all(later).count() if later else 0)


def fold_changes(spark: SparkSession, lake: str, spec: TableSpec, least_share: float = 0.0) -> int | None:
    """Write the current state as the next full version, if changes make up ``least_share`` of the last one's rows.

    Its number is that of the newest batch it holds.  Returns None if nothing was due.
    """
    table, log = LakeTable(spark, lake, spec.target), change_log(spark, lake, spec.target)
    base = table.latest_version()
    later = [v for v in log.versions() if v > base]
    if not later or least_share > 0 and changes_until_fold(spark, lake, spec, least_share) > 0:
        return None
    return table.write_version(current_state(spark, lake, spec), later[-1])


def side_rows(spark: SparkSession, lake: str, namespace: str, target: str) -> DataFrame | None:
    """Rows that all applied batches of ``target`` wrote to its side table, or None before the first.

    Each batch writes its own rows as one version.  A batch counts once the
    change log has that version too, which is written last.
    """
    applied = set(change_log(spark, lake, target).versions())
    side = LakeTable(spark, lake, side_table(namespace, target))
    versions = [v for v in side.versions() if v in applied]
    return side.read_all(versions) if versions else None


def quarantined(spark: SparkSession, lake: str, target: str) -> DataFrame | None:
    """Every rejected frame of ``target``'s topic so far, once each, or None before the first batch."""
    rows = side_rows(spark, lake, QUARANTINE_NAMESPACE, target)
    return None if rows is None else rows.dropDuplicates(RECORD_ID)


def next_batch(spark: SparkSession, lake: str, specs: Sequence[TableSpec]) -> int:
    """Id of the batch after all that ``specs``' tables have seen (batch n makes version n + 1)."""
    return max([change_log(spark, lake, s.target).latest_version() or 0 for s in specs], default=0)


def unread_records(spark: SparkSession, lake: str, records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """``records`` past the offsets that earlier batches stored, per topic and partition."""
    stored = [side_rows(spark, lake, OFFSETS_NAMESPACE, s.target) for s in specs]
    stored = [s for s in stored if s is not None]
    if not stored:
        return records
    seen = reduce(DataFrame.unionByName, stored).groupBy("topic", "partition").agg(F.max("max_offset").alias("_seen"))
    # One row per partition of a topic: a bounded broadcast.
    return (records.join(F.broadcast(seen), ["topic", "partition"], "left")
            .where(F.col("_seen").isNull() | (F.col("offset") > F.col("_seen"))).select(*records.columns))


def consumed_offsets(records: DataFrame) -> pa.Table:
    """How far ``records`` reach in each partition of a topic, and how many there are: one row per partition."""
    return (records.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset"), F.count("*").alias("records"))
            .toArrow())


def _write_offsets(spark: SparkSession, lake: str, consumed: pa.Table, batch_id: int, target: str) -> None:
    """Store how far each partition is consumed, so that a later run starts there."""
    rows = spark.createDataFrame(consumed).coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("long"))
    LakeTable(spark, lake, side_table(OFFSETS_NAMESPACE, target)).write_version(rows, batch_id + 1)


def apply_inserts(spark: SparkSession, lake: str, records: DataFrame, batch_id: int, spec: TableSpec) -> TableResult:
    """Add the captured inserts of a table without a key, as batch ``batch_id``.

    Without a key, rows have no identity but their message: each message adds
    its row once, whatever else looks the same.  What is no insert with an
    after image changes nothing and goes to the quarantine table with its
    reason; null values are ignored.
    """
    records = records.where(F.col("topic") == spec.topic)
    n, log = records.count(), change_log(spark, lake, spec.target)
    if n == 0:
        return TableResult(spec.topic, spec.target, "skipped", 0)
    if log.has_version(batch_id + 1):
        return TableResult(spec.topic, spec.target, "already_applied", n, batch_id + 1)
    target = source_schema(LakeTable(spark, lake, spec.target).schema())
    decoded = decode_json_topic(distinct_records(records.where("value is not null")), target, spec.zone)
    decoded = decoded.withColumn("reason", F.when(F.col("op").isNull(), "not_an_envelope").when(F.col("op") != "c", "not_an_insert")
                                 .when(~F.col("has_image"), "no_after_image")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = decoded.where("reason is not null").select(F.lit(spec.topic).alias("topic"), "partition", "offset", "reason",
                                                              F.lit(batch_id).cast("long").alias("batch_id"))
        LakeTable(spark, lake, side_table(QUARANTINE_NAMESPACE, spec.target)).write_version(rejected, batch_id + 1)
        _write_offsets(spark, lake, consumed_offsets(records), batch_id, spec.target)
        added = decoded.where("reason is null").select(*[cdc.q(c) for c in target.fieldNames()], event_time(F.col("ts_ms")).alias(cdc.AUDIT))
        version = log.write_version(added, batch_id + 1)
    finally:
        decoded.unpersist()
    return TableResult(spec.topic, spec.target, "applied", n, version)


def apply_change_batch(spark: SparkSession, lake: str, records: DataFrame, batch_id: int,
                       specs: Sequence[TableSpec], registry: dict[int, str],
                       layouts: dict[str, TopicLayout], sequence_kind: str = "offset",
                       consumed: pa.Table | None = None,
                       targets: dict[str, T.StructType] | None = None) -> list[TableResult]:
    """Apply ``records`` as batch ``batch_id`` to every table in ``specs``.

    Tables without records in the batch are skipped; keyless tables are
    refused with an error naming their topic, without stopping the others.
    A caller that has them passes the batch's ``consumed_offsets``, and the
    ``source_schema`` of the tables by name, which are looked up otherwise.
    """
    if consumed is None:
        consumed = consumed_offsets(records)

    def apply_one(spec: TableSpec) -> TableResult:
        own = consumed.filter(pc.equal(consumed["topic"], spec.topic))
        return _apply_table(spark, lake, records, batch_id, spec, registry, layouts,
                            sequence_kind, own, (targets or {}).get(spec.target))

    # Tables are independent: their jobs run side by side from separate threads.
    return run_concurrently([lambda spec=spec: apply_one(spec) for spec in specs])


def _apply_table(spark: SparkSession, lake: str, records: DataFrame, batch_id: int, spec: TableSpec,
                 registry: dict[int, str], layouts: dict[str, TopicLayout], sequence_kind: str,
                 consumed: pa.Table, target: T.StructType | None) -> TableResult:
    """Apply one table's share of a batch; see ``apply_change_batch``."""
    n = pc.sum(consumed["records"]).as_py() or 0
    log = change_log(spark, lake, spec.target)
    if n == 0:
        return TableResult(spec.topic, spec.target, "skipped", 0)
    if not spec.keyed:
        return TableResult(
            spec.topic, spec.target, "refused", n,
            error=f"topic {spec.topic}: table {spec.source} has no primary key, "
                  "so its changes cannot be applied by key")
    if log.has_version(batch_id + 1):
        return TableResult(spec.topic, spec.target, "already_applied", n, batch_id + 1)
    target = target or source_schema(LakeTable(spark, lake, spec.target).schema())
    decoded = decode_topic(records, registry, layouts[spec.topic])
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    rejected = rejects(decoded).withColumn("batch_id", F.lit(batch_id).cast("long"))
    quarantine = LakeTable(spark, lake, side_table(QUARANTINE_NAMESPACE, spec.target))
    try:
        # Offsets need no decoding: they are written meanwhile.
        run_concurrently([
            lambda: quarantine.write_version(rejected, batch_id + 1),
            lambda: _write_offsets(spark, lake, consumed, batch_id, spec.target)])
        # The changes are written last: they mark the batch as applied.
        version = log.write_version(winning_changes(decoded, layouts[spec.topic], target, spec, sequence_kind), batch_id + 1)
    finally:
        decoded.unpersist()
    return TableResult(spec.topic, spec.target, "applied", n, version)
