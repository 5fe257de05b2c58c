"""Change-data-capture operators: image selection, conforming, latest change per key, merge.

The merge is written with joins, so it needs no table format: the current
bronze rows and the winning changes are combined into the next version of the
table.  The same functions serve the one-shot batch apply, every streaming
micro-batch and the stale-event guard; they differ only in the sequence that
decides which change wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.keys import surrogate_key
from bronzeline.functions.temporal import DEFAULT_SOURCE_ZONE, decode_logical, event_time
from bronzeline.sources.changes import OK, TopicLayout

SEQ = "_seq"
DELETED = "_deleted"
AUDIT = "last_applied_date"
KEY_HASH = "id_iceberg"


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def valid(decoded: DataFrame) -> DataFrame:
    """Decoded messages only: tombstones and invalid frames are left out."""
    return decoded.filter(F.col("status") == OK)


def image(decoded: DataFrame) -> Column:
    """The row image of a message: ``before`` for deletes, else ``after``."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def envelope_flatten(decoded: DataFrame, layout: TopicLayout) -> DataFrame:
    """One row per valid message: its image fields as encoded, plus change metadata."""
    img = image(decoded)
    cols = [img.getField(f.name).alias(f.name) for f in layout.image.fields]
    return valid(decoded).select(
        *cols,
        F.col("op").alias("__op"), F.col("ts_ms").alias("__ts_ms"),
        F.col("offset").alias("__offset"), F.col("partition").alias("__partition"))


def _decode_by_version(value: Column, by_schema: dict[int, str | None], schema_id: Column,
                       zone: str) -> Column:
    """Decode ``value`` with the logical type its writer schema version gives it."""
    kinds = set(by_schema.values())
    if len(kinds) <= 1:
        decoded = decode_logical(value, next(iter(kinds), None), zone)
        return value if decoded is None else decoded
    expr = None
    for sid, logical in sorted(by_schema.items()):
        d = decode_logical(value, logical, zone)
        d = value if d is None else d
        expr = F.when(schema_id == sid, d) if expr is None else expr.when(schema_id == sid, d)
    return expr


def conform_column(value: Column, name: str, dtype: T.DataType, layout: TopicLayout,
                   schema_id: Column, zone: str, logical_key: str | None = None) -> Column:
    by_schema = layout.logical.get(logical_key or name, {})
    return _decode_by_version(value, by_schema, schema_id, zone).cast(dtype)


def conform(decoded: DataFrame, layout: TopicLayout, target: T.StructType,
            keys: Sequence[str] = (), zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Project valid messages onto the target's columns, in its order and types.

    Fields the writer schema lacks become null; fields the target lacks are
    dropped.  Temporal encodings are decoded by each field's logical type in
    the message's own writer schema.  Key columns come from the message key
    when it decodes, else from the image, so a delete (null ``after``) still
    names its row.
    """
    img = image(decoded)
    image_names = {f.name for f in layout.image.fields}
    key_names = {f.name for f in layout.key.fields}
    vid, kid = F.col("value_schema_id"), F.col("key_schema_id")
    cols = []
    for f in target.fields:
        if f.name in image_names:
            c = conform_column(img.getField(f.name), f.name, f.dataType, layout, vid, zone)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in keys and f.name in key_names:
            from_key = conform_column(F.col("key_image").getField(f.name), f.name, f.dataType,
                                      layout, kid, zone, logical_key=f"key.{f.name}")
            c = F.coalesce(from_key, c)
        cols.append(c.alias(f.name))
    return valid(decoded).select(
        *cols,
        F.col("op").alias("__op"), F.col("ts_ms").alias("__ts_ms"),
        F.col("offset").alias("__offset"), F.col("partition").alias("__partition"))


# ---------------------------------------------------------------- ordering and winners

def offset_sequence() -> Column:
    """Order of changes within a key: broker offset (one key lives in one partition)."""
    return F.struct(q("__offset").alias("offset"), q("__partition").alias("partition"))


def source_time_sequence() -> Column:
    """Stale-event guard order: source commit time, ties broken by offset."""
    return F.struct(q("__ts_ms").alias("ts_ms"), q("__offset").alias("offset"),
                    q("__partition").alias("partition"))


def latest_per_key(changes: DataFrame, keys: Sequence[str], sequence: Column | None = None) -> DataFrame:
    """Keep the change with the greatest sequence per key.

    Written as ``max(struct(seq, row))`` in a grouped aggregate, so Spark
    combines map-side before the shuffle: a key that holds a third of all
    changes still sends at most one row per input partition, never one huge
    group to a single task.  Exact copies of a message are harmless here.
    """
    seq = offset_sequence() if sequence is None else sequence
    payload = [c for c in changes.columns if c not in keys and c != SEQ]
    packed = F.struct(seq.alias(SEQ), *[q(c) for c in payload])
    return (changes.groupBy(*[q(k) for k in keys])
            .agg(F.max(packed).alias("_w"))
            .select(*[q(k) for k in keys], F.col(f"_w.{SEQ}").alias(SEQ),
                    *[F.col("_w").getField(c).alias(c) for c in payload]))


# ---------------------------------------------------------------- bronze rows

def bronze_rows(rows: DataFrame, keys: Sequence[str], applied: Column) -> DataFrame:
    """Source-shaped rows plus ``last_applied_date`` and, when keyed, ``id_iceberg``."""
    out = rows.withColumn(AUDIT, applied.cast("timestamp"))
    if keys:
        out = out.withColumn(KEY_HASH, surrogate_key(rows.schema, keys))
    return out


def public(state: DataFrame) -> DataFrame:
    """The bronze table readers see: live rows, without the merge bookkeeping."""
    return state.filter(~F.col(DELETED)).drop(SEQ, DELETED)


def merge_latest(state: DataFrame, latest: DataFrame, keys: Sequence[str],
                 upserts: bool = True, deletes: bool = True,
                 keep_markers: bool = True) -> DataFrame:
    """Merge one row per key of winning changes into the bronze state.

    A change replaces the stored row when the stored row has no sequence (a
    snapshot row where offsets decide) or a smaller one, so replaying a batch, or a late older
    change, changes nothing.  A winning delete leaves a marker row holding its
    sequence, so an older update arriving later cannot bring the row back.
    Matched keys take the whole new row (nulls included); unmatched are added.
    """
    key_cols = list(keys)
    seq_type = latest.schema[SEQ].dataType
    state = state.withColumn(SEQ, F.col(SEQ).cast(seq_type))
    op = q("__op")
    candidates = latest.filter(op.isNotNull())
    if not upserts:
        candidates = candidates.filter(op == "d")
    if not deletes:
        candidates = candidates.filter(op != "d")
    # The bronze side is only probed: first its key and sequence columns for the
    # changed keys, then a full pass that drops replaced rows.  The change side
    # (one row per key) is the build side of both joins, so adaptive execution
    # broadcasts it when its measured size allows and the bronze rows never
    # move; larger change sets fall back to a sort-merge join.
    change_keys = candidates.select(*[q(k) for k in key_cols])
    current = (state.select(*[q(k) for k in key_cols], F.col(SEQ).alias("_cur_seq"))
               .join(change_keys, key_cols, "left_semi"))
    winners = (candidates.join(current, key_cols, "left")
               .filter(F.col("_cur_seq").isNull() | (F.col(SEQ) > F.col("_cur_seq")))
               .drop("_cur_seq"))
    new_state = (bronze_rows(winners, key_cols if KEY_HASH in state.columns else (),
                             event_time(q("__ts_ms")))
                 .withColumn(DELETED, q("__op") == "d")
                 .select(*[q(c) for c in state.columns]))
    kept = state.join(winners.select(*[q(k) for k in key_cols]), key_cols, "left_anti")
    # Joins on key lists put the keys first; keep the table's own column order.
    merged = kept.unionByName(new_state).select(*[q(c) for c in state.columns])
    if not keep_markers:
        merged = merged.filter(~F.col(DELETED))
    return merged
