"""Row histories from a change log: when each state of a row held, and where the log has holes.

Both need a row's neighbour among the changes of its id.  One id may have a
third of all changes, so neighbours come from row numbers over the whole log
and a join on them, never from a window that gathers an id in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.operators import cdc
from bronzeline.operators.cdc import q
from bronzeline.operators.ordering import global_row_number
from bronzeline.sources.changes import TopicLayout


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], step: int) -> DataFrame:
    """``df`` with each of ``columns`` of the row ``step`` places further in ``order`` as ``other_<column>``.

    They are null where that row has other ``keys`` or doesn't exist.
    """
    numbered = global_row_number(df, [*keys, *order], name="_row")
    other = numbered.select((F.col("_row") - step).alias("_row"), F.struct(*[q(k) for k in keys]).alias("_keys"),
                            *[q(c).alias(f"other_{c}") for c in columns])
    same = F.struct(*[q(k) for k in keys]).eqNullSafe(F.col("_keys"))
    joined = numbered.join(other, "_row", "left")
    return joined.select(*[q(c) for c in df.columns], *[F.when(same, F.col(f"other_{c}")).alias(f"other_{c}") for c in columns])


def validity_spans(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(_state, valid_from, valid_to) of the states that count, from (``keys``, __ts_ms, __offset, __partition, _state).

    A state holds from its ts_ms until the next one of its keys starts.  Of
    states that start together, the one with the highest offset counts.
    """
    counting = states.groupBy(*[q(k) for k in keys], "__ts_ms").agg(F.max(F.struct("__offset", "__partition", "_state"))["_state"].alias("_state"))
    spans = with_neighbour(counting, keys, ["__ts_ms"], ["__ts_ms"], 1)
    return spans.select("_state", F.timestamp_millis("__ts_ms").alias("valid_from"), F.timestamp_millis("other___ts_ms").alias("valid_to"))


def _encoded(value: Column, dtype: T.DataType) -> Column:
    """A short stand-in for an encoded value: equal for equal values, null for null."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        value = value.cast("string")  # 0.0 and -0.0 are encoded differently
    return F.when(value.isNotNull(), F.xxhash64(value))


def image_gaps(decoded: DataFrame, layout: TopicLayout, key: str) -> DataFrame:
    """Changes whose before image isn't what the previous change of their row left behind.

    ``decoded`` holds each message of a topic once, without snapshot reads and
    retries.  Returns (partition, offset, ``key``, op, previous_offset,
    changed_columns); a row's first change has nothing to disagree with.  Only
    fields that both messages' writer schemas have are compared.
    """
    fields = sorted(layout.image.fields, key=lambda f: f.name)
    images = {side: F.when(F.col(side).isNotNull(), F.struct(*[_encoded(F.col(side)[f.name], f.dataType).alias(f.name) for f in fields]))
              for side in ("before", "after")}
    left = F.when(F.col("op") != "d", images["after"]).alias("left")
    changes = cdc.valid(decoded).select("partition", "offset", F.coalesce(F.col("after")[key], F.col("before")[key]).alias(key), "op",
                                        F.col("value_schema_id").alias("schema"), images["before"].alias("found"), left)
    pairs = with_neighbour(changes, [key], ["offset", "partition"], ["offset", "schema", "left"], -1)
    found, expected = F.col("found"), F.col("other_left")

    def differs(name: str) -> Column:
        ids = list(layout.logical[name])
        both = F.col("schema").isin(ids) & F.col("other_schema").isin(ids)
        return F.when(both & ~found[name].eqNullSafe(expected[name]), F.lit(name))

    changed = F.array_compact(F.array(*[differs(f.name) for f in fields]))
    compared = found.isNotNull() & expected.isNotNull()
    columns = F.when(compared, changed).otherwise(F.array().cast("array<string>"))
    gap = (found.isNull() != expected.isNull()) | compared & (F.size(changed) > 0)
    return pairs.where(F.col("other_offset").isNotNull() & gap).select(
        "partition", "offset", key, "op", F.col("other_offset").alias("previous_offset"), columns.alias("changed_columns"))
