"""Time-series windows that stay balanced when one series is huge.

A plain window partitioned by series sends a whole series to one task; a
series holding a third of all samples would then stall the job.  These
helpers partition by (series, time bucket) instead and carry what a bucket
needs from its predecessors through a per-bucket summary table, which has one
row per series and bucket and so stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
_MICROS = 1_000_000


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * _MICROS)).cast("long")


def asof_fill(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
              tiebreak: Sequence[str] = (), bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              exclusive: bool = False) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row in its series.

    Order is (``ts``, *``tiebreak``).  With ``exclusive`` the row itself is not
    considered (the previous value).  Values from earlier buckets come from a
    per-(series, bucket) summary carried forward in bucket order.
    """
    order = [F.col(ts)] + [F.col(c) for c in tiebreak]
    b = "_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    end = -1 if exclusive else 0
    local_w = (Window.partitionBy(*keys, b).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    x = x.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(local_w))
    packed = F.when(F.col(value).isNotNull(),
                    F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)],
                             F.col(value).alias("_v")))
    summary = (x.groupBy(*keys, b).agg(F.max(packed).alias("_m"))
               .select(*keys, b, F.col("_m._v").alias("_blast")))
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, F.last("_blast", ignorenulls=True).over(carry_w).alias("_carry"))
    return (x.join(summary, list(keys) + [b], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop(b, "_local", "_carry"))


def next_time(df: DataFrame, keys: Sequence[str], ts: str, out: str,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the time of the series' next row, null for its last; times are distinct in a series."""
    b = "_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy(b))
    summary = x.groupBy(*keys, b).agg(F.min(ts).alias("_first")).select(*keys, b, following.alias("_carry"))
    local = F.lead(ts).over(Window.partitionBy(*keys, b).orderBy(ts))
    return (x.withColumn("_local", local).join(summary, [*keys, b])
            .withColumn(out, F.coalesce("_local", "_carry")).drop(b, "_local", "_carry"))


def trailing_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                 lookback_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: sum of ``value`` over the series' rows with ts in [ts - lookback, ts].

    Rows near the start of a bucket also need the previous bucket's last
    ``lookback`` seconds, so those rows are copied into the next bucket as a
    halo that is summed but not returned.
    """
    if bucket_seconds < lookback_seconds:
        raise ValueError("bucket_seconds must be at least lookback_seconds")
    b = "_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds)).withColumn("_halo", F.lit(False))
    next_start = (F.col(b) + 1) * F.lit(bucket_seconds * _MICROS)
    halo = (x.filter(F.unix_micros(F.col(ts)) >= next_start - F.lit(lookback_seconds * _MICROS))
            .withColumn(b, F.col(b) + 1).withColumn("_halo", F.lit(True)))
    w = (Window.partitionBy(*keys, b).orderBy(F.unix_micros(F.col(ts)))
         .rangeBetween(-lookback_seconds * _MICROS, 0))
    return (x.unionByName(halo).withColumn(out, F.sum(F.col(value)).over(w))
            .filter(~F.col("_halo")).drop(b, "_halo"))
