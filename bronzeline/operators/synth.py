"""Repeatable synthetic data: rows filled by type, change logs and scheduled ticks.

Every value is a hash of ``(seed, row, column)``, so the same parameters give
the same rows however Spark splits the work; nothing uses ``rand``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.operators.ordering import global_row_number

START_DATE = "2020-01-01"
DAYS_IN_DECADE = 3653  # 2020-01-01 to 2029-12-31
DAY_MICROS = 86_400_000_000
NULL_RATE = 0.1

# Words of generated prose.
WORDS = ["lorem", "ipsum", "dolor", "sit", "amet", "data", "lake", "table", "stream", "change",
         "event", "batch", "merge", "key", "value", "record", "schema", "bronze", "snapshot", "load"]


def h(seed, row: Column, *parts) -> Column:
    """Non-negative 63-bit hash of the seed, the row and the extra parts."""
    return F.xxhash64(F.lit(str(seed)), row, *[F.lit(str(p)) for p in parts]).bitwiseAND(
        F.lit(0x7FFFFFFFFFFFFFFF))


def uniform(seed, row: Column, *parts) -> Column:
    """A value in [0, 1) from the hash."""
    return (h(seed, row, *parts) % F.lit(1 << 40)).cast("double") / float(1 << 40)


def _text(seed, row, col, max_chars: int) -> Column:
    n_words = (h(seed, row, col, "len") % F.lit(max(1, max_chars // 4))) + 1
    words = F.array(*[F.lit(w) for w in WORDS])
    picked = F.transform(F.sequence(F.lit(1), n_words.cast("int")),
                         lambda i: F.element_at(words, (F.xxhash64(F.lit(str(seed)), row, F.lit(col), i)
                                                        .bitwiseAND(F.lit(0x7FFFFFFF)) % len(WORDS) + 1)
                                                .cast("int")))
    return F.substring(F.array_join(picked, " "), 1, max_chars)


def value_for(field: T.StructField, seed, row: Column, rule: Mapping | None = None) -> Column:
    """A generated value for one column, by its type or by an explicit ``rule``."""
    rule = rule or {}
    name, dt = field.name, field.dataType
    hv = h(seed, row, name)
    kind = rule.get("kind")
    if kind == "range":
        return (hv % F.lit(int(rule["max"]) + 1)).cast(dt)
    if kind == "fixed_digits":
        i, f = rule["int_digits"], rule["frac_digits"]
        return ((hv % F.lit(10 ** (i + f) - 1) + 1) / F.lit(10 ** f)).cast(dt)
    if kind == "text":
        return _text(seed, row, name, int(rule["max_chars"]))
    if isinstance(dt, T.LongType):
        return hv
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        bits = {T.IntegerType: 31, T.ShortType: 15, T.ByteType: 7}[type(dt)]
        return hv.bitwiseAND(F.lit((1 << bits) - 1)).cast(dt)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return ((hv % F.lit(10 ** 9 - 1) + 1) / F.lit(1000)).cast(dt)
    if isinstance(dt, T.DecimalType):
        digits = dt.precision
        return ((hv % F.lit(10 ** min(digits, 18) - 1) + 1).cast(T.DecimalType(38, 0))
                / F.lit(10 ** dt.scale)).cast(dt)
    if isinstance(dt, T.BooleanType):
        return (hv % 2) == 1
    if isinstance(dt, T.BinaryType):
        size = int(rule.get("bytes", 1024))
        chunks = (size + 31) // 32
        raw = F.concat(*[F.unhex(F.sha2(F.concat_ws("|", F.lit(str(seed)), row.cast("string"),
                                                       F.lit(name), F.lit(str(i))), 256))
                         for i in range(chunks)])
        return F.substring(raw, 1, size)
    if isinstance(dt, T.DateType):
        return F.date_add(F.to_date(F.lit(START_DATE)), (hv % DAYS_IN_DECADE).cast("int"))
    if isinstance(dt, T.TimestampType):
        if rule.get("time_of_day"):
            return F.timestamp_micros(hv % F.lit(DAY_MICROS))
        start = F.unix_micros(F.to_timestamp(F.lit(START_DATE)))
        return F.timestamp_micros(start + hv % F.lit(DAYS_IN_DECADE * DAY_MICROS))
    if isinstance(dt, T.StringType):
        return _text(seed, row, name, int(rule.get("max_chars", 255)))
    return F.lit(None).cast(dt)


def synthetic_rows(spark: SparkSession, schema: T.StructType, n: int, seed=42,
                   keys=("id",), rules: Mapping[str, Mapping] | None = None,
                   null_rate: float = NULL_RATE) -> DataFrame:
    """``n`` rows with ids 1..n filling ``schema``; non-key columns null at ``null_rate``."""
    rules = rules or {}
    ids = spark.range(1, n + 1).withColumnRenamed("id", "_row")
    row = F.col("_row")
    cols = []
    for f in schema.fields:
        if f.name in keys:
            cols.append(row.cast(f.dataType).alias(f.name))
            continue
        v = value_for(f, seed, row, rules.get(f.name))
        cols.append(F.when(uniform(seed, row, f.name, "null") < null_rate, F.lit(None).cast(f.dataType))
                    .otherwise(v).alias(f.name))
    return ids.select(*cols)


# ---------------------------------------------------------------- change logs

def normalised_rates(insert: float, update: float, delete: float) -> tuple[float, float, float]:
    total = insert + update + delete
    if total <= 0:
        return 1.0, 0.0, 0.0
    return insert / total, update / total, delete / total


def running_counts(actions: DataFrame, block: int = 100_000) -> DataFrame:
    """``actions`` (seq from 1, op) with the inserts and deletes before each, summed within blocks and over them."""
    dealt = actions.select("*", (F.col("op") == "c").cast("long").alias("_c"), (F.col("op") == "d").cast("long").alias("_d"),
                           F.floor(F.col("seq") / block).alias("_block"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: small enough for one task, and to be sent to all.
    blocks = dealt.groupBy("_block").agg(F.sum("_c").alias("_c"), F.sum("_d").alias("_d")).select(
        "_block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in ("_c", "_d")])
    within = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(F.broadcast(blocks), "_block").select("seq", "op", *[
        (F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"{c}0")).alias(name)
        for c, name in (("_c", "inserts"), ("_d", "deletes"))])


def insert_when_empty(actions: DataFrame, live: int) -> DataFrame:
    """``actions`` with each update or delete that finds no live id turned into an insert.

    Whether one does depends on every action before it, so they pass in order
    through one task, which keeps nothing but the number of live ids.
    """
    def walk(batches):
        n = live
        for batch in batches:
            ops = batch["op"].tolist()
            for i, op in enumerate(ops):
                if n == 0:
                    ops[i] = op = "c"
                n += {"c": 1, "u": 0, "d": -1}[op]
            yield pd.DataFrame({"seq": batch["seq"], "op": ops})

    return actions.coalesce(1).sortWithinPartitions("seq").mapInPandas(walk, "seq bigint, op string")


def keyed_changes(ids: DataFrame, n: int, seed, rates: tuple[float, float, float]) -> DataFrame:
    """(seq, op, id) of ``n`` seeded actions on a table that holds ``ids`` (null and repeated ids count once or not at all).

    The ids stand in a queue in seeded order, and inserts join at its end with
    new ids.  A delete takes the first, an update any that is left, so running
    counts of inserts and deletes tell which places are live before each action.
    """
    p_insert, p_update, _ = rates
    ids = ids.select("id").where("id is not null").distinct()
    queue = global_row_number(ids, [h(seed, F.col("id"), "order"), "id"], "place")
    start, top = queue.agg(F.count("*"), F.coalesce(F.max("id"), F.lit(0))).first()
    draw = uniform(seed, F.col("seq"), "op")
    actions = queue.sparkSession.range(1, n + 1).withColumnRenamed("id", "seq").withColumn(
        "op", F.when(draw < p_insert, "c").when(draw < p_insert + p_update, "u").otherwise("d"))
    live = F.lit(start) + F.col("inserts") - F.col("deletes")
    counted = running_counts(actions)
    if not counted.where((F.col("op") != "c") & (live < 1)).isEmpty():
        counted = running_counts(insert_when_empty(actions, start))
    place = (F.when(F.col("op") == "c", F.lit(start) + F.col("inserts") + 1)
             .when(F.col("op") == "d", F.col("deletes") + 1)
             .otherwise(F.col("deletes") + 1 + h(seed, F.col("seq"), "target") % live))
    placed = counted.select("seq", "op", place.alias("place"))
    return (placed.where(F.col("place") <= start).join(queue, "place").select("seq", "op", "id")
            .unionByName(placed.where(F.col("place") > start)
                         .select("seq", "op", (F.col("place") - start + top).alias("id"))))


def synthetic_changes(spark: SparkSession, keyed: dict[str, DataFrame], keyless: list[str],
                      n: int, seed=42, rates=(0.6, 0.3, 0.1)) -> DataFrame:
    """A seeded change log per table: (table_name, seq, op, id).

    Keyed tables draw against their live ids (an update or delete with none
    becomes an insert); keyless tables get inserts only.
    """
    r = normalised_rates(*rates)
    parts = [keyed_changes(ids, n, f"{seed}|{name}", r).select(F.lit(name).alias("table_name"), "seq", "op", "id")
             for name, ids in keyed.items()]
    parts += [spark.range(1, n + 1).select(F.lit(name).alias("table_name"), F.col("id").alias("seq"), F.lit("c").alias("op"),
                                           F.lit(None).cast("long").alias("id")) for name in keyless]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- scheduled ticks

def uuid4_text(seed, row: Column) -> Column:
    """A version-4-shaped UUID in lower-case 8-4-4-4-12 hex from a seeded MD5."""
    hx = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("uuid"), row.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(hx, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(hx, 1, 8), F.substring(hx, 9, 4),
                       F.concat(F.lit("4"), F.substring(hx, 14, 3)),
                       F.concat(variant, F.substring(hx, 18, 3)), F.substring(hx, 21, 12))


def synthetic_ticks(spark: SparkSession, source: DataFrame, start: str, seconds: int, seed=42,
                    insert_every: int = 5, update_every: int = 7) -> DataFrame:
    """Scheduled inserts and counter increments over ``[start, start + seconds)``.

    An update at time t picks uniformly among the source rows and the rows
    inserted at or before t (ranked source ids first, then inserts in order)
    and adds 1 to its ``integer1``; its output is the value after the tick.
    """
    n_ins = (seconds + insert_every - 1) // insert_every
    n_upd = (seconds + update_every - 1) // update_every
    t0 = F.unix_micros(F.to_timestamp(F.lit(start)))
    src = source.select("id", "integer1")
    stats = src.agg(F.count("*").alias("n"), F.max("id").alias("m")).first()
    n_src, max_id = int(stats["n"]), int(stats["m"] or 0)
    ranked = global_row_number(src, ["id"], "_rank")
    inserts = spark.range(n_ins).select(
        F.timestamp_micros(t0 + F.col("id") * insert_every * 1_000_000).alias("tick_ts"),
        F.lit("insert").alias("action"), (F.lit(max_id) + F.col("id") + 1).alias("id"),
        uuid4_text(seed, F.col("id")).alias("char36"), F.lit(1).alias("integer1"))
    upd = (spark.range(n_upd).withColumn("_t", F.col("id") * update_every)
           .withColumn("_live", F.lit(n_src) + F.floor(F.col("_t") / insert_every) + 1)
           .withColumn("_pick", h(seed, F.col("id"), "update") % F.col("_live")))
    from_src = (upd.filter(F.col("_pick") < n_src)
                .join(ranked.select("_rank", F.col("id").alias("_target"),
                                    F.col("integer1").alias("_base")),
                      (F.col("_pick") + 1) == F.col("_rank"))
                .select("_t", "_target", "_base"))
    from_ins = (upd.filter(F.col("_pick") >= n_src)
                .select("_t", (F.lit(max_id) + F.col("_pick") - n_src + 1).alias("_target"),
                        F.lit(1).alias("_base")))
    picks = from_src.unionByName(from_ins)
    # Increments so far per target row; a row's updates are bounded by the tick count.
    so_far = F.count("*").over(Window.partitionBy("_target").orderBy("_t")
                               .rowsBetween(Window.unboundedPreceding, 0))
    updates = picks.select(
        F.timestamp_micros(t0 + F.col("_t") * 1_000_000).alias("tick_ts"),
        F.lit("update").alias("action"), F.col("_target").alias("id"),
        F.lit(None).cast("string").alias("char36"), (F.col("_base") + so_far).cast("int").alias("integer1"))
    return inserts.unionByName(updates)
