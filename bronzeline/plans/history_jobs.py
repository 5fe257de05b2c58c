"""Jobs over what the change log says about the past: row versions, missing messages, changed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions.keys import surrogate_key
from bronzeline.operators import cdc
from bronzeline.operators.history import image_gaps, validity_spans
from bronzeline.plans.cdc_jobs import bronze_table, run_batch_apply
from bronzeline.plans.store import LOAD_TIME, STORE_TABLES, TB_LOWER, load_time_col, source_rows
from bronzeline.session import new_run_dir
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources import changes as ch


def row_history(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Every version of each tb_lower row with the span in which it held.

    A source row is its id's state from ``load_time``, a change from its source
    time until the next one.  Spans of an id never overlap, and those without an
    end are the rows that exist now.  Changes without a source time are left
    out.  The history is written as table ``store_bronze.tb_lower_history``.
    """
    source = source_rows(spark, tables_dir, TB_LOWER)
    decoded, layout = ch.decoded_changes(spark, tables_dir, TB_LOWER.topic)
    changes = cdc.conform(decoded, layout, source.schema, TB_LOWER.keys, TB_LOWER.zone).where("__op is not null and __ts_ms is not null")
    loaded = source.select("*", F.lit("r").alias("__op"), F.unix_millis(load_time_col(load_time)).alias("__ts_ms"),
                           F.lit(-1).cast("bigint").alias("__offset"), F.lit(-1).alias("__partition"))
    run = new_run_dir(spark, "row_history")
    # Written once: the spans and the rows they belong to are read from the same numbering.
    loaded.unionByName(changes).withColumn("_state", F.monotonically_increasing_id()).write.parquet(f"{run}/states")
    states = spark.read.parquet(f"{run}/states")
    spans = validity_spans(states.select(*TB_LOWER.keys, "__ts_ms", "__offset", "__partition", "_state"), TB_LOWER.keys)
    history = LakeTable(spark, run, f"{TB_LOWER.target}_history")
    history.replace(states.where("__op <> 'd'").join(spans, "_state").select(*source.columns, "valid_from", "valid_to"))
    return history.read()


def change_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tb_lower changes whose before image disagrees with the log: a sign of lost messages.

    Snapshot reads don't count, and of messages with the same key and value
    bytes (retries) only the first does.
    """
    decoded, layout = ch.decoded_changes(spark, tables_dir, TB_LOWER.topic)
    records = ch.read_change_records(spark, tables_dir).where(F.col("topic") == TB_LOWER.topic)
    told = [F.xxhash64("key", "value").alias("told"), F.sha1("value").alias("value_sha1")]
    first = (records.select("partition", "offset", *told).groupBy("told", "value_sha1")
             .agg(F.min(F.struct("offset", "partition")).alias("first")).select("first.partition", "first.offset"))
    changes = decoded.where("op is not null and op <> 'r'").select("partition", "offset", "status", "op", "value_schema_id", "before", "after")
    once = changes.join(first, ["partition", "offset"], "left_semi").dropDuplicates(["partition", "offset"])
    return image_gaps(once, layout, "id")


def changed_rows(before: DataFrame, after: DataFrame, keys, columns) -> DataFrame:
    """(id_iceberg, change, changed_columns) of the keys whose row differs between two states of a table."""
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(surrogate_key(rows.schema, keys).alias(cdc.KEY_HASH), F.struct(*[cdc.q(c) for c in columns]).alias(name))

    both = packed(before, "old").join(packed(after, "new"), cdc.KEY_HASH, "full")
    old, new = F.col("old"), F.col("new")
    changed = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns]))
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(F.size(changed) > 0, "update")
    return both.select(cdc.KEY_HASH, change.alias("change"),
                       F.when(old.isNotNull() & new.isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where("change is not null")


def bronze_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the change apply added, altered or removed in the keyed bronze tables.

    Written as table ``store_bronze._changelog``, so that tables built on the
    bronze ones can take over only these rows.
    """
    lake = new_run_dir(spark, "bronze_changelog")
    run_batch_apply(spark, tables_dir, lake, STORE_TABLES)
    found = []
    for spec in STORE_TABLES:
        if spec.keyed:
            source = source_rows(spark, tables_dir, spec)
            rows = changed_rows(source, bronze_table(spark, lake, spec.target), spec.keys, source.columns)
            found.append(rows.select(F.lit(spec.target).alias("table_name"), "*"))
    table = LakeTable(spark, lake, "store_bronze._changelog")
    table.replace(reduce(DataFrame.unionByName, found))
    return table.read()
