"""The replicated store database: its tables, keys, topics and the default load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators import cdc
from bronzeline.operators.apply import OFFSET_SEQ, snapshot_state
from bronzeline.session import run_concurrently
from bronzeline.sinks.lake import LakeTable
from bronzeline.sources.tables import read_table
from bronzeline.spec import TableSpec

# Default load time of the snapshot the change stream starts from.
LOAD_TIME = "2026-03-01 00:00:00"

TB_LOWER = TableSpec("store.tb_lower", ("id",), "local.store.tb_lower")
TB_COMPOSITE_KEY = TableSpec("store.TB_COMPOSITE_KEY", ("id", "DATE1", "integer1", "char36"),
                             "local.store.TB_COMPOSITE_KEY")
TB_NOKEY = TableSpec("store.tb_nokey", (), "json.store.tb_nokey")

STORE_TABLES = (TB_LOWER, TB_COMPOSITE_KEY, TB_NOKEY)


def load_time_col(load_time: str = LOAD_TIME):
    return F.to_timestamp(F.lit(load_time))


def source_rows(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """The source table of ``spec``; its file is named by the table name in lower case."""
    return read_table(spark, tables_dir, spec.table_name.lower())


def snapshot_bronze(spark: SparkSession, tables_dir: str, spec: TableSpec,
                    load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze rows of a snapshot: source rows, load time and (when keyed) key hash."""
    return cdc.bronze_rows(source_rows(spark, tables_dir, spec), spec.keys, load_time_col(load_time))


def write_snapshot_states(spark: SparkSession, tables_dir: str, lake: str, specs,
                          load_time: str = LOAD_TIME, seq_type=OFFSET_SEQ) -> None:
    """Version 0 of each keyed bronze table, ready for change batches."""
    def write(spec):
        state = snapshot_state(snapshot_bronze(spark, tables_dir, spec, load_time), seq_type)
        return LakeTable(spark, lake, spec.target).write_version(state, 0)

    run_concurrently([lambda spec=spec: write(spec) for spec in specs if spec.keyed])
