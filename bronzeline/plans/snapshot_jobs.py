"""Snapshot loads: source tables to bronze tables, and the lake table primitives they use.

The source database is a ``FolderSource`` over the tables folder here; a
``JdbcSource`` serves the same calls against a live database.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.operators import cdc
from bronzeline.operators.ranges import balanced_ranges as split_ranges
from bronzeline.plans.store import LOAD_TIME, STORE_TABLES, TB_COMPOSITE_KEY, TB_LOWER, TB_NOKEY, load_time_col
from bronzeline.session import new_run_dir, run_concurrently
from bronzeline.sinks.files import write_dated_layout
from bronzeline.sinks.lake import LakeTable, create_namespace
from bronzeline.sources.database import DEFAULT_PARTITIONS, FolderSource, range_scan
from bronzeline.sources.files import dated_folder_summary
from bronzeline.sources.tables import read_table
from bronzeline.spec import TableSpec

log = logging.getLogger(__name__)

# Table properties a keyed bronze table is created with (format version and snapshot retention).
KEYED_PROPERTIES = {
    "format-version": "2",
    "write.metadata.delete-after-commit.enabled": "true",
    "write.metadata.previous-versions-max": "5",
    "history.expire.max-snapshot-age-ms": "86400000",
}
KEYLESS_PROPERTIES = {"format-version": "2"}

JDBC_DEFAULT_QUERY = "SELECT id, char36, update_timestamp FROM tb_lower WHERE boolean1 = TRUE"


class SnapshotLoadError(RuntimeError):
    """Raised after a snapshot load in which at least one table failed."""

    def __init__(self, report: list[dict]):
        failed = [r["source_table"] for r in report if r["status"] == "failed"]
        super().__init__(f"snapshot load failed for {', '.join(failed)}")
        self.report = report


@dataclass
class SnapshotResult:
    source_table: str
    target_table: str
    status: str
    row_count: int | None
    error: str | None


REPORT_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType())])


def snapshot_table(source, spec: TableSpec, lake: str, load_time: str = LOAD_TIME,
                   split_column: str | None = None, partitions: int = DEFAULT_PARTITIONS) -> int:
    """Replace the bronze table of ``spec`` with the source rows in one step; return rows written."""
    rows = range_scan(source, spec.source, split_column, partitions)
    bronze = cdc.bronze_rows(rows, spec.keys, load_time_col(load_time))
    obs = Observation(f"snapshot_{spec.target}")
    bronze = bronze.observe(obs, F.count(F.lit(1)).alias("rows"))
    props = KEYED_PROPERTIES if spec.keyed else KEYLESS_PROPERTIES
    LakeTable(source.spark, lake, spec.target).replace(bronze, properties=props)
    return int(obs.get["rows"])


def snapshot_many(source, specs, lake: str, load_time: str = LOAD_TIME,
                  split_columns: dict[str, str] | None = None) -> list[SnapshotResult]:
    """Load every listed table, side by side; a failure is reported and the others still load."""
    def load(spec: TableSpec) -> SnapshotResult:
        try:
            n = snapshot_table(source, spec, lake, load_time, (split_columns or {}).get(spec.source))
            return SnapshotResult(spec.source, spec.target, "ok", n, None)
        except Exception as exc:  # one failing table must not stop the rest
            log.error("snapshot of %s failed: %s", spec.source, exc)
            return SnapshotResult(spec.source, spec.target, "failed", None, str(exc))

    return run_concurrently([lambda spec=spec: load(spec) for spec in specs])


#: Tables of a database that are loaded side by side; their plan is read by the Spark driver.
MAX_TABLES = 100_000


def snapshot_database(source, plan: DataFrame, lake: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Load every table of ``plan`` (see ``operators.catalog.database_plan``) into its bronze table.

    Returns the stored report: one row per source table with its keys, split
    column, source columns, rows written, status and error.  Tables that share
    a bronze table would overwrite each other and aren't loaded.
    """
    rows = plan.limit(MAX_TABLES + 1).collect()
    if len(rows) > MAX_TABLES:
        raise ValueError(f"more than {MAX_TABLES} tables")
    specs = [TableSpec(r.source_name, tuple(r.key_columns), bronze=r.target_name) for r in rows if not r.clashes]
    results = snapshot_many(source, specs, lake, load_time, {r.source_name: r.split_column for r in rows if r.split_column})
    clashing = [SnapshotResult(r.source_name, r.target_name, "failed", None, f"{r.clashes} other tables have this target") for r in rows if r.clashes]
    loaded = source.spark.createDataFrame([r.__dict__ for r in results + clashing], REPORT_SCHEMA)
    report = LakeTable(source.spark, lake, "_reports.database_snapshot")
    report.replace(plan.select(F.col("source_name").alias("source_table"), "key_columns", "split_column", "column_count").join(loaded, "source_table"))
    return report.read()


def bronze_snapshot_load(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME,
                         raise_on_failure: bool = True) -> DataFrame:
    """Load store.tb_lower, store.TB_COMPOSITE_KEY and store.tb_nokey into bronze tables.

    Returns the per-table report; raises after writing it when a table failed.
    """
    lake = new_run_dir(spark, "bronze_snapshot_load")
    results = snapshot_many(FolderSource(spark, tables_dir), STORE_TABLES, lake, load_time,
                            {TB_LOWER.source: "id"})
    report = spark.createDataFrame([r.__dict__ for r in results], REPORT_SCHEMA)
    table = LakeTable(spark, lake, "_reports.snapshot_load")
    table.replace(report)
    if raise_on_failure and any(r.status == "failed" for r in results):
        raise SnapshotLoadError([r.__dict__ for r in results])
    return table.read()


def snapshot_keyed(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze TB_COMPOSITE_KEY: source rows, load time and composite key hash, replaced whole."""
    lake = new_run_dir(spark, "snapshot_keyed")
    snapshot_table(FolderSource(spark, tables_dir), TB_COMPOSITE_KEY, lake, load_time)
    return LakeTable(spark, lake, TB_COMPOSITE_KEY.target).read()


def snapshot_keyless(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Bronze tb_nokey: every source row (copies kept) plus the load time, replaced whole."""
    lake = new_run_dir(spark, "snapshot_keyless")
    snapshot_table(FolderSource(spark, tables_dir), TB_NOKEY, lake, load_time)
    return LakeTable(spark, lake, TB_NOKEY.target).read()


def jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source table tb_lower read whole, columns and values unchanged."""
    return FolderSource(spark, tables_dir).table("tb_lower")


def jdbc_query_scan(spark: SparkSession, tables_dir: str, query: str = JDBC_DEFAULT_QUERY) -> DataFrame:
    """The answer of ``query`` run at the source."""
    return FolderSource(spark, tables_dir).query(query, tables=["tb_lower"])


def jdbc_range_scan(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Source table tb_lower read in up to ``partitions`` ranges of id."""
    return range_scan(FolderSource(spark, tables_dir), "tb_lower", "id", partitions)


def split_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of tb_lower's split column id."""
    return FolderSource(spark, tables_dir).bounds("tb_lower", "id")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tb_composite_key table with its column names in their case."""
    return read_table(spark, tables_dir, "tb_composite_key")


def widened(schema: T.StructType) -> T.StructType:
    """The same columns with int widened to bigint."""
    return T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType)
                                       else f.dataType, f.nullable) for f in schema.fields])


def append_rows(spark: SparkSession, lake: str, name: str, rows: DataFrame) -> LakeTable:
    """Create the namespace and the table if missing, then append ``rows``."""
    create_namespace(spark, lake, name.split(".")[0])
    table = LakeTable(spark, lake, name)
    table.create_if_missing(widened(rows.schema))
    table.append(rows)
    return table


def table_append(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """store_bronze.tb_nokey_log after appending all tb_nokey rows ``runs`` times."""
    lake = new_run_dir(spark, "table_append")
    rows = FolderSource(spark, tables_dir).table("tb_nokey")
    table = None
    for _ in range(runs):
        table = append_rows(spark, lake, "store_bronze.tb_nokey_log", rows)
    return table.read()


def dated_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land two tables as table/year=/month=/day= folders, then discover and read them back."""
    root = f"{new_run_dir(spark, 'dated_file_scan')}/landing"
    src = FolderSource(spark, tables_dir)
    write_dated_layout(src.table("metric_lines"), f"{root}/metric_lines", "ts")
    write_dated_layout(src.table("yarn_responses"), f"{root}/yarn_responses", "fetched_at")
    return dated_folder_summary(spark, root)


#: Source tables and the columns that their parallel reads are split on.
SPLIT_COLUMNS = (("tb_lower", "id"), ("tb_lower", "create_datetime"), ("tb_composite_key", "DATE1"))


def balanced_ranges(spark: SparkSession, tables_dir: str, ranges: int = DEFAULT_PARTITIONS, split_columns=SPLIT_COLUMNS) -> DataFrame:
    """Ranges of about equal size for parallel reads of the source tables, whatever the type and skew of the split column."""
    plans = [split_ranges(read_table(spark, tables_dir, table), column, ranges).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*") for table, column in split_columns]
    return reduce(DataFrame.unionByName, plans)


# ---------------------------------------------------------------- reference SQL (DuckDB)

JDBC_TABLE_SCAN_SQL = "SELECT * FROM tb_lower"

JDBC_QUERY_SCAN_SQL = JDBC_DEFAULT_QUERY

JDBC_RANGE_SCAN_SQL = "SELECT * FROM tb_lower"

SPLIT_BOUNDS_SQL = "SELECT min(id) AS lower_bound, max(id) AS upper_bound FROM tb_lower"

TABLE_SCAN_SQL = "SELECT * FROM tb_composite_key"

TABLE_APPEND_SQL = """
SELECT event_code, char36, CAST(integer1 AS BIGINT) AS integer1, double1, text1, date1, datetime1
FROM tb_nokey
UNION ALL
SELECT event_code, char36, CAST(integer1 AS BIGINT), double1, text1, date1, datetime1 FROM tb_nokey
"""

SNAPSHOT_KEYED_SQL = """
SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS last_applied_date,
       md5(concat_ws('|', CAST(id AS VARCHAR), strftime(DATE1, '%Y-%m-%d'),
                     CAST(integer1 AS VARCHAR), char36)) AS id_iceberg
FROM tb_composite_key
"""

SNAPSHOT_KEYLESS_SQL = """
SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS last_applied_date FROM tb_nokey
"""

SURROGATE_KEY_SQL = """
SELECT id, DATE1, integer1, char36,
       md5(concat_ws('|', CAST(id AS VARCHAR), strftime(DATE1, '%Y-%m-%d'),
                     CAST(integer1 AS VARCHAR), char36)) AS id_iceberg
FROM tb_composite_key
"""

BRONZE_SNAPSHOT_LOAD_SQL = """
SELECT 'store.tb_lower' AS source_table, 'store_bronze.tb_lower' AS target_table, 'ok' AS status,
       (SELECT count(*) FROM tb_lower) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'store.TB_COMPOSITE_KEY', 'store_bronze.tb_composite_key', 'ok',
       (SELECT count(*) FROM tb_composite_key), NULL
UNION ALL
SELECT 'store.tb_nokey', 'store_bronze.tb_nokey', 'ok', (SELECT count(*) FROM tb_nokey), NULL
"""


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tb_composite_key's key columns with the key hash both load paths compute."""
    rows = FolderSource(spark, tables_dir).table("tb_composite_key")
    keys = list(TB_COMPOSITE_KEY.keys)
    return cdc.bronze_rows(rows.select(*keys), keys, F.lit(None)).select(*keys, cdc.KEY_HASH)
