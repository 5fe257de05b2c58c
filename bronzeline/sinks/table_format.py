"""Row-level MERGE into a catalog table of a table format (Iceberg or Delta).

With a table format on the class path, the winning changes of a batch are
merged in place, so only the files holding touched keys are rewritten,
instead of writing a new version of the whole table.  The stored rows carry
the same ``_seq`` and ``_deleted`` bookkeeping as the Parquet versions: a
change wins only over a smaller stored sequence, and deletes are kept as
markers so that an older update arriving later cannot bring a row back.
No table format is installed in the test environment, so this path is not
exercised by the tests here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.functions.temporal import event_time
from bronzeline.operators import cdc


def merge_into_table(latest: DataFrame, table_name: str, keys: Sequence[str]) -> None:
    """MERGE one row per key of winning changes into ``table_name``."""
    spark = latest.sparkSession
    target_cols = spark.table(table_name).columns
    rows = (cdc.bronze_rows(latest.filter(F.col("`__op`").isNotNull()),
                            keys if cdc.KEY_HASH in target_cols else (), event_time(F.col("`__ts_ms`")))
            .withColumn(cdc.DELETED, F.col("`__op`") == "d")
            .select(*[F.col(f"`{c}`") for c in target_cols]))
    t = table_name.split(".")[-1]  # the target is referred to by its table name
    on = " AND ".join(f"{t}.`{k}` = s.`{k}`" for k in keys)
    newer = f"{t}.`{cdc.SEQ}` IS NULL OR s.`{cdc.SEQ}` > {t}.`{cdc.SEQ}`"
    (rows.alias("s").mergeInto(table_name, F.expr(on))
     .whenMatched(F.expr(newer)).updateAll()
     .whenNotMatched().insertAll()
     .merge())
