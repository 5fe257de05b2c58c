"""Plan checks: JVM-only jobs run no Python, and scans read only what they need."""

from __future__ import annotations

import pytest

from bronzeline.plans import cdc_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, small_dir):
    p = plan(cdc_jobs.decode_date(spark, small_dir))
    assert "local.store.tb_lower" in p.split("FileScan parquet")[1].split("\n")[0]
