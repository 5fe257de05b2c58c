"""Session helpers: building a session and finding the shared folders a job writes to."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.bronzeline.lake.dir"


def build_session(master: str = "local[*]", app_name: str = "bronzeline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Let adaptive execution coalesce the partitions of persisted batches too.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``spark.bronzeline.lake.dir`` or else the warehouse folder."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, read from ``spark.checkpoint.dir``.

    A cluster names this folder on shared storage.  Only when it is unset
    (as in a local session) is a folder under the lake root chosen and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        root = f"{lake_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so reruns never see each other's output."""
    return f"{lake_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def new_checkpoint_dir(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder for one streaming run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Jobs that run Python on executors (Arrow-batched decoding) need the package
    there; it is zipped on the Spark driver and handed to ``addPyFile``, which
    distributes it to every executor.
    """
    app = spark.sparkContext.applicationId
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            _ship(spark)
            _SHIPPED.add(app)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="bronzeline-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if not sc.master.startswith("local"):
        # Executors fetch the code from shared storage, never from a local folder.
        shared = f"{checkpoint_root(spark)}/_code/bronzeline-{uuid.uuid4().hex[:12]}.zip"
        jvm = sc._jvm
        dst = jvm.org.apache.hadoop.fs.Path(shared)
        dst.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(
            jvm.org.apache.hadoop.fs.Path(zip_path), dst)
        zip_path = shared
    sc.addPyFile(zip_path)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent per-table jobs from several driver threads; results in task order.

    Spark schedules jobs from concurrent threads side by side, so small tables
    do not wait for large ones.  An exception in one task is re-raised after
    all tasks have finished.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    return [f.result() for f in futures]
