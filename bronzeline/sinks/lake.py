"""Lake tables as versioned Parquet folders.

Without a table format on the class path, a table ``db.table`` under a lake
root is the folder ``<root>/<db>/<table>`` holding one sub-folder per write
attempt of a version, ``v=<n>.<attempt>``.  A version is complete once Spark's
job commit has written its ``_SUCCESS`` marker; readers take the newest
complete version, so a replace is a single step for them and a half-written
attempt is never seen (and never removed).  Writing a version that is already
complete is skipped, which makes replays idempotent.  Appends add files to the
newest version.

Folder listing goes through Hadoop's FileSystem API, so the same code works on
HDFS or object storage.  This is a thin naming convention, not a storage
engine: compaction, snapshot expiry and concurrent writers are left to a real
table format (the table properties are recorded for one).
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="
PROPERTIES_FILE = "_table_properties.json"


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem, Path and JVM view for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


class LakeTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        parts = name.split(".")
        if len(parts) != 2:
            raise ValueError(f"table name {name!r} is not namespace.table")
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.path = f"{self.root}/{parts[0]}/{parts[1]}"

    # -- versions
    def _complete(self, version: int | None = None) -> dict[int, str]:
        """Path of the committed attempt of each complete version, or of ``version`` only."""
        attempts = "*" if version is None else f"{version:010d}.*"
        folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)  # its own name is no pattern
        fs, markers, _ = _fs(self.spark, f"{folder}/{VERSION_PREFIX}{attempts}/_SUCCESS")
        found: dict[int, str] = {}
        for path in sorted(m.getPath().toString().rsplit("/", 1)[0] for m in fs.globStatus(markers) or ()):
            found.setdefault(int(path.rsplit("/" + VERSION_PREFIX, 1)[1].split(".")[0]), path)
        return found

    def has_version(self, version: int) -> bool:
        """Whether ``version`` is complete; takes as long however many versions there are."""
        return bool(self._complete(version))

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return sorted(self._complete())

    def latest_version(self, at_most: int | None = None) -> int | None:
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        complete = self._complete()
        v = max(complete) if version is None and complete else version
        if v is None or v not in complete:
            raise FileNotFoundError(f"table {self.name} has no complete version {v} under {self.path}")
        return self.spark.read.parquet(complete[v])

    def read_all(self, versions: list[int]) -> DataFrame:
        """Rows of several versions together, for tables whose versions are additions."""
        complete = self._complete()
        return self.spark.read.parquet(*[complete[v] for v in versions])

    def schema(self) -> T.StructType:
        return self.read().schema

    # -- writes
    def write_version(self, df: DataFrame, version: int | None = None,
                      properties: dict | None = None) -> int:
        """Write ``df`` as a new complete version; an existing complete one is kept.

        Each write goes to a fresh attempt folder, so an attempt left half
        written by a failed run is never overwritten or removed, only ignored.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if self.has_version(version):
            return version
        attempt = f"{self.path}/{VERSION_PREFIX}{version:010d}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(attempt)
        if properties:
            self.set_properties(properties)
        return version

    def replace(self, df: DataFrame, properties: dict | None = None) -> int:
        """Replace the whole table in one step (a new version)."""
        return self.write_version(df, None, properties)

    def create_if_missing(self, schema: T.StructType) -> bool:
        if self.exists():
            return False
        self.write_version(self.spark.createDataFrame([], schema), 0)
        return True

    def append(self, df: DataFrame) -> None:
        """Append rows to the newest version, cast to its column types by name."""
        target = self.schema()
        cols = [df[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in target.fields]
        df.select(*cols).write.mode("append").parquet(self._complete()[self.latest_version()])

    def set_properties(self, properties: dict) -> None:
        fs, _, jvm = _fs(self.spark, self.path)
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{PROPERTIES_FILE}"), True)
        try:
            out.write(bytearray(json.dumps(properties, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def properties(self) -> dict:
        """Recorded table properties (read directly: Spark's listing skips ``_`` files)."""
        path = f"{self.path}/{PROPERTIES_FILE}"
        fs, jpath, jvm = _fs(self.spark, path)
        if not fs.exists(jpath):
            return {}
        stream = fs.open(jpath)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)


def create_namespace(spark: SparkSession, root: str, namespace: str) -> str:
    """Create the namespace folder if missing and return its path."""
    path = f"{root.rstrip('/')}/{namespace}"
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)
    return path
