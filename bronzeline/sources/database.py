"""Reading operational source databases: whole tables, queries and parallel range reads.

``JdbcSource`` reads through Spark's JDBC data source (MySQL or SQL Server
drivers must be on the class path); its range reads run one query per range
predicate from ``range_predicates``, which together cover every row exactly
once, nulls and out-of-bound values included.  ``FolderSource`` serves the
same calls from a folder holding one Parquet copy per table, which is how the
jobs run offline; its ranges are cut at quantiles, so they hold about as many
rows each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators.ranges import range_bounds, range_number
from bronzeline.sources.tables import read_table

DEFAULT_PARTITIONS = 20


def even_cuts(lower, upper, partitions: int) -> list:
    """Rising values that split the span from ``lower`` to ``upper`` into up to ``partitions`` even ranges.

    The bounds are integers, decimals, dates or timestamps; other types give no cut.
    """
    if isinstance(lower, int):
        found = [lower + (upper - lower) * i // partitions for i in range(1, partitions)]
    elif isinstance(lower, (Decimal, dt.date)):
        found = [lower + (upper - lower) * i / partitions for i in range(1, partitions)]
    else:
        return []
    if isinstance(lower, dt.datetime):  # whole seconds suit every timestamp type
        found = [cut.replace(microsecond=0) for cut in found]
    return sorted({cut for cut in found if cut > lower})


def cut_predicates(column: str, cuts: Sequence) -> list[str]:
    """SQL predicates of the ranges between ``cuts``; each row, nulls included, meets exactly one.

    ``column`` is written as the database quotes it.  Dates and timestamps are
    compared as ISO text, which MySQL, SQL Server and Spark all read.
    """
    if not cuts:
        return ["1 = 1"]
    edges = [f"'{cut.isoformat()}'" if isinstance(cut, dt.date) else str(cut) for cut in cuts]
    return [f"{column} < {edges[0]} OR {column} IS NULL",
            *[f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])],
            f"{column} >= {edges[-1]}"]


def range_predicates(column: str, lower, upper, partitions: int) -> list[str]:
    """SQL predicates splitting ``column`` into up to ``partitions`` even ranges between the bounds.

    The first range also takes values below ``lower`` and nulls, the last
    values above ``upper``, so together they cover every row exactly once.
    """
    return cut_predicates(column, even_cuts(lower, upper, partitions))


@dataclass
class JdbcSource:
    """A database reached over JDBC."""

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def table(self, name: str) -> DataFrame:
        return self._reader().option("dbtable", name).load()

    def query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def quoted(self, column: str) -> str:
        """``column`` as the database quotes names."""
        if self.url.startswith("jdbc:sqlserver:"):
            return "[" + column.replace("]", "]]") + "]"
        mark = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return mark + column.replace(mark, mark * 2) + mark

    def bounds(self, name: str, column: str) -> DataFrame:
        col = self.quoted(column)
        return self.query(f"SELECT MIN({col}) AS lower_bound, MAX({col}) AS upper_bound FROM {name}")

    def cuts(self, name: str, column: str, partitions: int) -> list:
        """Even cuts between the bounds, which an index answers; quantiles would read the whole table."""
        lower, upper = self.bounds(name, column).first()
        return even_cuts(lower, upper, partitions)

    def ranges(self, name: str, column: str, cuts: Sequence) -> DataFrame:
        """One JDBC query per range, run in parallel by Spark's tasks."""
        return self.spark.read.jdbc(self.url, name, predicates=cut_predicates(self.quoted(column), cuts),
                                    properties={k: str(v) for k, v in self.properties.items()})


@dataclass
class FolderSource:
    """Source tables served from ``<folder>/<table>.parquet`` copies.

    A copy is named by its table in lower case, without database and schema,
    or as ``files`` says for the table's full name.
    """

    spark: SparkSession
    folder: str
    files: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, self.files.get(name) or name.split(".")[-1].lower())

    def query(self, sql: str, tables: Sequence[str] = ()) -> DataFrame:
        for t in tables:
            self.table(t).createOrReplaceTempView(t)
        return self.spark.sql(sql)

    def bounds(self, name: str, column: str) -> DataFrame:
        return self.table(name).agg(F.min(column).alias("lower_bound"),
                                    F.max(column).alias("upper_bound"))

    def cuts(self, name: str, column: str, partitions: int) -> list:
        return range_bounds(self.table(name), column, partitions)

    def ranges(self, name: str, column: str, cuts: Sequence) -> DataFrame:
        """The copy's rows, read in one scan, with one task for each range from then on.

        A filtered scan per range would read a copy that isn't sorted by the
        split column once for each.
        """
        table = self.table(name)
        return table.repartitionById(len(cuts) + 1, range_number(table, column, list(cuts)) - 1)


def range_scan(source, name: str, column: str | None, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Read ``name`` in up to ``partitions`` ranges of ``column``.

    Without a split column, or when no value splits the table (an empty table,
    one value), it is read whole as one range.  Only the cuts reach the Spark
    driver.
    """
    cuts = source.cuts(name, column, partitions) if column else []
    return source.ranges(name, column, cuts) if cuts else source.table(name)
