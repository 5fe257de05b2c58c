"""A reproducible shuffle of rows into shards, by a Feistel permutation of their row numbers.

Rows are numbered in an order that their own values give.  A Feistel network
permutes the numbers: each of them has one place in the shuffled order, and
each place one number.  The network works on a rectangle that holds slightly
more numbers than there are rows; a number that leaves the rows is permuted
again until it is back (cycle walking).  Shard and slot follow from the place
alone, so both can be worked out for any row, and the row for any slot,
without the table.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators.ordering import global_row_number


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


@dataclass(frozen=True)
class RowShuffle:
    """A permutation of the numbers 0 to ``rows`` - 1; `row_shuffle` makes one."""

    rows: int
    seed: int = 17
    rounds: int = 8
    walk: int = 0  # most steps that a number can spend outside the rows

    @property
    def width(self) -> int:
        return isqrt(max(self.rows, 1) - 1) + 1

    @property
    def height(self) -> int:
        return -(-max(self.rows, 1) // self.width)

    def _step(self, number: Column, back: bool) -> Column:
        """One pass through the network: each round moves one coordinate by a hash of the other."""
        width, height = _long(self.width), _long(self.height)

        def round_(at: Column, key: Column) -> Column:
            row, column = F.call_function("div", at, width), at % width
            sign = _long(-1 if back else 1)
            down = F.pmod(row + sign * F.pmod(F.xxhash64(_long(self.seed), key, column), height), height)
            along = F.pmod(column + sign * F.pmod(F.xxhash64(_long(self.seed), key, row), width), width)
            return F.when(key % 2 == 0, down * width + column).otherwise(row * width + along)

        keys = range(self.rounds)
        return F.aggregate(F.array(*[_long(k) for k in (reversed(keys) if back else keys)]), number, round_)

    def _walked(self, number: Column, back: bool) -> Column:
        out = self._step(number.cast("bigint"), back)
        if not self.walk:
            return out
        return F.aggregate(F.sequence(_long(1), _long(self.walk)), out,
                           lambda at, _: F.when(at < self.rows, at).otherwise(self._step(at, back)))

    def place_of(self, number: Column) -> Column:
        """Where the row with this number stands in the shuffled order."""
        return self._walked(number, back=False)

    def number_at(self, place: Column) -> Column:
        """The number of the row that stands at ``place``."""
        return self._walked(place, back=True)


def row_shuffle(spark: SparkSession, rows: int, seed: int = 17) -> RowShuffle:
    """The permutation of ``rows`` numbers for ``seed``.

    It finds how long numbers can stay outside the rows by following all that
    lie outside, at most about the square root of ``rows``.  Those that only
    lead to each other are never met by a row and end the search.
    """
    shuffle = RowShuffle(rows, seed)
    corner = shuffle.width * shuffle.height
    left, outside, walk = spark.range(rows, corner), corner - rows if rows else 0, 0
    while outside:
        left = left.select(shuffle._step(F.col("id"), back=False).alias("id")).where(F.col("id") >= rows)
        walk += 1
        still = left.count()
        outside = 0 if still == outside else still
    return RowShuffle(rows, seed, walk=walk)


def shard_rows(df: DataFrame, order: Sequence[Column | str], shards: int, seed: int = 17) -> DataFrame:
    """The rows of ``df`` with row_no (from 0), shard and slot.

    ``order`` numbers the rows and should tell different rows apart; rows equal
    in it are interchangeable, and nulls come first.  Shards are 0 to
    ``shards`` - 1 and differ by one row at most; slots count from 0 without
    gaps.  The result depends on the rows, their order and the seed, not on how
    the table is partitioned.  Columns of ``df`` with these three names are
    replaced.  An empty table gives no rows.
    """
    numbered = global_row_number(df, order, name="_number")
    shuffle = row_shuffle(df.sparkSession, numbered.count(), seed)
    placed = numbered.drop("row_no", "shard", "slot").withColumn("row_no", F.col("_number") - 1)
    placed = placed.withColumn("_place", shuffle.place_of(F.col("row_no")))
    return placed.withColumns({"shard": (F.col("_place") % shards).cast("int"),
                               "slot": F.call_function("div", F.col("_place"), _long(shards))}).drop("_number", "_place")
