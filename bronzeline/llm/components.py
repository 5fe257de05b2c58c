"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.session import ship_package


def roots_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the links ``a``-``b`` and the smallest id that each reaches through them."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        was = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == was).all():
            return ids, ids[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by one link from every id to the smallest that it reaches."""
    for batch in batches:
        if batch.num_rows:
            ids, root = roots_of(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            far = ids != root
            yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(root[far])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b: bigint); component is the smallest id reachable.

    Ids without a link to another id are absent.  Each round points the larger
    neighbours of every id at its smallest one, then does the same from the
    larger side, until nothing moves; rounds grow with the logarithm of the
    longest chain.  Minima are combined before the shuffle and the joins can be
    split on hot ids, so one component may hold a large share of all ids.
    """
    ship_package(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    stars = saved(pairs.mapInArrow(_contract, "a bigint, b bigint").distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        state = now
        # Larger neighbours of every id move to its smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours of every id move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        moved = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = least.select("a", F.col("m").alias("b"))
        stars = saved(moved.unionByName(kept).distinct(), "links")
