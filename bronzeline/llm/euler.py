"""Sums over the subtrees of a forest's single tree, by its Euler tour.

The tour walks around the tree: it enters a node, tours its children in turn and
leaves the node, so each node has an arc on which it is entered and one on which
it is left, and its subtree lies between them.  Each arc only knows the next
one; ranking that list gives every arc's position, and running sums over the
positions give the sum of any subtree as a difference.

Nodes are numbered from 0 so that most steps of the tour stay near each other.
Blocks of arcs first join what follows each other inside a block into one long
step; only these steps are then ranked by pointer jumping, which doubles the
distance that each one looks ahead in every round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.session import ship_package

_BLOCK_BITS = 17


def tour(nodes: DataFrame) -> DataFrame:
    """(arc, next) of the tour of ``nodes`` (node, parent: bigint; the root's parent is null).

    Node n is entered on arc 2n and left on arc 2n + 1; the last arc's next is
    null.  Children follow each other by number.  They are linked inside blocks
    of numbers, and the blocks then by their first child, so no task gets all
    the children of a node.
    """
    children = nodes.where("parent is not null").withColumn("block", F.shiftright("node", _BLOCK_BITS - 1))
    near = Window.partitionBy("parent", "block").orderBy("node")
    heads = children.groupBy("parent", "block").agg(F.min("node").alias("head"))
    far = heads.withColumn("far", F.lead("head").over(Window.partitionBy("parent").orderBy("block")))
    linked = children.withColumn("near", F.lead("node").over(near)).join(far.drop("head"), ["parent", "block"])
    after = F.coalesce("near", "far")
    left = linked.select((F.col("node") * 2 + 1).alias("arc"), F.coalesce(after * 2, F.col("parent") * 2 + 1).alias("next"))
    root = nodes.where("parent is null").select((F.col("node") * 2 + 1).alias("arc"), F.lit(None).cast("bigint").alias("next"))
    first = heads.groupBy("parent").agg(F.min("head").alias("child"))
    entered = nodes.select("node").join(first, F.col("node") == F.col("parent"), "left").select(
        (F.col("node") * 2).alias("arc"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("next"))
    return entered.unionByName(left).unionByName(root)


def _join_steps(table: pa.Table) -> pa.Table:
    """The arcs of one block with the first arc of their step, how far they are from it, and where each step leads."""
    table = table.sort_by("arc")
    arc, after = table.column("arc").to_numpy(), table.column("next").fill_null(-1).to_numpy()
    to = np.searchsorted(arc, after)
    near = np.flatnonzero(arc[np.minimum(to, len(arc) - 1)] == after)
    head, far = np.arange(len(arc)), np.zeros(len(arc), np.int64)
    head[to[near]] = near
    far[to[near]] = 1
    while (head[head] != head).any():
        far += far[head]
        head = head[head]
    last = np.ones(len(arc), bool)
    last[near] = False
    return pa.table({"arc": arc, "head": arc[head], "far": far, "last": last, "next": table.column("next")})


def list_positions(links: DataFrame) -> DataFrame:
    """(arc, position) in the list ``links`` (arc, next), from 0; the last arc's next is null.

    ``arc`` has unique numbers.  Which of them follow each other only decides
    how much the blocks can join before the rest is ranked.
    """
    ship_package(links.sparkSession)
    arcs = saved(links.groupBy(F.shiftright("arc", _BLOCK_BITS).alias("block")).applyInArrow(
        lambda table: _join_steps(table.select(["arc", "next"])), "arc bigint, head bigint, far bigint, last boolean, next bigint"), "tour")
    # ``ahead`` arcs lie between a step's first arc and ``next``.
    steps = saved(arcs.where("last").select("head", "next", (F.col("far") + 1).alias("ahead")), "steps")
    while not steps.where("next is not null").isEmpty():
        beyond = steps.select(F.col("head").alias("next"), F.col("next").alias("beyond"), F.col("ahead").alias("more"))
        jumped = steps.where("next is not null").join(beyond, "next").select("head", F.col("beyond").alias("next"), (F.col("ahead") + F.col("more")).alias("ahead"))
        steps = saved(steps.where("next is null").unionByName(jumped), "steps")
    total = arcs.count()
    return arcs.select("arc", "head", "far").join(steps, "head").select("arc", (total - F.col("ahead") + F.col("far")).alias("position"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, and each of ``values`` summed over the node and all below it) for ``nodes`` (node, parent, values: bigint)."""
    placed = list_positions(tour(nodes)).withColumn("node", F.shiftright("arc", 1))
    own = [F.when(F.col("arc") % 2 == 0, F.col(v)).otherwise(0).alias(v) for v in values]
    arcs = saved(placed.join(nodes.select("node", *values), "node").select(
        "node", "arc", "position", F.shiftright("position", _BLOCK_BITS - 1).alias("block"), *own), "tour-values")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = arcs.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    blocks = blocks.select("block", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"before_{v}") for v in values])
    inside = Window.partitionBy("block").orderBy("position")
    running = arcs.select("node", "arc", "block", *[F.sum(v).over(inside).alias(f"to_{v}") for v in values], *values).join(blocks, "block")
    # Up to where the node is left, without what came before it was entered.
    entered = F.col("arc") % 2 == 0
    sums = [F.sum(F.when(entered, F.col(v) - F.col(f"to_{v}") - F.col(f"before_{v}")).otherwise(F.col(f"to_{v}") + F.col(f"before_{v}"))).alias(v) for v in values]
    return running.groupBy("node").agg(*sums)
