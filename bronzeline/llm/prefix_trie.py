"""The prefix trie of conversations: what openings they share, and what a shared opening saves.

A node stands for a sequence of turns that some conversation starts with; the
root is the empty sequence.  A sequence is told by 128 bits, the exclusive or of
one hash for each turn and its place, so the hashes of all openings of a
conversation are running values that blocks of turns work out side by side.
Nodes are numbered by their smallest conversation and depth: what one
conversation adds to the trie lies together, which keeps the Euler tour local.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.llm.euler import subtree_sums
from bronzeline.llm.tables import saved
from bronzeline.operators.ordering import global_row_number
from bronzeline.session import ship_package

_BLOCK_BITS = 16
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each node; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame  # node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    ends: DataFrame  # node, conv_id


def _openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, words, last) for each turn: the hash of all turns up to it and up to the one before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = [F.xxhash64(F.lit(seed), F.octet_length(role), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    words = F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *told, words)
    numbered = global_row_number(rows, ["conv_id", "turn", "a", "b"], name="row")
    spans = numbered.groupBy("conv_id").agg(F.min("row").alias("first"), F.max("row").alias("end"))
    depth = (F.col("row") - F.col("first") + 1).alias("depth")
    placed = numbered.join(spans, "conv_id").select(
        "conv_id", depth, (F.col("row") == F.col("end")).alias("last"), F.shiftright("row", _BLOCK_BITS).alias("block"), "words",
        *[F.xxhash64(F.lit(seed), name, depth).alias(name) for seed, name in ((3, "a"), (4, "b"))])
    # Running values inside blocks, then what the conversation's earlier blocks add.
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    placed = placed.select("conv_id", "depth", "last", "block", "words", "a", "b", F.bit_xor("a").over(inside).alias("to_a"), F.bit_xor("b").over(inside).alias("to_b"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"before_{x}") for x in "ab"])
    full = {x: F.col(f"to_{x}").bitwiseXOR(F.col(f"before_{x}")) for x in "ab"}
    return placed.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", "last", "words", *[full[x].alias(x) for x in "ab"], *[full[x].bitwiseXOR(F.col(x)).alias(f"up_{x}") for x in "ab"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first; equal ones in an order that their
    contents decide.  A null role or text is empty, and rows without conv_id are
    left out.  ``conversations`` (conv_id) may name further ones, which have no
    turns and so end at the root.  Without any conversation there is no node.

    A node is named by its smallest conversation and its depth.  ``n_convs``
    conversations start with it, ``n_leaves`` counts the nodes without children
    at or below it.  ``saved_tokens`` sums, over the same nodes, the words of the
    last turn times the conversations that share it beyond the first.
    """
    openings = saved(_openings(turns), "openings")
    members = openings.where("last").select("conv_id", "depth", "a", "b")
    if conversations is not None:
        without = conversations.where("conv_id is not null").select("conv_id").distinct().join(members.select("conv_id"), "conv_id", "left_anti")
        members = members.unionByName(without.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b")]))
    members = saved(members, "conversation-ends")
    nodes = openings.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("words", "up_a", "up_b")])
    zero = F.lit(0).cast("bigint")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("words"), *[F.lit(None).cast("bigint").alias(c) for c in ("up_a", "up_b")])
    nodes = global_row_number(nodes.unionByName(root), ["conv_id", "depth"], name="node").withColumn("node", F.col("node") - 1)

    above = nodes.select(F.col("depth").alias("up"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = saved(nodes.withColumn("up", F.col("depth") - 1).join(above, ["up", "up_a", "up_b"], "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    linked = saved(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")), "trie-nodes")
    sums = subtree_sums(linked, ["n_leaves", "saved_tokens"])
    whole = linked.drop("n_leaves", "saved_tokens", "parent").join(sums, "node")
    ends = members.join(nodes.select("node", "depth", "a", "b"), ["depth", "a", "b"]).select("node", "conv_id")
    return PrefixTrie(whole, ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of ``ends`` (node, conv_id): SHA-256 of the node's ids, ascending, joined by commas.

    Short runs of ids are joined side by side; the digest then reads a node's
    runs one after the other, so its memory doesn't grow with their number.
    """
    ship_package(ends.sparkSession)
    numbered = global_row_number(ends, ["node", "conv_id"], name="row")
    runs = numbered.groupBy("node", F.shiftright("row", 8).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != node:
                    done += [] if node is None else [(node, state.hexdigest())]
                    node, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done]), pa.array([d[1] for d in done])], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digest, "node bigint, ends_sha256 string")
