"""A Merkle tree over a dataset, and proofs that single rows belong to it.

Rows are leaves of one binary tree for each group (such as a language); the
groups' roots are the leaves of one more tree above them.  Levels are built from
the bottom in pages of 256 nodes, eight levels in a pass.  What is stored are
node rows: each names its parent, the node at the top of its page, and the
siblings on the way there.  A recursive query climbs from every leaf along these
links, appends the siblings and folds a digest into them; a row that was changed
no longer leads to the root.

Digests are SHA-256.  A parent's digest is that of its children's digests,
written in lower-case hex, one after the other; a node without a sibling is
hashed alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved, setting
from bronzeline.operators.ordering import global_row_number

_LEVELS = 8  # in a page
_PAGE = 1 << _LEVELS
_TOP = -1  # the tree over the groups' roots

# Both read a link's path from the bottom: the digest at its end, and the siblings' digests one after the other.
_FOLD = """aggregate({path}, {digest}, (below, s) -> unhex(sha2(concat(
    if(s.left, lower(hex(s.sibling)), ''), lower(hex(below)), if(s.left, '', coalesce(lower(hex(s.sibling)), ''))), 256)))"""
_TOLD = "aggregate({path}, X'', (told, s) -> concat(told, coalesce(s.sibling, X'')))"

_CLIMB = f"""
WITH RECURSIVE climb(leaf, node, digest, siblings) AS (
  SELECT body, parent, {_FOLD.format(path="path", digest="body.claimed")}, {_TOLD.format(path="path")} FROM {{leaves}}
  UNION ALL
  SELECT climb.leaf, nodes.parent, {_FOLD.format(path="nodes.path", digest="climb.digest")},
         concat(climb.siblings, {_TOLD.format(path="nodes.path")})
  FROM climb JOIN {{nodes}} AS nodes ON nodes.body.node = climb.node
)
SELECT leaf, digest, siblings FROM climb WHERE node = {{root}}
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (binary) of a row: each value as ``<UTF-8 bytes>:<text>``, or ``-`` if it is null."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[told(v) for v in values]), 256))


def hex_of(digest: Column) -> Column:
    return F.lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    """Node rows (body, parent, path) of the leaves and of the levels above, and the groups' roots (tree, subroot)."""

    leaves: DataFrame
    nodes: DataFrame | None
    subroots: DataFrame | None
    root_node: str | None = None
    root: bytes | None = None  # null for an empty table


def _parents(below: Column) -> Column:
    def parent(i: Column) -> Column:
        right = F.coalesce(hex_of(F.get(below, i * 2 + 1)), F.lit(""))
        return F.unhex(F.sha2(F.concat(hex_of(F.get(below, i * 2)), right), 256))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int")), parent)


def _pages(nodes: DataFrame, level: int) -> DataFrame:
    """Node rows of ``nodes`` (tree, place, size, digest, body), with what the node at the top of their page needs.

    ``size`` counts the tree's nodes.  If one page holds them all, it ends where one node is left.
    """
    entry = F.struct("place", "digest", "body")
    pages = nodes.groupBy("tree", F.shiftright("place", _LEVELS).alias("page")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(entry)).alias("entries"))
    pages = pages.withColumn("level_0", F.col("entries.digest"))
    siblings = []
    for k in range(_LEVELS):
        below = F.col(f"level_{k}")
        done = (F.col("size") <= _PAGE) & (F.size(below) == 1)
        pages = pages.withColumn(f"level_{k + 1}", F.when(done, below).otherwise(_parents(below)))
        at = F.shiftright("at", k)
        siblings.append(F.when(~done, F.struct((at % 2 == 1).alias("left"), F.get(below, at.bitwiseXOR(F.lit(1))).alias("sibling"))))
    return pages.select("*", F.posexplode("entries").alias("at", "entry")).select(
        "tree", "at", "page", "size", F.col("entry.body").alias("body"), F.array_compact(F.array(*siblings)).alias("path"),
        F.concat_ws("/", "tree", F.lit(level), "page").alias("parent"), F.get(f"level_{_LEVELS}", F.lit(0)).alias("top"))


def _grow(nodes: DataFrame, level: int = 1) -> tuple[list[DataFrame], DataFrame]:
    """All node rows from ``nodes`` up, one table for each pass, and the trees' roots (tree, node, digest)."""
    passes, roots = [], []
    while True:
        passes.append(saved(_pages(nodes, level), "manifest-nodes"))
        above = passes[-1].where("at = 0").select("tree", F.col("page").alias("place"), F.ceil(F.col("size") / _PAGE).alias("size"),
                                                  F.col("top").alias("digest"), F.struct(F.col("parent").alias("node")).alias("body"))
        roots.append(above.where("size = 1").select("tree", "body.node", "digest"))
        nodes, level = above.where("size > 1"), level + 1
        if nodes.isEmpty():
            whole = roots[0]
            for more in roots[1:]:
                whole = whole.unionByName(more)
            return passes, whole


def build_manifest(rows: DataFrame, group: str, order: Sequence[str]) -> Manifest:
    """The tree over ``rows``, which have a column ``leaf`` (binary) with their digests.

    Each group's rows are taken by ``order``, then by digest, nulls first;
    groups ascend too, a null group first.  A row's other columns stay with it
    and should be few and short.  Rows that are equal in everything are leaves
    of their own.  A column ``claimed`` (binary) may name another digest to be
    checked against the tree; without it a row's own is.  Columns named like
    those that `climb` adds are left out.
    """
    rows = rows.drop("tree", "subroot", "siblings", "folded_root")
    numbered = global_row_number(rows, [group, *order, "leaf"], name="_row")
    sizes = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_row").alias("tree"), F.count("*").alias("size"))
    body = F.struct("tree", *[F.col(f"`{c}`") for c in rows.columns], *([] if "claimed" in rows.columns else [F.col("leaf").alias("claimed")]))
    leaves = numbered.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("_row") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("digest"), body.alias("body"))
    passes, subroots = _grow(leaves)
    found = global_row_number(subroots, ["tree"], name="_row")
    top, roots = _grow(found.select(F.lit(_TOP).cast("bigint").alias("tree"), (F.col("_row") - 1).alias("place"),
                                    F.lit(found.count()).cast("bigint").alias("size"), "digest", F.struct("node").alias("body")))
    root = roots.first()
    nodes = None
    for links in [*passes[1:], *top]:
        links = links.select("body", "parent", "path")
        nodes = links if nodes is None else nodes.unionByName(links)
    return Manifest(passes[0].select("body", "parent", "path"), nodes, found.select("tree", F.col("digest").alias("subroot")),
                    root and root["node"], root and bytes(root["digest"]))


def climb(manifest: Manifest) -> DataFrame:
    """For each row of the manifest: its columns, subroot, siblings and folded_root (all binary).

    ``siblings`` holds the digests met on the way to the root, from the bottom,
    32 bytes each.  ``folded_root`` equals the manifest's root if, and only if,
    the row's ``claimed`` digest is its leaf.
    """
    spark = manifest.leaves.sparkSession
    # Every leaf is a row of the recursion, so its limit on rows must not hold.
    with setting(spark, "spark.sql.cteRecursionRowLimit", "-1"):
        reached = spark.sql(_CLIMB, leaves=manifest.leaves, nodes=manifest.nodes, root=manifest.root_node or "")
        proofs = saved(reached.select("leaf.*", "siblings", F.col("digest").alias("folded_root")), "manifest-proofs")
    return proofs.join(manifest.subroots, "tree").drop("tree")
