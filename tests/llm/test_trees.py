"""Shards, prefix tries and manifests against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bronzeline.llm import euler, manifest, prefix_trie, shards


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 101, 2000])
def test_shuffle_is_a_permutation_with_an_inverse(spark, rows):
    shuffle = shards.row_shuffle(spark, rows)
    got = spark.range(rows).select("id", shuffle.place_of(F.col("id")).alias("place")).withColumn("back", shuffle.number_at(F.col("place"))).collect()
    assert sorted(r.place for r in got) == list(range(rows))
    assert all(r.back == r.id for r in got)


def test_shards_are_even_and_reproducible(spark):
    rows = [(i // 2 if i else None, "hot" if i % 3 else None) for i in range(235)]  # repeated and null ids
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = shards.shard_rows(docs, ["doc_id", "text"], 16).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert {len(s) for s in slots.values()} == {14, 15} and all(s == list(range(len(s))) for s in slots.values())
    again = shards.shard_rows(docs.repartition(7, F.rand(3)), ["doc_id", "text"], 16).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    other = shards.shard_rows(docs, ["doc_id", "text"], 16, seed=5).collect()
    assert sorted(map(str, got)) != sorted(map(str, other))
    assert shards.shard_rows(docs.where("false"), ["doc_id"], 16).count() == 0
    clashing = shards.shard_rows(docs.withColumn("Slot", F.lit(-1)), ["doc_id", "text"], 16)
    assert sorted(map(str, clashing.select(*docs.columns, "row_no", "shard", "slot").collect())) == sorted(map(str, got))


def plain_trie(conversations: dict) -> set:
    """(conv_id, depth, parent, conversations, children, leaves, saved words, members that end there)."""
    nodes, children = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    for key in nodes:
        if key:
            children.setdefault(key[:-1], []).append(key)
    leaves, saving = {}, {}
    for key in sorted(nodes, key=len, reverse=True):
        below = children.get(key, [])
        leaves[key] = sum(leaves[c] for c in below) or 1
        saving[key] = sum(saving[c] for c in below) + ((len(nodes[key]) - 1) * len(key[-1][1].split()) if key else 0)
    return {(min(m), len(k), min(nodes[k[:-1]]) if k else None, len(m), len(children.get(k, [])), leaves[k], saving[k],
             ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k))) for k, m in nodes.items()}


def read_trie(trie: prefix_trie.PrefixTrie) -> set:
    ends = {r.node: r.ids for r in trie.ends.groupBy("node").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")).collect()}
    digests = {r.node: r.ends_sha256 for r in prefix_trie.member_digests(trie.ends).collect()}
    assert digests == {node: hashlib.sha256(ids.encode()).hexdigest() for node, ids in ends.items()}
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends.get(r.node, "")) for r in trie.nodes.collect()}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(euler, "_BLOCK_BITS", 4)  # many blocks, so that steps between them are ranked too
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 3)
    rng = random.Random(8)
    turns = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "d e f")]  # made-up turns
    made = {c: [rng.choice(turns) for _ in range(rng.randrange(7))] for c in range(90)}
    made |= {c: [("user", "same"), ("assistant", "words here")] for c in range(200, 300)}  # a large group of copies
    made[-5] = [turns[0]] * 60
    rows = [(c, i or None, role or None, text or None) for c, found in made.items() for i, (role, text) in enumerate(found)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id bigint, turn int, role string, text string")
    got = read_trie(prefix_trie.prefix_trie(table.withColumn("node", F.lit("x")), spark.createDataFrame([(c,) for c in made], "conv_id bigint")))
    assert got == plain_trie(made)


def test_trie_without_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert read_trie(prefix_trie.prefix_trie(empty)) == set()
    alone = prefix_trie.prefix_trie(empty, spark.createDataFrame([(4,), (9,), (None,)], "conv_id bigint"))
    assert read_trie(alone) == {(4, 0, None, 2, 0, 1, 0, "4,9")}


def digest(*parts: bytes) -> bytes:
    return hashlib.sha256("".join(p.hex() for p in parts).encode()).digest()


def plain_levels(nodes: list) -> list:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list, at: int) -> bytes:
    return b"".join(b"".join(nodes[(at >> k) ^ 1 :][:1]) for k, nodes in enumerate(levels[:-1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "a": 300, "é": 257}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(lang, i if i or lang else None, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "lang string, id int, text string")
    table = table.withColumn("leaf", manifest.row_digest([F.col("lang"), F.col("id"), F.col("text")]))
    changed = F.when(F.col("id") == 2, F.unhex(F.sha2(F.lit("changed"), 256))).otherwise(F.col("leaf"))
    tree = manifest.build_manifest(table.withColumn("claimed", changed).withColumn("Siblings", F.lit(1)), "lang", ["id"])
    got = {(r.lang, r.id): r for r in manifest.climb(tree).collect()}
    assert len(got) == len(rows)
    def told(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    below = {lang: plain_levels([hashlib.sha256("".join(map(told, row)).encode()).digest() for row in rows if row[0] == lang]) for lang in sizes}
    top = plain_levels([levels[-1][0] for levels in below.values()])
    assert tree.root == top[-1][0]
    for number, (lang, levels) in enumerate(below.items()):
        for i in range(sizes[lang]):
            row = got[lang, i if i or lang else None]
            assert (row.leaf, row.subroot, row.siblings) == (levels[0][i], levels[-1][0], siblings(levels, i) + siblings(top, number))
            assert (row.folded_root == tree.root) == (i != 2)


def test_manifest_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, id int, leaf binary")
    tree = manifest.build_manifest(empty, "lang", ["id"])
    assert tree.root is None and manifest.climb(tree).count() == 0
