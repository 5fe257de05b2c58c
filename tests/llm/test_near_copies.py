"""Near-copies, repeated passages, leaks and vectors against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bronzeline.llm.components import connected_components
from bronzeline.llm.decontaminate import contained_items
from bronzeline.llm.embedding_dedup import ProjectionRule, _neighbours, linked_vectors
from bronzeline.llm.minhash_dedup import NearCopyRule, dart_signatures, near_copy_classes
from bronzeline.llm.substring_dedup import remove_repeated_passages

DOCS = "doc_id bigint, text string, count string, band int"  # the last two clash with names used inside


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, near-copies, shared passages, nulls, empties and white space."""
    base = [words(i, 120) for i in range(12)]
    rows = [(i * 3, " ".join(w)) for i, w in enumerate(base)]
    rows += [(100 + i, " ".join(base[0])) for i in range(5)]
    rows += [(200 + i, " ".join([*base[1][: 60 + i], f"new{i}", *base[1][61 + i:]])) for i in range(5)]
    rows += [(300, " ".join(words(50, 30) + base[2][10:75] + words(51, 30))), (301, "a " * 90), (302, "a " * 130)]
    rows += [(400, None), (401, ""), (402, " \t\n "), (403, "short text"), (404, "short  text"), (405, "é ü x")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def test_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    ids = rng.integers(1, 2**63, 600).astype(np.uint64)
    a = rng.integers(1, 6, 500).astype(float)
    b = np.where(rng.random(500) < 0.3, rng.integers(1, 6, 500), a)
    signs = dart_signatures(np.concatenate([ids[:500], ids[:500]]), np.concatenate([a, b]), np.array([0, 500, 1000, 1000]), 2048)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05
    assert not signs[2].any()


def test_near_copies_match_all_pairs(spark, texts):
    assert_classes_match_all_pairs(spark, texts, NearCopyRule())


def test_documents_without_id_are_kept(spark):
    text = " ".join(words(3, 60))
    got = near_copy_classes(frame(spark, [(None, text), (1, text), (2, text), (None, None)])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, True), (2, 1, False), (None, None, True), (None, None, True)]


def assert_classes_match_all_pairs(spark, texts, rule):
    got = {r.doc_id: r.class_id for r in near_copy_classes(frame(spark, texts), rule).collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in split.items()}
    want = {i: i for i in split}
    for i in sorted(split):
        for j in sorted(split):
            if j < i and split[i] and (split[i] == split[j] or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


@pytest.mark.parametrize("rule", [NearCopyRule(), NearCopyRule(window=1, best=1, block=4, set_block=3)])
def test_near_copies_in_one_large_group_match_all_pairs(spark, rule):
    """Made-up texts that differ in a few words of one common text: links, near misses and no others."""
    rng, base = random.Random(8), words(5, 200)
    rows = []
    for i in range(90):
        text = list(base)
        for k in range(rng.randint(1, 7)):
            text[rng.randrange(200)] = f"other{i}x{k}"
        rows.append((i, " ".join(text)))
    assert_classes_match_all_pairs(spark, rows, rule)


def test_passages_match_window_by_window(spark, texts):
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts), carry=["count"]).collect()}
    first: dict = {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][k:k + 50]), i)
    for i, w in split.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].carried["count"]) == (len(w), sum(gone), "x")
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_leaks_match_exact_containment(spark, texts):
    items = [(1, " ".join(words(2, 120)[20:45])), (2, " ".join(words(2, 120)[80:87])), (3, " ".join(words(99, 40))), (4, None), (5, "two words")]
    long = (999, " ".join(words(70, 5000) + words(2, 120)[18:47] + words(71, 5000)))
    found = contained_items(frame(spark, [*texts, long]), spark.createDataFrame(items, "item_id bigint, text string"))
    # Document 6 holds the whole source of items 1 and 2; document 300 has its words 10 to 75.
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(6, 1), (6, 2), (300, 1), (999, 1)}


def test_leaks_with_words_inserted_are_found_wherever_they_stand(spark):
    """Made-up items whose halves stand up to 300 words apart, at many places of a document."""
    item = words(1, 46)
    texts = [(i, " ".join(words(100 + i, i) + item[:23] + words(200 + i, gap) + item[23:] + words(300 + i, 40)))
             for i, gap in enumerate([10, 20, 30, 130, 300] * 12)]
    short = (900, " ".join(item[:36] + words(7, 50)))  # 32 of 42 shingles
    unnamed = (None, " ".join(item))
    found = contained_items(frame(spark, [*texts, short, unnamed]), spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: round(r.containment * 42) for r in found.collect()} == {None: 42, **{i: 38 for i, _ in texts}}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in centre[i % 6] + rng.standard_normal(16) * (0.05 if i % 2 else 0.25)], i % 2 if i % 7 else None) for i in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [], 1), (204, rows[1][1], 1), (205, [1.0, None], 1)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows if v and y is not None and None not in v and np.isfinite(v).all() and any(v)]
    want = {i: sum(j != i and y == z and v @ u >= 0.93 for j, u, z in good) for i, v, y in good}
    assert len(got) == len(rows)
    assert {i: r.n_links for i, r in got.items()} == {i: want.get(i, 0) for i, _, _ in rows}


def test_a_large_group_of_near_copies_hides_no_other_pair(spark):
    """Made-up vectors: pairs at a cosine of 0.94 around a group of 3,000 that they don't link with."""
    rng = np.random.default_rng(9)

    def apart(start, cosine):
        side = rng.standard_normal(start.shape)
        side -= (side * start).sum(1, keepdims=True) * start
        return cosine * start + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)

    centre = np.repeat(np.eye(1, 64), 3000, 0)
    one = apart(centre[:150], 0.92)
    vectors = np.concatenate([apart(centre, 0.999), np.stack([one, apart(one, 0.94)], 1).reshape(-1, 64)])
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in linked_vectors(rows).collect()}
    want = (vectors @ vectors.T >= 0.93).sum(1) - 1
    assert [i for i, n in enumerate(want) if got[i].n_links != n] == []


def test_copies_between_two_sorted_vectors_do_not_part_them():
    """Made-up vectors of one hash word: a linked pair with 1,000 copies of another vector in between."""
    unit = np.zeros((1002, 4))
    unit[1:-1, 1] = unit[[0, -1], 0] = 1
    ids = np.arange(1002)
    same = pa.array(np.zeros(1002, np.int64))
    rows = pa.RecordBatch.from_arrays([same, same, same, pa.array(np.full(1002, 4)), pa.array(ids), pa.array([v.tobytes() for v in unit])],
                                      names=["pass", "word", "label", "size", "vec_id", "vector"])
    found = [link for batch in _neighbours(ProjectionRule())(iter([rows])) for link in zip(*(c.to_pylist() for c in batch.columns))]
    assert (1001, 0) in found and (1000, 0) not in found


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_copy_classes(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert contained_items(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
