"""Near-copies among embedding vectors by sorted projection passes.

A pass gives every vector a word of random hash bits (the sides of random
hyperplanes it lies on), sorts the vectors by that word, and compares each with
those before it.  Close vectors agree on most bits, so in some pass they sort
next to each other.  Pairs that reach the threshold in double precision are
united across passes.

Only the newest few vectors of a component stay in the window, so copies don't
crowd out others.  The more vectors a label has and the closer they lie, the
less likely a pass brings a pair together; the number of passes follows from
both, as a bounded sample of the label shows them.

Inside a component links are then counted exactly.  Members within half the
link angle of the component's first vector are all linked to each other by the
triangle inequality, so a large group of near-copies is counted without
comparing its pairs; only the other members are compared, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.components import connected_components, roots_of
from bronzeline.llm.tables import saved
from bronzeline.session import ship_package


@dataclass(frozen=True)
class ProjectionRule:
    cosine: float = 0.93
    missed: float = 1e-3  # expected share of pairs at exactly that cosine that no pass brings together
    window: int = 128  # earlier vectors that each one is compared with in sorted order
    newest: int = 8  # of those, from one component
    step: int = 64  # vectors compared at once in sorted order
    sample: int = 512  # vectors of a label, about, that tell how many passes it needs
    block: int = 256  # vectors compared at once when links are counted
    seed: int = 5


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    """Unit vectors, a row for each binary value of ``length`` doubles."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, length)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, size, vec_id, vector): finite vectors other than zero, as bytes of doubles."""
    for batch in batches:
        ids, sizes, vectors, labels = [], [], [], []
        for vec_id, vector, label in zip(*(c.to_pylist() if i != 1 else c for i, c in enumerate(batch.columns))):
            if not vector.is_valid or label is None:
                continue
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if len(values) and np.isfinite(values).all() and values.any():
                ids.append(vec_id)
                sizes.append(len(values))
                vectors.append(values.tobytes())
                labels.append(label)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int64()), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
                                          pa.array(vectors, pa.binary())], names=["label", "size", "vec_id", "vector"])


def passes_needed(unit: np.ndarray, rows: int, rule: ProjectionRule) -> int:
    """Passes for a label with so many rows, of which ``unit`` is a sample of unit vectors.

    A pass finds a pair that shares as many leading bits as leave no more than
    half a window of vectors around it.  A tenth of the pairs found counts as
    lost where sorted rows are split between tasks.
    """
    cosine = np.clip(unit @ unit.T, -1, 1)
    component = np.arange(len(unit))
    ids, root = roots_of(*np.nonzero(cosine >= rule.cosine))
    component[ids] = root
    order = np.argsort(component, kind="stable")
    starts = np.flatnonzero(np.diff(component[order], prepend=-1))
    most = np.where(np.diff(starts, append=len(unit)) > 1, rule.newest, np.inf)
    agree = 1 - np.arccos(cosine[:, order]) / np.pi
    shared = np.full(agree.shape, rows / len(unit))
    shared[order, np.arange(len(order))] = 0  # a vector doesn't crowd itself
    bits = np.zeros(len(unit), np.int64)
    for _ in range(63):
        crowded = np.minimum(np.add.reduceat(shared, starts, axis=1), most).sum(1) > rule.window / 2
        if not crowded.any():
            break
        bits += crowded
        shared *= agree
    found = 0.9 * (1 - math.acos(rule.cosine) / math.pi) ** bits
    passes = 1
    while ((1 - found) ** passes).mean() > rule.missed:
        passes += 1
    return passes


def _label_passes(rule: ProjectionRule):
    def run(sample: pa.Table) -> pa.Table:
        label, size, rows = (sample.column(name)[0].as_py() for name in ("label", "size", "rows"))
        passes = passes_needed(_matrix(sample.column("vector"), size), rows, rule)
        return pa.table([pa.array([label], pa.int64()), pa.array([size], pa.int32()), pa.array([passes], pa.int32())], names=["label", "size", "passes"])
    return run


def _hashed(rule: ProjectionRule):
    """Every vector once for each pass of its label, with its hash word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        bit = (np.uint64(1) << np.arange(63, dtype=np.uint64)[::-1]).astype(np.uint64)
        for batch in batches:
            sizes, passes = batch.column("size").to_numpy(), batch.column("passes").to_numpy()
            for size in np.unique(sizes):
                for number in range(passes[sizes == size].max()):
                    part = batch.select(["label", "size", "vec_id", "vector"]).filter(pa.array((sizes == size) & (passes > number)))
                    if (size, number) not in planes:
                        planes[size, number] = np.random.default_rng([rule.seed, size, number]).standard_normal((size, 63))
                    word = ((_matrix(part.column(3), size) @ planes[size, number] > 0) * bit).sum(1, dtype=np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), number, np.int32)), pa.array(word), *part.columns],
                                                     names=["pass", "word", *part.schema.names])
    return run


def _newest(component: np.ndarray, most: int) -> np.ndarray:
    """Places of the last ``most`` members of each component, in order."""
    order = np.lexsort((-np.arange(len(component)), component))
    starts = np.flatnonzero(np.append(True, np.diff(component[order]) != 0))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return np.sort(order[rank < most])


def _neighbours(rule: ProjectionRule):
    """Links from sorted vectors to the smallest id that each reaches within the window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in (0, 2, 3)], 1)  # pass, label, size
            cut = np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(1)))
            a, b = [], []
            for start, end in zip(cut, np.append(cut[1:], len(group))):
                own = batch.column(4).to_numpy()[start:end]
                unit = _matrix(batch.column(5).slice(start, end - start), group[start, 2])
                if last is None or (last != group[start]).any():
                    last, ids, component, near = group[start], own[:0], own[:0], unit[:0]
                for at in range(0, len(own), rule.step):
                    new, before = unit[at : at + rule.step], len(ids)
                    ids = np.concatenate([ids, own[at : at + rule.step]])
                    component = np.concatenate([component, own[at : at + rule.step]])
                    near = np.concatenate([near, new])
                    x, y = np.nonzero((new @ near.T >= rule.cosine) & np.tri(len(new), len(near), before - 1, dtype=bool))
                    keep = np.arange(len(ids))
                    if len(x):
                        found, root = roots_of(np.concatenate([ids[before + x], ids]), np.concatenate([ids[y], component]))
                        component = root[np.searchsorted(found, ids)]
                        a.append(ids[component != ids])
                        b.append(component[component != ids])
                        keep = _newest(component, rule.newest)
                    keep = keep[-rule.window :]
                    ids, component, near = ids[keep], component[keep], near[keep]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
    return run


def _core(cosine: float):
    """Marks members within half the link angle of their component's first vector."""
    least = math.cos(math.acos(cosine) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core = np.zeros(batch.num_rows, bool)
            sizes = batch.column(4).to_numpy()
            for size in np.unique(sizes):
                at = sizes == size
                x, y = (_matrix(batch.column(i).filter(pa.array(at)), size) for i in (2, 3))
                core[at] = np.einsum("ij,ij->i", x, y) >= least
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array(core)],
                                             names=["component", "vec_id", "vector", "size", "core"])
    return run


def _block_links(cosine: float):
    """Links between a block of members and a block of members outside the core."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, left, right in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                left, right = left.values, right.values
                a, b = left.field("vec_id").to_numpy(), right.field("vec_id").to_numpy()
                linked = _matrix(left.field("vector"), size) @ _matrix(right.field("vector"), size).T >= cosine
                linked &= a[:, None] != b
                core = left.field("core").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[core], b])),
                                                  pa.array(np.concatenate([linked[core].sum(1), linked.sum(0)]))], names=["vec_id", "links"])
    return run


def linked_vectors(vectors: DataFrame, rule: ProjectionRule = ProjectionRule()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors of the same label and length link if their cosine reaches the
    rule's.  ``n_links`` counts the vectors that a vector is linked to within its
    component, ``component_id`` is the smallest vec_id that it reaches, itself
    included, and ``kept`` marks that vector.  Vectors that are null, empty,
    zero, not finite or without a label stay alone, and so do those without a
    vec_id, which have no component.  vec_id identifies a row.
    """
    ship_package(vectors.sparkSession)
    usable = saved(vectors.where("vec_id is not null").select("vec_id", "embedding", F.col("label").cast("bigint").alias("label"))
                   .mapInArrow(_usable, "label bigint, size int, vec_id bigint, vector binary"), "vectors")
    sizes = saved(usable.groupBy("label", "size").agg(F.count("*").alias("rows")), "label-sizes")
    draw = F.pmod(F.xxhash64(F.lit(rule.seed), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.join(sizes, ["label", "size"]).where(draw < rule.sample / F.col("rows"))
    passes = saved(sample.groupBy("label", "size").applyInArrow(_label_passes(rule), "label bigint, size int, passes int"), "passes")
    passed = usable.join(passes, ["label", "size"], "left").withColumn("passes", F.coalesce("passes", F.lit(1)))
    hashed = passed.mapInArrow(_hashed(rule), "pass int, word bigint, label bigint, size int, vec_id bigint, vector binary")
    order = ["pass", "label", "size", "word", "vec_id"]
    links = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(rule), "a bigint, b bigint")
    found = saved(connected_components(links), "components")
    # Exact link counts inside each component.
    members = found.withColumnRenamed("id", "vec_id").join(usable, "vec_id")
    pivots = usable.select(F.col("vec_id").alias("component"), F.col("vector").alias("pivot"))
    members = saved(members.join(pivots, "component").select("component", "vec_id", "vector", "pivot", "size")
                    .mapInArrow(_core(rule.cosine), "component bigint, vec_id bigint, vector binary, size int, core boolean"), "members")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.count_if("core").alias("n_core"))

    def blocks(rows: DataFrame, count, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.ceil(count / rule.block))
        return rows.groupBy("component", "size", part.alias(f"{name}_part")).agg(F.collect_list(F.struct("vec_id", "vector", "core")).alias(name))

    loose = members.join(sizes.where("n > n_core"), "component")
    pairs = (blocks(loose, F.col("n"), "all").join(blocks(loose.where("not core"), F.col("n") - F.col("n_core"), "outer"), ["component", "size"])
             .select("size", "all", "outer"))
    counted = pairs.mapInArrow(_block_links(rule.cosine), "vec_id bigint, links bigint").groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = (members.select("component", "vec_id", "core").join(sizes, "component").join(counted, "vec_id", "left")
              .select("vec_id", "component", (F.when(F.col("core"), F.col("n_core") - 1).otherwise(0) + F.coalesce("links", F.lit(0))).alias("n")))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
