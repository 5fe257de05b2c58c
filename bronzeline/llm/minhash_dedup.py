"""Near-copies of documents by weighted minwise hashing with darts.

Every shingle owns a fixed random stream of darts: points with a rank, a height
and a coordinate.  A document catches the darts that fall below the shingle's
weight, and its signature keeps the earliest dart of each coordinate.  Two
documents agree on a coordinate with the probability of their weighted Jaccard
similarity.  As only darts up to a rank that shrinks with the document's total
weight are thrown, a signature costs little more than reading the shingles.

Documents that share a band of the signature are candidates, and a candidate
pair is linked only if the exact Jaccard similarity of its shingle sets reaches
the threshold.  Two sweeps over the bands find the classes:

1. Each band is sorted and every document meets its nearest neighbours.  Its most
   alike ones are checked, which joins nearly all of a large group at little cost.
2. In bands that still hold several classes, every pair of different classes is
   compared.  No pair is left out, however large the band is, and only links leave
   the tasks that compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.bit_filter import bit_filter
from bronzeline.llm.components import connected_components
from bronzeline.llm.tables import saved
from bronzeline.llm.word_hashes import mix, sequences, words_of
from bronzeline.session import ship_package

_U = np.uint64


@dataclass(frozen=True)
class NearCopyRule:
    """What counts as a near-copy, and how it is searched for."""

    words: int = 5  # words in a shingle
    similarity: float = 0.8  # least Jaccard similarity of the shingle sets
    bands: int = 24
    rows: int = 4  # coordinates in a band; a pair at 0.8 shares no band once in 300,000 cases
    window: int = 16  # first sweep: earlier members of a sorted band that a document is compared with
    best: int = 4  # first sweep: how many of the most alike are checked exactly
    block: int = 1024  # second sweep: members of a band that are held at once to compare signatures
    set_block: int = 256  # the same to compare shingle sets

    @property
    def least_agreement(self) -> float:
        """Share of equal coordinates that a pair at the threshold misses once in 30,000 cases."""
        return self.similarity - 4 * math.sqrt(self.similarity * (1 - self.similarity) / self.size)

    @property
    def size(self) -> int:
        return self.bands * self.rows


def _uniform(x: np.ndarray) -> np.ndarray:
    """(0, 1] from 64 random bits."""
    return ((x >> _U(11)).astype(np.float64) + 1) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Signature of each weighted set: the id of the earliest dart of each of ``size`` coordinates.

    Set i holds ``elements[offsets[i]:offsets[i + 1]]`` (distinct, uint64) with
    their positive ``weights``.  An empty set has zeros.
    """
    n = len(offsets) - 1
    out = np.zeros((n, size), _U)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    total = np.bincount(owner, weights, n)
    reach = np.divide(size * (math.log(size) + 3), total, out=np.zeros(n), where=total > 0)
    todo = total > 0
    # An element's heights are cut into regions 0-1, 1-2, 2-4, 4-8 ..., each with darts of its own.
    tops = [1.0]
    while len(weights) and tops[-1] < weights.max():
        tops.append(tops[-1] * 2)
    while todo.any():
        caught = []
        for region, top in enumerate(tops):
            bottom = 0.0 if region == 0 else top / 2
            at = np.flatnonzero(todo[owner] & (weights > bottom))
            stream = mix(elements[at] + _U(region * 0x9E3779B97F4A7C15 & (2**64 - 1)))
            rank = np.zeros(len(at))
            dart = 0
            while len(at):
                dart += 1
                stream = mix(stream + _U(dart))
                rank = rank - np.log(_uniform(stream)) / (top - bottom)
                near = rank <= reach[owner[at]]
                at, stream, rank = at[near], stream[near], rank[near]
                spot = mix(stream ^ _U(0xA5A5A5A5A5A5A5A5))
                height = bottom + (top - bottom) * _uniform(mix(spot))
                hit = height <= weights[at]
                caught.append((owner[at][hit], rank[hit], spot[hit]))
        who, rank, spot = (np.concatenate(x) for x in zip(*caught))
        order = np.argsort(-rank, kind="stable")  # the earliest dart is written last
        who, spot = who[order], spot[order]
        out[who, (spot % _U(size)).astype(np.int64)] = spot | _U(1)
        todo &= (out == 0).any(1)  # a coordinate without a dart: throw further
        out[todo] = 0
        reach[todo] *= 2
    return out


def distinct_shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingles, and where they start."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=len(offsets) - 1)
    return hashes[new], np.concatenate([[0], np.cumsum(counts)])


def _binary_rows(matrix: np.ndarray) -> pa.Array:
    """A binary value per row of a matrix of bytes."""
    width = matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(width), len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]).cast(pa.binary())


def text_digests(words, seed: int = 77) -> np.ndarray:
    """Hash of each text's whole word sequence."""
    place = np.arange(len(words.hashes), dtype=_U) - np.repeat(words.offsets[:-1], words.counts).astype(_U)
    total = np.zeros(len(words.hashes) + 1, _U)
    np.cumsum(mix(words.hashes + _U(seed)) * (_U(2) * place + _U(0x5851F42D4C957F2D)), out=total[1:])
    return mix(total[words.offsets[1:]] - total[words.offsets[:-1]] + words.counts.astype(_U))


SIGNED = "doc_id bigint, n_words bigint, d1 bigint, d2 bigint, signature binary, bands array<bigint>"


def _sign(rule: NearCopyRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                ids = batch.column(0).slice(words.first, len(words.counts))
                shingles, at = distinct_shingles(*sequences(words, rule.words))
                signature = dart_signatures(shingles, np.ones(len(shingles)), at, rule.size)
                bands = np.zeros((len(ids), rule.bands), _U)
                for row in range(rule.rows):
                    bands = mix(bands + signature[:, row::rule.rows])
                bands = mix(bands + np.arange(rule.bands, dtype=_U))
                empty = np.diff(at) == 0
                listed = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(empty, 0, rule.bands))]).astype(np.int32)),
                    pa.array(bands[~empty].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words.counts), pa.array(text_digests(words).view(np.int64)),
                     pa.array(text_digests(words, 78).view(np.int64)),
                     _binary_rows((signature >> _U(40)).astype(np.uint8)), listed],
                    names=["doc_id", "n_words", "d1", "d2", "signature", "bands"])
    return run


def _matrix(column: pa.Array, rule: NearCopyRule) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, rule.size)


def _neighbours(rule: NearCopyRule):
    """Of rows sorted by band and signature, each document's most alike earlier neighbours in the band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, ids, signs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, rule.size), np.uint8)
        for batch in batches:
            old = len(ids)
            band = np.concatenate([band, batch.column(0).to_numpy()])
            ids = np.concatenate([ids, batch.column(1).to_numpy()])
            signs = np.concatenate([signs, _matrix(batch.column(2), rule)])
            cut = np.concatenate([[0], np.flatnonzero(band[1:] != band[:-1]) + 1])
            run_start = np.repeat(cut, np.diff(np.concatenate([cut, [len(band)]])))
            here = np.arange(old, len(band))
            found = []  # (later, earlier, agreement)
            for back in range(1, rule.window + 1):
                here = here[here - back >= run_start[here]]
                if not len(here):
                    break
                alike = (signs[here] == signs[here - back]).mean(1)
                good = alike >= rule.least_agreement
                found.append((here[good], here[good] - back, alike[good]))
            if found:
                later, earlier, alike = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((-alike, later))
                later, earlier, alike = later[order], earlier[order], alike[order]
                top = np.arange(len(later)) - np.searchsorted(later, later) < rule.best
                yield pa.RecordBatch.from_arrays([pa.array(ids[later[top]]), pa.array(ids[earlier[top]]), pa.array(alike[top])],
                                                 names=["a", "b", "alike"])
            band, ids, signs = band[-rule.window:], ids[-rule.window:], signs[-rule.window:]
    return run


@dataclass
class _Members:
    """Some members of a band."""

    ids: np.ndarray
    classes: np.ndarray
    largest: np.ndarray  # whether each belongs to the band's largest class
    signs: np.ndarray
    bands: np.ndarray
    sets: np.ndarray  # shingle sets, or nulls

    def __getitem__(self, at) -> _Members:
        return _Members(*(getattr(self, f)[at] for f in self.__dataclass_fields__))

    @staticmethod
    def joined(parts: list[_Members]) -> _Members:
        return _Members(*(np.concatenate([getattr(p, f) for p in parts]) for f in _Members.__dataclass_fields__))


MEMBER = ["band", "block", "role", "doc_id", "class", "signature", "bands", "shingles"]
_LARGEST, _OTHER, _PROBE = 0, 1, 2


def _meetings(batches: Iterator[pa.RecordBatch], rule: NearCopyRule) -> Iterator[tuple]:
    """(band, probing members, held members, i, j): promising pairs of different classes, in rows sorted by ``MEMBER``.

    The members of a block come first and are held; the probing ones are
    compared as they arrive, so their number doesn't matter for memory.  A pair
    that shares several bands is met in the first one.
    """
    block, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        band, part, role = (batch.column(i).to_numpy() for i in range(3))
        rows = _Members(batch.column(3).to_numpy(), batch.column(4).to_numpy(), role == _LARGEST, _matrix(batch.column(5), rule),
                        batch.column(6).flatten().to_numpy().reshape(-1, rule.bands),
                        batch.column(7).to_numpy(zero_copy_only=False))
        probing = role == _PROBE
        cuts = np.flatnonzero((band[1:] != band[:-1]) | (part[1:] != part[:-1]) | (probing[1:] != probing[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(band)]):
            if (band[start], part[start]) != block:
                block, held = (band[start], part[start]), []
            if not probing[start]:
                held.append(rows[start:end])
            elif held:
                held = [_Members.joined(held)] if len(held) > 1 else held
                for first in range(start, end, 512):
                    new, old = rows[first:min(end, first + 512)], held[0]
                    i, j = np.nonzero((new.classes[:, None] != old.classes) & (old.largest | (new.ids[:, None] > old.ids)))
                    good = np.zeros(len(i), bool)
                    for at in range(0, len(i), 65536):
                        x, y = i[at:at + 65536], j[at:at + 65536]
                        alike = np.flatnonzero((new.signs[x] == old.signs[y]).mean(1) >= rule.least_agreement)
                        shared = new.bands[x[alike]] == old.bands[y[alike]]
                        good[at + alike] = new.bands[x[alike], shared.argmax(1)] == band[start]
                    if good.any():
                        yield band[start], new, old, i[good], j[good]


def _promising(rule: NearCopyRule):
    """(band, doc_id, class) of all members with a promising partner of another class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band, new, old, i, j in _meetings(batches, rule):
            ids, at = np.unique(np.concatenate([new.ids[i], old.ids[j]]), return_index=True)
            classes = np.concatenate([new.classes[i], old.classes[j]])[at]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), band)), pa.array(ids), pa.array(classes)],
                                             names=["band", "doc_id", "class"])
    return run


def _links_across(rule: NearCopyRule):
    """One link from each probing member to every class in the block that holds a near-copy of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, new, old, i, j in _meetings(batches, rule):
            a, b = [], []
            for probe in np.unique(i):
                mine, near = np.frombuffer(new.sets[probe], _U), j[i == probe]
                theirs = [np.frombuffer(x, _U) for x in old.sets[near]]
                sizes = np.array([len(x) for x in theirs])
                every = np.concatenate(theirs)
                found = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
                both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
                near = near[both >= rule.similarity * (len(mine) + sizes - both)]
                near = near[np.unique(old.classes[near], return_index=True)[1]]
                a += [new.ids[probe]] * len(near)
                b += old.ids[near].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return run


def _shingle_sets(rule: NearCopyRule, named):
    """The shingle sets of the documents that ``named`` lets pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(named.value.may_hold(batch.column(0).to_numpy())))
            for words in words_of(batch.column(1)):
                shingles, at = distinct_shingles(*sequences(words, rule.words))
                sets = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                             [None, pa.py_buffer(at * 8), pa.py_buffer(shingles)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(sets)), sets.cast(pa.binary())],
                                                 names=["doc_id", "shingles"])
    return run


def _verify(rule: NearCopyRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= rule.similarity * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sets_of(texts: DataFrame, ids: DataFrame, rule: NearCopyRule) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, and of a few others."""
    # Texts stay where they are: a filter of fixed size tells whose shingles are needed.
    named = texts.sparkSession.sparkContext.broadcast(bit_filter(ids))
    return saved(texts.mapInArrow(_shingle_sets(rule, named), "doc_id bigint, shingles binary"), "shingles")


def _linked(texts: DataFrame, pairs: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Those of ``pairs`` whose shingle sets reach the similarity."""
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b"))), rule)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    return both.mapInArrow(_verify(rule), "a bigint, b bigint")


def _shared_bands(signed: DataFrame) -> DataFrame:
    """(place, band, doc_id) of the bands that several documents have; most have one, so signatures aren't needed yet."""
    bands = signed.select(F.posexplode("bands").alias("place", "band"), "doc_id")
    return saved(bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band"), "bands")


def _near_pairs(shared: DataFrame, signed: DataFrame, rule: NearCopyRule) -> DataFrame:
    """First sweep: each document and the most alike of its neighbours in the sorted bands."""
    # Turned by its band's place, a signature sorts by other coordinates in every band.
    turned = F.concat(F.expr(f"substring(signature, place * {rule.rows} + 1)"), F.expr(f"substring(signature, 1, place * {rule.rows})"))
    banded = shared.join(signed.select("doc_id", "signature"), "doc_id").select("band", "doc_id", turned.alias("signature"))
    ranged = banded.repartitionByRange("band", "signature").sortWithinPartitions("band", "signature", "doc_id")
    found = ranged.select("band", "doc_id", "signature").mapInArrow(_neighbours(rule), "a bigint, b bigint, alike double")
    # A document has at most bands * best neighbours here.
    listed = found.groupBy("a").agg(F.sort_array(F.collect_set(F.struct(-F.col("alike"), "b"))).alias("near"))
    pairs = listed.select("a", F.explode(F.slice("near", 1, rule.best)).alias("near")).select("a", "near.b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _dealt(members: DataFrame, block: int) -> DataFrame:
    """``members`` (band, doc_id, class) of bands with several classes, in blocks: ``MEMBER`` without what describes a document.

    Each band's largest class only waits to be compared; the other members
    probe every block of the band.
    """
    sizes = members.groupBy("band", "class").count()
    mixed = sizes.groupBy("band").agg(F.count("*").alias("classes"), F.sum("count").alias("members"),
                                      F.max(F.struct("count", "class"))["class"].alias("largest")).where("classes > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    spot = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")
    probes = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(i.alias("block"), F.lit(_PROBE).alias("role")))
    places = (F.when(F.col("class") == F.col("largest"), F.array(F.struct(spot, F.lit(_LARGEST).alias("role"))))
              .otherwise(F.concat(F.array(F.struct(spot, F.lit(_OTHER).alias("role"))), probes)))
    spread = members.join(saved(mixed, "mixed").withColumn("blocks", blocks), "band").select("*", F.explode(places).alias("place"))
    return spread.select("band", "place.block", "place.role", "doc_id", "class")


def _together(dealt: DataFrame, described: DataFrame) -> DataFrame:
    """The rows of every block beside each other, as ``_meetings`` reads them."""
    return (dealt.join(described, "doc_id").select(MEMBER)
            .repartition("band", "block").sortWithinPartitions("band", "block", "role"))


def _missed_links(texts: DataFrame, shared: DataFrame, signed: DataFrame, classes: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Second sweep: links between different classes that share a band, at least one for each document and class."""
    classed = shared.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    signs = signed.select("doc_id", "signature", "bands")
    first = _together(_dealt(classed, rule.block), signs.withColumn("shingles", F.lit(None).cast("binary")))
    some = first.mapInArrow(_promising(rule), "band bigint, doc_id bigint, class bigint").distinct()
    some = saved(some, "promising")
    sets = _sets_of(texts, some.select("doc_id"), rule)
    second = _together(_dealt(some, rule.set_block), signs.join(sets, "doc_id"))
    return second.mapInArrow(_links_across(rule), "a bigint, b bigint")


def near_copy_classes(docs: DataFrame, rule: NearCopyRule = NearCopyRule()) -> DataFrame:
    """(doc_id, class_id, kept): one row per document of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id that the document reaches through
    links, itself included; ``kept`` marks that document.  Texts link if their
    words are the same or their shingle sets reach the rule's similarity.
    Texts without a word (null, empty, white space) are never copies; texts
    shorter than a shingle link only with texts of the same words.  Repeated
    rows of a doc_id give repeated rows.  Documents without a doc_id are kept
    and have no class.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    unnamed = docs.where("doc_id is null").select(*[F.lit(None).cast("bigint").alias(c) for c in ("doc_id", "class_id")], F.lit(True).alias("kept"))
    signed = saved(texts.mapInArrow(_sign(rule), SIGNED), "signatures")
    # Documents of the same words: the smallest doc_id stands for all of them.
    worded = signed.where("n_words > 0")
    same = worded.groupBy("d1", "d2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    twins = worded.join(same.where("copies > 1"), ["d1", "d2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b")
    twins = saved(twins, "copies")
    firsts = worded.join(twins.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")
    shared = _shared_bands(firsts)
    near = saved(_near_pairs(shared, firsts, rule), "candidates")
    classes = saved(connected_components(_linked(texts, near, rule)), "classes")
    links = _missed_links(texts, shared, firsts, classes, rule).unionByName(twins).unionByName(classes.toDF("a", "b"))
    classes = connected_components(links)
    return (signed.select("doc_id").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")).unionByName(unnamed))
