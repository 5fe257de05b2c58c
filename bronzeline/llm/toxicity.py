"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Texts are TF-IDF vectors over terms (words and word beginnings) that labelled
texts tie to toxicity.  The examples form an inverted index cut into blocks;
a block's largest weight of each term bounds every cosine in it, so most blocks
are never opened and the neighbours found are still the exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.llm.word_hashes import mix, prefixes, words_of
from bronzeline.session import ship_package

_U = np.uint64
#: Anything in ASCII but letters stands between words.
_BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class NeighbourRule:
    examples: int = 12_000  # labelled texts learned from, at most; chosen by a hash of their id
    terms: int = 512  # strongest terms kept
    least_excess: float = 5.5  # toxic examples with a term beyond those expected, in standard deviations
    least_share: float = 0.5  # toxic share of the examples with a term
    prefixes: tuple[int, ...] = (4, 5, 6)  # bytes
    neighbours: int = 25
    block: int = 64  # examples in a block of the index
    seed: int = 23


def _terms(column: pa.Array, rule: NeighbourRule, keep: np.ndarray | None = None):
    """(first text, texts, text of each term occurrence, term) of runs of texts; only ``keep`` if given."""
    coarse = None
    if keep is not None:
        coarse = np.zeros(1 << 16, bool)
        coarse[(keep >> _U(48)).astype(np.int64)] = True
    for words in words_of(pc.utf8_lower(column), _BREAKS):
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        found = [(owner, words.hashes)]
        for length in rule.prefixes:
            at, begun = prefixes(words, length)
            found.append((owner[at], mix(begun + _U(length))))
        if keep is not None:
            found = [(o[hit], t[hit]) for o, t in found for hit in [np.flatnonzero(coarse[(t >> _U(48)).astype(np.int64)])]]
            found = [(o[hit], t[hit]) for o, t in found for hit in [np.isin(t, keep)]]
        yield words.first, len(words.counts), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _counted(rule: NeighbourRule):
    """How many toxic and other examples hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, n, owner, term in _terms(batch.column(1), rule):
                order = np.lexsort((owner, term))
                owner, term = owner[order], term[order]
                new = np.ones(len(term), bool)
                new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
                owner, term = owner[new], term[new]
                start = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
                bad = np.add.reduceat(toxic[first + owner].astype(np.int64), start) if len(start) else start
                size = np.diff(np.append(start, len(term)))
                yield pa.RecordBatch.from_arrays([pa.array(term[start].view(np.int64)), pa.array(bad), pa.array(size - bad)], names=["term", "toxic", "other"])
    return run


def _weighed(owner: np.ndarray, term: np.ndarray, n: int, vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; texts without a term keep zeros."""
    counts = np.zeros((n, len(vocabulary)), np.float32)
    np.add.at(counts, (owner, np.searchsorted(vocabulary, term)), 1)
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


@dataclass
class BlockMaxIndex:
    """Labelled examples in blocks; equal examples are one, with their counts."""

    vectors: np.ndarray
    toxic: np.ndarray  # toxic texts behind each example
    total: np.ndarray
    doc_id: np.ndarray  # the smallest one behind each example
    block: int

    def __post_init__(self) -> None:
        order = np.lexsort((self.doc_id, self.vectors.argmax(1))) if len(self.vectors) else np.zeros(0, np.int64)
        self.vectors, self.toxic, self.total, self.doc_id = (x[order] for x in (self.vectors, self.toxic, self.total, self.doc_id))
        self.starts = np.arange(0, len(order), self.block)
        self.highest = np.maximum.reduceat(self.vectors, self.starts) if len(order) else self.vectors

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosine and place of the ``k`` nearest examples of each query, nearest first; place -1 where there is none."""
        best = np.zeros((len(queries), k), np.float32)
        place = np.full((len(queries), k), -1)
        bound = queries @ self.highest.T
        order = np.argsort(-bound, axis=1, kind="stable")
        active = np.arange(len(queries))
        for turn in range(len(self.starts)):
            active = active[bound[active, order[active, turn]] > best[active, -1]]  # else no block left can do better
            if not len(active):
                break
            chosen = order[active, turn]
            for b in np.unique(chosen):
                who = active[chosen == b]
                start = self.starts[b]
                cosine = queries[who] @ self.vectors[start : start + self.block].T
                every = np.concatenate([best[who], cosine], 1)
                names = np.concatenate([place[who], np.broadcast_to(np.arange(start, start + cosine.shape[1]), cosine.shape)], 1)
                top = np.argsort(-every, axis=1, kind="stable")[:, :k]
                best[who], place[who] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
        place[best <= 0] = -1
        return best, place


@dataclass
class ToxicityModel:
    rule: NeighbourRule
    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    base: float  # toxic share of the examples without any term


def learn_toxicity(docs: DataFrame, labels: DataFrame, rule: NeighbourRule = NeighbourRule()) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) and the texts of ``docs`` (doc_id, text).

    At most ``rule.examples`` labelled rows are used, so what is gathered and
    broadcast is bounded.  Null labels are left out.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64(F.lit(rule.seed), "doc_id"), "doc_id", "toxic").limit(rule.examples))
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"), "examples")
    n_toxic, n = examples.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    terms = examples.mapInArrow(_counted(rule), "term bigint, toxic bigint, other bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    expected = (F.col("toxic") + F.col("other")) * (n_toxic / max(n, 1))
    strong = (terms.where((F.col("toxic") >= expected + rule.least_excess * F.sqrt(expected))
                          & (F.col("toxic") >= rule.least_share * (F.col("toxic") + F.col("other"))))
              .orderBy(F.desc(F.col("toxic") * F.col("toxic") / (F.col("toxic") + F.col("other"))), "term").limit(rule.terms).collect())
    rows = sorted((int(np.int64(t).view(_U)), a + b) for t, a, b in strong)
    vocabulary = np.array([r[0] for r in rows], _U)
    idf = np.log((n + 1) / (np.array([r[1] for r in rows], np.float32) + 1)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, owner, term in _terms(batch.column(1), rule, vocabulary):
                made = _weighed(owner, term, count, vocabulary, idf)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), pa.array([v.tobytes() if v.any() else b"" for v in made], pa.binary()),
                                                  batch.column(2).slice(first, count).cast(pa.int64())], names=["doc_id", "vector", "toxic"])

    same = (examples.mapInArrow(vectors, "doc_id bigint, vector binary, toxic bigint").groupBy("vector")
            .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("total"), F.min("doc_id").alias("doc_id")).collect())
    plain = [r for r in same if not r.vector]
    base = (sum(r.toxic for r in plain) + n_toxic / max(n, 1)) / (sum(r.total for r in plain) + 1)
    held = [r for r in same if r.vector]
    index = BlockMaxIndex(np.frombuffer(b"".join(r.vector for r in held), np.float32).reshape(len(held), len(vocabulary)),
                          *(np.array([r[i] for r in held], np.int64) for i in (1, 2, 3)), rule.block)
    return ToxicityModel(rule, vocabulary, idf, index, float(base))


def _scores(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list]]:
    """(first text, scores, evidence) of runs of texts."""
    index = model.index
    share = np.append(index.toxic / np.maximum(index.total, 1), 0.0)  # the last for places without an example
    total = np.append(index.total, 0)
    for first, n, owner, term in _terms(texts, model.rule, model.vocabulary):
        score, evidence = np.full(n, model.base), [[] for _ in range(n)]
        who, local = np.unique(owner, return_inverse=True)
        if len(who):
            cosine, place = index.nearest(_weighed(local, term, len(who), model.vocabulary, model.idf), model.rule.neighbours)
            # An example behind which many texts stand has more say, but not in proportion.
            weight = cosine.astype(np.float64) ** 4 * np.sqrt(total[place])
            score[who] = ((weight * share[place]).sum(1) + 0.1 * model.base) / (weight.sum(1) + 0.1)
            for i, c, p in zip(who, cosine[:, :3].tolist(), place[:, :3].tolist()):
                evidence[i] = [{"doc_id": int(index.doc_id[q]), "cosine": x, "toxic_share": float(share[q])} for x, q in zip(c, p) if q >= 0]
        yield first, np.clip(score, 0, 1), evidence


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, evidence) for each row of ``docs`` (doc_id, text); whole texts are read.

    ``score`` (0 to 1) is the toxic share among the nearest examples, each
    weighed by its cosine; ``evidence`` names the nearest three with cosine and
    toxic share.  A text without any known term, null and empty ones included,
    gets the toxic share of such examples and no evidence.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, score, evidence in _scores(shared.value, batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(score)), pa.array(score), pa.array(evidence, kind)],
                                                 names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, evidence array<struct<doc_id: bigint, cosine: double, toxic_share: double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``least``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, score, _ in _scores(shared.value, batch.column(at)):
                yield batch.slice(first, len(score)).filter(pa.array(score < least))

    return docs.mapInArrow(run, docs.schema)
