"""Language identification with a string kernel.

The kernel of two texts is the number of n-grams (1 to 3 bytes of their
lower-cased letters) that both hold, scaled by their sizes.  Landmark texts turn
it into features (the Nyström method), and a kernel ridge regression separates
each language from the rest.  As the kernel is a product of presence vectors,
the landmarks' part folds into one weight per n-gram and language, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.llm.word_hashes import text_chunks
from bronzeline.session import ship_package

UNKNOWN = "und"
#: ASCII bytes other than letters become a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class KernelRule:
    per_language: int = 800  # texts learned from for each language, about; chosen by a hash of their id
    landmarks: int = 48  # of those, for each language; all if it has fewer
    ridge: float = 1e-3
    sharpness: float = 4.0  # of the scores
    seed: int = 29


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # codes of the n-grams that landmarks hold, sorted
    weights: np.ndarray  # one row per n-gram, one column per language
    sharpness: float


def _gram_codes(data: np.ndarray, text_at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, code) of every n-gram that lies in one text and doesn't hold two spaces in a row."""
    owner = np.repeat(np.arange(len(text_at) - 1, dtype=np.int32), np.diff(text_at))
    wide = _FOLDED[data].astype(np.int32)
    code, good = wide, wide != 32
    yield owner[good], code[good]
    for n in (2, 3):
        code = (code[:-1] << 8) | wide[n - 1 :]
        inside = owner[: len(code)] == owner[n - 1 :]
        inside &= (code & 0xFFFF) != 0x2020
        if n == 3:
            inside &= (code >> 8) != 0x2020
        yield owner[: len(code)][inside], code[inside] | (n - 1) << 24


def _presence(column: pa.Array, grams: np.ndarray, most_cells: int = 1 << 25) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, presence matrix, whether each text has an ASCII letter) of runs of texts."""
    place = np.full(1 << 26, -1, np.int32)
    place[grams] = np.arange(len(grams), dtype=np.int32)
    for first, data, text_at in text_chunks(pc.utf8_lower(column), min(1 << 21, most_cells)):
        step = max(1, most_cells // max(1, len(grams)))
        for start in range(0, len(text_at) - 1, step):
            at = text_at[start : start + step + 1]
            held = np.zeros((len(at) - 1, len(grams)), bool)
            letter = np.zeros(len(at) - 1, bool)
            for owner, code in _gram_codes(data[at[0] : at[-1]], at - at[0]):
                if not code.size or code[0] < 256:
                    letter[owner[code < 128]] = True
                found = place[code]
                known = found >= 0
                held[owner[known], found[known]] = True
            yield first + start, held, letter


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each text."""
    for batch in batches:
        sets = []
        for text in pc.utf8_lower(batch.column(0)):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
            sets.append(np.unique(np.concatenate([c for _, c in _gram_codes(data, np.array([0, len(data)]))])) if len(data) else data.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sets, pa.list_(pa.int32()))], names=["lang", "grams"])


def _sizes(held: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(held.sum(1), 1))[:, None]


def learn_languages(docs: DataFrame, rule: KernelRule = KernelRule()) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) whose text and lang are not null.

    A bounded sample of each language is used; what reaches the driver are the
    landmarks' n-grams and a row of kernel values for each text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row[0]: row[1] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32), rule.sharpness)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rule.per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(rule.seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = saved(known.withColumn("draw", draw / share[F.col("lang")]).where("draw < 1"), "languages")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text"))
    marks = sample.withColumn("place", place).where(F.col("place") <= rule.landmarks).select("text", "lang")
    sets = [np.array(row.grams, np.int32) for row in marks.mapInArrow(_text_grams, "lang string, grams array<int>").collect()]
    grams = np.unique(np.concatenate(sets))
    held = np.zeros((len(sets), len(grams)), np.float32)
    for i, own in enumerate(sets):
        held[i, np.searchsorted(grams, own)] = 1
    marked = held / _sizes(held)
    shared = spark.sparkContext.broadcast((grams, marked))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, marked = shared.value
        for batch in batches:
            for first, held, _ in _presence(batch.column(0), grams):
                values = (held.astype(np.float32) @ marked.T / _sizes(held)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(held)), pa.array([v.tobytes() for v in values], pa.binary())], names=["lang", "kernel"])

    rows = sample.select("text", "lang").mapInArrow(kernel, "lang string, kernel binary").collect()
    languages = sorted(counts)
    k = np.stack([np.frombuffer(row.kernel, np.float32) for row in rows]).astype(np.float64)
    target = np.array([[1.0 if row.lang == lang else -1.0 for lang in languages] for row in rows])
    value, vector = np.linalg.eigh(marked.astype(np.float64) @ marked.T)
    good = value > 1e-8 * value.max()
    root = vector[:, good] / np.sqrt(value[good])
    z = k @ root
    solved = np.linalg.solve(z.T @ z + rule.ridge * len(z) * np.eye(z.shape[1]), z.T @ target)
    return LanguageModel(languages, grams, (marked.T @ (root @ solved)).astype(np.float32), rule.sharpness)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text); whole texts are read.

    ``score`` (0 to 1) is the predicted language's share among all languages.
    Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            for first, held, letter in _presence(batch.column(1), m.grams):
                texts = batch.column(1).slice(first, len(held))
                for i in np.flatnonzero(~letter):
                    letter[i] = any(map(str.isalpha, texts[i].as_py() or ""))
                if m.languages:
                    value = m.sharpness * (held.astype(np.float32) @ m.weights) / _sizes(held)
                    value = np.exp(value - value.max(1, keepdims=True))
                    value /= value.sum(1, keepdims=True)
                    best, score = value.argmax(1), value.max(1).astype(np.float64)
                else:
                    best, score = np.full(len(held), -1), np.zeros(len(held))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)), pa.array(names[np.where(letter, best, -1)], pa.string()), pa.array(np.where(letter, score, 0.0))],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
