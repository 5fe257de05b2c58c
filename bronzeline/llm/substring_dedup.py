"""Removal of long word passages that an earlier document already holds.

A passage is a window of consecutive words.  Every window is counted under its
anchor, the smallest hash among the short word sequences in it; neighbouring
windows that share an anchor form a run, so there are far fewer runs than
windows.

1. Each partition counts its anchors in a sparse count-min sketch; the merged
   sketch never counts an anchor too low.
2. Only runs whose anchor is estimated to occur twice are grouped exactly, first
   as whole runs, then window by window where runs of an anchor differ.

An anchor that the sketch counts too high only costs time, and one that repeats
is never missed, so the result does not depend on the sketch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.llm.tables import saved
from bronzeline.llm.word_hashes import Words, mix, sequences, words_of
from bronzeline.session import ship_package

_U = np.uint64
_BLOCKS = 256  # of each sketch row; the unit in which partitions' sketches are merged
_RUN_LIMIT = 64  # windows in a run


@dataclass(frozen=True)
class PassageRule:
    window: int = 50  # words that must repeat
    anchor: int = 16  # words in the sequences that anchors are chosen from
    sketch_rows: int = 2
    cells_per_anchor: int = 8
    max_cells_log2: int = 30  # of a sketch row, at one bit a cell when broadcast


@dataclass
class _Runs:
    """Runs of windows with one anchor."""

    owner: np.ndarray  # text of the batch chunk
    first: np.ndarray  # first window's place among all windows of the chunk
    count: np.ndarray  # windows
    anchor: np.ndarray
    window: np.ndarray  # hash of every window of the chunk
    start: np.ndarray  # first word of the run, within its text
    whole: np.ndarray  # hash of the run's words


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _runs(words: Words, rule: PassageRule) -> _Runs:
    window, at = sequences(words, rule.window)
    n = np.diff(at)
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(window)) - np.repeat(at[:-1], n)  # first word of each window in its text
    if not len(window):
        none = np.zeros(0, np.int64)
        return _Runs(none, none, none, none.view(_U), window, none, none.view(_U))
    # Anchors come from sequences over the whole chunk; a window never reaches past its text.
    flat = Words(0, words.data, words.text_at, words.starts, words.ends, np.array([0, len(words.hashes)]), words.hashes)
    short = sequences(flat, rule.anchor, seed=31)[0]
    anchor = _sliding_min(short, rule.window - rule.anchor + 1)[words.offsets[owner] + place]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    begun = np.flatnonzero(new)
    since = np.arange(len(window)) - np.repeat(begun, np.diff(np.append(begun, len(window))))
    first = np.flatnonzero(since % _RUN_LIMIT == 0)
    count = np.diff(np.append(first, len(window)))
    last = first + count - 1
    whole = mix(window[first] + mix(window[last] + count.astype(_U)))  # the ends and, below, all between
    total = np.concatenate([np.zeros(1, _U), np.cumsum(mix(window), dtype=_U)])
    whole = mix(whole + total[last + 1] - total[first])
    return _Runs(owner[first], first, count, anchor[first], window, place[first], whole)


def _cells(anchor: np.ndarray, row: int, log2: int) -> np.ndarray:
    return (mix(anchor + _U(row * 2 + 1)) >> _U(64 - log2)).astype(np.int64)


def _count(rule: PassageRule, log2: int):
    """The partition's sketch: for each block, the cells hit, each twice at most."""
    def rows(seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = np.sort(np.concatenate(seen))
        anchors = anchors[np.append([True, True], anchors[2:] != anchors[:-2])[: len(anchors)]]
        for row in range(rule.sketch_rows):
            cells = np.sort(_cells(anchors, row, log2))
            cuts = np.searchsorted(cells, np.arange(_BLOCKS + 1) << (log2 - 8))
            local = (cells & ((1 << (log2 - 8)) - 1)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_BLOCKS, dtype=np.int32) + row * _BLOCKS),
                 pa.array([local[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = [], 0
        for batch in batches:
            for words in words_of(batch.column(0)):
                seen.append(_runs(words, rule).anchor)
                n += len(seen[-1])
                if n > 4_000_000:
                    yield from rows(seen)
                    seen, n = [], 0
        if n:
            yield from rows(seen)
    return run


def _merge(log2: int):
    """One block's cells that were hit at least twice, as bits."""
    def run(table: pa.Table) -> pa.Table:
        hits = np.zeros(1 << (log2 - 8), np.uint8)
        for cells in table.column("cells"):
            at = np.frombuffer(cells.as_buffer(), np.uint32)
            again = at[1:][at[1:] == at[:-1]]
            hits[at] = np.minimum(hits[at] + 1, 2)
            hits[again] = 2
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(hits >= 2).tobytes()], pa.binary())})
    return run


def _repeated_runs(rule: PassageRule, log2: int, sketch):
    """Runs whose anchor the sketch counts twice or more, with the hashes of their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                runs = _runs(words, rule)
                often = np.ones(len(runs.anchor), bool)
                for row in range(rule.sketch_rows):
                    cell = _cells(runs.anchor, row, log2)
                    often &= (sketch.value[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(often)
                ends = np.concatenate([[0], np.cumsum(runs.count[at])])
                inside = np.arange(ends[-1]) + np.repeat(runs.first[at] - ends[:-1], runs.count[at])
                owner = pa.array(words.first + runs.owner[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(2).take(owner), pa.array(runs.start[at].astype(np.int32)),
                     pa.array(runs.count[at].astype(np.int32)), pa.array(runs.anchor[at].view(np.int64)),
                     pa.array(runs.whole[at].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(runs.window[inside].view(np.int64)))],
                    names=["doc_id", "version", "start", "count", "anchor", "whole", "windows"])
    return run


def _cut(window: int):
    """Texts without the words that their passages cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts, digests = [], [], [], []
            for text, starts, counts in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                kept = words
                if starts.is_valid and len(starts):
                    edge = np.zeros(len(words) + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + counts.values.to_numpy() + window - 1, -1)
                    kept = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                joined = b" ".join(kept)
                total.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(text.as_buffer().to_pybytes() if text.is_valid and len(kept) == len(words) else joined)
                digests.append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string()), *batch.columns[4:]],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256", *batch.schema.names[4:]])
    return run


def _sketch(texts: DataFrame, rule: PassageRule):
    """The merged sketch as bits (row by row), broadcast, and the log2 of its width.

    Its width follows the corpus up to ``max_cells_log2``; beyond that more
    windows reach the exact grouping, with the same result.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = size // 5 * 2 // (rule.window - rule.anchor + 2)
    log2 = min(rule.max_cells_log2, max(20, int(anchors * rule.cells_per_anchor).bit_length()))
    blocks = (texts.select("text").mapInArrow(_count(rule, log2), "block int, cells binary")
              .groupBy("block").applyInArrow(_merge(log2), "block int, bits binary"))
    bits = np.zeros((rule.sketch_rows, 1 << (log2 - 3)), np.uint8)
    step = 1 << (log2 - 11)
    for block, found in blocks.toLocalIterator():
        row, part = divmod(block, _BLOCKS)
        bits[row, part * step : (part + 1) * step] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(bits), log2


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """(doc_id, version, start, count): ``count`` windows from word ``start`` on that a smaller doc_id also holds.

    ``version`` is the hash of the text, which tells rows apart that share a doc_id.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    sketch, log2 = _sketch(texts, rule)
    runs = saved(texts.mapInArrow(_repeated_runs(rule, log2, sketch),
                                  "doc_id bigint, version bigint, start int, count int, anchor bigint, whole bigint, windows array<bigint>"), "runs")
    # Whole runs: all but those of the smallest doc_id repeat an earlier document.
    key = ["anchor", "whole", "count"]
    first = saved(runs.groupBy(*key).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")), "first-runs")
    marked = runs.drop("windows").join(first.where("earliest < last").drop("last"), key)
    later = marked.where("doc_id > earliest").select("doc_id", "version", "start", "count")
    # What is left may share single windows with runs of the same anchor that begin or end elsewhere.
    mixed = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = saved(first.join(mixed, "anchor", "left_semi").drop("last"), "mixed-runs")
    firsts = runs.join(wanted, key).where("doc_id = earliest")
    windows = saved(firsts.select("doc_id", "version", "anchor", "start", F.posexplode("windows").alias("i", "w"))
                    .select("doc_id", "version", "anchor", "w", (F.col("start") + F.col("i")).alias("start")), "windows")
    earliest = windows.groupBy("anchor", "w").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last").drop("last")
    single = (windows.join(earliest, ["anchor", "w"]).where("doc_id > earliest")
              .select("doc_id", "version", F.col("start").cast("int").alias("start"), F.lit(1).alias("count")))
    return later.unionByName(single)


def remove_repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule(), carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, kept_sha256) for each row of ``docs`` (doc_id, text).

    Columns of ``docs`` named in ``carry`` follow as they are, in a struct ``carried``.

    A word (a run of bytes outside \\x20\\x09-\\x0D) is removed if a window that
    covers it also starts in a document with a smaller doc_id.  ``kept_text`` is
    the text as it was if nothing is removed, else the kept words joined by one
    space; ``kept_sha256`` is the digest of the joined words in either case.
    Null texts have no words and give an empty text; texts shorter than a window
    lose nothing.  Rows that share a doc_id lose nothing to each other, rows
    without one nothing at all.
    """
    ship_package(docs.sparkSession)
    found = repeated_passages(docs, rule).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    spans = found.select("doc_id", "version", F.col("found.start").alias("starts"), F.col("found.count").alias("counts"))
    carried = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    rows = docs.select("doc_id", "text", *carried)
    versions = rows.withColumn("version", F.xxhash64("text"))
    joined = versions.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left").select("doc_id", "text", "starts", "counts", *rows.columns[2:])
    schema = T.StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")
    return joined.mapInArrow(_cut(rule.window), T.StructType([*schema.fields, *rows.schema.fields[2:]]))
