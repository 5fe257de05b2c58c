"""Hashes of words and word sequences, computed for a whole Arrow batch at once.

Words are maximal runs of bytes outside ``\\x20\\x09-\\x0D``, so non-ASCII
letters and punctuation stay part of their word.  A word's hash is a polynomial
over its bytes, read from one running sum over the batch; a sequence's hash is a
polynomial over its words' hashes.  All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_U = np.uint64
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_BREAK = np.zeros(256, bool)
_WORD_BREAK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit value (one-to-one)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def seeded(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values for ``seed``."""
    return mix(mix(np.arange(1, n + 1, dtype=_U) * _U(_BYTE_BASE)) + mix(np.array([seed + 1], _U)))


class _Powers:
    """Powers of an odd base and of its inverse, grown as longer input comes."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * _U(pow(self.base, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * _U(pow(self.inverse, size, 1 << 64))])
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)
_BYTE_VALUES = seeded(11, 256)


def _running_sum(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, _U)
    np.cumsum(values, out=out[1:])
    return out


@dataclass
class Words:
    """The words of some consecutive texts of a batch."""

    first: int  # index of the first text in the batch
    data: np.ndarray  # bytes of the texts, one after another
    text_at: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    offsets: np.ndarray  # where each text's words start in starts, and the end
    hashes: np.ndarray  # of each word
    running: np.ndarray | None = None  # sums that the hashes are read from

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, start of each text and the end) of runs of whole texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = column.cast(pa.large_binary()) if column.null_count == 0 else column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(wide):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        to = min(to, len(wide))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
    pa.default_memory_pool().release_unused()  # workers stay, idle ones too


def words_of(column: pa.Array, breaks: np.ndarray = _WORD_BREAK, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of every text, in runs of whole texts; ``breaks`` marks the bytes between words."""
    for first, data, text_at in text_chunks(column, chunk_bytes):
        inside = ~breaks[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[text_at] = False  # a word ends where its text ends
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[text_at] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        up, down = _BYTE_POWERS.get(len(data))
        total = _running_sum(_BYTE_VALUES[data] * up[: len(data)])
        hashes = mix((total[ends] - total[starts]) * down[starts])
        yield Words(first, data, text_at, starts, ends, np.searchsorted(starts, text_at), hashes, total)


def prefixes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``length`` bytes, and the hash of their first ``length`` bytes."""
    at = np.flatnonzero(words.ends - words.starts >= length)
    start = words.starts[at]
    down = _BYTE_POWERS.get(len(words.data))[1]
    return at, mix((words.running[start + length] - words.running[start]) * down[start])


def sequences(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` consecutive words, and where each text's runs start.

    A text of n words has max(0, n - length + 1) runs.
    """
    n = len(words.hashes)
    up, down = _WORD_POWERS.get(n)
    values = words.hashes if not seed else mix(words.hashes + _U(seed))
    total = _running_sum(values * up[:n])
    runs = np.maximum(0, words.counts - length + 1)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    return mix((total[starts + length] - total[starts]) * down[starts]), offsets
