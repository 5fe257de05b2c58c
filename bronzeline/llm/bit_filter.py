"""A filter of fixed size that tells which keys may be among given ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bronzeline.llm.word_hashes import mix

_BLOCK_LOG2 = 19


@dataclass
class BitFilter:
    """Two bits for each key: never misses one, and lets a few others pass.

    Its size doesn't depend on the number of keys, so it can always be
    broadcast; with very many keys it only lets more pass.
    """

    bits: np.ndarray  # packed
    log2: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for at in _places(keys, self.log2):
            out[out] = self.bits[at[out] >> 3] >> (7 - (at[out] & 7)).astype(np.uint8) & 1 == 1
        return out


def _places(keys: np.ndarray, log2: int) -> tuple[np.ndarray, np.ndarray]:
    hashed = mix(keys.view(np.uint64))
    return (hashed >> np.uint64(64 - log2)).astype(np.int64), (hashed & np.uint64((1 << log2) - 1)).astype(np.int64)


def bit_filter(keys: DataFrame, log2: int = 27) -> BitFilter:
    """The filter of the only column of ``keys`` (bigint, not null); 2 ** log2 bits reach the driver at most."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(_places(batch.column(0).to_numpy(), log2)))
            yield pa.RecordBatch.from_arrays([pa.array(at >> _BLOCK_LOG2), pa.array(at & ((1 << _BLOCK_LOG2) - 1))], names=["block", "bit"])

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _BLOCK_LOG2, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    out = np.zeros((1 << (log2 - _BLOCK_LOG2), 1 << (_BLOCK_LOG2 - 3)), np.uint8)
    rows = keys.mapInArrow(places, "block bigint, bit bigint").distinct().groupBy("block").applyInArrow(pack, "block bigint, bits binary")
    for block, bits in rows.collect():
        out[block] = np.frombuffer(bits, np.uint8)
    return BitFilter(out.ravel(), log2)
