"""A Bloom filter of bounded size over 64-bit hashes, built by Spark and read by NumPy in every task.

It only saves work: a hash that it lets through by chance is sorted out by the join that follows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From 2**16 to 2**27 bits, about 16 for each hash: at most 16 MB in every task, whatever the number of hashes.
LEAST_BITS, MOST_BITS, BITS_EACH = 16, 27, 16
#: Bytes of the filter that one row carries.
BLOCK = 1 << 16


def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of a filter of `size` bytes for each hash."""
    mask = np.uint64(8 * size - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    a, b = _places(hashes, len(bits))
    return ((bits[a >> 3] >> (a & 7)) & (bits[b >> 3] >> (b & 7)) & 1).astype(bool)


def either(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A filter that lets through what one of the two does; the shorter one is repeated to the length of the other."""
    size = max(len(a), len(b))
    return np.resize(a, size) | np.resize(b, size)


def build_filter(hashes: DataFrame, bits_each: int = BITS_EACH) -> np.ndarray:
    """The filter of the first column of `hashes`: at most 256 blocks of bytes reach the driver."""
    size = 1 << (min(max((bits_each * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS) - 3)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            for at in _places(batch.column(0).to_numpy().view(np.uint64), size):
                np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(used // BLOCK), pa.array(used % BLOCK), pa.array(bits[used].astype(np.int64))], ["block", "at", "bits"])

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        block = np.zeros(BLOCK, np.uint8)
        block[table["at"].to_numpy()] = table["bits"].to_numpy()
        return pa.table({"block": [key[0].as_py()], "bytes": pa.array([block.tobytes()], pa.binary())})

    found = hashes.mapInArrow(rows, "block long, at long, bits long").groupBy("block", "at").agg(F.bit_or("bits").alias("bits"))
    bits = np.zeros(size, np.uint8)
    for row in found.groupBy("block").applyInArrow(merged, "block long, bytes binary").collect():
        bits[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["bytes"], np.uint8)[:size]
    return bits
