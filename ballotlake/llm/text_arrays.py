"""Texts of an Arrow batch as flat NumPy arrays: words, hashes and windows without a loop over words.

Every function works on the bytes of many texts at once, so a batch costs a few array passes
whatever the number of words. Callers cut batches with `chunks`, which bounds the memory used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 600_000
SPACES = b" \t\n\v\f\r"
PRIME = 0x9E3779B97F4A7C15


def byte_flags(members: bytes) -> np.ndarray:
    """A lookup table that is true at the given bytes."""
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


IS_SPACE = byte_flags(SPACES)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_CODES = np.random.default_rng(20_260_901).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(rows: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `most` bytes; one longer text stays whole."""
    column_at = rows.schema.get_field_index(column)
    _, offsets = text_bytes(rows.column(column_at))
    at = 0
    while at < rows.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
        to = min(max(to, at + 1), rows.num_rows)
        yield rows.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets of their borders; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        wide = np.int64
    else:
        texts, wide = texts.cast(pa.string()), np.int32
    _, borders, data = texts.buffers()
    if len(texts) == 0 or borders is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(borders, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of many texts: byte borders, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    @property
    def docs(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, splits: np.ndarray = IS_SPACE) -> Words:
    """Runs of bytes that are not in `splits`; a word never spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~splits[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    both = inside[edges] & inside[edges + 1]  # a word on each side of the border
    first[edges[both]] = last[edges[both]] = True
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last), np.searchsorted(starts, offsets))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, up to the given size."""
    have = _powers.get(0)
    if have is None or len(have[0]) < size:
        tables = []
        for base in (PRIME, pow(PRIME, -1, 2**64)):
            table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = (tables[0], tables[1])
        if size <= 4 * CHUNK_BYTES:  # tables for one giant text aren't kept
            _powers[0] = have
    return have


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, the same in every process; `lower` ignores ASCII case."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES[_LOWER] if lower else _CODES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words inside one text, the number of their first word, and their text."""
    n = np.maximum(words.counts - size + 1, 0)
    docs = np.repeat(np.arange(len(n)), n)
    before = np.cumsum(n) - n
    first = np.arange(int(n.sum())) - np.repeat(before - words.borders[:-1], n)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(PRIME) + hashes[first + k]
    return mix(total), first, docs


def sum_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags are set between each pair of borders."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal key exists elsewhere, and whether one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def with_salt(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(docs.astype(np.uint64) + np.uint64(1)))


def texts_of(rows: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each chunk of the batches, of about `most` bytes, with the bytes and borders of its texts."""
    for batch in rows:
        for part in chunks(batch, column, most):
            yield part, *text_bytes(part.column(part.schema.get_field_index(column)))
