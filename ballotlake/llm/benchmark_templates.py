"""Benchmark decontamination by exact passages and by templates, which find re-parameterised questions.

Words lose case and punctuation. Windows of words are hashed in two forms and joined between
benchmark items and documents. The plain form finds copies. In the template form, numbers, units
and names inside a sentence become typed slots, so a question with other numbers still meets its
item. A template pair is kept only if its slots are consistent: within the shared stretch, equal
values of the item always became equal values of the document. Whether the first word of a window
is a name depends on what stands before it, so a capitalised one is tried as a name and as a word.

A Bloom filter of fixed size drops document windows that no item can have before anything is
shuffled; the exact join decides. Null or empty texts match nothing. An item shorter than a window
is compared as a whole, and as a template only if it has at least SHORTEST words. With fewer words it says too
little to be a leak inside a sentence, so it has to fill a line of the document. Rows without an
id are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.hash_filter import build_filter, in_filter
from ballotlake.llm.text_arrays import Words, byte_flags, find_words, mix, span_hashes, text_bytes, texts_of, window_hashes
from ballotlake.session import materialize

WINDOW, SHORTEST = 13, 6
#: Words other than slots that a template needs to be telling.
PLAIN_WORDS = 5
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hour hours minute minutes day days week weeks month months year years "
         "percent usd eur gbp dollar dollars cents euro euros meter meters metre metres mile miles mph kmh kb mb gb").split()
_SPLITS = byte_flags(bytes(x for x in range(128) if not chr(x).isalnum()))
_ENDS = byte_flags(b".!?:;\n\"")
_LINE_END = byte_flags(b"\n\r")
_UPPER, _DIGITS = byte_flags(bytes(range(65, 91))), byte_flags(b"0123456789")
NUMBER, UNIT, NAME = (np.uint64(x) for x in (11, 12, 13))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    return np.sort(span_hashes(data, words.starts, words.ends, lower=True))


def folded_hashes(texts: pa.Array, data: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of all words without regard to case, in any script."""
    if len(data) and data.max() > 127:
        data, offsets = text_bytes(pc.utf8_lower(texts))
        words = find_words(data, offsets, _SPLITS)  # as many as before: letters stay letters
    return span_hashes(data, words.starts, words.ends, lower=True)


def template_slots(data: np.ndarray, words: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word (0: none) after another one of its text, and whether it begins with a capital."""
    digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
    number = digits[words.ends] > digits[words.starts]
    known = _unit_hashes()
    unit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
    unit[1:] &= number[:-1]  # only after a number
    unit[:1] = False
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
    inner = np.zeros(len(values), bool)
    inner[1:] = ends[words.starts[1:]] == ends[words.ends[:-1]]
    capital = _UPPER[data[words.starts]] & ~number if len(values) else number
    return np.select([number, unit, capital & inner], [NUMBER, UNIT, NAME], np.uint64(0)), capital


def line_edges(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is the first, and the last, of its line."""
    lines = np.concatenate([[0], np.cumsum(_LINE_END[data])])
    first = np.ones(len(words.starts) + 1, bool)
    first[1:-1] = lines[words.starts[1:]] > lines[words.ends[:-1]]
    first[words.borders] = True
    return first[:-1], first[1:]


def slot_pattern(values: np.ndarray, slot: np.ndarray, first: np.ndarray, head: np.ndarray, size: int) -> np.ndarray:
    """For each window, a hash of which of its slots hold equal values (0: all differ); `head` is the slot of its first word."""
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        for j in range(i):
            same = (slot[first + i] > 0) & (slot[first + i] == (slot[first + j] if j else head)) & (values[first + i] == values[first + j])
            out += np.where(same, mix(np.uint64([i * size + j + 1]))[0], np.uint64(0))
    return out


def windows_of(rows: DataFrame, name: str, sizes: list[int], whole: bool = False, bits=None) -> DataFrame:
    """id, size, window, pattern and passage (the window's plain form) of all windows of the given sizes, in both forms.

    `whole`: a text has windows of the largest size only, or if it is shorter, one of its own length.
    `bits` is a shared Bloom filter of windows.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in texts_of(batches, "text"):
            words = find_words(data, offsets, _SPLITS)
            values = folded_hashes(part.column(1), data, words)
            slot, capital = template_slots(data, words, values)
            plain = np.concatenate([[0], np.cumsum(slot == 0)])
            begins, ends = line_edges(data, words)
            for size in sizes:
                passages, first, docs = window_hashes(words, values, size)
                if whole:
                    use = np.minimum(words.counts, max(sizes))[docs] == size
                    passages, first, docs = passages[use], first[use], docs[use]
                elif size < SHORTEST:
                    use = begins[first] & ends[first + size - 1]
                    passages, first, docs = passages[use], first[use], docs[use]
                forms = [(mix(passages + np.uint64(size)), None, np.arange(len(first)))]
                if size >= SHORTEST:
                    rest, second, _ = window_hashes(words, np.where(slot > 0, slot, values), size - 1)
                    after = np.zeros(len(values) + 1, np.uint64)
                    after[second] = rest
                    others = plain[first + size] - plain[first + 1]
                    for as_name in (False, True):
                        head = np.full(len(first), NAME) if as_name else np.where(slot[first] == NUMBER, NUMBER, np.uint64(0))
                        at = np.flatnonzero((others + (head == 0) >= min(PLAIN_WORDS, size)) & (capital[first] | (not as_name)))
                        start = np.where(head > 0, head, values[first])
                        forms.append((mix(after[first + 1] + mix(start + np.uint64(size)))[at], head, at))
                for windows, head, at in forms:
                    if bits is not None:
                        use = in_filter(bits.value, windows)
                        windows, at = windows[use], at[use]
                    pattern = np.zeros(len(at), np.uint64) if head is None else slot_pattern(values, slot, first[at], head[at], size)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(docs[at])), pa.array(np.full(len(at), size)), *(pa.array(x.view(np.int64)) for x in (windows, pattern, passages[at]))], names
                    )

    names = [name, "size", "window", "pattern", "passage"]
    texts = rows.filter(F.col(name).isNotNull()).select(F.col(name).cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, f"{name} long, size long, window long, pattern long, passage long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pairs doc_id, item_id whose windows meet, with n_windows (distinct ones of the item)."""
    spark = docs.sparkSession
    items = materialize(windows_of(benchmark, "item_id", list(range(1, window + 1)), whole=True).distinct())
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most as many as a window has words
    if not sizes:
        return spark.createDataFrame([], "doc_id long, item_id long, n_windows long")
    bits = spark.sparkContext.broadcast(build_filter(items.select("window")))
    hits = windows_of(docs, "doc_id", sizes, bits=bits).select("doc_id", "window", "pattern").distinct()
    pairs = hits.join(items.select("item_id", "window", "pattern", "passage"), ["window", "pattern"])
    return pairs.groupBy("doc_id", "item_id").agg(F.count_distinct("passage").alias("n_windows"))


def run_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a benchmark item or a variant of it."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
