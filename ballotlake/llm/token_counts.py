"""Token counts: the pieces of each distinct pre-token are counted once and joined to the documents.

A pre-token here is a word with the white space before it. Documents become frequencies of
pre-tokens. Those in a table of common ones, learned from a few documents, are summed on the spot;
all others join a table that holds each distinct one once. No ids are kept for any document.

The common part is only a short cut, so its size never changes a result. Null texts are empty and
have no tokens. Rows keep their own count even where a doc_id repeats or is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.pieces import stretch_borders, token_folder
from ballotlake.llm.text_arrays import span_hashes, text_bytes, texts_of
from ballotlake.session import new_run_dir

#: Documents whose pre-tokens are looked at for the common part, and the most that it holds.
COMMON_DOCS, COMMON_ROWS = 24_000, 1_000_000
TOKEN_LIMIT = 512


def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the pieces of each text by the tokenizers library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def pre_tokens(docs: DataFrame) -> DataFrame:
    """Distinct pre-tokens of each part of the texts, with their number of occurrences: word, n."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in texts_of(batches, "text"):
            borders = stretch_borders(data, offsets)
            _, first, n = np.unique(span_hashes(data, borders[:-1], borders[1:]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([spans(data, borders[:-1][first], borders[1:][first]), pa.array(n)], ["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(rows, "word string, n long")


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text of each byte span."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    take = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[take]))


def count_pieces(words: DataFrame, path: str) -> DataFrame:
    """The distinct pre-tokens (column word) with their number of pieces."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count(batch.column(0).to_pylist()), pa.int64())], ["word", "pieces"])

    return words.select("word").mapInArrow(rows, "word string, pieces long")


def lookup(pieces: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of at most COMMON_ROWS pre-tokens, and their pieces."""
    table = pieces.toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    data, offsets = text_bytes(table.column("word").combine_chunks() if table.column("word").num_chunks != 1 else table.column("word").chunk(0))
    keys = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
    order = np.argsort(keys)
    return keys[order], table.column("pieces").to_numpy().astype(np.int32)[order]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of docs (byte-level BPE files)."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token_counts")
    some = docs.select("doc_id").filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(COMMON_DOCS)
    seen = pre_tokens(docs.join(F.broadcast(some), "doc_id", "left_semi")).groupBy("word").agg(F.sum("n").alias("n"))
    common = seen.orderBy(F.desc("n"), "word").limit(COMMON_ROWS).repartition("word")
    shared = spark.sparkContext.broadcast(lookup(count_pieces(common, tokenizer_file)))
    names = ["row", "doc_id", "n_bytes", "word", "n"]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, known_pieces = shared.value
        row = TaskContext.get().partitionId() << 40
        for part, data, offsets in texts_of(batches, "text"):
            m = part.num_rows
            borders = stretch_borders(data, offsets)
            keys = span_hashes(data, borders[:-1], borders[1:]).view(np.int64)
            at = np.minimum(np.searchsorted(known_keys, keys), max(len(known_keys) - 1, 0))
            known = known_keys[at] == keys if len(known_keys) else np.zeros(len(keys), bool)
            total = np.concatenate([[0], np.cumsum(np.where(known, known_pieces[at] if len(known_keys) else 0, 0))])
            cut = np.searchsorted(borders, offsets)
            ids = row + np.arange(m)
            row += m
            yield pa.RecordBatch.from_arrays([pa.array(ids), part.column(0), pa.array(np.diff(offsets)), pa.nulls(m, pa.string()), pa.array(np.diff(total[cut]))], names)
            rest = np.flatnonzero(~known)
            of = np.searchsorted(cut, rest, "right") - 1
            order = np.lexsort((keys[rest], of))
            rest, of = rest[order], of[order]
            new = np.ones(len(rest), bool)
            new[1:] = (of[1:] != of[:-1]) | (keys[rest][1:] != keys[rest][:-1])
            new = np.flatnonzero(new)
            pick, k = rest[new], len(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[of[new]]), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), spans(data, borders[:-1][pick], borders[1:][pick]), pa.array(np.diff(np.append(new, len(rest))))], names
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(rows, "row long, doc_id long, n_bytes long, word string, n long").write.parquet(f"{folder}/frequencies")
    found = spark.read.parquet(f"{folder}/frequencies")
    rest = found.filter("word IS NOT NULL").select("row", "word", "n")
    more = rest.join(count_pieces(rest.select("word").distinct(), tokenizer_file), "word").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more"))
    out = found.filter("word IS NULL").join(more, "row", "left").withColumn("n_tokens", F.col("n") + F.coalesce("more", F.lit(0)))
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{token_folder()}/byte_bpe_50k.json")
