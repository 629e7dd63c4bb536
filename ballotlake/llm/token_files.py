"""Token ids in seekable Zstandard files.

A file holds one independent frame for each document (its ids as little-endian unsigned 32-bit
integers), then a frame with the document ids, then the seek table of the public Zstandard
seekable format: a skippable frame with the packed size, the plain size and a checksum (the low
32 bits of XXH64) of every frame. A reader finds a document from the end of the file and unpacks
that frame only. Any Zstandard tool can still unpack the whole file.

Documents are dealt to files by ranges of doc_id, in ascending order (null first, as its own
document). A null text is empty and holds the end id alone. Equal doc_ids are separate documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.llm.pieces import stretch_borders, table_for, token_folder
from ballotlake.llm.text_arrays import texts_of
from ballotlake.session import new_run_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8FB7EAB1
END_ID = 2


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenFileWriter:
    """Writes one file; `add` documents in order, then `close`."""

    def __init__(self, out):
        import zstandard

        self.out, self.pack = out, zstandard.ZstdCompressor(level=1)
        self.sizes: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def _frame(self, plain: bytes) -> None:
        import xxhash

        packed = self.pack.compress(plain)
        self.out.write(packed)
        self.sizes.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4").tobytes())
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def close(self) -> None:
        known = np.array([x is not None for x in self.doc_ids], np.uint8)
        self._frame(np.array([x or 0 for x in self.doc_ids], "<i8").tobytes() + known.tobytes())
        table = np.array(self.sizes, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.sizes), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class TokenFileReader:
    """Random access to the documents of one file; a damaged frame raises ValueError."""

    def __init__(self, source):
        import zstandard

        self.source, self.unpack = source, zstandard.ZstdDecompressor()
        size = source.size()
        source.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        source.seek(size - 9 - 12 * n)
        self.sizes = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        index = self.frame(n - 1)
        known = np.frombuffer(index[8 * (n - 1) :], np.uint8)
        self.doc_ids = [int(x) if k else None for x, k in zip(np.frombuffer(index[: 8 * (n - 1)], "<i8"), known, strict=True)]

    def frame(self, k: int) -> bytes:
        import xxhash

        packed_size, plain_size, checksum = self.sizes[k].tolist()
        self.source.seek(int(self.at[k]))
        plain = self.unpack.decompress(self.source.read(packed_size), max_output_size=max(plain_size, 1))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} doesn't match its checksum")
        return plain

    def ids(self, k: int) -> np.ndarray:
        """The ids of the document at place k."""
        return np.frombuffer(self.frame(k), "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document with this doc_id."""
        return [self.ids(k) for k, x in enumerate(self.doc_ids) if x == doc_id]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts into files below `folder`; returns a stored list of the files.

    Columns: file_no (in doc_id order), path, n_docs, n_tokens, start (ids in all files before).
    A task that runs again writes a file of its own name; the list names only files of tasks that
    succeeded, so leftovers of lost executors are never read.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, table, path = None, table_for(tokenizer_file), ""
        for part, data, offsets in texts_of(batches, "text"):
            if writer is None:
                system, base = open_folder(folder)
                system.create_dir(base, recursive=True)
                path = f"{base}/{uuid.uuid4().hex}.tokens.zst"
                writer = TokenFileWriter(system.open_output_stream(path, compression=None))
            found = table.texts(data, offsets, stretch_borders(data, offsets))
            for doc_id, ids in zip(part.column(0).to_pylist(), found, strict=True):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            row = [TaskContext.get().partitionId(), path.rsplit("/", 1)[1], len(writer.doc_ids), writer.n_tokens]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["file_no", "name", "n_docs", "n_tokens"])

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(write, "file_no long, name string, n_docs long, n_tokens long")
    listed.write.parquet(f"{folder}/files")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    stored = spark.read.parquet(f"{folder}/files")
    return stored.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """A row for each stored document: doc_id, start, n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['name']}") as source:
                    reader, sizes, sums = TokenFileReader(source), [], []
                    for k in range(len(reader.doc_ids)):
                        plain = reader.frame(k)
                        sizes.append(len(plain) // 4)
                        sums.append(zlib.crc32(plain))
                starts = row["start"] + np.cumsum([0, *sizes])[:-1]
                columns = [pa.array(reader.doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.select("name", "start").repartition(n, "name").mapInArrow(read, schema)


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents as token files and list what the files hold."""
    folder = new_run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(docs, folder, f"{token_folder()}/byte_bpe_50k.json")
    return read_token_files(files, folder)
