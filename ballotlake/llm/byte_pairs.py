"""Byte-level BPE by token compatibility: exact ids without replaying the merges of a text.

Bytes are written as Latin-1 letters, so that one Aho-Corasick automaton over the whole vocabulary
finds the longest token at every place of a part. The encoder lays down longest tokens from left to
right. Two neighbours are compatible if merging their joint bytes gives just these two, and a row of
tokens whose neighbours are all compatible is the row that merging gives. Where a token doesn't go
with the one before it, the next shorter one is tried, and if none is left, the one before is taken
back; a place that led nowhere is never tried again, so the work grows with the length of the part.

Texts are cut into parts by the split pattern first, and each distinct stretch is encoded once by a
worker. Null texts are empty and have no ids. Every row keeps its own ids, also where doc_ids repeat.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.pieces import SPLIT, PieceTable, stretch_borders, token_folder
from ballotlake.llm.text_arrays import texts_of

NEVER = 1 << 62
#: Neighbours whose compatibility a worker remembers.
REMEMBERED_PAIRS = 2_000_000


def read_ranks(path: str) -> dict[str, int]:
    """The tokens of a rank file (base64 of the bytes, then the rank), written as Latin-1 letters."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[str, int]):
        import ahocorasick

        self.ranks = ranks
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.words = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.words[rank] = token.encode("latin-1")
        #: The longest other token that each token begins with.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), "") for t in ranks}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.growth: dict[tuple[str, bool], list[tuple[str, int]] | None] = {}

    def merge(self, part: str, last: int = 1) -> list[str]:
        """Join the neighbours of lowest rank until none is in the vocabulary or `last` tokens are left.

        The work grows with the square of the length, so this is for single tokens.
        """
        out = list(part)
        while len(out) > last:
            rank, at = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(pairwise(out)))
            if rank == NEVER:
                break
            out[at : at + 2] = [out[at] + out[at + 1]]
        return out

    def growth_of(self, token: str, at_end: bool) -> list[tuple[str, int]] | None:
        """The tokens that hold the last (or first) byte while `token` is merged, each with the rank of the merge
        that ends it; None if merging the token's bytes never gives the token."""
        key = token, at_end
        if key not in self.growth:
            halves = self.merge(token, 2) if len(token) > 1 else [token]
            if len(halves) > 2 or "".join(halves) != token or token not in self.ranks:
                self.growth[key] = None
            elif len(halves) == 1:
                self.growth[key] = [(token, NEVER)]
            else:
                inner = self.growth_of(halves[-1 if at_end else 0], at_end)
                self.growth[key] = inner and [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, NEVER)]
        return self.growth[key]

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[a, b] = self._stay_apart(self.growth_of(a, True), self.growth_of(b, False))
        return fits

    def _stay_apart(self, left, right) -> bool:
        """Follow both sides through their merges, in order of rank: none across the border may come first."""
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:  # of equal ranks, the leftmost merges first
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_part(self, part: str) -> list[int]:
        """The ids of one part, given as Latin-1 letters."""
        if part in self.ranks:
            return [self.ranks[part]]
        longest = [""] * len(part)
        for end, token in self.automaton.iter(part):  # ends ascend, so the longest token of a place comes last
            longest[end + 1 - len(token)] = token
        size, pairs, shorter = len(part), self.pairs, self.shorter
        row, at, dead, token = [""], 0, set(), longest[0]
        while at < size:
            last, end = row[-1], at + len(token)
            if token and end not in dead:
                fits = not last or pairs.get((last, token))
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    row.append(token)
                    at, token = end, longest[end] if end < size else ""
                    continue
            token = shorter[token] if token else ""
            if not token:
                if not last:
                    raise ValueError("the vocabulary lacks some single bytes")
                dead.add(at)
                token = row.pop()
                at -= len(token)
        return [self.ranks[t] for t in row[1:]]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.words.__getitem__, ids))


class BytePairCodec(BytePairs):
    """The same for whole texts, which a pattern cuts into parts."""

    def __init__(self, ranks: dict[str, int], pattern: str = SPLIT):
        import regex

        super().__init__(ranks)
        self.split = regex.compile(pattern).findall
        self.table = PieceTable(self.encode_texts)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        part_ids = lambda part: self.encode_part(part.encode().decode("latin-1"))
        return [[i for part in self.split(t) for i in part_ids(part)] for t in texts]


_codecs: dict[str, BytePairCodec] = {}


def codec_for(path: str) -> BytePairCodec:
    """One codec for each worker process and rank file."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(read_ranks(path))
    return _codecs[path]


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (binary: little-endian unsigned 32-bit integers) of every row's text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(ranks_file)
        for part, data, offsets in texts_of(batches, "text"):
            ids = [x.astype("<u4").tobytes() for x in codec.table.texts(data, offsets, stretch_borders(data, offsets))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with the bytes that the ids stand for in column decoded."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(ranks_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [codec.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids binary, decoded binary")


def run_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and give digests of both."""
    ranks_file = f"{token_folder()}/byte_bpe_50k.tiktoken"
    found = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file), ranks_file)
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
