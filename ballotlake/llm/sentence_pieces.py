"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed here: pieces with their scores and kinds, the model type and the
normaliser settings. From them the same tokenizer is rebuilt: BPE merges in the order of their
scores or a unigram model, with byte fallback and the mark that stands for a space. Spaces are
the only places where a piece may begin with the mark, so texts are cut there and each distinct
stretch is encoded once, in multithreaded batches.

A null or empty text has no ids and decodes to an empty text. Columns other than doc_id and text
are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.pieces import PieceTable, token_folder
from ballotlake.llm.text_arrays import byte_flags, find_words, texts_of

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
_NOT_SPACE = byte_flags(b" ")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                part = dict(_fields(value))
                score = struct.unpack("<f", part[2])[0] if 2 in part else 0.0
                model.pieces.append((part[1].decode("utf-8"), score, part.get(3, NORMAL)))
            elif number == 2:
                part = dict(_fields(value))
                model.kind, model.byte_fallback = part.get(3, UNIGRAM), bool(part.get(35, 0))
            elif number == 3:
                part = dict(_fields(value))
                model.charsmap, model.dummy_prefix, model.single_spaces = part.get(2, b""), bool(part.get(3, 1)), bool(part.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """All pairs of pieces that join to a piece, best score first."""
        rank = {p: k for k, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        found = []
        for piece, k in rank.items():
            pairs = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
            found += [(-self.pieces[k][1], k, rank[a], rank[b], (a, b)) for a, b in pairs]
        return [x[-1] for x in sorted(found)]

    def tokenizer(self):
        """The rebuilt tokenizer, for texts that begin with their prefix space."""
        from tokenizers import Tokenizer, models, normalizers

        unknown = next((k for k, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.kind == BPE:
            vocabulary = {p: k for k, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self.merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        out = Tokenizer(model)
        out.normalizer = normalizers.Replace(" ", MARK)
        return out


class PieceCodec:
    """Encodes and decodes texts like the model file's own library."""

    def __init__(self, data: bytes):
        from tokenizers import Regex, normalizers

        self.model = PieceModel.parse(data)
        tokenizer = self.model.tokenizer()
        self.table = PieceTable(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        steps = [normalizers.Precompiled(self.model.charsmap)] if self.model.charsmap else []
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex("^ | $"), "")] if self.model.single_spaces else []
        self.clean = normalizers.Sequence(steps) if steps else None
        plain = lambda p, kind: bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(MARK, " ").encode()
        self.bytes = [b" \xe2\x81\x87 " if kind == UNKNOWN else plain(p, kind) for p, _, kind in self.model.pieces]

    def normalize(self, texts: pa.Array) -> pa.Array:
        return texts if self.clean is None else pa.array([self.clean.normalize_str(t or "") for t in texts.to_pylist()], pa.string())

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each normalised text."""
        full = np.diff(offsets) > 0
        if self.model.dummy_prefix:
            data = np.insert(data, offsets[:-1][full], 32)
            offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        ends = find_words(data, offsets, _NOT_SPACE).ends
        marks = (data[ends - 1] == 0x81) & (data[ends - 2] == 0x96) & (data[ends - 3] == 0xE2)
        borders = np.union1d(offsets, ends[~marks])  # a mark in the text itself is one more space
        return self.table.texts(data, offsets, borders)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The UTF-8 bytes of the normalised text that the ids stand for."""
        out = b"".join(map(self.bytes.__getitem__, ids))
        return out[1:] if self.model.dummy_prefix and out[:1] == b" " else out

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        from ballotlake.llm.text_arrays import text_bytes

        return [ids.tolist() for ids in self.encode(*text_bytes(self.normalize(pa.array(texts, pa.string()))))]


_codecs: dict[str, PieceCodec] = {}


def codec_for(path: str) -> PieceCodec:
    """One codec for each worker process and model file."""
    if path not in _codecs:
        with open(path, "rb") as file:
            _codecs[path] = PieceCodec(file.read())
    return _codecs[path]


def encode(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_crc32, round_trip (decoding gives the normalised text again) and the ids."""
    names = ["doc_id", "n_tokens", "ids_crc32", "round_trip"] + ["ids"] * with_ids

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model_file)
        for part, data, offsets in texts_of(batches, "text"):
            if codec.clean is not None:
                from ballotlake.llm.text_arrays import text_bytes

                data, offsets = text_bytes(codec.normalize(part.column(1)))
            raw, found = data.tobytes(), list(codec.encode(data, offsets))
            back = [codec.decode(ids.tolist()) == raw[a:b] for ids, a, b in zip(found, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            sizes = [len(ids) for ids in found]
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in found], pa.int64()), pa.array(back)]
            if with_ids:
                flat = pa.array(np.concatenate(found).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat))
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n_tokens long, ids_crc32 long, round_trip boolean" + ", ids array<int>" * with_ids)


def run_sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, decode them again and report both."""
    return encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{token_folder()}/piece_bpe_32k.model", with_ids=False)
