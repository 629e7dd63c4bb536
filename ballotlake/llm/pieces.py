"""Token ids of many texts, with each distinct stretch of text encoded once.

Byte-level BPE splits a text into pre-tokens before it merges anything, and no pre-token goes on
past the end of a word, or from a letter or digit to a stop. White space plus the word after it can
therefore be encoded alone, and equal stretches always give equal ids. Texts with rarer white space than ASCII's stay whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

from ballotlake.llm.text_arrays import IS_SPACE, byte_flags, find_words, span_hashes

#: Distinct stretches whose ids a worker remembers, about 50 bytes each.
REMEMBERED = 1_000_000
#: Bytes that begin white space outside SPACES, and what may follow them.
_RARE_FIRST = byte_flags(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
_RARE_SPACES = {0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080}
_RARE_SPACES |= {0x1C, 0x1D, 0x1E, 0x1F}
_RARE = np.array(sorted(_RARE_SPACES))
_STOPS, _PLAIN = byte_flags(b".,;:!?"), byte_flags(bytes(x for x in range(128) if chr(x).isalnum()))
#: How byte-level BPE cuts a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or what TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def rare_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of white space other than ASCII's six kinds."""
    at = np.flatnonzero(_RARE_FIRST[data])
    if not len(at):
        return at
    follow = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    one, two = follow[at], follow[at] * 256 + follow[at + 1]
    three = two * 256 + follow[at + 2]
    return at[np.isin(np.where(one < 0x80, one, np.where(one == 0xC2, two, three)), _RARE)]


def stretch_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte borders between stretches: the ends of words and texts, and before a stop that follows a letter or digit."""
    stops = np.flatnonzero(_STOPS[data[1:]] & _PLAIN[data[:-1]]) + 1
    ends = merged_borders(stops, find_words(data, offsets, IS_SPACE).ends, len(data))
    rare = rare_spaces(data)
    if len(rare):
        whole = np.zeros(len(offsets), bool)
        whole[np.searchsorted(offsets, rare, "right") - 1] = True
        ends = ends[~whole[np.searchsorted(offsets, ends, "left") - 1]]
    return merged_borders(offsets, ends, len(data))


def merged_borders(offsets: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """All given places in 0..size, ascending, each once."""
    flags = np.zeros(size + 1, bool)
    flags[offsets] = flags[ends] = True
    return np.flatnonzero(flags)


def spread(values: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given runs of values end to end, and where each begins."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return values[np.repeat(at - starts, sizes) + np.arange(int(sizes.sum()))], starts


class PieceTable:
    """Ids by the hash of a stretch; `encode` gives the ids of a list of texts.

    Beyond `most` stretches, those seen last stay and the older half goes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = REMEMBERED):
        self.encode, self.most, self.clock = encode, most, 0
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids, self.seen = np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _forget(self) -> None:
        keep = self.seen >= np.partition(self.seen, len(self.seen) // 2)[len(self.seen) // 2]
        if keep.all():
            keep = self.seen == self.clock
        self.keys, at, self.sizes, self.seen = self.keys[keep], self.at[keep], self.sizes[keep], self.seen[keep]
        self.ids, self.at = spread(self.ids, at, self.sizes)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Add stretches whose keys are new and ascend."""
        found = self.encode(texts)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        if len(self.keys) + len(keys) > self.most and len(self.keys):
            self._forget()
        place = np.searchsorted(self.keys, keys)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.keys, self.sizes = np.insert(self.keys, place, keys), np.insert(self.sizes, place, sizes)
        self.seen, self.ids = np.insert(self.seen, place, self.clock), np.concatenate([self.ids, flat])

    def rows(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The row of the table for each stretch; unknown ones are encoded first."""
        self.clock += 1
        starts, ends = borders[:-1], borders[1:]
        keys, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        self.seen[at[~new]] = self.clock
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        return at[back]

    def texts(self, data: np.ndarray, offsets: np.ndarray, borders: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        if len(borders) < 2:
            yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
            return
        rows = self.rows(data, borders)
        sizes = self.sizes[rows]
        flat, starts = spread(self.ids, self.at[rows], sizes)
        cut = np.append(starts, len(flat))[np.searchsorted(borders, offsets)]
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
            yield flat[a:b]


def library_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Ids of short texts by the tokenizers library, for a file with plain byte-level BPE.

    The library spends most of its time between the text and the model. Texts in Latin letters
    without added tokens are split here and go to the library's model directly.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    whole = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as file:
        said = json.load(file)
    step = said.get("pre_tokenizer") or {}
    if said.get("normalizer") or step.get("type") != "ByteLevel" or step.get("add_prefix_space") or not step.get("use_regex", True):
        return whole
    added = "|".join(regex.escape(t["content"]) for t in said.get("added_tokens", []))
    special = regex.compile(f"[^\\x00-\\u024f]" + f"|{added}" * bool(added)).search
    split, model = regex.compile(SPLIT).findall, tokenizer.model.tokenize
    letters = dict(enumerate(byte_letters()))

    def encode(texts: list[str]) -> list[list[int]]:
        out: list[list[int] | None] = []
        for t in texts:
            if t.isascii() and t[1:].isalpha() and (t[0] == " " or t[0].isalpha()):  # a single part
                out.append([x.id for x in model(t.replace(" ", letters[32]))])
            elif special(t):
                out.append(None)
            else:
                out.append([x.id for part in split(t) for x in model(part.encode().decode("latin-1").translate(letters))])
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, ids in zip(rest, whole([texts[k] for k in rest]), strict=True):
            out[k] = ids
        return out

    return encode


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte in byte-level vocabularies: itself, or one of those from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in seen else chr(next(others)) for b in range(256)]


_tables: dict[str, PieceTable] = {}


def table_for(path: str) -> PieceTable:
    """One table for each worker process and tokenizer file (byte-level BPE, no added special tokens)."""
    if path not in _tables:
        _tables[path] = PieceTable(library_encoder(path))
    return _tables[path]
