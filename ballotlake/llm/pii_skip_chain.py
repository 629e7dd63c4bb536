"""Personal data by a skip-chain conditional random field on top of exact patterns.

Patterns find emails, IP addresses, card numbers and phone numbers; these spans are certain. Every
other word with a digit or an @ is a node whose label is open. A node has a potential for its
shape; neighbouring nodes share one; and so do nodes with the same value anywhere in the text (the
same address, or the same last seven digits). Loopy message passing over each text then lets a
number that was written out in full once label its shorter mentions, however common their shape
is. Words without a digit or an @ cannot hold such data, so their label is fixed and they drop out
of the chain.

Factors are trained one by one on a bounded number of documents, with the pattern spans as labels.
A null or empty text has no spans. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ballotlake.llm.text_arrays import byte_flags, sum_by_text, texts_of

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Documents that train the factors, and how sure an added span must be.
FIT_DOCS, SURE = 8_000, 0.9
#: How often equal values have different labels by chance; less than one over any count of a shape.
CHANCE = 1e-16
#: Messages have settled when none moves further than this; after so many passes, steps shrink so that swinging ones do too.
SETTLED, FULL_STEPS = 0.01, 200

_EMAIL_TAIL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HEAD = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OPEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_TELLING = byte_flags(b"0123456789@")
_EDGE = "\"'()[]{}<>.,;:!?*#$%&|="


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @; looking outwards from it takes no longer in long runs of letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _EMAIL_HEAD.match(text, start - 1):
            start -= 1
        tail = _EMAIL_TAIL.match(text, at + 1)
        if start < at and tail:
            yield start, tail.end()
            done = tail.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """start, kind and end of everything that the patterns find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() < 60 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(word: str) -> str:
    """A coarse form of a word: its number of digits and which marks it holds."""
    digits = sum(c in "0123456789" for c in word)
    return f"{min(digits, 20)}{'@' * ('@' in word)}{'.' * min(word.count('.'), 4)}{'+' * (word[:1] == '+')}{'a' * any(c.isalpha() for c in word)}"


def _value(word: str) -> str | None:
    """What two mentions of the same datum have in common."""
    if "@" in word[1:-1]:
        return word.lower()
    digits = re.sub("[^0-9]", "", word)
    return digits[-7:] if len(digits) >= 7 and not re.search("[A-Za-z]{3}", word) else None


def nodes(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str, str | None]]:
    """start, end, label (-1: open), shape and value of every span and open word, in order."""
    out, covered = [(a, b, kind, _shape(text[a:b]), _value(text[a:b])) for a, kind, b in base], sorted((a, b) for a, _, b in base)
    k = 0
    for m in _OPEN.finditer(text):
        while k < len(covered) and covered[k][1] <= m.start():
            k += 1
        if k < len(covered) and covered[k][0] < m.end():
            continue
        word = m[0].strip(_EDGE)
        if word:
            start = m.start() + m[0].index(word)
            out.append((start, start + len(word), -1, _shape(word), _value(word)))
    return sorted(out, key=lambda x: x[:3])


def edges(found: list[tuple[int, int, int, str, str | None]]) -> list[tuple[int, int, int]]:
    """Pairs of nodes with the kind of edge: 0 neighbours in the text, 1 equal values.

    A mention is tied to the last span of its value before it, or else to the first span, or without
    any to the first mention; so a label needs one step to reach a mention, however many there are.
    """
    out, hubs = [], {}
    for k, (_, _, label, _, value) in enumerate(found):
        if value is not None and (value not in hubs or label >= 0 > found[hubs[value]][2]):
            hubs[value] = k
    for k, (start, _, label, _, value) in enumerate(found):
        if k and start - found[k - 1][1] <= 2:
            out.append((k - 1, k, 0))
        if value is not None and hubs[value] != k:
            out.append((hubs[value], k, 1))
            if label >= 0:
                hubs[value] = k
    return out


class SkipChain:
    """Log potentials: of a label for each shape, and of two labels for each kind of edge."""

    def __init__(self, shapes: Counter, pairs: Counter):
        n = OTHER + 1
        self.shapes: dict[str, np.ndarray] = {}
        for (shape, label), count in shapes.items():
            self.shapes.setdefault(shape, np.where(np.arange(n) == OTHER, 1.0, 0.02))[label] += count
        self.shapes = {k: np.log(v / v.sum()) for k, v in self.shapes.items()}
        self.unseen = np.log(np.where(np.arange(n) == OTHER, 0.96, 0.01))
        self.pairs = np.zeros((2, n, n))
        for kind, prior in ((0, np.ones((n, n))), (1, CHANCE + 20 * np.eye(n))):  # equal values mean the same
            table = prior.copy()
            for (k, a, b), count in pairs.items():
                if k == kind and a != OTHER != b:  # an open word is no proof of "other"
                    table[a, b] += count
                    table[b, a] += count
            table = table / table.sum(1, keepdims=True)
            self.pairs[kind] = np.log(table / (1 if kind else table.mean(0)))

    def label(self, found: list, links: list[tuple[int, int, int]]) -> np.ndarray:
        """The probability of each label for all nodes, by loopy message passing."""
        own = np.stack([self.shapes.get(x[3], self.unseen) for x in found])
        fixed = np.array([x[2] for x in found])
        own[fixed >= 0] = -1e9  # no number of messages changes a span
        own[np.flatnonzero(fixed >= 0), fixed[fixed >= 0]] = 0
        total = own
        if links:
            a, b, kind = np.array(links).T
            source, target, table = np.concatenate([a, b]), np.concatenate([b, a]), self.pairs[np.concatenate([kind, kind])]
            back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
            messages = np.zeros((len(source), OTHER + 1))
            step, move, passes = 0.5, np.inf, 0
            while move > SETTLED:
                rest = (total[source] - messages[back])[:, :, None] + table
                top = rest.max(axis=1)
                new = top + np.log(np.exp(rest - top[:, None, :]).sum(axis=1))
                change = step * (new - new.max(axis=1, keepdims=True) - messages)
                messages, move, passes = messages + change, np.abs(change).max(), passes + 1
                step *= 0.9 if passes > FULL_STEPS else 1
                total = own.copy()
                np.add.at(total, target, messages)
        p = np.exp(total - total.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def _telling_texts(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """Number and text of the rows that hold a digit or an @."""
    raw = data.tobytes()
    for k in np.flatnonzero(sum_by_text(_TELLING[data], offsets)).tolist():
        yield k, raw[offsets[k] : offsets[k + 1]].decode("utf-8", "replace")


def fit(docs: DataFrame, fit_docs: int = FIT_DOCS) -> SkipChain:
    """Count shapes and pairs of labels in at most `fit_docs` documents."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part, data, offsets in texts_of(batches, "text"):
            for _, text in _telling_texts(part, data, offsets):
                found = nodes(text, pattern_spans(text))
                label = [OTHER if x[2] < 0 else x[2] for x in found]
                known = {x[4] for x in found if x[2] >= 0} - {None}  # further mentions of a span are not "other"
                counts.update((x[3], y, -1) for x, y in zip(found, label, strict=True) if x[2] >= 0 or x[4] not in known)
                counts.update((str(kind), label[a], label[b]) for a, b, kind in edges(found))
        keys = list(counts)
        columns = [pa.array([k[0] for k in keys], pa.string()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (1, 2)), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["what", "a", "b", "n"])

    some = docs.select("doc_id").filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs)
    texts = docs.join(F.broadcast(some), "doc_id", "left_semi").select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(rows, "what string, a long, b long, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()  # a few hundred shapes
    shapes = Counter({(r["what"], r["a"]): r["n"] for r in counted if r["b"] < 0})
    return SkipChain(shapes, Counter({(int(r["what"]), r["a"], r["b"]): r["n"] for r in counted if r["b"] >= 0}))


def find_personal_data(docs: DataFrame, model: SkipChain, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The given columns, the pattern spans (base) and all spans of every text.

    A span is kind, start and end, in code points, the end exclusive; spans are in order of start and kind.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        say = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for part, data, offsets in texts_of(batches, "text"):
            base_all: list[list] = [[] for _ in range(part.num_rows)]
            all_spans: list[list] = [[] for _ in range(part.num_rows)]
            for k, text in _telling_texts(part, data, offsets):
                base = pattern_spans(text)
                found = nodes(text, base)
                more = []
                if len(found) > len(base):
                    p = model.label(found, edges(found))
                    more = [(x[0], int(q.argmax()), x[1]) for x, q in zip(found, p, strict=True) if x[2] < 0 and q.argmax() != OTHER and q.max() >= SURE]
                base_all[k], all_spans[k] = say(base), say(sorted(base + more))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(base_all, kind), pa.array(all_spans, kind)], [*columns, "base", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    span = "array<struct<kind: string, start: long, end: long>>"
    texts = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}).select(*dict.fromkeys([*columns, "text"]))
    schema = StructType([*(StructField(c, texts.schema[c].dataType) for c in columns), StructField("base", DataType.fromDDL(span)), StructField("spans", DataType.fromDDL(span))])
    return texts.mapInArrow(rows, schema)


def joined(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of personal data in all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_personal_data(docs, fit(docs))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
