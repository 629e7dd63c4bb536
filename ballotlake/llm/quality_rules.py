"""Quality rules with an isolation forest on the rule statistics.

Two fixed rules reject texts that are too short or repeat themselves. An isolation forest judges
the rest: it splits the statistics of trusted texts at random, and a text that ends up alone after
few splits is unlike them. As the method has it, each tree grows on a few rows of its own, drawn from all
trusted texts; the range of the statistics and the depth below which a text is rejected come from every one.
Null texts count as empty and fail the base rule. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.session import materialize
from ballotlake.llm.text_arrays import (
    IS_SPACE, byte_flags, find_words, repeated, span_hashes, sum_by_text, texts_of, window_hashes, with_salt,
)

TREES, TREE_ROWS = 150, 256
#: Share of the trusted labelled documents that the threshold may reject.
REJECTED_TRUSTED = 0.001
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["n_upper", "n_marks", "n_digits", "n_distinct"]
_SYMBOLS, _NOT_NEWLINE = byte_flags(b"#*$%&|<>"), byte_flags(b"\n")
_UPPER, _MARKS, _DIGITS = byte_flags(bytes(range(65, 91))), byte_flags(b"!?;:_=~^\\/{}[]"), byte_flags(b"0123456789")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The rule statistics of each text."""
    words = find_words(data, offsets)
    hashes, n = span_hashes(data, words.starts, words.ends), len(offsets) - 1
    windows, first, docs = window_hashes(words, hashes, 5)
    twice, _ = repeated(with_salt(windows, docs))
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.subtract.at(cover, first[twice] + 5, 1)
    in_repeat = np.cumsum(cover)[:-1] > 0
    lines = find_words(data, offsets, _NOT_NEWLINE)  # an empty line has no word
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, later = repeated(with_salt(span_hashes(data, lines.starts, lines.ends), lines.docs)[has_word])
    _, seen = repeated(with_salt(hashes, words.docs))
    letters = (data & 0xC0) != 0x80
    count = lambda flags: sum_by_text(flags, offsets)
    return {
        "n_words": words.counts, "word_chars": count(letters & ~IS_SPACE[data]), "n_symbols": count(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(lines.docs[has_word][later], minlength=n), "n_repeat_words": sum_by_text(in_repeat, words.borders),
        "n_upper": count(_UPPER[data]), "n_marks": count(_MARKS[data]), "n_digits": count(_DIGITS[data]),
        "n_distinct": words.counts - sum_by_text(seen, words.borders),
    }


def base_fails(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 10 words, or over a fifth of the words inside repeated five-word windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Shares that don't depend on the length of a text, shrunk for short texts."""
    words, chars = np.maximum(stats["n_words"], 1) + 20, np.maximum(stats["word_chars"], 1) + 100
    return np.column_stack([
        stats["n_symbols"] / chars, stats["n_upper"] / chars, stats["n_marks"] / chars, stats["n_digits"] / chars,
        stats["n_repeat_words"] / words, stats["n_dup_lines"] / words, (stats["n_words"] - stats["n_distinct"]) / words / np.log(words),
    ])


def _average_depth(n: np.ndarray) -> np.ndarray:
    """The mean depth of a random search tree over n rows."""
    n = np.maximum(n, 2).astype(float)
    return np.where(n > 2, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n, 1.0)


class IsolationForest:
    """Random splits of a few rows for each tree; `depth` is short for rows unlike the fitted ones.

    `bounds` are the least and greatest values of a table that `rows` were drawn from.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7, bounds: tuple[np.ndarray, np.ndarray] | None = None):
        rng = np.random.default_rng(seed)
        self.low, self.high = bounds or (rows.min(0), rows.max(0))
        self.spread = np.maximum(self.high - self.low, 1e-6)
        self.trees = []
        for _ in range(trees):
            nodes: list[list[float]] = []  # column, value, left, right, depth
            part = rows[rng.choice(len(rows), min(tree_rows, len(rows)), replace=False)]
            self._grow(part, self.low - self.spread, self.high + self.spread, 0, rng, nodes)
            self.trees.append(np.array(nodes))

    def _grow(self, rows, low, high, depth, rng, nodes) -> int:
        """Split inside the box that the node covers, so that empty regions are cut off early."""
        at = len(nodes)
        nodes.append([0, 0, at, at, depth + (float(_average_depth(np.array(len(rows)))) if len(rows) > 1 else 0)])
        if len(rows) <= 1 or depth >= 12:
            return at
        column = int(rng.integers(rows.shape[1]))
        value = rng.uniform(low[column], high[column])
        left, upper, lower = rows[:, column] < value, high.copy(), low.copy()
        upper[column] = lower[column] = value
        nodes[at][:2] = [column, value]
        nodes[at][2] = self._grow(rows[left], low, upper, depth + 1, rng, nodes)
        nodes[at][3] = self._grow(rows[~left], lower, high, depth + 1, rng, nodes)
        return at

    def depth(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), np.int64)
            while True:
                node = nodes[at]
                left = rows[np.arange(len(rows)), node[:, 0].astype(np.int64)] < node[:, 1]
                to = np.where(left, node[:, 2], node[:, 3]).astype(np.int64)
                if (to == at).all():
                    break
                at = to
            total += nodes[at, 4]
        return total / len(self.trees)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in texts_of(batches, "text"):
            stats = text_statistics(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(stats[c], pa.int64()) for c in COUNTS + SHARES)], ["doc_id", *COUNTS, *SHARES])

    kind = ", ".join(f"{c} long" for c in COUNTS + SHARES)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(rows, f"doc_id long, {kind}")


def scored(measured: DataFrame, forest: IsolationForest | None = None) -> DataFrame:
    """Measured rows with the base verdict, the features and their depth in the forest, 0 without one."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = {c: batch.column(c).to_numpy() for c in COUNTS + SHARES}
            values = features(stats)
            depth = forest.depth(values) if forest else np.zeros(len(values))
            out = [batch.column("doc_id"), *(batch.column(c) for c in COUNTS), pa.array(base_fails(stats)), pa.array(depth), pa.array(list(values), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", *COUNTS, "base_failed", "depth", "features"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return measured.mapInArrow(rows, f"doc_id long, {counts}, base_failed boolean, depth double, features array<double>")


def fit(measured: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """A forest over the trusted rows of `measured` and the depth that REJECTED_TRUSTED of them stay below; None without any."""
    good = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).filter("quality = 1")
    once = measured.join(good.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*COUNTS, *SHARES)).alias("of"))
    trusted = materialize(once.select("doc_id", "of.*"))
    rows = scored(trusted).filter("NOT base_failed")
    width = range(features({c: np.zeros(1) for c in COUNTS + SHARES}).shape[1])
    ends = rows.agg(F.count("*"), *(of(F.col("features")[k]) for of in (F.min, F.max) for k in width)).first()
    if not ends[0]:
        return None
    drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TREES * TREE_ROWS).select("features").collect()  # what all trees take
    low, high = np.array(ends[1:]).reshape(2, -1)
    forest = IsolationForest(np.array([r[0] for r in drawn]), bounds=(low, high))
    place = REJECTED_TRUSTED * (ends[0] - 1)
    lowest = scored(trusted, forest).filter("NOT base_failed").select("depth").orderBy("depth").limit(int(place) + 2)
    around = sorted(r[0] for r in lowest.orderBy(F.desc("depth")).limit(2).collect())
    return forest, float(around[0] + (place - int(place)) * (around[-1] - around[0]))


def judge(docs: DataFrame, model: tuple[IsolationForest, float] | None) -> DataFrame:
    """Every document with its statistics, the base verdict, the forest's depth and whether it is kept."""
    return judge_measured(measure(docs), model)


def judge_measured(measured: DataFrame, model: tuple[IsolationForest, float] | None) -> DataFrame:
    forest, least = model or (None, 0.0)
    kept = ~F.col("base_failed") & (F.col("depth") >= F.lit(least))
    return scored(measured, forest).select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "depth")


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents with a forest calibrated on the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    measured = materialize(measure(docs))  # a few numbers for each text, read by the fit and the verdicts
    return judge_measured(measured, fit(measured, labels))
