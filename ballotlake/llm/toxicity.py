"""Toxicity by weak supervision.

Many weak voters look at a text: a list of common insults, lexicons of words and word beginnings
drawn from labelled rows, and patterns such as shouting. A generative label model estimates how
often each voter fires on toxic and on clean texts and how strongly voters repeat each other, and
turns their votes into posterior labels. A linear classifier over the voters' hits learns from the
posteriors and scores every document.

Lexicons come from one half of the labelled rows, the label model and the classifier from the
other. Only the text of a document enters its score. Null texts count as empty and score low.
Without labelled rows of both classes, the list of insults alone decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.text_arrays import byte_flags, find_words, span_hashes, sum_by_text, texts_of

#: At most so many labelled rows are used to learn. Lexicons hold all telling stems of these rows, so this bounds them too.
FIT_ROWS = 24_000
#: Lengths in bytes of the word beginnings that lexicons hold; 99 is the whole word.
STEMS = (4, 5, 6, 8, 99)
#: A stem enters a lexicon if it is this many times as frequent in toxic texts; each limit makes a voter.
RATIOS = (60.0, 12.0)
INSULTS = ("asshole bastard bitch bullshit clown coward cretin creep crap cunt degenerate disgusting dumb dumbass fool freak garbage "
           "hideous idiot idiots imbecile jerk kill loser losers lowlife maggot moron morons pathetic pig prick psycho retard "
           "scum scumbag shit shut slut stupid trash ugly vermin vile whore worthless wretch").split()
PATTERNS = ("shouting", "exclaiming", "you")
_SPLITS = byte_flags(bytes(x for x in range(128) if not chr(x).isalpha()))
_UPPER, _BANG = byte_flags(bytes(range(65, 91))), byte_flags(b"!")


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    found = find_words(data, np.array([0, len(data)]), _SPLITS)
    return np.sort(span_hashes(data, found.starts, found.ends, lower=True))


def _isin(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys if len(table) else np.zeros(len(keys), bool)


def stems(data: np.ndarray, offsets: np.ndarray):
    """Words of the texts, the distinct ones, and a hash of each distinct one's stems by length."""
    words = find_words(data, offsets, _SPLITS)
    _, first, back = np.unique(span_hashes(data, words.starts, words.ends, lower=True), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    return words, back, {n: span_hashes(data, starts, np.minimum(starts + n, ends), lower=True) for n in STEMS}


@dataclass
class Voters:
    """Sorted stem hashes for each length and ratio limit."""

    lexicons: dict[tuple[int, float], np.ndarray]

    @property
    def names(self) -> list[str]:
        return ["insults", *PATTERNS, *(f"stems of {n} above {r:g}" for n, r in self.lexicons)]

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often each voter fires in each text, as log(1 + hits)."""
        words, back, by_length = stems(data, offsets)
        count = lambda distinct: sum_by_text(distinct[back], words.borders)
        size = np.diff(offsets) + 50
        whole = by_length[STEMS[-1]]
        columns = [count(_isin(whole, _hashes(INSULTS))), 20 * sum_by_text(_UPPER[data], offsets) // size, 100 * sum_by_text(_BANG[data], offsets) // size, count(_isin(whole, _hashes(["you", "your"])))]
        columns += [count(_isin(by_length[n], table)) for (n, _), table in self.lexicons.items()]
        return np.log1p(np.column_stack(columns).astype(float))


def learn_voters(texts: DataFrame) -> Voters:
    """Lexicons from labelled texts (text, toxic): stems by how much more often toxic texts hold them."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in texts_of(batches, "text"):
            toxic = part.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            words, back, by_length = stems(data, offsets)
            for n, keys in by_length.items():
                pairs = np.unique(np.stack([keys[back], words.docs.astype(np.uint64)]), axis=1) if len(back) else np.zeros((2, 0), np.uint64)
                found, of = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(of, toxic[pairs[1].astype(np.int64)], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n)), pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(of, minlength=len(found)) - bad)], ["size", "stem", "bad", "good"])

    totals = texts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    bad, good = (totals["bad"] or 0) + 1, (totals["good"] or 0) + 1
    counts = texts.select("text", "toxic").mapInArrow(rows, "size long, stem long, bad long, good long").groupBy("size", "stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = (F.col("bad") / bad) / ((F.col("good") + 0.5) / good)
    table = counts.filter("bad >= 3").withColumn("ratio", ratio).filter(F.col("ratio") >= min(RATIOS)).toPandas()
    pick = lambda n, low, high: np.sort(table["stem"][(table["size"] == n) & (table["ratio"] >= low) & (table["ratio"] < high)].to_numpy(np.int64).view(np.uint64))
    limits = list(zip(RATIOS, (np.inf, *RATIOS[:-1]), strict=True))
    return Voters({(n, low): pick(n, low, high) for n in STEMS for low, high in limits})


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """P(toxic) of each row from 0/1 votes by a generative model; the given label is one more, strong voter.

    Rates of firing on either class are fitted by expectation and maximisation. A voter's evidence
    is divided by how much it agrees with others beyond what the class explains.
    """
    p = np.where(labels == 1, 0.95, 0.05)
    label_odds = np.log(19.0) * np.where(labels == 1, 1, -1)
    for _ in range(rounds):
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - p, p)]
        rest = votes - np.outer(1 - p, rates[0]) - np.outer(p, rates[1])
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        together = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread)) if len(rest) else np.zeros((votes.shape[1],) * 2)
        share = 1 / np.maximum(together.sum(0), 1)
        odds = votes @ (share * np.log(rates[1] / rates[0])) + (1 - votes) @ (share * np.log((1 - rates[1]) / (1 - rates[0])))
        prior = np.clip(p.mean(), 0.01, 0.99)
        p = 1 / (1 + np.exp(-np.clip(odds + label_odds + np.log(prior / (1 - prior)), -30, 30)))
    return p


def fit_linear(rows: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w, keep = np.zeros(x.shape[1]), np.append(np.full(rows.shape[1], penalty), 1e-3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return w


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[Voters, np.ndarray]:
    """Voters and classifier weights from labelled rows (doc_id, toxic)."""
    chosen = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))  # one row for each id that repeats
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    voters = learn_voters(texts.filter(half == 0))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in texts_of(batches, "text"):
            hits = voters.hits(data, offsets)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(hits) + 1) * hits.shape[1], pa.int32()), hits.reshape(-1))
            yield pa.RecordBatch.from_arrays([part.column(1), flat], ["toxic", "hits"])

    table = texts.filter(half == 1).select("text", "toxic").mapInArrow(rows, "toxic int, hits array<double>").toPandas()  # at most fit_rows short rows
    weights = np.zeros(len(voters.names) + 1)
    weights[0], weights[-1] = 4, -3
    toxic = table["toxic"].to_numpy(int)
    if 0 < toxic.sum() < len(toxic):
        hits = np.stack(table["hits"].to_list())
        weights = fit_linear(hits, posterior_labels((hits > 0).astype(float), toxic))
    return voters, weights


def score(docs: DataFrame, voters: Voters, weights: np.ndarray) -> DataFrame:
    """doc_id, score and predicted for every row."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in texts_of(batches, "text"):
            p = 1 / (1 + np.exp(-np.clip(voters.hits(data, offsets) @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double, predicted int")


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out from learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score(docs, *learn(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
