"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model counts runs of five bytes (letters keep their case, digits count as one) in all trusted
documents. Shorter runs count their distinct left neighbours, and each order passes its discounted
mass on to the next shorter one. Documents look their runs up in the most frequent part of the
table on the spot; all other runs join the whole table by a shuffle, so no size of the model is
out of reach. Per language, a quantile of trusted documents that were not counted bounds the
perplexity, and text that is more surprising is rejected.

A null or empty text has the perplexity of its language's median and is kept by this filter. An
unknown or missing language uses the bound of all languages together. Without any trusted
document there is no model, and everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.text_arrays import texts_of
from ballotlake.session import new_run_dir, small_side

ORDER = 5
#: The most frequent runs that every task holds in memory (12 bytes each).
HEAD_ROWS = 400_000
#: Text bytes handled at once, each as several 64-bit numbers, and distinct runs that a task adds up before it sends them.
CHUNK_BYTES, MOST_RUNS = 600_000, 1_000_000
#: The bound lies SLACK times as far above the median of a language as its upper quantile.
QUANTILES, SLACK = (0.5, 0.998), 1.3
#: Every document counts as if it had so many more bytes of its language's usual text.
PRIOR_BYTES = 200
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[48:58] = 48


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The run of ORDER bytes that ends at each byte, packed into one number; a text begins after newlines."""
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + (ORDER - 1) * (docs + 1)
    padded = np.full(len(data) + (ORDER - 1) * len(offsets), 10, np.uint64)
    padded[at] = _BYTES[data]
    runs = np.zeros(len(data), np.uint64)
    for k in range(ORDER):
        runs |= padded[at - k] << np.uint64(8 * k)
    return runs.view(np.int64)


def count_runs(docs: DataFrame) -> DataFrame:
    """run and n over all texts."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["run", "n"])
        for _, data, offsets in texts_of(batches, "text", CHUNK_BYTES):
            new, n = np.unique(byte_runs(data, offsets), return_counts=True)
            keys, back = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            if len(keys) > MOST_RUNS:
                yield flush()
                keys, counts = keys[:0], counts[:0]
        yield flush()

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(rows, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _suffix(run: Column, size: int) -> Column:
    return run.bitwiseAND(F.lit((1 << (8 * size)) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """What a run seen once, twice, or more often gives up."""
    found = {r["n"]: r["m"] for r in counts.filter("n <= 4").groupBy("n").agg(F.count("*").alias("m")).collect()}  # four rows
    n = [max(found.get(k, 0), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


class Model:
    """Stored tables for each order: probability of known runs, and the mass each context passes on."""

    def __init__(self, counts: DataFrame, folder: str):
        spark = counts.sparkSession
        counts.write.parquet(f"{folder}/counts-{ORDER}")
        for size in range(ORDER, 1, -1):
            longer = spark.read.parquet(f"{folder}/counts-{size}")
            longer.groupBy(_suffix(F.col("run"), size - 1).alias("run")).agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts-{size - 1}")
        self.runs: dict[int, DataFrame] = {}
        self.contexts: dict[int, DataFrame] = {}
        for size in range(1, ORDER + 1):
            table = spark.read.parquet(f"{folder}/counts-{size}")
            once, twice, more = _discounts(table)
            discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
            table = table.withColumn("context", F.shiftright("run", 8)).withColumn("d", discount)
            table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("rest")).write.parquet(f"{folder}/contexts-{size}")
            self.contexts[size] = spark.read.parquet(f"{folder}/contexts-{size}")
            table = table.join(small_side(self.contexts[size]), "context")
            if size > 1:
                shorter = self.runs[size - 1].select(F.col("run").alias("shorter"), F.col("p").alias("q"))
                table = table.withColumn("shorter", _suffix(F.col("run"), size - 1)).join(small_side(shorter), "shorter")
            lower = F.col("q") if size > 1 else F.lit(1 / 256)
            table.select("run", "n", ((F.col("n") - F.col("d")) / F.col("total") + F.col("rest") * lower).alias("p")).write.parquet(f"{folder}/runs-{size}")
            self.runs[size] = spark.read.parquet(f"{folder}/runs-{size}")

    def score(self, runs: DataFrame) -> DataFrame:
        """run and its probability p, backing off where a run or its context is unknown."""
        out = runs.select("run").withColumn("p", F.lit(1 / 256))
        for size in range(1, ORDER + 1):
            known = self.runs[size].select(F.col("run").alias("part"), F.col("p").alias("seen"))
            contexts = self.contexts[size].select("context", "rest")
            out = out.withColumn("part", _suffix(F.col("run"), size)).withColumn("context", F.shiftright("part", 8))
            out = out.join(small_side(known), "part", "left").join(small_side(contexts), "context", "left")
            out = out.select("run", F.coalesce("seen", F.coalesce("rest", F.lit(1.0)) * F.col("p")).alias("p"))
        return out


def surprise(docs: DataFrame, model: Model, folder: str, key: str = "doc_id") -> DataFrame:
    """key, doc_id, lang, n_bytes and total: the negative log-likelihood of every document."""
    spark = docs.sparkSession
    head = model.runs[ORDER].orderBy(F.desc("n"), "run").limit(HEAD_ROWS).select("run", "p").toArrow().sort_by("run")
    shared = spark.sparkContext.broadcast((head["run"].to_numpy(), -np.log(head["p"].to_numpy()).astype(np.float32)))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, costs = shared.value
        row = TaskContext.get().partitionId() << 40
        for part, data, offsets in texts_of(batches, "text", CHUNK_BYTES):
            n = part.num_rows
            runs, back = np.unique(byte_runs(data, offsets), return_inverse=True)
            at = np.minimum(np.searchsorted(keys, runs), max(len(keys) - 1, 0))
            known = keys[at] == runs if len(keys) else np.zeros(len(runs), bool)
            cost = np.where(known, costs[at] if len(keys) else 0, 0)[back]
            total = np.concatenate([[0], np.cumsum(cost)])
            ids = row + np.arange(n)
            row += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *part.columns[:3], pa.nulls(n, pa.int64()), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets]))], names
            )
            rest = np.flatnonzero(~known[back])
            pairs = np.searchsorted(offsets, rest, "right").astype(np.int64) - 1
            order = np.lexsort((back[rest], pairs))
            pairs, which = pairs[order], back[rest][order]
            new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (which[1:] != which[:-1])]))[: len(pairs)]
            counts = np.diff(np.append(new, len(pairs)))
            m = len(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[pairs[new]]), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.string()), pa.array(runs[which[new]]), pa.array(counts.astype(np.int64)), pa.nulls(m, pa.float64())], names
            )

    names = ["row", "key", "doc_id", "lang", "run", "n", "total"]
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(rows, "row long, key long, doc_id long, lang string, run long, n long, total double").write.parquet(f"{folder}/lookups")
    shared.destroy()  # the lookups are stored
    found = spark.read.parquet(f"{folder}/lookups")
    rest = found.filter("run IS NOT NULL").select("row", "run", "n")
    scored = model.score(rest.select("run").distinct())
    more = rest.join(scored, "run").groupBy("row").agg(F.sum(-F.col("n") * F.log("p")).alias("more"))
    docs = found.filter("run IS NULL").select("row", "key", "doc_id", "lang", F.col("n").alias("n_bytes"), "total")
    return docs.join(more, "row", "left").select("key", "doc_id", "lang", "n_bytes", (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))


def classify(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The key column, perplexity (of a byte) and kept for every document.

    labels: doc_id and quality; documents of quality 1 are trusted. Four fifths of them train the
    model, the rest sets the bounds.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "kneser_ney")
    trusted = labels.filter("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = Model(count_runs(docs.join(small_side(trusted.filter(~held)), "doc_id", "left_semi")), folder)
    surprise(docs, model, folder, key).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    checks = scores.join(trusted.filter(held), "doc_id", "left_semi").filter("n_bytes > 0")
    usual = checks.groupBy("lang").agg((F.sum("total") / F.sum("n_bytes")).alias("usual"))
    everywhere = checks.agg((F.sum("total") / F.sum("n_bytes")).alias("overall"))  # one row
    level = F.coalesce("usual", "overall", F.lit(0.0))
    smooth = (F.col("total") + PRIOR_BYTES * level) / (F.col("n_bytes") + PRIOR_BYTES) - level
    with_usual = lambda rows: rows.join(small_side(usual), F.expr("lang <=> known"), "left").join(F.broadcast(everywhere))
    usual = usual.withColumnRenamed("lang", "known")
    quantiles = F.percentile_approx("off", list(QUANTILES), 100_000).alias("q")
    off = with_usual(checks).select("lang", smooth.alias("off"))
    bounds = off.groupBy(F.col("lang").alias("of")).agg(quantiles)
    overall = off.agg(quantiles.alias("q_all"))  # one row
    out = with_usual(scores).withColumn("off", smooth).join(small_side(bounds), F.expr("lang <=> of"), "left").join(F.broadcast(overall))
    q = F.coalesce("q", "q_all")
    inside = F.col("off") - q[0] <= SLACK * (q[1] - q[0])
    perplexity = F.exp(F.when(F.col("n_bytes") > 0, F.col("total") / F.col("n_bytes")).otherwise(level))
    return out.select(F.col("key").alias(key), perplexity.alias("perplexity"), F.coalesce(inside | (F.col("n_bytes") == 0), F.lit(True)).alias("kept"))


def run_quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model of the labelled good ones."""
    return classify(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
