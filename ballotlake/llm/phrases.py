"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards that are scanned in a
circle. All words are counted from the start. As soon as both the phrase without its last word and the
one without its first have reached the threshold, a longer phrase becomes active at the next shard, in
the same scans that still count shorter ones. Its count is complete after one full circle, so every
count is exact; a phrase that never reaches the threshold can't be part of a longer one that does.

Tasks add up equal phrases before anything is shuffled, and then only a 64-bit key and a number for each:
most phrases are rare, and what they take on disk decides how much the job takes. The text and the parts
of the few frequent ones are looked up in one more scan. Every scan reads the documents again, so they have
to be a stored table or another frame that always gives the same rows. Null texts have no words, and a null
language is "und". Repeated rows count as often as they occur. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.llm.hash_filter import build_filter, either, in_filter
from ballotlake.llm.text_arrays import PRIME, Words, byte_flags, find_words, mix, span_hashes, text_bytes, texts_of
from ballotlake.llm.token_counts import spans
from ballotlake.session import new_run_dir, small_side

#: With few shards there are few scans, and few counts of one phrase to add up.
SHARDS, LONGEST, LEAST = 2, 4, 30
#: A phrase goes if a longer one holds it in so many of 100 cases.
COVERED, TOP = 80, 2000
#: Parts in which a language's best phrases are picked before they are ranked together.
PARTS = 64
#: Phrases that a task adds up at once, and bytes of text that it handles at once.
CHUNK_WORDS = CHUNK_TEXT = 1_500_000
#: Bits of the filters for each phrase; those of all steps are laid over each other.
FILTER_BITS = 64
#: The documents in which texts and parts of phrases are looked up together, in 64ths: most phrases are found in the first few.
LOOKUPS = ((0, 1), (1, 4), (4, 16), (16, 64))
#: The three highest bits of a key hold the phrase's number of words.
SIZE_AT = 61
SIZE = f"shiftrightunsigned(key, {SIZE_AT})"
STOPS = b".,;:!?\n\v\f\r"
_SPLITS, _STOPS = byte_flags(b" \t" + STOPS), byte_flags(STOPS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sized(hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of phrases of `size` words; none is 0."""
    return (hashes >> np.uint64(64 - SIZE_AT)) | np.uint64(size << SIZE_AT)


def _joined(keys: np.ndarray, size: int) -> np.ndarray:
    """The key of each pair of neighbours, which make a phrase of `size` words."""
    return _sized(mix(keys[:-1] * np.uint64(PRIME) + keys[1:]), size)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """For each chunk of texts: languages, lower-case bytes, words, and word keys with 0 between pieces, with the places of the words in them.

    A key depends on the word and its language.
    """
    for part, data, offsets in texts_of(batches, "text", CHUNK_TEXT):
        data = _LOWER[data]
        words = find_words(data, offsets, _SPLITS)
        of = words.docs
        langs = part.column(0).dictionary_encode()
        letters, borders = text_bytes(langs.dictionary)
        salt = span_hashes(letters, borders[:-1], borders[1:])[langs.indices.to_numpy()]
        keys = _sized(mix(span_hashes(data, words.starts, words.ends) * np.uint64(PRIME) + salt[of]), 1)
        stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
        apart = np.ones(len(keys), bool)
        apart[1:] = (stops[words.starts[1:]] > stops[words.ends[:-1]]) | (of[1:] != of[:-1])
        places = np.arange(len(keys)) + np.cumsum(apart)
        flat = np.zeros(len(keys) + int(apart.sum()) + 1, np.uint64)
        flat[places] = keys
        yield part.column(0), data, words, flat, places


def scan(docs: DataFrame, count_words: bool, active, over, longest: int) -> DataFrame:
    """Keys with their number in parts of the texts: of all words if asked for, and of active phrases.

    A phrase is active if its two shorter phrases pass the shared filter `active`, until they pass `over` too.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for *_, keys, places in _keyed(batches):
            if count_words:
                found.append(keys[places])
            known = ended = keys != 0
            for size in range(2, longest + 1) if active is not None else ():
                known = _passing(active.value, keys, known)
                ended = _passing(over.value, keys, ended) if over is not None else np.zeros(len(known), bool)
                keys = _joined(keys, size)
                found.append(keys[known & ~ended])
            if sum(map(len, found)) >= CHUNK_WORDS:
                yield _counted(found)
                found = []
        if found:
            yield _counted(found)

    return _texts(docs).mapInArrow(rows, "key long, n long")


def _passing(bits: np.ndarray, keys: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """For each pair of neighbours, whether both are valid and pass the filter."""
    passes = np.zeros(len(keys), bool)
    passes[valid] = in_filter(bits, keys[valid])
    return passes[1:] & passes[:-1]


def _counted(found: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def add_up(counts: DataFrame, least: int, shards: int) -> DataFrame:
    """The keys whose counts of up to `shards` shards add up to `least`, with the sum.

    One of the counts of such a key is at least its share of the threshold. All other keys stay where they are.
    """
    likely = counts.sparkSession.sparkContext.broadcast(build_filter(counts.filter(f"n >= {-(-least // shards)}").select("key")))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(likely.value, batch.column(0).to_numpy().view(np.uint64))))

    return counts.mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(f"n >= {least}")


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """Keys and exact counts of all words and phrases with at least `least` occurrences."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    ever: list[np.ndarray] = []  # for each step, a filter of what had reached the threshold by then; each lets through all that an earlier one does
    step, last = 0, shards - 1
    while step <= last:  # a phrase that reaches the threshold keeps its longer ones counting for one more circle
        active = spark.sparkContext.broadcast(ever[-1]) if step else None
        over = spark.sparkContext.broadcast(ever[-1 - shards]) if step > shards else None
        found = scan(docs.filter(shard == step % shards), step < shards, active, over, longest)
        found.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts/{step}")
        for shared in (active, over):
            if shared is not None:
                shared.destroy()  # the step is stored, so nothing computes it again
        circle = spark.read.parquet(*(f"{folder}/counts/{k}" for k in range(max(step - shards + 1, 0), step + 1)))
        add_up(circle, least, shards).write.parquet(f"{folder}/frequent/{step}")
        bits = build_filter(spark.read.parquet(f"{folder}/frequent/{step}").filter(f"{SIZE} < {longest}").select("key"), FILTER_BITS)
        grown = either(ever[-1], bits) if ever else bits
        if (grown != (np.resize(ever[-1], len(grown)) if ever else 0)).any():
            last = step + shards
        ever = [*ever[-shards:], grown]
        step += 1
    # The sums of a phrase grow until its circle is full.
    return spark.read.parquet(*(f"{folder}/frequent/{k}" for k in range(step))).groupBy("key").agg(F.max("n").alias("n"))


def describe(docs: DataFrame, counts: DataFrame, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the keys of `counts` stand for: words, longer phrases, and the number of all words of each language.

    The first has key, n, lang and word; the second key, size, n, prefix and suffix (keys of the two shorter phrases).
    Each document is read once, and a phrase is no longer looked for after it was found among earlier ones. So the
    rows stored follow the number of phrases, not that of the tasks which see them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    names = ["key", "prefix", "suffix", "lang", "word", "n"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, t)) for c, t in zip(names, types, strict=True)], names)

    def look_up(texts: DataFrame, wanted) -> DataFrame:
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            told = np.zeros(0, np.uint64)  # phrases that this task has described
            for langs, data, words, keys, places in _keyed(batches):
                yield batch(lang=langs, n=pa.array(words.counts))
                fresh = []
                inside = keys != 0
                for size in range(1, longest + 1):
                    if size > 1:
                        inside, parts, keys = inside[1:] & inside[:-1], keys, _joined(keys, size)
                    at = np.flatnonzero(inside)
                    at = at[in_filter(wanted.value, keys[at])]
                    found, first = np.unique(keys[at], return_index=True)
                    new = ~np.isin(found, told, assume_unique=True)
                    found, at = found[new], at[first[new]]
                    fresh.append(found)
                    key = pa.array(found.view(np.int64))
                    if size > 1:
                        yield batch(key=key, prefix=pa.array(parts[at].view(np.int64)), suffix=pa.array(parts[at + 1].view(np.int64)))
                    else:
                        at = np.searchsorted(places, at)
                        yield batch(key=key, lang=langs.take(pa.array(words.docs[at])), word=spans(data, words.starts[at], words.ends[at]))
                told = np.concatenate([told, *fresh])

        return texts.mapInArrow(rows, "key long, prefix long, suffix long, lang string, word string, n long")

    share = F.pmod(F.xxhash64("text"), F.lit(LOOKUPS[-1][1]))
    missing = counts
    for step, (low, high) in enumerate(LOOKUPS):
        wanted = spark.sparkContext.broadcast(build_filter(missing.select("key"), FILTER_BITS))
        look_up(_texts(docs.filter((share >= low) & (share < high))), wanted).write.parquet(f"{folder}/texts/{step}")
        wanted.destroy()
        texts = spark.read.parquet(*(f"{folder}/texts/{k}" for k in range(step + 1)))
        missing = counts.join(texts.select("key"), "key", "left_anti")
    # The filters let some others through; the joins sort them out.
    words = texts.filter("word IS NOT NULL").groupBy("key").agg(F.min("lang").alias("lang"), F.min("word").alias("word"))
    counts.filter(f"{SIZE} = 1").join(words, "key").write.parquet(f"{folder}/words")
    phrases = texts.filter("prefix IS NOT NULL").groupBy("key").agg(F.min("prefix").alias("prefix"), F.min("suffix").alias("suffix"))
    counts.filter(f"{SIZE} > 1").join(phrases, "key").withColumn("size", F.expr(SIZE)).write.parquet(f"{folder}/phrases")
    totals = texts.filter("key IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return spark.read.parquet(f"{folder}/words"), spark.read.parquet(f"{folder}/phrases"), totals


def scored_phrases(words: DataFrame, counts: DataFrame, longest: int = LONGEST, covered: int = COVERED) -> DataFrame:
    """All phrases of two words or more that no longer one covers: lang, phrase, a, l, r and score.

    `words` and `counts` are those of `describe`. a counts the phrase, l and r its two parts at the cut with
    the lowest score, the first of equal ones.
    """
    spark = counts.sparkSession
    folder = new_run_dir(spark, "phrases")
    # heads counts the first word, the first two and so on; tails the whole phrase, all but its first word and so on.
    shorter = words.select("key", "lang", F.array("word").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    for size in range(2, longest + 1):
        side = lambda name: small_side(shorter.select(F.col("key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("lang", "words", "heads", "tails"))))
        rows = counts.filter(F.col("size") == size).join(side("prefix"), "prefix").join(side("suffix"), "suffix")
        rows.selectExpr(
            "key", "size", "prefix", "suffix", "n", "prefix_lang AS lang", "concat(prefix_words, array(element_at(suffix_words, -1))) AS words", "concat(prefix_heads, array(n)) AS heads", "concat(array(n), suffix_tails) AS tails"
        ).write.parquet(f"{folder}/{size}")
        shorter = spark.read.parquet(f"{folder}/{size}")
    phrases = spark.read.parquet(*(f"{folder}/{size}" for size in range(2, longest + 1)))
    # A phrase that a much longer one covers is covered by one with a single word more, too.
    longer = phrases.filter("size > 2").select(F.explode(F.array("prefix", "suffix")).alias("key"), F.col("n").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "key", "left").filter(f"longer IS NULL OR 100 * longer < {covered} * n")
    cut = """array_min(transform(sequence(1, size - 1), k -> struct(
        (CAST(2000000 AS DECIMAL(18, 0)) * n) div (CAST(heads[int(k) - 1] AS DECIMAL(19, 0)) + tails[int(k)]) AS score, k, heads[int(k) - 1] AS l, tails[int(k)] AS r)))"""
    return kept.withColumn("cut", F.expr(cut)).select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The best phrases of each language with their rank (from 1) and n, the language's number of words."""
    words, counts, totals = describe(docs, count_phrases(docs, least))
    phrases = scored_phrases(words, counts)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(small_side(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return top_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
