"""Near duplicates: classes of texts that share most of their five-word shingles.

Texts are compared by the weighted Jaccard similarity of their shingles (weights are counts,
ASCII case is ignored). DartMinHash signatures are cut into bands, and texts with an equal band
meet in a bucket. A bucket never lists all its pairs. Its members are first compared with the most
central text, the one that meets most others over all its buckets; that joins nearly all copies.
What is still apart in a bucket is then searched completely: the texts outside the bucket's largest
class against all others of a length that could match, in blocks of bounded size, of which only
links between different classes come back. So every pair that shares a bucket is either in one class
or has been compared, exactly and on whole texts.

Equal texts are one text from the start. A text of one to four words is a single shingle. Texts
without a word (null ones too) stand alone. Rows without a doc_id get the class of their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.dart_minhash import band_keys, signatures, unit_strips
from ballotlake.llm.text_arrays import find_words, mix, span_hashes, texts_of, window_hashes
from ballotlake.session import new_run_dir, shared_dir, small_side

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: With 20 bands of 5 values, texts at a similarity of 0.8 miss each other once in 2,500 times.
BANDS, BAND_ROWS = 20, 5
#: Texts whose darts are thrown at once; a text has about 660, however long it is.
SKETCHED = 1_000
#: A block has at most so many texts, and about so many shingles unless one text has more.
BLOCK_TEXTS, BLOCK_SHINGLES = 200, 60_000
#: So many numbers of texts are sent to every task, so that the shingles of all others stay where they are.
SENT_TEXTS = 2_000_000


def text_strips(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, distinct for each occurrence, and their text."""
    words = find_words(data, offsets)
    hashes = span_hashes(data, words.starts, words.ends, lower=True)
    shingles, _, docs = window_hashes(words, hashes, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            has = words.counts[short] > k
            whole[has] = mix(whole[has] + hashes[words.borders[short[has]] + k])
        shingles, docs = np.concatenate([shingles, whole]), np.concatenate([docs, short])
        order = np.argsort(docs, kind="stable")
        shingles, docs = shingles[order], docs[order]
    return unit_strips(shingles, docs), docs


def sketch(docs: DataFrame) -> DataFrame:
    """A row for each document: row (a number of its own), doc_id, key (a digest of the text), bands, shingles and their number."""
    names = ["row", "doc_id", "key", "bands", "shingles", "size"]
    borders = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part, data, offsets in texts_of(batches, "text"):
            for k in range(0, part.num_rows, SKETCHED):
                some = part.slice(k, SKETCHED)
                n, at = some.num_rows, offsets[k : k + SKETCHED + 1]
                strips, of = text_strips(data[at[0] : at[-1]], at - at[0])
                bands = band_keys(signatures(strips, of, n, BANDS * BAND_ROWS), BAND_ROWS)
                sizes = np.bincount(of, minlength=n)
                small = np.sort((of.astype(np.uint64) << np.uint64(32)) | (strips >> np.uint64(32))).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), some.column(0), some.column(1), pa.ListArray.from_arrays(borders(np.full(n, BANDS)), bands.reshape(-1).view(np.int64)), pa.ListArray.from_arrays(borders(sizes), small), pa.array(sizes)], names
                )
                row += n

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(text)).alias("key"), text.alias("text")).mapInArrow(
        rows, "row long, doc_id long, key binary, bands array<long>, shingles array<int>, size long"
    )


def shingles_of(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """text, shingles and size of some texts. Only their numbers travel, as most texts share no bucket."""
    return sketches.select(F.col("row").alias("text"), "shingles", "size").join(small_side(texts.select("text"), SENT_TEXTS), "text")


def similar(pairs: DataFrame, shingles: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of texts that are similar enough; shingles: text, shingles, size."""
    sizes = [shingles.select(F.col("text").alias(x), F.col("size").alias(f"{x}_size")) for x in "ab"]
    close = pairs.join(sizes[0], "a").join(sizes[1], "b").filter(F.least("a_size", "b_size") >= least * F.greatest("a_size", "b_size"))
    left, right = (shingles.select(F.col("text").alias(x), F.col("shingles").alias(y)) for x, y in (("a", "x"), ("b", "y")))
    both = close.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(common >= least * (F.col("a_size") + F.col("b_size") - common)).select("a", "b")


def compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the asking texts and the others of one block, one for each pair of classes."""
    table = table.combine_chunks()
    asks = table["asks"].to_numpy(zero_copy_only=False)
    labels, texts, sizes = (table[c].to_numpy() for c in ("label", "text", "size"))
    flat = table["shingles"].combine_chunks()
    flat = (flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat).flatten().to_numpy()
    _, ids, times = np.unique(flat, return_inverse=True, return_counts=True)
    of, shared = np.repeat(np.arange(len(sizes)), sizes), times[ids] > 1
    of, ids = of[shared], np.unique(ids[shared], return_inverse=True)[1]
    order = np.argsort(ids, kind="stable")
    of, ids = of[order], ids[order]
    common, width = np.zeros((len(sizes), len(sizes)), np.float32), 4096
    for k in range(0, int(ids[-1]) + 1 if len(ids) else 0, width):
        a, b = np.searchsorted(ids, [k, k + width])
        has = np.zeros((len(sizes), width), np.float32)
        has[of[a:b], ids[a:b] - k] = 1
        common += has @ has.T
    close = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    left, right = np.nonzero(close & asks[:, None] & ~asks[None, :] & (labels[:, None] != labels[None, :]))
    classes = np.sort(np.stack([labels[left], labels[right]]), axis=0)
    first = np.unique(classes, axis=1, return_index=True)[1] if len(left) else left
    return pa.table({"a": pa.array(texts[left[first]], pa.int64()), "b": pa.array(texts[right[first]], pa.int64())})


def search_blocks(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links (a, b) between texts of one bucket and different classes; members: band, text, label, size.

    All texts outside the largest class of their bucket ask all texts of the bucket whose length is near theirs.
    """
    counts = members.groupBy("band", "label").count()
    largest = counts.groupBy("band").agg(F.max(F.struct("count", "label")).alias("m")).select("band", F.col("m.label").alias("largest"))
    # Similar texts differ by one length class at most.
    members = members.join(largest, "band").withColumn("length", F.floor(F.log("size") / np.log(1 / SIMILARITY)).cast("long"))
    near = F.explode(F.array(*(F.col("length") + d for d in (-1, 0, 1))))
    asking = members.filter("label <> largest").withColumn("length", near).withColumn("asks", F.lit(True))
    both = asking.unionByName(members.withColumn("asks", F.lit(False)))
    n = lambda asks: F.count(F.when(F.col("asks") == asks, 1))
    room = F.greatest(F.lit(1.0), F.least(F.lit(BLOCK_TEXTS), BLOCK_SHINGLES / F.max("size")))
    blocks = both.groupBy("band", "length").agg(F.ceil(n(True) / room).alias("n_asking"), F.ceil(n(False) / room).alias("n_asked")).filter("n_asking > 0 AND n_asked > 0")
    placed = both.join(blocks, ["band", "length"])
    own, other = F.when(F.col("asks"), F.col("n_asking")).otherwise(F.col("n_asked")), F.when(F.col("asks"), F.col("n_asked")).otherwise(F.col("n_asking"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("text"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
    pair = F.when(F.col("asks"), F.struct(F.col("own").alias("i"), F.col("other").alias("j"))).otherwise(F.struct(F.col("other").alias("i"), F.col("own").alias("j")))
    rows = placed.select("band", "length", pair.alias("pair"), "asks", "text", "label").join(shingles, "text")
    return rows.groupBy("band", "length", "pair").applyInArrow(compare_blocks, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches: (key, label). Labels flow along links and skip ahead each pass."""
    shared_dir(links.sparkSession)
    ways = links.union(links.select("b", "a")).toDF("key", "to").checkpoint()
    labels = ways.groupBy("key").agg(F.min("to").alias("label")).select("key", F.least("key", "label").alias("label")).checkpoint()
    while True:
        near = ways.join(labels.withColumnRenamed("key", "to"), "to").groupBy("key").agg(F.min("label").alias("near"))
        step = labels.join(near, "key").select("key", "label", F.least("label", "near").alias("near"))
        ahead = step.select(F.col("key").alias("near"), F.col("near").alias("far"))
        new = step.join(ahead, "near").select("key", "label", F.least("near", "far").alias("new")).checkpoint()
        labels = new.select("key", F.col("new").alias("label"))
        if new.filter("label <> new").isEmpty():
            return labels


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of docs: doc_id and class_id, the smallest doc_id of its class."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs), "sketches")
    texts = stored(sketches.filter("size > 0").groupBy("key").agg(F.min("row").alias("text"), F.min("doc_id").alias("first")), "texts")
    bands = sketches.select(F.col("row").alias("text"), "bands").join(texts.select("text"), "text").select("text", F.explode(F.array_distinct("bands")).alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stored(bands.join(full, "band"), "buckets")
    central = buckets.groupBy("text").agg(F.sum("n").alias("weight"))
    shingles = stored(shingles_of(central, sketches), "shingles")
    leaders = buckets.join(central, "text").groupBy("band").agg(F.max(F.struct("weight", "text")).alias("leader")).select("band", F.col("leader.text").alias("leader"))
    met = stored(buckets.join(leaders, "band").filter("text <> leader").select("band", "text", "leader"), "met")
    pairs = met.select(F.least("text", "leader").alias("a"), F.greatest("text", "leader").alias("b")).distinct()
    links = stored(similar(pairs, shingles), "links")
    labels = components(links)
    # Only texts that their leader didn't join to one class can hold further links.
    members = met.join(labels.withColumnRenamed("key", "text"), "text", "left").select("band", "text", F.coalesce("label", "text").alias("label"))
    apart = members.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y").select("band")
    left = stored(members.join(apart, "band").join(shingles.select("text", "size"), "text"), "apart")
    more = stored(search_blocks(left, shingles), "more_links")
    if not more.isEmpty():
        labels = components(links.union(more))
    classes = texts.join(labels.withColumnRenamed("key", "text"), "text", "left").select("key", "first", F.coalesce("label", "text").alias("label"))
    firsts = classes.groupBy("label").agg(F.min("first").alias("class_id"))
    by_text = classes.select("key", "label").join(firsts, "label").select("key", "class_id")
    found = sketches.select("doc_id", "key", "size").join(by_text, "key", "left")
    return found.select("doc_id", F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return find_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
