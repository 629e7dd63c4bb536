"""Prepares documents for training: filter, deduplicate, decontaminate, mask personal data, encode.

Each stage reads what the one before it kept and writes Parquet below the shared folder, so a
failed run loses one stage at most. All stages but the last return the columns of documents and a
key of each row, because a doc_id can be missing or stand for several texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm import benchmark_templates, kneser_ney, near_duplicates, pii_skip_chain, sentence_pieces
from ballotlake.llm.pieces import token_folder
from ballotlake.session import materialize, new_run_dir, small_side

#: The column that tells rows apart, whatever their doc_id.
ROW = "row_key"


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, stored so that every later read sees the same keys."""
    if ROW in docs.columns:
        return docs
    folder = new_run_dir(spark, "keyed_documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    return docs.join(small_side(materialize(rejected.select(ROW))), ROW, "left_anti").select(docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    docs = keyed(spark, docs)
    return without(docs, kneser_ney.classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ROW).filter("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each class; one without a doc_id only if no other has any."""
    docs = keyed(spark, docs)
    classes = near_duplicates.find_duplicates(docs.withColumn("doc_id", F.col(ROW))).withColumnRenamed("doc_id", ROW)
    members = materialize(classes.join(docs.select(ROW, "doc_id"), ROW))
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return without(docs, members.join(first.select(F.col(f"first.{ROW}").alias(ROW)), ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    docs = keyed(spark, docs)
    leaks = benchmark_templates.find_leaks(docs.withColumn("doc_id", F.col(ROW)), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, leaks.select(F.col("doc_id").alias(ROW)).distinct())


def masked(text: Column, spans: Column) -> Column:
    """The text with <KIND> in place of each span; of overlapping spans, the first covers what it can."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    part = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    step = lambda done, x: F.when(x["start"] < done["at"], F.struct(done["out"].alias("out"), F.greatest(done["at"], x["end"]).alias("at"))).otherwise(
        F.struct(F.concat(done["out"], part(done["at"], x["start"]), F.lit("<"), F.upper(x["kind"]), F.lit(">")).alias("out"), x["end"].alias("at"))
    )
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], part(done["at"], F.length(text).cast("long"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars follows the new text."""
    found = pii_skip_chain.find_personal_data(docs, pii_skip_chain.fit(docs), docs.columns)
    clean = F.size("spans") == 0
    out = found.withColumn("text", F.when(clean, F.col("text")).otherwise(masked(F.col("text"), F.col("spans"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(clean, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the SentencePiece ids of every document, with a check that they decode to its text."""
    return sentence_pieces.encode(docs, f"{token_folder()}/piece_bpe_32k.model")


STAGES = [
    ("quality classifier", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
