"""Candidate image files turned into data URLs, typed by their leading bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target size of an image data URL, in characters.
IMAGE_TARGET_CHARS = 180_000

# Leading bytes (hex) of the image formats the client accepts, and their types.
IMAGE_SIGNATURES = [
    ("89504E470D0A1A0A", "image/png"),
    ("FFD8FF", "image/jpeg"),
    ("474946383761", "image/gif"),
    ("474946383961", "image/gif"),
    ("424D", "image/bmp"),
]


def _mime(content: F.Column) -> F.Column:
    head = F.hex(F.substring(content, 1, 16))
    expr = F.when(head.startswith("52494646") & (F.substring(head, 17, 8) == "57454250"), "image/webp")
    for magic, mime in IMAGE_SIGNATURES:
        expr = expr.when(head.startswith(magic), mime)
    return expr


def images_to_data_urls(files: DataFrame) -> DataFrame:
    """``files`` has path and content: returns path, mime, data_url, size and status."""
    mime = _mime(F.col("content"))
    b64 = F.regexp_replace(F.base64("content"), "[\\r\\n]", "")
    f = files.withColumn("mime", mime)
    url = F.when(F.col("mime").isNotNull(), F.concat(F.lit("data:"), F.col("mime"), F.lit(";base64,"), b64))
    f = f.withColumn("data_url", url)
    n = F.length("data_url")
    status = (
        F.when(F.col("mime").isNull(), "NOT_AN_IMAGE")
        .when(n > IMAGE_TARGET_CHARS, "OVER_TARGET")
        .otherwise("OK")
    )
    return f.select(
        "path", "mime", "data_url", n.cast("bigint").alias("n_chars"),
        F.octet_length("content").cast("bigint").alias("n_bytes"), status.alias("status"),
    )


def load_candidate_images(spark: SparkSession, path: str) -> DataFrame:
    """Read image files below ``path`` and turn them into data URLs."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return images_to_data_urls(files)
