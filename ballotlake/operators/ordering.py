"""Gapless global numbering without moving every row into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.session import materialize

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[F.Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` following ``order`` (which must be a total order).

    The rows are range-partitioned and sorted, numbered within each partition,
    and shifted by the running row count of the partitions before them. Only
    one row per partition (its count) ever meets in a single task.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name), *df.columns
    )


def with_earlier(
    rows: DataFrame, key: list[str], combine: Callable[[F.Column], F.Column], value: F.Column, name: str
) -> DataFrame:
    """Add ``name``: ``value`` combined over the rows of ``key`` with a lower ``_stretch``; null in the lowest.

    Running values of a large key are taken within its stretches and completed by this, so no task holds the whole key.
    """
    stretches = rows.groupBy(*key, "_stretch").agg(combine(value).alias(name))
    before = Window.partitionBy(*key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(stretches.select(*key, "_stretch", combine(F.col(name)).over(before).alias(name)), [*key, "_stretch"])
