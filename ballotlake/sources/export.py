"""Publishing tables: JSON records for the reporting interface and JDBC tables.

Each export is written to a new ``export=<id>`` folder below the export root
and never over an earlier one; readers take the latest export, so a rewrite
replaces what consumers see without deleting files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ballotlake.sources.store import new_load_id

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(df: DataFrame, root: str, export_id: str | None = None) -> str:
    """Write ``df`` as JSON records, null fields kept, below ``root``; returns the folder."""
    path = f"{root.rstrip('/')}/export={export_id or new_load_id()}"
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
    return path


def read_latest_export(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The records of the most recent export below ``root``."""
    full = StructType(list(schema.fields) + [StructField("export", StringType())])
    df = spark.read.schema(full).options(**JSON_OPTIONS).json(root)
    latest = df.agg(F.max("export")).first()[0]
    return df.filter(F.col("export") == latest).drop("export")


def export_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    partitions: int = 10, batch_size: int = 1000,
) -> None:
    """Append ``df`` to a relational table over JDBC with bounded parallel connections."""
    (
        df.repartition(partitions)
        .write.mode("append")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(partitions))
        .jdbc(url, table, properties=properties or {})
    )
