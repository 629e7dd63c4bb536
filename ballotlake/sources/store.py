"""A warehouse folder of Parquet tables, written without deleting anything.

Large tables (whitelist, votes, event_log, quarantine) only grow: each load
appends its new rows as new files. Small tables (rounds, candidates,
sync_state) are written whole by each load into a new ``load=<id>``
partition; readers take the latest load. Nothing is overwritten in place, so
a load that fails half-way leaves every earlier version readable, and a rerun
simply writes a newer version. Versions are numbered, and one counts only once
its commit record is written.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SNAPSHOT_TABLES = ("rounds", "candidates", "sync_state", "held")
APPEND_TABLES = {
    "whitelist": ["chain_id"],
    "votes": ["chain_id"],
    "event_log": ["chain_id", "block_range"],
    "quarantine": ["chain_id", "status"],
    "landing": ["chain_id"],
    "released": ["chain_id"],
    "events": ["chain_id"],
    "announced": ["chain_id"],
    "on_time": ["chain_id"],
}
# Blocks per event_log partition directory.
EVENT_LOG_PARTITION_BLOCKS = 100_000


def new_load_id() -> str:
    """Sortable id of one load: UTC time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


# Lets a search for one transaction skip the row groups without it.
HASH_FILTER = {"parquet.bloom.filter.enabled#tx_hash": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def in_spans(spans: Sequence[Row], column: str = "block_number", width: int = 1) -> F.Column:
    """Whether a row lies in its chain's span (chain_id, low, high); ``column`` may hold the start of ``width`` blocks.

    The bounds are literals, so scans skip the partitions, files and row groups outside of them.
    """
    inside = F.lit(False)
    for s in spans:
        inside |= (F.col("chain_id") == s["chain_id"]) & F.col(column).between(s["low"] // width * width, s["high"])
    return inside


#: Declared columns, so that a table without rows can be read too.
TABLE_SCHEMAS = {
    "rounds": (
        "election_id STRING, chain_id BIGINT, contract_address STRING, round_id BIGINT, admin_address STRING, "
        "state STRING, created_at TIMESTAMP, start_time TIMESTAMP, end_time TIMESTAMP, ended_at TIMESTAMP, "
        "candidate_count BIGINT"
    ),
    "candidates": (
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, candidate_id BIGINT, name STRING, "
        "image STRING, vote_count BIGINT"
    ),
    "whitelist": (
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, wallet STRING, registered_by STRING, "
        "registered_at TIMESTAMP"
    ),
    "votes": (
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, voter STRING, candidate_id BIGINT, "
        "tx_hash STRING, block_number BIGINT, voted_at TIMESTAMP"
    ),
    "event_log": (
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, log_index INT, "
        "tx_hash STRING, block_time TIMESTAMP, round_id BIGINT, event_name STRING, payload_json STRING, "
        "ingested_at TIMESTAMP"
    ),
    "sync_state": (
        "chain_id BIGINT, contract_address STRING, last_scanned_block BIGINT, advanced BOOLEAN, updated_at TIMESTAMP"
    ),
    "quarantine": (
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, log_index INT, "
        "tx_hash STRING, block_time TIMESTAMP, status STRING"
    ),
}


class Warehouse:
    """Tables below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.table_path(name))
        except AnalysisException:
            return None

    def read(self, name: str, spans: Sequence[Row] | None = None) -> DataFrame | None:
        """The current content of ``name``, or None when it was never written; of the block partitions in ``spans`` if given."""
        df = self._read(name)
        if df is None:
            return None
        if spans is not None:
            df = df.filter(in_spans(spans, "block_range", EVENT_LOG_PARTITION_BLOCKS))
        if name in SNAPSHOT_TABLES:
            latest = self._latest(name)
            if latest is None:
                return None
            path = f"{self.table_path(name)}/load={latest}"
            df = self.spark.read.schema(df.drop("load").schema).parquet(path)
        if "block_range" in df.columns:
            df = df.drop("block_range")
        if "load" in df.columns:
            df = self._newest(name, df)
        # Partition folders come back with inferred types; restore the declared ones.
        return df.withColumn("chain_id", F.col("chain_id").cast("bigint"))

    def table(self, name: str, spans: Sequence[Row] | None = None) -> DataFrame:
        """As ``read``, but without rows when ``name`` was never written."""
        df = self.read(name, spans)
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name]) if df is None else df

    def _latest(self, name: str) -> str | None:
        """The newest committed version of a small table."""
        commits = self._read("commits")
        if commits is None:
            return None
        return commits.filter(F.col("name") == name).agg(F.max("load")).first()[0]

    def write_snapshot(self, name: str, df: DataFrame, load_id: str) -> None:
        """Write the whole new content of a small table as its next version, made by ``load_id``."""
        number = int((self._latest(name) or "0").split("-")[0]) + 1
        load = f"{number:09d}-{load_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.table_path(name)}/load={load}")
        commit = self.spark.range(1).select(F.lit(name).alias("name"), F.lit(load).alias("load"))
        commit.coalesce(1).write.mode("append").parquet(self.table_path("commits"))

    def _newest(self, name: str, df: DataFrame) -> DataFrame:
        """The rows that each deployment's latest replacement wrote; none of a replacement without its mark."""
        marks = self._read(f"{name}_marks")
        if marks is None:
            return df.drop("load").limit(0)
        newest = marks.groupBy("chain_id", "contract_address").agg(F.max("load").alias("load"))
        return df.join(newest, ["chain_id", "contract_address", "load"], "left_semi").drop("load")

    def replace(self, name: str, df: DataFrame, deployments: DataFrame) -> None:
        """Put ``df`` in place of all rows that a large table has of ``deployments``; other rows stay as they are.

        Rows are only added. Those of the newest mark of a deployment count, and the mark is written last.
        """
        marks = self._read(f"{name}_marks")
        last = None if marks is None else marks.agg(F.max("load")).first()[0]
        load = F.lit(f"{int((last or '0').split('-')[0]) + 1:09d}-{uuid.uuid4().hex}")
        self.append(name, df.withColumn("load", load))
        deployments.select("chain_id", "contract_address", load.alias("load")).write.mode("append").parquet(self.table_path(f"{name}_marks"))

    def append(self, name: str, df: DataFrame) -> None:
        """Append new rows of a large table, partitioned for pruning."""
        parts = APPEND_TABLES[name]
        if "block_range" in parts:
            df = df.withColumn(
                "block_range",
                (F.floor(F.col("block_number") / EVENT_LOG_PARTITION_BLOCKS) * EVENT_LOG_PARTITION_BLOCKS)
                .cast("bigint"),
            )
        options = HASH_FILTER if name == "event_log" else {}
        df.write.mode("append").options(**options).partitionBy(*parts).parquet(self.table_path(name))
