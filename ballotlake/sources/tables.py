"""Declared schemas of the input tables and a reader that never infers one.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
declared schema keeps the jobs stable when a file carries extra columns and
lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# D = chain and contract; a position is (block_number, tx_index, log_index).
INPUT_SCHEMAS: dict[str, str] = {
    "deployments": (
        "chain_id BIGINT, contract_address STRING, admin_address STRING, "
        "start_block BIGINT, legacy_end_time TIMESTAMP"
    ),
    "heads": "chain_id BIGINT, latest_block BIGINT",
    "sync_state": (
        "chain_id BIGINT, contract_address STRING, last_scanned_block BIGINT, "
        "updated_at TIMESTAMP"
    ),
    "raw_logs": (
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, "
        "log_index INT, tx_hash STRING, block_time TIMESTAMP, topics ARRAY<STRING>, "
        "data STRING, fetched_at TIMESTAMP"
    ),
    "calls": (
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, "
        "log_index INT, tx_hash STRING, block_time TIMESTAMP, sender STRING, method STRING, "
        "voter STRING, voters ARRAY<STRING>, name STRING, image STRING, "
        "candidate_address STRING, candidate_id BIGINT, duration_s BIGINT"
    ),
    "snapshots": (
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, read_block BIGINT, "
        "admin_address STRING, raw_state INT, end_epoch BIGINT, "
        "candidates ARRAY<STRUCT<id: BIGINT, name: STRING, image: STRING, voteCount: BIGINT>>"
    ),
    "probes": (
        "probe_id BIGINT, chain_id BIGINT, contract_address STRING, round_id BIGINT, "
        "wallet STRING, candidate_id BIGINT"
    ),
    "uploads": (
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, upload_id BIGINT, "
        "text STRING"
    ),
    "submissions": (
        "submission_id BIGINT, chain_id BIGINT, contract_address STRING, round_id BIGINT, "
        "state STRING, form_id STRING, name STRING, image_url STRING, file_data_url STRING"
    ),
    "requests": (
        "request_id BIGINT, chain_id BIGINT, contract_address STRING, round_id BIGINT, "
        "minutes STRING"
    ),
    "creations": (
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, "
        "log_index INT, tx_hash STRING, block_time TIMESTAMP, factory_address STRING, "
        "sender STRING, minutes BIGINT"
    ),
    "observations": (
        "observation_id BIGINT, enabled BOOLEAN, locked STRING, configured STRING, "
        "previous ARRAY<STRING>, allow_override BOOLEAN"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "region": "r_regionkey INT, r_name STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, root).raw_logs``.

    Frames given by name stand in for the table of that name.
    """

    def __init__(self, spark: SparkSession, root: str, **frames: DataFrame):
        self.spark = spark
        self.root = root
        vars(self).update(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
