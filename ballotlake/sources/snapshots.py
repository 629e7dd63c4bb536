"""Contract state read through getters: latest snapshots and their candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.addresses import canon
from ballotlake.sources.logs import DEPLOYMENT_KEY

SNAPSHOT_CANDIDATE_COLUMNS = [
    "chain_id", "contract_address", "round_id", "read_block", "position", "candidate_id",
    "name", "image", "vote_count",
]


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each deployment's snapshot with the highest read_block (lower-case keys)."""
    s = snapshots.withColumn("contract_address", canon(F.col("contract_address")))
    cols = [c for c in s.columns if c not in DEPLOYMENT_KEY]
    latest = s.groupBy(*DEPLOYMENT_KEY).agg(
        F.max_by(F.struct(*cols), F.col("read_block")).alias("s")
    )
    return latest.select(*DEPLOYMENT_KEY, "s.*")


def load_candidate_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per array element, with defaults: id -> position, empty name -> 'Candidate i'."""
    s = snapshots.withColumn("contract_address", canon(F.col("contract_address")))
    rows = s.select(
        "chain_id", "contract_address", "round_id", "read_block",
        F.posexplode("candidates").alias("_i", "c"),
    )
    i = (F.col("_i") + 1).cast("int")
    name = F.col("c.name")
    return rows.select(
        "chain_id", "contract_address", "round_id", "read_block",
        i.alias("position"),
        F.coalesce(F.col("c.id"), i.cast("bigint")).alias("candidate_id"),
        F.when(name.isNull() | (name == ""), F.concat(F.lit("Candidate "), i.cast("string")))
        .otherwise(name).alias("name"),
        F.coalesce(F.col("c.image"), F.lit("")).alias("image"),
        F.coalesce(F.col("c.voteCount"), F.lit(0)).cast("bigint").alias("vote_count"),
    )


def first_per_candidate(snapshot_rows: DataFrame) -> DataFrame:
    """Keep the first array position of a repeated candidate id within one snapshot."""
    key = ["chain_id", "contract_address", "read_block", "candidate_id"]
    cols = [c for c in snapshot_rows.columns if c not in key]
    return snapshot_rows.groupBy(*key).agg(
        F.min_by(F.struct(*cols), F.col("position")).alias("r")
    ).select(*key, "r.*").select(*SNAPSHOT_CANDIDATE_COLUMNS)
