"""Warehouse merges without MERGE: upserts, replacements and keyed appends.

Every operator is a pure function from the stored table and the new rows to
the table after the load. Appends only add keys absent from the target, so a
replayed range, or a rerun after a failed write, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.payloads import pack_payload
from ballotlake.operators.asof import position
from ballotlake.operators.rounds import ROUND_COLUMNS, ROUND_KEY, election_id
from ballotlake.session import small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY

EVENT_LOG_KEY = ["chain_id", "block_number", "tx_hash", "log_index"]

CANDIDATE_COLUMNS = ["chain_id", "contract_address", "round_id", "candidate_id", "name", "image", "vote_count"]
WHITELIST_COLUMNS = ["chain_id", "contract_address", "round_id", "wallet", "registered_by", "registered_at"]
VOTE_COLUMNS = [
    "chain_id", "contract_address", "round_id", "voter", "candidate_id", "tx_hash", "block_number",
    "voted_at",
]
EVENT_LOG_COLUMNS = [
    "chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash", "block_time",
    "round_id", "event_name", "payload_json", "ingested_at",
]
SYNC_STATE_COLUMNS = ["chain_id", "contract_address", "last_scanned_block", "advanced", "updated_at"]


def up_to_cursor(rows: DataFrame, cursors: DataFrame) -> DataFrame:
    """Rows at or below their deployment's last scanned block (none without a cursor)."""
    cur = small_side(cursors.select(*DEPLOYMENT_KEY, F.col("last_scanned_block").alias("_cursor")))
    return rows.join(cur, DEPLOYMENT_KEY, "inner").filter(
        F.col("block_number") <= F.col("_cursor")
    ).drop("_cursor")


def in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows inside their deployment's non-empty pending range."""
    live = small_side(
        ranges.filter(~F.col("is_empty")).select(*DEPLOYMENT_KEY, "from_block", "to_block")
    )
    return rows.join(live, DEPLOYMENT_KEY, "inner").filter(
        F.col("block_number").between(F.col("from_block"), F.col("to_block"))
    ).drop("from_block", "to_block")


def round_updates(latest_snapshots: DataFrame, voting_deployments: DataFrame) -> DataFrame:
    """One rounds update per voting deployment from its latest snapshot."""
    from ballotlake.operators.intake import decode_round_snapshots

    keys = small_side(voting_deployments.select(*DEPLOYMENT_KEY))
    s = decode_round_snapshots(latest_snapshots.join(keys, DEPLOYMENT_KEY, "left_semi"))
    return s.select(
        *ROUND_KEY, "admin_address", "state",
        F.lit(None).cast("timestamp").alias("start_time"),
        F.col("deadline").alias("end_time"),
    )


def upsert_rounds(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Matched rounds take the update's admin, state, start and end (nulls too); new ones are inserted."""
    u = updates.select(
        *ROUND_KEY,
        *[F.col(c).alias("_u_" + c) for c in ("admin_address", "state", "start_time", "end_time")],
        F.lit(True).alias("_has_update"),
    )
    t = target.withColumn("_has_target", F.lit(True))
    j = t.join(u, ROUND_KEY, "full")
    upd = F.col("_has_update").isNotNull()
    tgt = F.col("_has_target").isNotNull()

    def merged(c: str) -> F.Column:
        return F.when(upd, F.col("_u_" + c)).otherwise(F.col(c))

    return j.select(
        F.when(tgt, F.col("election_id"))
        .otherwise(election_id(F.col("chain_id"), F.col("contract_address"), F.col("round_id")))
        .alias("election_id"),
        *ROUND_KEY,
        merged("admin_address").alias("admin_address"),
        merged("state").alias("state"),
        F.col("created_at"),
        merged("start_time").alias("start_time"),
        merged("end_time").alias("end_time"),
        F.col("ended_at"),
        F.when(tgt, F.col("candidate_count")).otherwise(F.lit(0)).cast("bigint").alias("candidate_count"),
    ).select(*ROUND_COLUMNS)


def candidates_table(candidates: DataFrame, votes: DataFrame) -> DataFrame:
    """Stored candidates: the first addition per id with its counted votes."""
    from ballotlake.operators.results import tally

    return tally(candidates, votes).select(*CANDIDATE_COLUMNS)


def replace_candidates(target: DataFrame, snapshot_rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Rounds in ``scope`` hold exactly their snapshot's candidates; others keep theirs."""
    keep = target.join(small_side(scope.select(*ROUND_KEY).distinct()), ROUND_KEY, "left_anti")
    return keep.select(*CANDIDATE_COLUMNS).unionByName(snapshot_rows.select(*CANDIDATE_COLUMNS))


def _first_by_position(rows: DataFrame, key: list[str]) -> DataFrame:
    cols = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.min_by(F.struct(*cols), position()).alias("r")).select(*key, "r.*")


def whitelist_rows(registrations: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per (round, wallet): its first VoterRegistered, registered by the admin."""
    admins = small_side(deployments.select(*DEPLOYMENT_KEY, F.col("admin_address").alias("registered_by")))
    first = _first_by_position(
        registrations.select(*ROUND_KEY, "wallet", "block_number", "tx_index", "log_index", "block_time"),
        ROUND_KEY + ["wallet"],
    )
    return first.join(admins, DEPLOYMENT_KEY, "left").select(
        *ROUND_KEY, "wallet", "registered_by", F.col("block_time").alias("registered_at"),
        "block_number", "tx_index", "log_index",
    )


def vote_rows(attached: DataFrame) -> DataFrame:
    """One row per (round, voter): its first VoteCast."""
    votes = attached.filter((F.col("event_name") == "VoteCast") & F.col("round_id").isNotNull()).select(
        *ROUND_KEY, "voter", "candidate_id", "tx_hash", "block_number", "tx_index", "log_index",
        F.col("block_time").alias("voted_at"),
    )
    return _first_by_position(votes, ROUND_KEY + ["voter"])


def append_keyed(target: DataFrame, new_rows: DataFrame, key: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(added, result)``: the first new row of each key absent from the target, and target + added."""
    fresh = _first_by_position(new_rows, key).join(target.select(*key), key, "left_anti")
    added = fresh.select(*columns)
    return added, target.select(*columns).unionByName(added)


def event_log_rows(attached: DataFrame, ingested_at: F.Column | None = None) -> DataFrame:
    """Audit-log rows of the event log with their packed payload."""
    at = ingested_at if ingested_at is not None else F.current_timestamp()
    return attached.select(
        "chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash", "block_time",
        "round_id", "event_name",
        pack_payload(F.col("event_name"), F.col("voter"), F.col("candidate_id")).alias("payload_json"),
        at.alias("ingested_at"),
    )


def append_event_log(target: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each (chain, block, tx, log index) once; a missing log index counts as 0."""
    fix = F.coalesce(F.col("log_index"), F.lit(0)).cast("int")
    new_rows = new_rows.withColumn("log_index", fix).dropDuplicates(EVENT_LOG_KEY)
    fresh = new_rows.join(target.select(*EVENT_LOG_KEY), EVENT_LOG_KEY, "left_anti")
    added = fresh.select(*EVENT_LOG_COLUMNS)
    return added, target.select(*EVENT_LOG_COLUMNS).unionByName(added)


def advance_cursors(sync_state: DataFrame, ranges: DataFrame, updated_at: F.Column | None = None) -> DataFrame:
    """Cursor per deployment after the load: forward only, unchanged on an empty range."""
    at = updated_at if updated_at is not None else F.current_timestamp()
    old = sync_state.select(*DEPLOYMENT_KEY, F.col("last_scanned_block").alias("_old"))
    live = ranges.filter(~F.col("is_empty")).select(*DEPLOYMENT_KEY, F.col("to_block").alias("_to"))
    j = old.join(live, DEPLOYMENT_KEY, "full")
    new = F.when(F.col("_to").isNotNull(), F.greatest(F.col("_old"), F.col("_to"))).otherwise(F.col("_old"))
    return j.select(
        *DEPLOYMENT_KEY,
        new.alias("last_scanned_block"),
        (F.col("_old").isNull() | (new != F.col("_old"))).alias("advanced"),
        at.alias("updated_at"),
    )


def purge_rounds(tables: dict[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Tables without the doomed rounds; the event log and cursors are untouched."""
    keys = small_side(doomed.select(*ROUND_KEY).distinct())
    out = dict(tables)
    for name in ("rounds", "candidates", "whitelist", "votes"):
        out[name] = tables[name].join(keys, ROUND_KEY, "left_anti")
    return out


def audit_trail(attached: DataFrame) -> DataFrame:
    """Registrations and votes in one envelope, findable by transaction hash."""
    rows = attached.filter(F.col("event_name").isin("VoterRegistered", "VoteCast"))
    return rows.select(
        "chain_id", "contract_address", "block_number", "log_index", "tx_hash", "block_time",
        "round_id", "event_name", F.col("voter").alias("wallet"),
        F.when(F.col("event_name") == "VoteCast", F.col("candidate_id")).alias("candidate_id"),
    )
