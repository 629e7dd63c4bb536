"""Single-election legacy contracts: call audits and the factory registry.

A legacy contract has an owner, a fixed deadline and no whitelist or phases.
Its ballots are judged like the voting contract's: a ballot is valid when it
is in time, not the owner's, and names a candidate added before it; the first
valid ballot of a sender is the accepted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.addresses import canon
from ballotlake.operators.asof import position
from ballotlake.operators.audit import CALL_KEY, distinct_calls
from ballotlake.operators.ordering import number_rows
from ballotlake.session import small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY, known_deployments

LEGACY_COLUMNS = [
    "chain_id", "contract_address", "block_number", "tx_index", "method", "sender",
    "candidate_id", "verdict",
]


def audit_legacy_calls(calls: DataFrame, deployments: DataFrame) -> DataFrame:
    """Verdicts of addCandidate and vote calls to legacy contracts."""
    legacy = small_side(
        known_deployments(deployments)
        .filter(F.col("legacy_end_time").isNotNull())
        .select(*DEPLOYMENT_KEY, F.col("admin_address").alias("owner"), "legacy_end_time")
    )
    c = (
        distinct_calls(calls)
        .filter(F.col("method").isin("addCandidate", "vote"))
        .join(legacy, DEPLOYMENT_KEY, "inner")
        .withColumn("_pos", position())
    )
    past = F.col("block_time") >= F.col("legacy_end_time")
    is_owner = F.col("sender") == F.col("owner")

    adds = c.filter(F.col("method") == "addCandidate").withColumn(
        "verdict", F.when(~is_owner, "NOT_ADMIN").when(past, "PAST_DEADLINE").otherwise("ACCEPTED")
    )
    # The k-th accepted addition makes candidate k valid from its position on.
    numbered = adds.filter(F.col("verdict") == "ACCEPTED").select(
        *DEPLOYMENT_KEY,
        F.row_number().over(Window.partitionBy(*DEPLOYMENT_KEY).orderBy("_pos")).cast("bigint")
        .alias("candidate_id"),
        F.col("_pos").alias("_added_at"),
    )
    votes = c.filter(F.col("method") == "vote").join(
        numbered, DEPLOYMENT_KEY + ["candidate_id"], "left"
    )
    cid = F.col("candidate_id")
    bad_candidate = cid.isNull() | ~F.coalesce(F.col("_added_at") < F.col("_pos"), F.lit(False))
    valid = ~past & ~is_owner & ~bad_candidate
    votes = votes.withColumn("_valid", valid)
    first_valid = votes.filter("_valid").groupBy(*DEPLOYMENT_KEY, "sender").agg(
        F.min("_pos").alias("_first_valid")
    )
    votes = votes.join(first_valid, DEPLOYMENT_KEY + ["sender"], "left")
    already = F.coalesce(F.col("_first_valid") < F.col("_pos"), F.lit(False))
    votes = votes.withColumn(
        "verdict",
        F.when(past, "PAST_DEADLINE")
        .when(is_owner, "OWNER_CANNOT_VOTE")
        .when(already, "ALREADY_VOTED")
        .when(bad_candidate, "BAD_CANDIDATE")
        .otherwise("ACCEPTED"),
    )
    return adds.select(*LEGACY_COLUMNS).unionByName(votes.select(*LEGACY_COLUMNS))


def legacy_results(calls: DataFrame, audited: DataFrame) -> DataFrame:
    """Accepted votes of every accepted candidate, and each contract's winner: most votes, ties to the lowest id.

    ``audited`` comes from ``audit_legacy_calls``. Nobody wins a contract without votes.
    """
    accepted = audited.filter("verdict = 'ACCEPTED'")
    named = distinct_calls(calls).select(*CALL_KEY, "name", canon(F.col("candidate_address")).alias("candidate_address"))
    in_order = Window.partitionBy(*DEPLOYMENT_KEY).orderBy("block_number", "tx_index")
    added = accepted.filter("method = 'addCandidate'").join(named, CALL_KEY).select(
        *DEPLOYMENT_KEY, F.row_number().over(in_order).cast("bigint").alias("candidate_id"), "name", "candidate_address"
    )
    counts = accepted.filter("method = 'vote'").groupBy(*DEPLOYMENT_KEY, "candidate_id").agg(F.count("*").alias("vote_count"))
    winners = counts.groupBy(*DEPLOYMENT_KEY).agg(
        F.max_by("candidate_id", F.struct("vote_count", -F.col("candidate_id"))).alias("_winner")
    )
    return added.join(counts, [*DEPLOYMENT_KEY, "candidate_id"], "left").join(winners, DEPLOYMENT_KEY, "left").select(
        *DEPLOYMENT_KEY, "candidate_id", "name", "candidate_address",
        F.coalesce("vote_count", F.lit(0)).cast("bigint").alias("vote_count"),
        F.coalesce(F.col("candidate_id") == F.col("_winner"), F.lit(False)).alias("is_winner"),
    )


def deployment_registry(creations: DataFrame) -> DataFrame:
    """Contracts each factory created, in creation order, with owner and deadline.

    All rows are numbered together over range partitions; an index is the distance from the
    factory's first row, so a factory with very many contracts never lands in one task.
    """
    deadline = F.timestamp_seconds(F.unix_seconds("block_time") + F.col("minutes") * 60)
    c = creations.dropDuplicates().select(
        "chain_id", canon(F.col("factory_address")).alias("factory_address"), "block_number", "tx_index",
        canon(F.col("contract_address")).alias("contract_address"), canon(F.col("sender")).alias("owner"),
        "minutes", deadline.alias("deadline"),
    )
    order = ["chain_id", "factory_address", "block_number", "tx_index", "contract_address"]
    numbered = number_rows(c, [F.col(x) for x in order])
    firsts = numbered.groupBy(F.col("chain_id").alias("_chain"), F.col("factory_address").alias("_factory")).agg(
        F.min("position").alias("_first")
    )
    same = F.col("chain_id").eqNullSafe(F.col("_chain")) & F.col("factory_address").eqNullSafe(F.col("_factory"))
    return numbered.join(firsts, same).select(
        "chain_id", "factory_address", (F.col("position") - F.col("_first")).cast("int").alias("contract_index"),
        "contract_address", "owner", "minutes", "deadline",
    )
