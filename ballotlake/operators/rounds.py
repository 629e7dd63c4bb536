"""Folding lifecycle events into election rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.asof import position
from ballotlake.session import small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY

ROUND_KEY = ["chain_id", "contract_address", "round_id"]

ROUND_COLUMNS = [
    "election_id", "chain_id", "contract_address", "round_id", "admin_address", "state",
    "created_at", "start_time", "end_time", "ended_at", "candidate_count",
]


def election_id(chain: F.Column, contract: F.Column, round_id: F.Column) -> F.Column:
    """Stable text id of a round: chain, contract and round joined by ':'."""
    return F.when(
        round_id.isNotNull(), F.concat_ws(":", chain.cast("string"), contract, round_id.cast("string"))
    )


def build_rounds(attached: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per round that has an ElectionCreated in the event log.

    ``attached`` is the event log with rounds from ``attach_round``. A round is
    Ended once it has an ElectionEnded, else Voting once started, else Created;
    it stays Voting past its deadline until the admin ends it.
    """
    name = F.col("event_name")
    pos = position()

    def first_of(kind: str, col: str) -> F.Column:
        return F.min_by(F.col(col), F.when(name == kind, pos))

    rounds = (
        attached.filter(F.col("round_id").isNotNull())
        .groupBy(*ROUND_KEY)
        .agg(
            F.count_if(name == "ElectionCreated").alias("_created"),
            F.count_if(name == "ElectionStarted").alias("_started"),
            F.count_if(name == "ElectionEnded").alias("_ended"),
            F.count_if(name == "CandidateAdded").alias("candidate_count"),
            first_of("ElectionCreated", "created_at").alias("created_at"),
            first_of("ElectionStarted", "start_time").alias("start_time"),
            first_of("ElectionStarted", "end_time").alias("end_time"),
            first_of("ElectionEnded", "ended_at").alias("ended_at"),
        )
        .filter(F.col("_created") > 0)
    )
    admins = small_side(deployments.select(*DEPLOYMENT_KEY, "admin_address"))
    state = (
        F.when(F.col("_ended") > 0, "Ended").when(F.col("_started") > 0, "Voting").otherwise("Created")
    )
    return rounds.join(admins, DEPLOYMENT_KEY, "left").select(
        election_id(F.col("chain_id"), F.col("contract_address"), F.col("round_id")).alias("election_id"),
        "chain_id", "contract_address", "round_id", "admin_address",
        state.alias("state"),
        "created_at", "start_time", "end_time", "ended_at",
        F.col("candidate_count").cast("bigint").alias("candidate_count"),
    )


def current_rounds(rounds: DataFrame) -> DataFrame:
    """The highest round of each deployment with its state, times and candidate count."""
    latest = rounds.groupBy(*DEPLOYMENT_KEY).agg(
        F.max_by(
            F.struct("round_id", "state", "start_time", "end_time", "candidate_count"),
            F.col("round_id"),
        ).alias("r")
    )
    return latest.select(*DEPLOYMENT_KEY, "r.*")


def candidate_counts(rounds: DataFrame, tally: DataFrame) -> DataFrame:
    """Candidates of every round in the tally; 0 for a round with none yet."""
    counts = tally.groupBy(*ROUND_KEY).agg(F.count("*").alias("candidate_count"))
    return rounds.select(*ROUND_KEY).join(counts, ROUND_KEY, "left").select(
        *ROUND_KEY, F.coalesce("candidate_count", F.lit(0)).cast("bigint").alias("candidate_count")
    )
