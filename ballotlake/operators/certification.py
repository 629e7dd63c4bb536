"""How a round's lead changed while votes came in, and whether its result can be certified.

A round's votes may be a large part of all rows, so no window covers a whole round. Running values are
taken inside stretches of blocks; what the earlier stretches add is joined on, one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.operators.asof import BUCKET_BLOCKS, POSITION_COLUMNS, position
from ballotlake.operators.audit import CALL_KEY, round_facts, wallet_facts
from ballotlake.operators.ordering import with_earlier
from ballotlake.operators.results import TALLY_KEY
from ballotlake.operators.rounds import ROUND_KEY
from ballotlake.session import materialize, small_side


def _inside(key: list[str], last: int = Window.currentRow) -> Window:
    return Window.partitionBy(*key, "_stretch").orderBy(*POSITION_COLUMNS).rowsBetween(Window.unboundedPreceding, last)


def lead_changes(candidates: DataFrame, attached: DataFrame, stretch_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """The votes after which another candidate leads their round, numbered from 1.

    A voter counts once per candidate, at the first vote for it; votes for unknown candidates don't count.
    Ties go to the lowest candidate id. Counts only grow, so the leader after a vote is the candidate with
    the highest count reached so far: a running maximum.
    """
    votes = attached.filter((F.col("event_name") == "VoteCast") & F.col("round_id").isNotNull())
    votes = votes.join(small_side(candidates.select(*TALLY_KEY)), TALLY_KEY, "left_semi")
    first = votes.groupBy(*TALLY_KEY, "voter").agg(F.min(F.struct(*POSITION_COLUMNS, "block_time")).alias("v"))
    cast = materialize(first.select(*TALLY_KEY, "v.*", F.floor(F.col("v.block_number") / stretch_blocks).alias("_stretch")))

    counted = with_earlier(cast, TALLY_KEY, F.sum, F.lit(1), "_votes_before")
    count = F.coalesce("_votes_before", F.lit(0)) + F.count("*").over(_inside(TALLY_KEY))
    scored = counted.withColumn("_score", F.struct(count.alias("votes"), (-F.col("candidate_id")).alias("minus_id")))
    scored = with_earlier(scored, ROUND_KEY, F.max, F.col("_score"), "_top_before")
    led = scored.select(
        *ROUND_KEY, *POSITION_COLUMNS, "block_time", "_stretch",
        F.greatest("_top_before", F.max("_score").over(_inside(ROUND_KEY))).alias("_top"),
        F.greatest("_top_before", F.max("_score").over(_inside(ROUND_KEY, -1))).alias("_last"),
    )
    changed = materialize(led.filter(~F.col("_top.minus_id").eqNullSafe(F.col("_last.minus_id"))))

    numbered = with_earlier(changed, ROUND_KEY, F.sum, F.lit(1), "_changes_before").select(
        *ROUND_KEY, (F.coalesce("_changes_before", F.lit(0)) + F.count("*").over(_inside(ROUND_KEY))).alias("change_no"),
        *POSITION_COLUMNS, F.col("block_time").alias("changed_at"), (-F.col("_top.minus_id")).alias("candidate_id"),
        F.col("_top.votes").alias("leader_votes"), (-F.col("_last.minus_id")).alias("previous_id"),
    )
    return numbered.join(candidates.select(*TALLY_KEY, "name"), TALLY_KEY).select(
        *ROUND_KEY, "change_no", *POSITION_COLUMNS, "changed_at", F.col("candidate_id").alias("leader_id"),
        F.col("name").alias("leader_name"), "leader_votes", "previous_id",
    )


def invalid_votes(attached: DataFrame) -> DataFrame:
    """VoteCast events that the contract can't have accepted, each with the first ``reason`` that applies.

    Relayed votes are checked like all others. Only events before a vote speak for it.
    """
    name = F.col("event_name")
    votes = attached.filter((name == "VoteCast") & F.col("round_id").isNotNull()).select(
        *ROUND_KEY, *POSITION_COLUMNS, "tx_hash", "block_time", "state", F.col("voter").alias("wallet"), "candidate_id",
        position().alias("_pos"),
    )
    added = attached.filter((name == "CandidateAdded") & F.col("round_id").isNotNull()).groupBy(*TALLY_KEY).agg(
        F.min(position()).alias("_added")
    )
    checked = (
        votes.join(wallet_facts(attached), [*ROUND_KEY, "wallet"], "left")
        .join(small_side(added), TALLY_KEY, "left")
        .join(small_side(round_facts(attached).select(*ROUND_KEY, "deadline")), ROUND_KEY, "left")
    )

    def earlier(first: str) -> F.Column:
        return F.coalesce(F.col(first) < F.col("_pos"), F.lit(False))

    reason = (
        F.when(~F.col("state").eqNullSafe("Voting"), "WRONG_STATE")
        .when(~earlier("first_registered"), "NOT_WHITELISTED")
        .when(earlier("first_voted"), "ALREADY_VOTED")
        .when(F.col("block_time") > F.col("deadline"), "PAST_DEADLINE")
        .when(~earlier("_added"), "BAD_CANDIDATE")
    )
    return checked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *ROUND_KEY, *POSITION_COLUMNS, "tx_hash", F.col("wallet").alias("voter"), "candidate_id", "reason"
    )


def broken_transactions(completeness: DataFrame, judged: DataFrame) -> DataFrame:
    """Transactions of a round with missing or unexpected events; ``judged`` knows the round of each call."""
    broken = completeness.filter(F.col("status").isin("MISSING", "UNEXPECTED"))
    return broken.join(judged.select(*CALL_KEY, "contract_address", "round_id"), CALL_KEY).filter("round_id IS NOT NULL")


def certify_rounds(
    summary: DataFrame, winners: DataFrame, invalid: DataFrame, broken: DataFrame, counters: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Every ended round with its winner and whether three checks bear the result out.

    ``counters`` compares the contract's counters with counted votes. A round that ``snapshots`` never read
    has no such check: it isn't certified (null) even when the other two pass.
    """
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*ROUND_KEY).agg(F.count("*").alias(name))

    read = snapshots.select("chain_id", F.lower("contract_address").alias("contract_address"), "round_id", F.lit(True).alias("_read")).distinct()
    none = F.lit(0).cast("bigint")
    out = (
        summary.filter("state = 'Ended'").select(*ROUND_KEY, "vote_count").join(winners, ROUND_KEY, "left")
        .join(count(invalid, "_invalid"), ROUND_KEY, "left")
        .join(count(broken, "_broken"), ROUND_KEY, "left")
        .join(count(counters.filter("NOT matches"), "_gaps"), ROUND_KEY, "left")
        .join(read, ROUND_KEY, "left")
        .select(
            *ROUND_KEY, "winner_id", "winner_name", "winner_votes", "vote_count",
            F.coalesce("_invalid", none).alias("invalid_votes"), F.coalesce("_broken", none).alias("broken_transactions"),
            F.when(F.col("_read"), F.coalesce("_gaps", none)).alias("counter_gaps"),
        )
    )
    return out.withColumn("certified", F.expr("invalid_votes = 0 AND broken_transactions = 0 AND counter_gaps = 0"))
