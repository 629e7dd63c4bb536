"""Result and summary jobs over one folder of input tables.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns the result DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions import clock
from ballotlake.functions.addresses import short_address

from ballotlake.operators import results, rounds
from ballotlake.operators.warehouse import vote_rows
from ballotlake.plans.context import ElectionLog


def run_tally(spark: SparkSession, root: str) -> DataFrame:
    """Votes per candidate of every round, zeros included."""
    return ElectionLog(spark, root).tally


def run_winner(spark: SparkSession, root: str) -> DataFrame:
    """The contract's single leader of every round, or nobody yet."""
    log = ElectionLog(spark, root)
    return results.winner(log.rounds, log.tally)


def run_co_winners(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate tied for the top count of its round."""
    return results.co_winners(ElectionLog(spark, root).tally)


def run_candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return rounds.candidate_counts(log.rounds, log.tally)


def run_candidate_lists(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return results.candidate_lists(log.rounds, log.tally)


def run_final_results(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return results.final_results(log.rounds, log.tally)


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return results.leaderboard(log.rounds, log.tally)


def run_round_results(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return results.round_results(log.rounds, log.tally)


def run_build_rounds(spark: SparkSession, root: str) -> DataFrame:
    return ElectionLog(spark, root).rounds


def run_current_rounds(spark: SparkSession, root: str) -> DataFrame:
    return rounds.current_rounds(ElectionLog(spark, root).rounds)


def election_summary_of(log: ElectionLog) -> DataFrame:
    return results.election_summary(log.rounds, log.candidates, log.votes, log.registrations)


def run_election_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per round: state, times and counts of candidates, voters and whitelisted wallets."""
    return election_summary_of(ElectionLog(spark, root))


def run_turnout_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How turnout grew hour by hour in every round."""
    log = ElectionLog(spark, root)
    return results.turnout_by_hour(log.rounds, vote_rows(log.attached), log.registrations)


def run_recent_elections(spark: SparkSession, root: str) -> DataFrame:
    """Election summaries newest first."""
    return results.recent_elections(election_summary_of(ElectionLog(spark, root)))


STATUS_BOARD_AS_OF = dt.datetime(2026, 9, 20, 12, tzinfo=dt.timezone.utc)


def status_board(rounds_df: DataFrame, as_of: dt.datetime = STATUS_BOARD_AS_OF) -> DataFrame:
    """Each round's status line at ``as_of``: active flag, countdown and short admin."""
    left = clock.seconds_left(F.col("end_time"), F.lit(as_of).cast("timestamp"))
    r = rounds_df.withColumn("left_s", left)
    ls = F.col("left_s")
    return r.select(
        "chain_id", "contract_address", "round_id", "state",
        ls.cast("bigint").alias("left_s"),
        ((F.col("state") == "Voting") & F.coalesce(ls > 0, F.lit(False))).alias("is_active"),
        clock.countdown(ls).alias("countdown"),
        clock.hms(ls).alias("hms"),
        short_address(F.col("admin_address")).alias("short_admin"),
    )


def run_status_board(spark: SparkSession, root: str, as_of: dt.datetime = STATUS_BOARD_AS_OF) -> DataFrame:
    return status_board(ElectionLog(spark, root).rounds, as_of)
