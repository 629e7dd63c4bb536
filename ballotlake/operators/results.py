"""Tallies, winners, rankings and summaries of election rounds.

Counts are aggregated on their own keys before any join, so a popular
candidate is absorbed by partial aggregation and the summary never builds the
candidates x votes x whitelist product that a join-then-count would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.operators.asof import position
from ballotlake.operators.ordering import number_rows
from ballotlake.operators.rounds import ROUND_KEY

NOBODY = "Chua co ai"  # the contract's winner name for a round without votes ("nobody yet")

TALLY_KEY = ROUND_KEY + ["candidate_id"]


def round_candidates(attached: DataFrame) -> DataFrame:
    """Candidates of each round: the first CandidateAdded by position per id."""
    return (
        attached.filter((F.col("event_name") == "CandidateAdded") & F.col("round_id").isNotNull())
        .groupBy(*TALLY_KEY)
        .agg(F.min_by(F.struct("name", "image"), position()).alias("c"))
        .select(*TALLY_KEY, "c.name", "c.image")
    )


def round_votes(attached: DataFrame) -> DataFrame:
    """VoteCast rows with a round, relayed votes included: R, voter, candidate_id."""
    return attached.filter(
        (F.col("event_name") == "VoteCast") & F.col("round_id").isNotNull()
    ).select(*ROUND_KEY, "voter", "candidate_id", *[c for c in ("block_number", "tx_index", "log_index")])


def tally(candidates: DataFrame, votes: DataFrame) -> DataFrame:
    """Distinct voters per candidate of every round, zero for candidates without votes."""
    counts = votes.groupBy(*TALLY_KEY).agg(F.count_distinct("voter").alias("vote_count"))
    return candidates.join(counts, TALLY_KEY, "left").select(
        *TALLY_KEY, "name", "image",
        F.coalesce("vote_count", F.lit(0)).cast("bigint").alias("vote_count"),
    )


def winner(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """The contract's single leader per round: most votes, ties to the lowest id."""
    leaders = (
        tally_df.filter(F.col("vote_count") > 0)
        .groupBy(*ROUND_KEY)
        .agg(
            F.max_by(
                F.struct("candidate_id", "name", "vote_count"),
                F.struct(F.col("vote_count"), -F.col("candidate_id")),
            ).alias("w")
        )
    )
    return rounds.select(*ROUND_KEY).join(leaders, ROUND_KEY, "left").select(
        *ROUND_KEY,
        F.col("w.candidate_id").alias("winner_id"),
        F.coalesce(F.col("w.name"), F.lit(NOBODY)).alias("winner_name"),
        F.coalesce(F.col("w.vote_count"), F.lit(0)).cast("bigint").alias("winner_votes"),
    )


def _round_max(tally_df: DataFrame) -> DataFrame:
    return tally_df.groupBy(*ROUND_KEY).agg(F.max("vote_count").alias("_top"))


def co_winners(tally_df: DataFrame) -> DataFrame:
    """Every candidate tied for the top count of its round, when that count is above 0."""
    tops = _round_max(tally_df).filter(F.col("_top") > 0)
    tied = tally_df.join(tops, ROUND_KEY, "inner").filter(F.col("vote_count") == F.col("_top"))
    n = tied.groupBy(*ROUND_KEY).agg(F.count("*").alias("n_tied"))
    return tied.join(n, ROUND_KEY).select(
        *TALLY_KEY, "name", "vote_count", F.col("n_tied").cast("bigint").alias("n_tied")
    )


def candidate_lists(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """Candidates of each round as one id-ordered array; empty for a round with none."""
    lists = tally_df.groupBy(*ROUND_KEY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("candidate_id").alias("id"), "name", "image",
                    F.col("vote_count").alias("voteCount"),
                )
            )
        ).alias("candidates")
    )
    empty = F.array().cast("array<struct<id:bigint,name:string,image:string,voteCount:bigint>>")
    return rounds.select(*ROUND_KEY).join(lists, ROUND_KEY, "left").select(
        *ROUND_KEY, F.coalesce("candidates", empty).alias("candidates")
    )


def _ended(rounds: DataFrame) -> DataFrame:
    return rounds.filter(F.col("state") == "Ended").select(*ROUND_KEY)


def final_results(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """The tally of Ended rounds only, with ``position`` = rank of the id in its round."""
    w = Window.partitionBy(*ROUND_KEY).orderBy("candidate_id")
    return tally_df.join(_ended(rounds), ROUND_KEY, "left_semi").select(
        *ROUND_KEY,
        F.row_number().over(w).alias("position"),
        "candidate_id", "name", "vote_count",
    )


def ranked(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """Tally rows with ``rank`` (votes descending, then id) and round facts for the results page."""
    w = Window.partitionBy(*ROUND_KEY).orderBy(F.desc("vote_count"), F.asc("candidate_id"))
    tops = _round_max(tally_df)
    states = rounds.select(*ROUND_KEY, "state")
    leaders = winner(rounds, tally_df).select(*ROUND_KEY, "winner_id")
    return (
        tally_df.withColumn("rank", F.row_number().over(w))
        .join(tops, ROUND_KEY, "left")
        .join(states, ROUND_KEY, "left")
        .join(leaders, ROUND_KEY, "left")
        .select(
            *TALLY_KEY, "name", "vote_count", "rank",
            F.coalesce(F.col("candidate_id") == F.col("winner_id"), F.lit(False)).alias("is_winner"),
            ((F.col("vote_count") == F.col("_top")) & (F.col("_top") > 0)).alias("is_co_winner"),
            F.coalesce(F.col("state") == "Ended", F.lit(False)).alias("is_final"),
        )
    )


def leaderboard(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """Candidates ranked by votes, ties in id order, marked final once the round ended."""
    w = Window.partitionBy(*ROUND_KEY).orderBy(F.desc("vote_count"), F.asc("candidate_id"))
    states = rounds.select(*ROUND_KEY, "state")
    return tally_df.join(states, ROUND_KEY, "left").select(
        *ROUND_KEY,
        F.row_number().over(w).alias("position"),
        "candidate_id", "name", "vote_count",
        F.coalesce(F.col("state") == "Ended", F.lit(False)).alias("is_final"),
    )


def round_results(rounds: DataFrame, tally_df: DataFrame) -> DataFrame:
    """Results page: rank, the contract's single winner and the client's co-winners."""
    return ranked(rounds, tally_df).select(
        *TALLY_KEY, "name", "vote_count", "rank", "is_winner", "is_co_winner", "is_final"
    )


def election_summary(
    rounds: DataFrame, candidates: DataFrame, voters: DataFrame, whitelist: DataFrame
) -> DataFrame:
    """Per round: state, times and counts of candidates, voters and whitelisted wallets.

    Each child is counted on the round key first and then left-joined, so empty
    rounds show zeros and no cross product is built.
    """
    def count_of(df: DataFrame, item: str, alias: str) -> DataFrame:
        return df.groupBy(*ROUND_KEY).agg(F.count_distinct(item).alias(alias))

    c = count_of(candidates, "candidate_id", "candidate_count")
    v = count_of(voters, "voter", "vote_count")
    w = count_of(whitelist, "wallet", "whitelist_count")
    zero = F.lit(0).cast("bigint")
    return (
        rounds.select("election_id", *ROUND_KEY, "state", "start_time", "end_time", "created_at")
        .join(c, ROUND_KEY, "left")
        .join(v, ROUND_KEY, "left")
        .join(w, ROUND_KEY, "left")
        .select(
            "election_id", "contract_address", "chain_id", "round_id", "state",
            "start_time", "end_time",
            F.coalesce(F.col("candidate_count").cast("bigint"), zero).alias("candidate_count"),
            F.coalesce(F.col("vote_count").cast("bigint"), zero).alias("vote_count"),
            F.coalesce(F.col("whitelist_count").cast("bigint"), zero).alias("whitelist_count"),
            "created_at",
        )
    )


def turnout_by_hour(rounds: DataFrame, votes: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Votes of every hour since a round started, and their running share of its whitelist.

    ``votes`` has one row per voter with ``voted_at``. Hours without votes are filled in up to the
    last vote; a round without a start or without votes has no rows.
    """
    start = F.unix_seconds("start_time")
    hour = F.greatest(F.lit(0), F.floor((F.unix_seconds("voted_at") - start) / 3600)).cast("bigint")
    starts = rounds.filter(F.col("start_time").isNotNull()).select(*ROUND_KEY, "start_time")
    counts = votes.join(starts, ROUND_KEY).groupBy(*ROUND_KEY, "start_time", hour.alias("hour_no")).agg(F.count("*").alias("votes"))
    hours = counts.groupBy(*ROUND_KEY, "start_time").agg(F.max("hour_no").alias("last"))
    hours = hours.select(*ROUND_KEY, "start_time", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("hour_no"))
    voters = whitelist.groupBy(*ROUND_KEY).agg(F.count_distinct("wallet").alias("_wallets"))
    so_far = F.sum("votes").over(Window.partitionBy(*ROUND_KEY).orderBy("hour_no"))  # one row per hour
    filled = hours.join(counts.drop("start_time"), [*ROUND_KEY, "hour_no"], "left").withColumn("votes", F.coalesce("votes", F.lit(0)).cast("bigint"))
    return filled.withColumn("votes_so_far", so_far).join(voters, ROUND_KEY, "left").select(
        *ROUND_KEY, "hour_no", F.timestamp_seconds(start + 3600 * F.col("hour_no")).alias("hour_start"), "votes", "votes_so_far",
        (F.col("votes_so_far") / F.col("_wallets")).alias("turnout"),
    )


def recent_elections(summary: DataFrame) -> DataFrame:
    """Summaries newest first with a gapless ``position``; ties by chain, contract, round."""
    order = [
        F.desc_nulls_last("created_at"), F.asc("chain_id"), F.asc("contract_address"),
        F.asc("round_id"),
    ]
    return number_rows(summary, order, "position")
