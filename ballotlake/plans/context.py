"""Derived frames shared by the jobs of one input folder.

``ElectionLog`` wires the readers and operators together lazily: each property
is a DataFrame plan, built on first use and reused by later properties, so a
job that needs the tally and the rounds decodes and attributes the log once
per plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.abi import EVENT_TOPICS
from ballotlake.operators import results, rounds
from ballotlake.operators.asof import attach_round, round_intervals
from ballotlake.session import configure, materialize, small_side
from ballotlake.sources.logs import (
    DEPLOYMENT_KEY, decode_logs, event_log, known_deployments, voting_deployments,
)
from ballotlake.sources.tables import Tables


class ElectionLog:
    """The event log of one folder of input tables, with rounds attributed."""

    def __init__(self, spark: SparkSession, root: str, **frames: DataFrame):
        self.spark = configure(spark)
        self.root = root
        self.tables = Tables(spark, root, **frames)

    @cached_property
    def deployments(self) -> DataFrame:
        return known_deployments(self.tables.deployments)

    @cached_property
    def voting_deployments(self) -> DataFrame:
        return voting_deployments(self.tables.deployments)

    @cached_property
    def decoded(self) -> DataFrame:
        return decode_logs(self.tables.raw_logs, self.tables.deployments)

    @cached_property
    def events(self) -> DataFrame:
        """OK event-log rows of every known deployment; other events are dropped before decoding."""
        voting = F.lower(F.get("topics", F.lit(0))).isin(*EVENT_TOPICS.values())
        return event_log(decode_logs(self.tables.raw_logs.filter(voting), self.tables.deployments))

    @cached_property
    def voting_events(self) -> DataFrame:
        """OK event-log rows of multi-round voting deployments, without names and images.

        Materialized once into the shared checkpoint folder, so the decoding
        runs a single time per job however many reports read the log.
        """
        return materialize(self._of_voting_deployments(self.events.drop("name", "image")))

    def _of_voting_deployments(self, events: DataFrame) -> DataFrame:
        return events.join(small_side(self.voting_deployments.select(*DEPLOYMENT_KEY)), DEPLOYMENT_KEY, "left_semi")

    @cached_property
    def intervals(self) -> DataFrame:
        return round_intervals(self.voting_events)

    @cached_property
    def candidate_events(self) -> DataFrame:
        """CandidateAdded rows with their round, name and image; only their logs are decoded."""
        added = F.lower(F.get("topics", F.lit(0))) == EVENT_TOPICS["CandidateAdded"]
        rows = event_log(decode_logs(self.tables.raw_logs.filter(added), self.tables.deployments))
        return attach_round(self._of_voting_deployments(rows), self.voting_events, intervals=self.intervals)

    @cached_property
    def attached(self) -> DataFrame:
        """Voting events with the round and state in force at each position."""
        return attach_round(self.voting_events, self.voting_events, intervals=self.intervals)

    @cached_property
    def rounds(self) -> DataFrame:
        return rounds.build_rounds(self.attached, self.deployments)

    @cached_property
    def candidates(self) -> DataFrame:
        return results.round_candidates(self.candidate_events)

    @cached_property
    def votes(self) -> DataFrame:
        return results.round_votes(self.attached)

    @cached_property
    def registrations(self) -> DataFrame:
        """VoterRegistered rows with a round: R, wallet, position."""
        return self.attached.filter(
            (F.col("event_name") == "VoterRegistered") & F.col("round_id").isNotNull()
        ).select(
            *rounds.ROUND_KEY, F.col("voter").alias("wallet"),
            "block_number", "tx_index", "log_index", "block_time",
        )

    @cached_property
    def tally(self) -> DataFrame:
        return results.tally(self.candidates, self.votes)
