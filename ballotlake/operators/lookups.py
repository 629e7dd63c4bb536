"""Keyed lookups asked of whole probe tables: membership, candidates, rounds, roles.

A probe names a deployment and optionally a round (null: the current one, the
highest round of the deployment). All lookups are left joins on the round or
on the round and wallet; an unknown round gives UNKNOWN_ROUND and nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.addresses import canon
from ballotlake.operators.rounds import ROUND_KEY
from ballotlake.session import small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY

STATUS_DEFAULT_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def resolve_probes(probes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Probes with their round resolved and a status of OK or UNKNOWN_ROUND."""
    p = probes.withColumn("contract_address", canon(F.col("contract_address"))).withColumn(
        "wallet", canon(F.col("wallet"))
    )
    current = small_side(
        rounds.groupBy(*DEPLOYMENT_KEY).agg(F.max("round_id").alias("_current"))
    )
    p = p.join(current, DEPLOYMENT_KEY, "left").withColumn(
        "round_id", F.coalesce(F.col("round_id"), F.col("_current"))
    ).drop("_current")
    known = rounds.select(*ROUND_KEY, "state", "start_time", "end_time", "candidate_count").withColumn(
        "_known", F.lit(True)
    )
    p = p.join(known, ROUND_KEY, "left")
    return p.withColumn(
        "status", F.when(F.col("_known").isNull(), "UNKNOWN_ROUND").otherwise("OK")
    )


def with_wallet_facts(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``registered`` and ``voted`` (null for UNKNOWN_ROUND, false for no wallet)."""
    f = facts.select(*ROUND_KEY, "wallet", "first_registered", "first_voted")
    j = resolved.join(f, ROUND_KEY + ["wallet"], "left")
    ok = F.col("status") == "OK"
    return j.withColumn(
        "registered", F.when(ok, F.col("first_registered").isNotNull())
    ).withColumn("voted", F.when(ok, F.col("first_voted").isNotNull()))


def is_registered(resolved_facts: DataFrame) -> DataFrame:
    return resolved_facts.select(
        "probe_id", "round_id", "status", F.col("registered").alias("is_registered")
    )


def has_voted(resolved_facts: DataFrame) -> DataFrame:
    return resolved_facts.select("probe_id", "round_id", "status", F.col("voted").alias("has_voted"))


def lookup_candidates(resolved: DataFrame, tally: DataFrame) -> DataFrame:
    """The probed candidate of the round, or (0, '', '', 0) for an unknown id."""
    t = tally.select(
        *ROUND_KEY, "candidate_id",
        F.col("name").alias("_name"), F.col("image").alias("_image"),
        F.col("vote_count").alias("_votes"), F.lit(True).alias("_found"),
    )
    j = resolved.join(t, ROUND_KEY + ["candidate_id"], "left")
    ok = F.col("status") == "OK"
    found = ok & F.col("_found").isNotNull()

    def pick(value: F.Column, empty: F.Column) -> F.Column:
        return F.when(found, value).when(ok, empty)

    return j.select(
        "probe_id", "round_id", "status",
        pick(F.col("candidate_id"), F.lit(0).cast("bigint")).alias("candidate_id"),
        pick(F.col("_name"), F.lit("")).alias("name"),
        pick(F.col("_image"), F.lit("")).alias("image"),
        pick(F.col("_votes"), F.lit(0).cast("bigint")).alias("vote_count"),
    )


def lookup_rounds(resolved: DataFrame) -> DataFrame:
    ok = F.col("status") == "OK"
    return resolved.select(
        "probe_id", "round_id", "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("state", "start_time", "end_time", "candidate_count")],
    )


def voter_status(resolved_facts: DataFrame, deployments: DataFrame, as_of=STATUS_DEFAULT_AS_OF) -> DataFrame:
    """Role of each visiting wallet and whether it may view results and vote at ``as_of``."""
    admins = small_side(deployments.select(*DEPLOYMENT_KEY, F.col("admin_address").alias("_admin")))
    j = resolved_facts.join(admins, DEPLOYMENT_KEY, "left")
    wallet = F.col("wallet")
    is_admin = F.coalesce(wallet == F.col("_admin"), F.lit(False))
    role = F.when(wallet.isNull(), "guest").when(is_admin, "admin").otherwise("voter")
    ok = F.col("status") == "OK"
    whitelisted = F.when(ok, F.coalesce(F.col("registered"), F.lit(False)) & wallet.isNotNull())
    voted = F.when(ok, F.coalesce(F.col("voted"), F.lit(False)) & wallet.isNotNull())
    in_time = F.coalesce(F.lit(as_of).cast("timestamp") <= F.col("end_time"), F.lit(False))
    can_vote = whitelisted & ~voted & (F.col("state") == "Voting") & in_time
    return j.select(
        "probe_id", "round_id", "status", role.alias("role"),
        whitelisted.alias("whitelisted"), voted.alias("voted"),
        F.when(ok, whitelisted | is_admin).alias("can_view"),
        F.when(ok, can_vote).alias("can_vote"),
    )
