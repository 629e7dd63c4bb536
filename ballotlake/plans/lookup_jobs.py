"""Lookup, intake and legacy-contract jobs over one folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ballotlake.operators import intake, legacy, lookups
from ballotlake.operators.audit import wallet_facts
from ballotlake.plans.context import ElectionLog


def _resolved_facts(log: ElectionLog) -> DataFrame:
    resolved = lookups.resolve_probes(log.tables.probes, log.rounds)
    return lookups.with_wallet_facts(resolved, wallet_facts(log.attached))


def run_is_registered(spark: SparkSession, root: str) -> DataFrame:
    return lookups.is_registered(_resolved_facts(ElectionLog(spark, root)))


def run_has_voted(spark: SparkSession, root: str) -> DataFrame:
    return lookups.has_voted(_resolved_facts(ElectionLog(spark, root)))


def run_lookup_candidates(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return lookups.lookup_candidates(lookups.resolve_probes(log.tables.probes, log.rounds), log.tally)


def run_lookup_rounds(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return lookups.lookup_rounds(lookups.resolve_probes(log.tables.probes, log.rounds))


def run_voter_status(
    spark: SparkSession, root: str, as_of: dt.datetime = lookups.STATUS_DEFAULT_AS_OF
) -> DataFrame:
    log = ElectionLog(spark, root)
    return lookups.voter_status(_resolved_facts(log), log.deployments, as_of)


def run_audit_legacy_calls(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return legacy.audit_legacy_calls(log.tables.calls, log.tables.deployments)


def run_deployment_registry(spark: SparkSession, root: str) -> DataFrame:
    return legacy.deployment_registry(ElectionLog(spark, root).tables.creations)


def run_import_whitelists(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return intake.import_whitelists(log.tables.uploads, log.registrations)


def run_clean_candidate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return intake.clean_candidate_submissions(ElectionLog(spark, root).tables.submissions)


def run_clean_image_urls(spark: SparkSession, root: str) -> DataFrame:
    return intake.clean_image_urls(ElectionLog(spark, root).tables.submissions)


def run_resolve_durations(spark: SparkSession, root: str) -> DataFrame:
    return intake.resolve_durations(ElectionLog(spark, root).tables.requests)


def run_audit_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    return intake.audit_contract_changes(ElectionLog(spark, root).tables.observations)


def run_classify_addresses(spark: SparkSession, root: str) -> DataFrame:
    return intake.classify_addresses(ElectionLog(spark, root).tables.calls)


def run_normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    return intake.normalize_keys(ElectionLog(spark, root).tables.calls)


def run_decode_round_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return intake.decode_round_snapshots(ElectionLog(spark, root).tables.snapshots)
