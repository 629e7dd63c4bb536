"""Jobs over the history of rounds: their states, leads, certified results and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators import audit, certification, legacy, quality, results
from ballotlake.operators.rounds import ROUND_KEY
from ballotlake.plans.audit_jobs import CallAudit
from ballotlake.plans.context import ElectionLog
from ballotlake.plans.results_jobs import election_summary_of
from ballotlake.session import configure, materialize, new_run_dir, small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY, LOG_POSITION, decode_logs, event_log
from ballotlake.sources.ranges import cursors
from ballotlake.sources.store import Warehouse
from ballotlake.sources.tables import Tables
from ballotlake.streaming.jobs import ConfirmedLoader


def run_round_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of each deployment's history in which one round was in one state."""
    ends = [F.col(f"{end}_pos.{column}").alias(f"{end}_{short}") for end in ("from", "to")
            for column, short in (("block_number", "block"), ("tx_index", "tx"), ("log_index", "log"))]
    return ElectionLog(spark, root).intervals.filter("round_id IS NOT NULL").select(*ROUND_KEY, "state", *ends)


def run_lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """When the lead changed hands in every round."""
    log = ElectionLog(spark, root)
    return certification.lead_changes(log.candidates, log.attached)


def certify(log: CallAudit, folder: str) -> DataFrame:
    """Certify every ended round; the votes and transactions that speak against one are written below ``folder``."""
    attached = log.attached
    completeness = audit.log_completeness(log.judged, audit.register_batches(log.judged, attached), log.voting_events)
    findings = {
        "invalid_votes": certification.invalid_votes(attached),
        "broken_transactions": certification.broken_transactions(completeness, log.judged),
    }
    for name, rows in findings.items():
        rows.write.parquet(f"{folder}/{name}")
        findings[name] = log.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    snapshots = log.tables.snapshots
    return certification.certify_rounds(
        election_summary_of(log), results.winner(log.rounds, log.tally), findings["invalid_votes"],
        findings["broken_transactions"], quality.reconcile_tallies(snapshots, log.votes), snapshots,
    )


def run_certify_rounds(spark: SparkSession, root: str) -> DataFrame:
    return certify(CallAudit(spark, root), new_run_dir(spark, "certify_rounds"))


def run_legacy_results(spark: SparkSession, root: str) -> DataFrame:
    """Votes and winner of every single-election contract."""
    t = ElectionLog(spark, root).tables
    return legacy.legacy_results(t.calls, legacy.audit_legacy_calls(t.calls, t.deployments))


def run_store_candidate_images(spark: SparkSession, root: str) -> DataFrame:
    """Write candidates with short image references, and the long images once each."""
    folder = new_run_dir(spark, "candidate_images")
    candidates, images = quality.split_images(ElectionLog(spark, root).tally)
    candidates.write.parquet(f"{folder}/candidates")
    images.write.parquet(f"{folder}/images")
    stored = spark.read.schema(candidates.schema).parquet(f"{folder}/candidates")
    return stored.select(*results.TALLY_KEY, "image_length", "is_moved", F.col("image").alias("image_ref"))


def arrived_events(tables: Tables) -> DataFrame:
    """Events up to their deployment's cursor, with ``is_late``: first fetched after the cursor was written."""
    cursor = small_side(cursors(tables.sync_state).select(*DEPLOYMENT_KEY, "last_scanned_block", "updated_at"))
    first = tables.raw_logs.groupBy(*LOG_POSITION).agg(F.min("fetched_at").alias("_arrived"))
    events = event_log(decode_logs(tables.raw_logs, tables.deployments)).join(cursor, DEPLOYMENT_KEY)
    return events.filter("block_number <= last_scanned_block").join(first, LOG_POSITION).withColumn(
        "is_late", F.coalesce(F.col("_arrived") > F.col("updated_at"), F.lit(False))
    ).drop("last_scanned_block", "updated_at", "_arrived")


def backfill(loader: ConfirmedLoader, events: DataFrame) -> DataFrame:
    """Load the ``events`` of voting deployments that the warehouse lacks, and return them.

    A late lifecycle event can move stored votes to another round, so all rows of the deployments
    concerned are written anew. Cursors stay as they are; without missing events nothing is written.
    """
    known = loader.store.read("released")
    events = events.join(small_side(loader.only.select(*DEPLOYMENT_KEY)), DEPLOYMENT_KEY, "left_semi")
    missing = materialize(events if known is None else events.join(known.select(*LOG_POSITION), LOG_POSITION, "left_anti"))
    if not missing.isEmpty():
        loader.load(missing)
    return missing


def stored_results(store: Warehouse) -> DataFrame:
    """State, voters, votes and winner of every round in the warehouse."""
    rounds = store.table("rounds").select(*ROUND_KEY, "state")
    out = rounds.join(results.winner(rounds, store.table("candidates")).select(*ROUND_KEY, F.col("winner_id").alias("winner")), ROUND_KEY)
    for name in ("whitelist", "votes"):
        out = out.join(store.table(name).groupBy(*ROUND_KEY).agg(F.count("*").alias(name)), ROUND_KEY, "left")
    return materialize(out.fillna(0, ["whitelist", "votes"]))


def backfill_late_events(tables: Tables, store: Warehouse) -> DataFrame:
    """Load what arrived in time, then what arrived behind the cursor, and compare every round."""
    loader, events = ConfirmedLoader(tables, store), materialize(arrived_events(tables))
    backfill(loader, events.filter("NOT is_late").drop("is_late"))
    before = stored_results(store)
    late = backfill(loader, events.filter("is_late").drop("is_late"))
    after = stored_results(store)
    moved = store.table("event_log").join(late.select(*LOG_POSITION), LOG_POSITION, "left_semi")
    counts = moved.groupBy(*ROUND_KEY).agg(F.count("*").alias("late_events"))
    pairs = [F.col(f"{side[0]}.{value}").alias(f"{value}_{side}")
             for value in ("state", "whitelist", "votes", "winner") for side in ("before", "after")]
    both = after.alias("a").join(before.alias("b"), ROUND_KEY, "left").select(*ROUND_KEY, *pairs)
    return both.join(counts, ROUND_KEY, "left").select(
        *ROUND_KEY, F.coalesce("late_events", F.lit(0)).cast("bigint").alias("late_events"), *both.columns[3:]
    )


def run_backfill_late_events(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return backfill_late_events(Tables(spark, root), Warehouse(spark, new_run_dir(spark, "backfill")))
