"""Loading the warehouse: incremental sync, full rebuild, exports and purges.

``sync_warehouse`` is one incremental load of every voting deployment: read
the pending block range, quarantine undecodable rows, merge the read state
into rounds and candidates, append new whitelist, vote and audit-log rows,
and write the cursors last. When the warehouse folder is still empty it is
first seeded with the state an earlier load left behind: everything at or
below the stored cursors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.abi import EVENT_TOPICS
from ballotlake.functions.payloads import unpack_payload
from ballotlake.operators import results, rounds as rounds_op, warehouse as wh
from ballotlake.operators.asof import attach_round
from ballotlake.operators.intake import decode_round_snapshots
from ballotlake.plans.context import ElectionLog
from ballotlake.session import materialize, new_run_dir, small_side
from ballotlake.sources.logs import (
    DEPLOYMENT_KEY, LIFECYCLE_EVENTS, LOG_POSITION, decode_logs, event_log, quarantine, scan_logs,
)
from ballotlake.sources.ranges import cursors, log_chunk_plan, logs_of_chunks, pending_ranges
from ballotlake.sources.snapshots import first_per_candidate, latest_snapshots, load_candidate_snapshot
from ballotlake.sources.store import SNAPSHOT_TABLES, Warehouse, in_spans, new_load_id

PURGE_DEFAULT_CUTOFF = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc)

REPORT_COLUMNS = [
    "election_id", "chain_id", "contract_address", "round_id", "state", "candidate_count",
    "from_block", "to_block", "latest_block", "loaded_events",
]


class LoadInputs(ElectionLog):
    """An election log plus the cursors, heads and snapshots of one load.

    The cursors are those of the input folder, or ``sync_state`` when given: a
    later load passes the ones that the warehouse itself holds.
    """

    def __init__(self, spark: SparkSession, root: str, sync_state: DataFrame | None = None, **frames: DataFrame):
        super().__init__(spark, root, **frames)
        self.sync_state = self.tables.sync_state if sync_state is None else sync_state

    @property
    def ranges(self) -> DataFrame:
        t = self.tables
        return pending_ranges(t.deployments, t.heads, self.sync_state)

    @property
    def cursors(self) -> DataFrame:
        return cursors(self.sync_state)

    @cached_property
    def pending_spans(self) -> list[Row]:
        """Lowest and highest pending block of each chain."""
        return self.ranges.filter(~F.col("is_empty")).groupBy("chain_id").agg(
            F.min("from_block").alias("low"), F.max("to_block").alias("high")
        ).collect()  # one row per chain

    @cached_property
    def pending_decoded(self) -> DataFrame:
        """Decoded logs of the pending spans."""
        return decode_logs(self.tables.raw_logs.filter(in_spans(self.pending_spans)), self.tables.deployments)

    @cached_property
    def pending_attached(self) -> DataFrame:
        """Pending voting events with their rounds; of earlier blocks, only lifecycle logs are decoded."""
        topics = [EVENT_TOPICS[name] for name in LIFECYCLE_EVENTS]
        lifecycle = self.tables.raw_logs.filter(F.lower(F.get("topics", F.lit(0))).isin(*topics))
        keys = small_side(self.voting_deployments.select(*DEPLOYMENT_KEY))
        rows = event_log(self.pending_decoded).join(keys, DEPLOYMENT_KEY, "left_semi")
        history = event_log(decode_logs(lifecycle, self.tables.deployments)).join(keys, DEPLOYMENT_KEY, "left_semi")
        return attach_round(materialize(rows), history)

    @property
    def latest_snapshots(self) -> DataFrame:
        return latest_snapshots(self.tables.snapshots)


@dataclass
class LoadResult:
    warehouse: Warehouse
    report: DataFrame


def seed_tables(log: LoadInputs) -> dict[str, DataFrame]:
    """The warehouse as an earlier load left it: the event log up to each cursor."""
    att, added = (wh.up_to_cursor(rows, log.cursors) for rows in (log.attached, log.candidate_events))
    regs = att.filter((F.col("event_name") == "VoterRegistered") & F.col("round_id").isNotNull()).select(
        *rounds_op.ROUND_KEY, F.col("voter").alias("wallet"), "block_number", "tx_index", "log_index",
        "block_time",
    )
    return {
        "rounds": rounds_op.build_rounds(att, log.deployments),
        "candidates": wh.candidates_table(results.round_candidates(added), results.round_votes(att)),
        "whitelist": wh.whitelist_rows(regs, log.deployments).select(*wh.WHITELIST_COLUMNS),
        "votes": wh.vote_rows(att).select(*wh.VOTE_COLUMNS),
        "event_log": wh.event_log_rows(att).dropDuplicates(wh.EVENT_LOG_KEY).select(*wh.EVENT_LOG_COLUMNS),
    }


def full_tables(log: ElectionLog) -> dict[str, DataFrame]:
    """All warehouse tables rebuilt from the whole event log."""
    att = log.attached
    return {
        "rounds": log.rounds,
        "candidates": wh.candidates_table(log.candidates, log.votes),
        "whitelist": wh.whitelist_rows(log.registrations, log.deployments).select(*wh.WHITELIST_COLUMNS),
        "votes": wh.vote_rows(att).select(*wh.VOTE_COLUMNS),
        "event_log": wh.event_log_rows(att).dropDuplicates(wh.EVENT_LOG_KEY).select(*wh.EVENT_LOG_COLUMNS),
    }


def seed_if_empty(store: Warehouse, log: LoadInputs, load_id: str) -> None:
    """Fill each table that an unfinished first load hasn't reached; a finished load has cursors.

    Without cursors there was no earlier load, so there is nothing to fill in.
    """
    if store.read("sync_state") is not None or log.cursors.isEmpty():
        return
    seed = seed_tables(log)
    for name in ("rounds", "candidates", "whitelist", "votes", "event_log"):
        if store.read(name) is None:
            if name in SNAPSHOT_TABLES:
                store.write_snapshot(name, seed[name], load_id)
            else:
                store.append(name, seed[name])


def sync_warehouse(log: LoadInputs, store: Warehouse, load_id: str | None = None) -> LoadResult:
    """One incremental load into ``store``; the cursor is written last."""
    load_id = load_id or new_load_id()
    seed_if_empty(store, log, load_id)
    ranges = log.ranges
    # 1. Rows that fail decoding are kept aside with their reason.
    bad = wh.in_ranges(quarantine(log.pending_decoded), ranges)
    store.append("quarantine", bad.join(store.table("quarantine").select(*LOG_POSITION), LOG_POSITION, "left_anti"))
    # 2. Round state read from the contracts.
    updates = wh.round_updates(log.latest_snapshots, log.voting_deployments)
    store.write_snapshot("rounds", wh.upsert_rounds(store.table("rounds"), updates), load_id)
    # 3. Candidates of every snapshotted round are replaced by the snapshot's.
    snap = first_per_candidate(load_candidate_snapshot(
        log.latest_snapshots.join(small_side(log.voting_deployments.select(*DEPLOYMENT_KEY)), DEPLOYMENT_KEY,
                                  "left_semi")
    ))
    scope = updates.select(*rounds_op.ROUND_KEY)
    store.write_snapshot(
        "candidates", wh.replace_candidates(store.table("candidates"), snap, scope), load_id
    )
    # 4. New registrations, votes and audit-log rows of the pending ranges.
    new = wh.in_ranges(log.pending_attached, ranges)
    regs = new.filter((F.col("event_name") == "VoterRegistered") & F.col("round_id").isNotNull()).select(
        *rounds_op.ROUND_KEY, F.col("voter").alias("wallet"), "block_number", "tx_index", "log_index",
        "block_time",
    )
    for name, rows, key, cols in (
        ("whitelist", wh.whitelist_rows(regs, log.deployments), rounds_op.ROUND_KEY + ["wallet"],
         wh.WHITELIST_COLUMNS),
        ("votes", wh.vote_rows(new), rounds_op.ROUND_KEY + ["voter"], wh.VOTE_COLUMNS),
    ):
        added, _ = wh.append_keyed(store.table(name), rows, key, cols)
        store.append(name, added)
    added, _ = wh.append_event_log(store.table("event_log", log.pending_spans), wh.event_log_rows(new))
    store.append("event_log", added)
    # 5. The cursor moves last, so a failed load is simply run again.
    store.write_snapshot("sync_state", wh.advance_cursors(log.cursors, ranges), load_id)
    return LoadResult(store, load_report(log, ranges))


def load_report(log: LoadInputs, ranges: DataFrame) -> DataFrame:
    """One row per loaded deployment: its read state and how many events the range held."""
    snap = decode_round_snapshots(log.latest_snapshots).select(
        *DEPLOYMENT_KEY, "round_id", "state", F.col("n_candidates").cast("bigint").alias("candidate_count")
    )
    counts = wh.in_ranges(event_log(log.pending_decoded), ranges).groupBy(*DEPLOYMENT_KEY).agg(
        F.count("*").alias("loaded_events")
    )
    r = ranges.join(snap, DEPLOYMENT_KEY, "left").join(counts, DEPLOYMENT_KEY, "left")
    return r.select(
        rounds_op.election_id(F.col("chain_id"), F.col("contract_address"), F.col("round_id")).alias("election_id"),
        "chain_id", "contract_address", "round_id", "state",
        F.coalesce("candidate_count", F.lit(0)).cast("bigint").alias("candidate_count"),
        "from_block", "to_block", "latest_block",
        F.coalesce("loaded_events", F.lit(0)).cast("bigint").alias("loaded_events"),
    )


def rebuild_warehouse(log: ElectionLog, store: Warehouse, load_id: str | None = None) -> DataFrame:
    """Write every table rebuilt from the whole event log; returns the rounds table."""
    load_id = load_id or new_load_id()
    tables = full_tables(log)
    store.append("quarantine", quarantine(log.decoded))
    for name in ("rounds", "candidates"):
        store.write_snapshot(name, tables[name], load_id)
    for name in ("whitelist", "votes", "event_log"):
        store.append(name, tables[name])
    return store.table("rounds").select(*rounds_op.ROUND_COLUMNS)


def _synced(spark: SparkSession, root: str) -> LoadResult:
    log = LoadInputs(spark, root)
    store = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return sync_warehouse(log, store)


def run_sync_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).report


def run_upsert_rounds(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("rounds").select(*rounds_op.ROUND_COLUMNS)


def run_replace_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("candidates").select(*wh.CANDIDATE_COLUMNS)


def run_append_whitelist(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("whitelist").select(*wh.WHITELIST_COLUMNS)


def run_append_votes(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("votes").select(*wh.VOTE_COLUMNS)


def run_append_event_log(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("event_log").select(*wh.EVENT_LOG_COLUMNS)


def run_advance_cursors(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).warehouse.table("sync_state").select(*wh.SYNC_STATE_COLUMNS)


def run_rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    return rebuild_warehouse(log, Warehouse(spark, new_run_dir(spark, "warehouse")))


def _rebuilt(spark: SparkSession, root: str) -> Warehouse:
    store = Warehouse(spark, new_run_dir(spark, "warehouse"))
    rebuild_warehouse(ElectionLog(spark, root), store)
    return store


def run_purge_rounds(spark: SparkSession, root: str, cutoff: dt.datetime = PURGE_DEFAULT_CUTOFF) -> DataFrame:
    """Remove Ended rounds older than ``cutoff`` with their children; report row counts."""
    store = _rebuilt(spark, root)
    names = ["rounds", "candidates", "whitelist", "votes", "event_log"]
    before = {n: store.table(n) for n in names}
    rounds_df = before["rounds"]
    doomed = rounds_df.filter(
        (F.col("state") == "Ended") & (F.col("ended_at") < F.lit(cutoff).cast("timestamp"))
    )
    after = wh.purge_rounds(before, doomed)
    load_id = new_load_id()
    purged = Warehouse(spark, store.path + "-purged-" + load_id)
    for n in ("rounds", "candidates"):
        purged.write_snapshot(n, after[n], load_id)
    for n in ("whitelist", "votes", "event_log"):
        purged.append(n, after[n])
    counts = []
    for n in names:
        b = before[n].count()
        a = purged.table(n).count()
        counts.append((n, b, a, b - a))
    return spark.createDataFrame(
        counts, "table_name STRING, rows_before BIGINT, rows_after BIGINT, rows_removed BIGINT"
    )


def run_find_orphans(spark: SparkSession, root: str) -> DataFrame:
    from ballotlake.operators.quality import find_orphans

    store = _synced(spark, root).warehouse
    return find_orphans({n: store.table(n) for n in ("rounds", "candidates", "whitelist", "votes")})


def run_check_constraints(spark: SparkSession, root: str) -> DataFrame:
    from ballotlake.operators.quality import check_constraints

    store = _rebuilt(spark, root)
    return check_constraints({n: store.table(n) for n in ("rounds", "candidates", "whitelist", "votes", "event_log")})


def run_pending_ranges(spark: SparkSession, root: str) -> DataFrame:
    return LoadInputs(spark, root).ranges


def run_log_chunk_plan(spark: SparkSession, root: str) -> DataFrame:
    return log_chunk_plan(LoadInputs(spark, root).ranges)


def run_extract_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows of all pending ranges, chunk by chunk."""
    log = LoadInputs(spark, root)
    return logs_of_chunks(log.ranges, log.tables.raw_logs)


def run_scan_logs(spark: SparkSession, root: str) -> DataFrame:
    log = LoadInputs(spark, root)
    out = scan_logs(log.events, log.ranges)
    return out.drop("status")


def run_decode_logs(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows of every log position; non-OK rows are also written to a quarantine."""
    log = ElectionLog(spark, root)
    store = Warehouse(spark, new_run_dir(spark, "decode"))
    store.append("quarantine", quarantine(log.decoded))
    return log.decoded


def run_load_candidate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return load_candidate_snapshot(LoadInputs(spark, root).tables.snapshots)


def run_pack_payloads(spark: SparkSession, root: str) -> DataFrame:
    log = ElectionLog(spark, root)
    rows = wh.event_log_rows(log.events.withColumn("round_id", F.lit(None).cast("bigint")))
    return rows.select("chain_id", "block_number", "log_index", "event_name", "payload_json")


def run_unpack_payloads(spark: SparkSession, root: str) -> DataFrame:
    packed = run_pack_payloads(spark, root)
    p = unpack_payload(F.col("payload_json"))
    return packed.select("chain_id", "block_number", "log_index", p["voter"].alias("voter"),
                         p["candidateId"].alias("candidate_id"))


def run_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return wh.audit_trail(ElectionLog(spark, root).attached)


def run_export_summaries(spark: SparkSession, root: str) -> DataFrame:
    from ballotlake.plans.results_jobs import election_summary_of
    from ballotlake.sources.export import export_json, read_latest_export

    path = new_run_dir(spark, "exports")
    summary = election_summary_of(ElectionLog(spark, root))
    export_json(summary, path)
    return read_latest_export(spark, path, summary.schema)


def run_reconcile_tallies(spark: SparkSession, root: str) -> DataFrame:
    from ballotlake.operators.quality import reconcile_tallies

    log = ElectionLog(spark, root)
    return reconcile_tallies(log.tables.snapshots, log.votes)


def run_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    from ballotlake.operators.quality import quarantine_report

    log = LoadInputs(spark, root)
    t = log.tables
    return quarantine_report(t.raw_logs, log.decoded, log.attached, log.cursors, t.heads)
