"""Structured Streaming versions of the loads, tallies and ballot audit.

Every stream reads its source with a declared schema and keeps its progress in
a checkpoint folder, so a stopped query resumes where it left off. Work that
needs ordering or round attribution runs in ``foreachBatch`` against stored
tables; each batch first lands its rows, so nothing held back is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ballotlake.operators import audit, results, rounds as rounds_op, warehouse as wh
from ballotlake.operators.asof import BUCKET_BLOCKS, attach_round
from ballotlake.operators.ordering import with_earlier
from ballotlake.plans.context import ElectionLog
from ballotlake.session import configure, materialize, new_run_dir, ship_package, small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY, LOG_POSITION, decode_logs, event_log, voting_deployments
from ballotlake.sources.store import Warehouse, in_spans, new_load_id
from ballotlake.sources.tables import INPUT_SCHEMAS, Tables, table_path

CONFIRMATIONS = 3


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream the files of input table ``name`` with its declared schema.

    A batch takes all files that have arrived since the last one. Every batch compares its rows with stored
    ones, so a backlog cut into a batch for each file would read those again and again.
    """
    path = table_path(root, name)
    folder, leaf = path.rsplit("/", 1)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if leaf.endswith(".parquet") and _is_file(spark, path):
        # A table stored as one file: stream the folder, keeping only that file.
        return reader.option("pathGlobFilter", leaf).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file, on whatever file system Spark finds it."""
    found = spark.read.format("binaryFile").load(path).select("path").first()  # lists, without reading contents
    return found is not None and found["path"].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[1])


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _confirmed(decoded: DataFrame, heads: DataFrame, confirmations: int = CONFIRMATIONS) -> DataFrame:
    head = small_side(heads.dropDuplicates(["chain_id"]).select("chain_id", "latest_block"))
    return decoded.join(head, "chain_id", "inner").filter(
        F.col("block_number") <= F.col("latest_block") - confirmations
    ).drop("latest_block")


def unseen(rows: DataFrame, batch: DataFrame, store: Warehouse, name: str) -> DataFrame:
    """The ``rows`` of a batch whose position table ``name`` lacks; only the table's part in the blocks of the batch is read."""
    stored = store.read(name)
    if stored is None:
        return rows
    spans = batch.groupBy("chain_id").agg(F.min("block_number").alias("low"), F.max("block_number").alias("high")).collect()  # a row per chain
    return rows.join(stored.filter(in_spans(spans)).select(*LOG_POSITION), LOG_POSITION, "left_anti")


class ConfirmedEvents:
    """Events of a stream, held until they are deep enough and then released once.

    Each batch decodes only its own rows; held ones are stored decoded. A release can also be run
    without any batch, so a new chain head alone sets held events free.
    """

    def __init__(self, tables: Tables, store: Warehouse, only: DataFrame | None = None, columns: list[str] | None = None):
        self.tables, self.store, self.only, self.columns = tables, store, only, columns or ["*"]

    def land(self, batch: DataFrame) -> None:
        """Store the batch's well-formed events, each position once."""
        events = event_log(decode_logs(batch, self.tables.deployments))
        if self.only is not None:
            events = events.join(small_side(self.only.select(*DEPLOYMENT_KEY)), DEPLOYMENT_KEY, "left_semi")
        self.store.append("landing", unseen(events.select(*self.columns), batch, self.store, "landing"))

    def fresh(self) -> DataFrame | None:
        """Held events that the chains' heads allow now; None before anything landed."""
        landed, released = self.store.read("landing"), self.store.read("released")
        if landed is None:
            return None
        held = landed if released is None else landed.join(released.select(*LOG_POSITION), LOG_POSITION, "left_anti")
        return _confirmed(held, self.tables.heads)

    def release(self) -> None:
        fresh = self.fresh()
        if fresh is not None:
            self.store.append("released", fresh)


class ConfirmedLoader(ConfirmedEvents):
    """Loads released events into warehouse tables, deployment by deployment."""

    def __init__(self, tables: Tables, store: Warehouse):
        super().__init__(tables, store, voting_deployments(tables.deployments))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.land(batch)
        self.release()

    def release(self) -> None:
        held = self.fresh()
        fresh = None if held is None else materialize(held)  # read by each table
        if fresh is not None and not fresh.isEmpty():
            self.load(fresh)

    def load(self, fresh: DataFrame) -> None:
        """Bring stored events that the tables lack into them."""
        self.refresh(fresh)
        self.store.append("released", fresh)  # last, so that a batch stopped before it is done anew

    def refresh(self, fresh: DataFrame) -> None:
        """Write anew all rows of the deployments with fresh events: a late event can move earlier ones to another round."""
        store, released = self.store, self.store.read("released")
        touched = materialize(fresh.select(*DEPLOYMENT_KEY).distinct())
        events = fresh if released is None else released.join(small_side(touched), DEPLOYMENT_KEY, "left_semi").unionByName(fresh)
        attached = materialize(attach_round(events, events))
        candidates = wh.candidates_table(results.round_candidates(attached), results.round_votes(attached))
        for name, rows in (("rounds", rounds_op.build_rounds(attached, self.only)), ("candidates", candidates)):
            old = store.read(name)
            kept = None if old is None else old.join(small_side(touched), DEPLOYMENT_KEY, "left_anti")
            store.write_snapshot(name, rows if kept is None else kept.unionByName(rows), new_load_id())
        regs = attached.filter((F.col("event_name") == "VoterRegistered") & F.col("round_id").isNotNull()).select(
            *rounds_op.ROUND_KEY, F.col("voter").alias("wallet"), "block_number", "tx_index", "log_index", "block_time"
        )
        store.replace("whitelist", wh.whitelist_rows(regs, self.only).select(*wh.WHITELIST_COLUMNS), touched)
        store.replace("votes", wh.vote_rows(attached).select(*wh.VOTE_COLUMNS), touched)
        store.replace("event_log", wh.event_log_rows(attached).select(*wh.EVENT_LOG_COLUMNS), touched)


def stream_sync(spark: SparkSession, root: str, store: Warehouse, checkpoint: str, **frames: DataFrame) -> DataFrame:
    """Load arriving logs into ``store`` until the source is drained; returns the rounds table.

    Held events that the heads allow by now are released first. ``frames`` stand in for input tables.
    """
    configure(spark)
    loader = ConfirmedLoader(Tables(spark, root, **frames), store)
    loader.release()
    _run(read_stream(spark, root, "raw_logs").writeStream.foreachBatch(loader), checkpoint)
    return store.table("rounds").select(*rounds_op.ROUND_COLUMNS)


def run_stream_sync(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream_sync")
    return stream_sync(spark, root, Warehouse(spark, base + "/warehouse"), base + "/checkpoint")


RELEASED_COLUMNS = ["chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash", "event_name"]


def release_confirmed(spark: SparkSession, root: str, store: Warehouse, checkpoint: str, **frames: DataFrame) -> DataFrame:
    """Events released once they are three blocks deep; shallower ones stay held in ``store``."""
    configure(spark)
    events = ConfirmedEvents(Tables(spark, root, **frames), store, columns=RELEASED_COLUMNS)
    events.release()

    def step(batch: DataFrame, epoch_id: int) -> None:
        events.land(batch)
        events.release()

    _run(read_stream(spark, root, "raw_logs").writeStream.foreachBatch(step), checkpoint)
    out = store.read("released")
    rows = event_log(decode_logs(events.tables.raw_logs, events.tables.deployments)).limit(0) if out is None else out
    return rows.select(*RELEASED_COLUMNS)


def run_release_confirmed(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "release_confirmed")
    return release_confirmed(spark, root, Warehouse(spark, base + "/warehouse"), base + "/checkpoint")


RELEASE_COLUMNS = ["chain_id", "contract_address", "block_number", "tx_index", "log_index", "event_name", "arrived_at"]


def first_deep(events: DataFrame, logs: DataFrame, confirmations: int = CONFIRMATIONS) -> DataFrame:
    """Add ``deep_at``: when ``logs`` first show a block that leaves the event ``confirmations`` deep; null if never.

    Events stand at the block they wait for, among the blocks of the logs. The earliest time at or above
    each is a running minimum from the top, taken within stretches of blocks.
    """
    blocks = logs.groupBy("chain_id", F.col("block_number").alias("_block")).agg(F.min("fetched_at").alias("_at"))
    waiting = events.withColumns({"_block": F.col("block_number") + confirmations, "_waits": F.lit(True)})
    rows = waiting.unionByName(blocks, allowMissingColumns=True).withColumn("_stretch", -F.floor(F.col("_block") / BUCKET_BLOCKS))
    rows = materialize(rows)  # read twice below, and the logs behind them are decoded for it
    from_top = Window.partitionBy("chain_id", "_stretch").orderBy(F.desc("_block")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = with_earlier(rows, ["chain_id"], F.min, F.col("_at"), "_above")
    rows = rows.withColumn("deep_at", F.least("_above", F.min("_at").over(from_top)))
    return rows.filter("_waits").select(*events.columns, "deep_at")


def release_on_heads(spark: SparkSession, root: str, store: Warehouse, checkpoint: str, **frames: DataFrame) -> DataFrame:
    """When each event was released: as soon as any log of its chain lies three blocks above it.

    Logs arrive in the order of ``fetched_at``. Held events are stored between batches; a batch that was
    stopped half-way and runs again releases nothing twice. ``frames`` stand in for input tables.
    """
    configure(spark)
    tables = Tables(spark, root, **frames)

    def step(batch: DataFrame, epoch_id: int) -> None:
        first = batch.groupBy(*LOG_POSITION).agg(F.min("fetched_at").alias("arrived_at"))
        known, held, heads = store.read("released"), store.read("held"), store.read("announced")
        events = event_log(decode_logs(batch, tables.deployments)).join(first, LOG_POSITION).select(*RELEASE_COLUMNS)
        if held is not None:
            events = held.unionByName(events.join(held.select(*LOG_POSITION), LOG_POSITION, "left_anti"))
        if known is not None:
            events = events.join(known.select(*LOG_POSITION), LOG_POSITION, "left_anti")
        events = first_deep(events, batch)
        if heads is None:
            events = events.withColumn("_head", F.lit(None).cast("bigint"))
        else:
            events = events.join(F.broadcast(heads.groupBy("chain_id").agg(F.max("head").alias("_head"))), "chain_id", "left")  # a row per chain
        at_once = F.col("block_number") + CONFIRMATIONS <= F.col("_head")
        released_at = F.when(at_once, F.col("arrived_at")).when(F.col("deep_at").isNotNull(), F.greatest("arrived_at", "deep_at"))
        events = materialize(events.select(*RELEASE_COLUMNS, released_at.alias("released_at")))
        store.append("released", events.filter("released_at IS NOT NULL"))
        store.write_snapshot("held", events.filter("released_at IS NULL").drop("released_at"), new_load_id())
        store.append("announced", batch.groupBy("chain_id").agg(F.max("block_number").alias("head")))  # last: the batch is done

    _run(read_stream(spark, root, "raw_logs").writeStream.foreachBatch(step), checkpoint)
    released, held = store.read("released"), store.read("held")
    if held is None:
        nothing = event_log(decode_logs(tables.raw_logs, tables.deployments)).limit(0)
        held = nothing.withColumn("arrived_at", F.col("block_time")).select(*RELEASE_COLUMNS)
    out = held.withColumn("released_at", F.lit(None).cast("timestamp"))
    out = out if released is None else released.select(*out.columns).unionByName(out)
    return out.withColumn("was_held", F.coalesce(F.col("released_at") > F.col("arrived_at"), F.lit(True)))


def run_release_on_heads(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "release_on_heads")
    return release_on_heads(spark, root, Warehouse(spark, base + "/warehouse"), base + "/checkpoint")


def dedupe_stream(spark: SparkSession, root: str, store: Warehouse, checkpoint: str, delay: str = "10 minutes") -> DataFrame:
    """Log rows that came within ``delay`` of their block, each position once.

    Repeats of a position have its block, so a batch is compared with the stored rows of its own blocks only.
    Rows may come in any order: nothing but its own delay makes a row late.
    """
    configure(spark)

    def step(batch: DataFrame, epoch_id: int) -> None:
        on_time = batch.filter(F.col("fetched_at") <= F.col("block_time") + F.expr(f"INTERVAL {delay}"))
        store.append("on_time", unseen(on_time, batch, store, "on_time").dropDuplicates(LOG_POSITION))

    _run(read_stream(spark, root, "raw_logs").writeStream.foreachBatch(step), checkpoint)
    out = store.read("on_time")
    rows = spark.createDataFrame([], INPUT_SCHEMAS["raw_logs"])
    return rows if out is None else out.select(*rows.columns)


def run_dedupe_stream(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    base = new_run_dir(spark, "dedupe_stream")
    return dedupe_stream(spark, root, Warehouse(spark, base + "/warehouse"), base + "/checkpoint", delay)


LIVE_TALLY = "chain_id BIGINT, contract_address STRING, round_id BIGINT, candidate_id BIGINT, vote_count BIGINT, is_leader BOOLEAN"


def live_tally(spark: SparkSession, root: str, store: Warehouse, checkpoint: str, **frames: DataFrame) -> DataFrame:
    """Counts per candidate, upserted into ``store`` on every batch; a stopped run goes on from there.

    A batch recounts the deployments it has events of, because a round or candidate that arrives late
    also changes what earlier votes count for. ``frames`` stand in for input tables.
    """
    configure(spark)
    tables = Tables(spark, root, **frames)
    keys = small_side(voting_deployments(tables.deployments).select(*DEPLOYMENT_KEY))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        decoded = event_log(decode_logs(batch, tables.deployments)).join(keys, DEPLOYMENT_KEY, "left_semi").drop("name", "image")
        seen = store.read("events")
        fresh = materialize(unseen(decoded, batch, store, "events"))
        if fresh.isEmpty():
            return
        touched = small_side(materialize(fresh.select(*DEPLOYMENT_KEY).distinct()))
        events = fresh if seen is None else seen.join(touched, DEPLOYMENT_KEY, "left_semi").unionByName(fresh)
        attached = attach_round(events, events).withColumns({"name": F.lit(""), "image": F.lit("")})
        counts = results.tally(results.round_candidates(attached), results.round_votes(attached))
        leader = results.winner(counts.select(*rounds_op.ROUND_KEY).distinct(), counts).select(*rounds_op.ROUND_KEY, "winner_id")
        scored = counts.join(leader, rounds_op.ROUND_KEY, "left").select(
            *results.TALLY_KEY, "vote_count", F.coalesce(F.col("candidate_id") == F.col("winner_id"), F.lit(False)).alias("is_leader")
        )
        old = store.read("candidates")
        kept = None if old is None else old.join(touched, DEPLOYMENT_KEY, "left_anti")
        store.write_snapshot("candidates", scored if kept is None else kept.unionByName(scored), new_load_id())
        store.append("events", fresh)  # last, so that a batch stopped before it is done anew

    _run(read_stream(spark, root, "raw_logs").writeStream.foreachBatch(upsert), checkpoint)
    out = store.read("candidates")
    return spark.createDataFrame([], LIVE_TALLY) if out is None else out.select(*results.TALLY_KEY, "vote_count", "is_leader")


def run_live_tally(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "live_tally")
    return live_tally(spark, root, Warehouse(spark, base + "/warehouse"), base + "/checkpoint")


def compare_tallies(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored live counts beside those of ``tally``; a candidate that one side lacks doesn't match."""
    live = live.withColumnRenamed("vote_count", "streamed_votes")
    both = live.join(batch.select(*results.TALLY_KEY, F.col("vote_count").alias("batch_votes")), results.TALLY_KEY, "full")
    matches = F.coalesce(F.col("streamed_votes") == F.col("batch_votes"), F.lit(False))
    return both.select(*results.TALLY_KEY, "streamed_votes", "batch_votes", matches.alias("matches"), "is_leader")


# The wallets of all rounds with one number are dealt to so many groups of state; a group costs more than its ballots.
WALLET_GROUPS = 128
# State of one group across batches: who voted in which contract, and the calls that were judged.
VOTED_STATE = "voted ARRAY<STRING>, judged ARRAY<STRING>"
BALLOT_OUT = (
    "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, tx_hash STRING, "
    "round_id BIGINT, voter STRING, candidate_id BIGINT, verdict STRING"
)


def _judge_wallets(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Ballots of some wallets in position order, remembering cast votes; repeated calls count once."""
    voted, judged = (set(state.get[0]), set(state.get[1])) if state.exists else (set(), set())
    batch = pd.concat(list(frames)).sort_values(["block_number", "tx_index"])
    flags = ["chain_id", "contract_address", "block_number", "tx_index", "wallet", "wrong_state", "whitelisted", "voted_by_log", "past_deadline", "bad_candidate"]
    new, verdicts = [], []
    for at, (chain, contract, block, tx, wallet, wrong_state, whitelisted, voted_by_log, past_deadline, bad_candidate) in enumerate(
        zip(*(batch[c].tolist() for c in flags))
    ):
        place, voter = f"{chain}:{block}:{tx}", f"{chain}:{contract}:{wallet}"
        if place in judged:
            continue
        judged.add(place)
        new.append(at)
        if wrong_state:
            v = "WRONG_STATE"
        elif not whitelisted:
            v = "NOT_WHITELISTED"
        elif voted_by_log or voter in voted:
            v = "ALREADY_VOTED"
        elif past_deadline:
            v = "PAST_DEADLINE"
        elif bad_candidate:
            v = "BAD_CANDIDATE"
        else:
            v = "ACCEPTED"
            voted.add(voter)
        verdicts.append(v)
    state.update((list(voted), list(judged)))
    yield batch.iloc[new].assign(verdict=verdicts)[["chain_id", "contract_address", "block_number", "tx_index", "tx_hash",
                                                    "round_id", "voter", "candidate_id", "verdict"]]


def stream_ballot_audit(spark: SparkSession, root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Audit vote calls as they stream in; the voted set lives in checkpointed state."""
    configure(spark)
    ship_package(spark)
    tables = Tables(spark, root)
    deployments = voting_deployments(tables.deployments)
    attached = materialize(ElectionLog(spark, root).attached)  # stored, so that a batch doesn't decode the log anew
    calls = read_stream(spark, root, "calls").filter(F.col("method") == "vote")
    calls = (
        calls.withColumn("contract_address", F.lower("contract_address")).withColumn("sender", F.lower("sender"))
        .join(small_side(deployments.select(*DEPLOYMENT_KEY, "admin_address")), DEPLOYMENT_KEY, "inner")
    )
    ctx = audit.call_context(calls.withColumn("is_admin", F.col("sender") == F.col("admin_address")), attached)
    state = F.col("state")
    cid = F.col("candidate_id")
    flags = ctx.select(
        "chain_id", "contract_address", "block_number", "tx_index", "tx_hash", "round_id",
        F.col("sender").alias("voter"), "candidate_id", "wallet",
        (state.isNull() | (state != "Voting")).alias("wrong_state"),
        F.coalesce(F.col("first_registered") < F.col("_pos"), F.lit(False)).alias("whitelisted"),
        F.coalesce(F.col("first_voted") < F.col("_pos"), F.lit(False)).alias("voted_by_log"),
        F.coalesce(F.col("block_time") > F.col("deadline"), F.lit(False)).alias("past_deadline"),
        (cid.isNull() | (cid < 1) | (cid > F.coalesce(F.col("n_candidates"), F.lit(0)))).alias("bad_candidate"),
    )
    dealt = flags.withColumn("_group", F.pmod(F.xxhash64(*DEPLOYMENT_KEY, "wallet"), F.lit(WALLET_GROUPS)))
    judged = dealt.groupBy("round_id", "_group").applyInPandasWithState(
        _judge_wallets, BALLOT_OUT, VOTED_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run(judged.writeStream.format("parquet").option("path", out_path), checkpoint)
    return spark.read.schema(BALLOT_OUT).parquet(out_path)


def run_stream_ballot_audit(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream_ballot_audit")
    return stream_ballot_audit(spark, root, base + "/out", base + "/checkpoint")
