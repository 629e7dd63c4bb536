"""Decoding raw chain logs into typed voting events, and selecting them by range.

``decode_logs`` keeps one row per log position and labels it: OK rows are the
event log every other job reads; the rest go to a quarantine with their reason
instead of being dropped silently. Decoding is pure column expressions, so it
stays inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions import abi
from ballotlake.functions.addresses import canon
from ballotlake.session import small_side

DEPLOYMENT_KEY = ["chain_id", "contract_address"]
LOG_POSITION = ["chain_id", "block_number", "log_index"]

LIFECYCLE_EVENTS = ["ElectionCreated", "ElectionStarted", "ElectionEnded"]

DECODED_COLUMNS = [
    "chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash",
    "block_time", "status", "event_name", "round_id", "voter", "candidate_id", "name",
    "image", "created_at", "start_time", "end_time", "ended_at",
]


def known_deployments(deployments: DataFrame) -> DataFrame:
    """Distinct lower-case deployment keys with their admin and legacy deadline."""
    return (
        deployments.select(
            "chain_id",
            canon(F.col("contract_address")).alias("contract_address"),
            canon(F.col("admin_address")).alias("admin_address"),
            "start_block",
            "legacy_end_time",
        )
        .dropDuplicates(DEPLOYMENT_KEY)
    )


def voting_deployments(deployments: DataFrame) -> DataFrame:
    """Deployments of the multi-round voting contract (no legacy deadline)."""
    return known_deployments(deployments).filter(F.col("legacy_end_time").isNull())


def decode_logs(raw_logs: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per distinct log position, typed, with a ``status``.

    status, first that applies: UNKNOWN_CONTRACT, UNKNOWN_EVENT, MALFORMED, OK.
    Only OK rows carry event fields; the others keep their position for the
    quarantine.
    """
    logs = raw_logs.withColumn("contract_address", canon(F.col("contract_address")))
    deps = small_side(known_deployments(deployments).select(*DEPLOYMENT_KEY).withColumn(
        "_known", F.lit(True)
    ))
    logs = logs.join(deps, DEPLOYMENT_KEY, "left")

    topics = F.col("topics")
    data = F.col("data")
    # Stage 1: shape of the row and the raw words it may need.
    staged = logs.select(
        "*",
        F.size(topics).alias("_n_topics"),
        abi.data_byte_length(data).alias("_n_bytes"),
        abi.event_name_of(F.get(topics, 0)).alias("_event"),
        abi.uint63(abi.word_hex(data, 0)).alias("_w0"),
        abi.uint63(abi.word_hex(data, 1)).alias("_w1"),
        abi.uint63(abi.topic_word(F.get(topics, 1))).alias("_id1"),
        abi.topic_address(F.get(topics, 1)).alias("_addr1"),
        abi.uint63(abi.topic_word(F.get(topics, 2))).alias("_id2"),
    )
    n_bytes = F.col("_n_bytes")
    ev = F.col("_event")
    is_cand = ev == "CandidateAdded"
    # Stage 2: string offsets and lengths of CandidateAdded (two ABI strings).
    staged = staged.withColumns({
        "_o_name": F.when(is_cand & (F.col("_w0") <= n_bytes - 32), F.col("_w0")),
        "_o_image": F.when(is_cand & (F.col("_w1") <= n_bytes - 32), F.col("_w1")),
    })
    staged = staged.withColumns({
        "_l_name": abi.abi_string_length(data, F.col("_o_name"), n_bytes),
        "_l_image": abi.abi_string_length(data, F.col("_o_image"), n_bytes),
    })
    staged = staged.withColumns({
        "_name": abi.abi_string_text(data, F.col("_o_name"), F.col("_l_name")),
        "_image": abi.abi_string_text(data, F.col("_o_image"), F.col("_l_image")),
    })

    n_topics = F.col("_n_topics")

    def layout(topics_needed: int, words: int | None) -> F.Column:
        shape = n_topics == topics_needed
        if words is None:
            return shape & (n_bytes >= 64)
        return shape & (n_bytes == 32 * words)

    w0, w1 = F.col("_w0"), F.col("_w1")
    id1, addr1, id2 = F.col("_id1"), F.col("_addr1"), F.col("_id2")
    ok = (
        F.when(ev == "ElectionCreated", layout(2, 1) & id1.isNotNull() & w0.isNotNull())
        .when(ev == "VoterRegistered", layout(2, 0) & addr1.isNotNull())
        .when(is_cand, layout(2, None) & id1.isNotNull()
              & F.col("_name").isNotNull() & F.col("_image").isNotNull())
        .when(ev == "ElectionStarted", layout(1, 2) & w0.isNotNull() & w1.isNotNull())
        .when(ev == "VoteCast", layout(3, 0) & addr1.isNotNull() & id2.isNotNull())
        .when(ev == "ElectionEnded", layout(1, 1) & w0.isNotNull())
    )
    status = (
        F.when(F.col("_known").isNull(), "UNKNOWN_CONTRACT")
        .when(ev.isNull(), "UNKNOWN_EVENT")
        .when(~F.coalesce(ok, F.lit(False)), "MALFORMED")
        .otherwise("OK")
    )
    decoded = staged.withColumn("status", status)
    is_ok = F.col("status") == "OK"

    def field(kinds: list[str], value: F.Column) -> F.Column:
        return F.when(is_ok & ev.isin(*kinds), value)

    # Repeated raw rows are copies; deduplicating after decoding also keeps
    # later status filters from being inlined into the decoding expressions.
    return decoded.select(
        "chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash",
        "block_time", "status",
        F.when(is_ok, ev).alias("event_name"),
        field(["ElectionCreated"], id1).alias("round_id"),
        field(["VoterRegistered", "VoteCast"], addr1).alias("voter"),
        F.when(is_ok & is_cand, id1).when(is_ok & (ev == "VoteCast"), id2).alias("candidate_id"),
        field(["CandidateAdded"], F.col("_name")).alias("name"),
        field(["CandidateAdded"], F.col("_image")).alias("image"),
        field(["ElectionCreated"], abi.epoch_to_timestamp(w0)).alias("created_at"),
        field(["ElectionStarted"], abi.epoch_to_timestamp(w0)).alias("start_time"),
        field(["ElectionStarted"], abi.epoch_to_timestamp(w1)).alias("end_time"),
        field(["ElectionEnded"], abi.epoch_to_timestamp(w0)).alias("ended_at"),
    ).dropDuplicates(LOG_POSITION)


def event_log(decoded: DataFrame) -> DataFrame:
    """The well-formed voting events of known deployments."""
    return decoded.filter(F.col("status") == "OK")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rows set aside by decoding, with their reason in ``status``."""
    return decoded.filter(F.col("status") != "OK").select(
        "chain_id", "contract_address", "block_number", "tx_index", "log_index",
        "tx_hash", "block_time", "status",
    )


def write_quarantine(decoded: DataFrame, path: str) -> None:
    """Append the quarantined rows below ``path``, partitioned by chain and status."""
    quarantine(decoded).write.mode("append").partitionBy("chain_id", "status").parquet(path)


def scan_logs(
    events: DataFrame,
    ranges: DataFrame,
    event_names: list[str] | tuple[str, ...] = ("VoterRegistered", "VoteCast"),
) -> DataFrame:
    """Event-log rows of ``event_names`` inside each deployment's inclusive range.

    ``ranges`` has D, ``from_block``, ``to_block``. Empty ranges select nothing.
    The literal overall bounds are applied first so the Parquet scan can skip
    row groups; the per-deployment bounds come from a broadcast range table.
    """
    live = ranges.filter(F.col("from_block") <= F.col("to_block")).select(
        *DEPLOYMENT_KEY, "from_block", "to_block"
    )
    bounds = live.agg(F.min("from_block").alias("lo"), F.max("to_block").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return events.limit(0)
    live = small_side(live)
    selected = events.filter(
        F.col("block_number").between(bounds["lo"], bounds["hi"])
        & F.col("event_name").isin(*event_names)
    )
    joined = selected.join(live, DEPLOYMENT_KEY, "inner").filter(
        F.col("block_number").between(F.col("from_block"), F.col("to_block"))
    )
    return joined.drop("from_block", "to_block")
