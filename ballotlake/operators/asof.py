"""As-of join: the round and state in force at each position of a contract.

A contract's events carry no round id except ``ElectionCreated``; every other
event, and every call, belongs to the round opened by the latest creation at
or before it. Windowing all rows of a contract would send a whole contract to
one task, so only the few lifecycle rows (created / started / ended) are
windowed. They become intervals ``(from_pos, to_pos]`` of constant
(round, state), which are joined back to the rows on the deployment plus a
block bucket, so a contract's rows spread over many tasks. Buckets are as wide
as the deployment's intervals are on average, so their number follows the
lifecycle rows and not the length of the chain. The open-ended last interval of
each deployment is joined on the deployment alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.session import materialize, small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY, LIFECYCLE_EVENTS

# Least number of blocks per bucket of the interval join key.
BUCKET_BLOCKS = 4096

POSITION_COLUMNS = ["block_number", "tx_index", "log_index"]


def position(prefix: str = "") -> F.Column:
    """The ordering key of rows on a chain: (block_number, tx_index, log_index)."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in POSITION_COLUMNS])


def round_timeline(events: DataFrame) -> DataFrame:
    """Lifecycle rows of each deployment with the (round, state) they leave behind.

    Columns: D, from_pos, to_pos (next lifecycle position, null for the last),
    round_id, state. Positions before the first creation have no round.
    """
    lc = events.filter(F.col("event_name").isin(*LIFECYCLE_EVENTS)).select(
        *DEPLOYMENT_KEY, *POSITION_COLUMNS, "event_name", "round_id"
    )
    w = Window.partitionBy(*DEPLOYMENT_KEY).orderBy(*POSITION_COLUMNS)
    current = F.last("round_id", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    name = F.col("event_name")
    state = (
        F.when(name == "ElectionCreated", "Created")
        .when(name == "ElectionStarted", "Voting")
        .otherwise("Ended")
    )
    return lc.select(
        *DEPLOYMENT_KEY,
        position().alias("from_pos"),
        F.lead(position()).over(w).alias("to_pos"),
        current.alias("round_id"),
        F.when(current.isNotNull(), state).alias("state"),
    )


def _bucket(block: F.Column, width: F.Column) -> F.Column:
    return F.floor(block / width).cast("bigint")


def round_intervals(events: DataFrame, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """The stored timeline of all deployments with the bucket width of each; ``attach_round`` can share it."""
    whole = Window.partitionBy(*DEPLOYMENT_KEY)
    block = F.col("from_pos.block_number")
    mean_length = F.ceil((F.max(block).over(whole) - F.min(block).over(whole)) / F.count("*").over(whole))
    width = F.greatest(F.lit(bucket_blocks).cast("bigint"), mean_length)
    return materialize(round_timeline(events).withColumn("width", width))


def attach_round(
    rows: DataFrame, events: DataFrame, bucket_blocks: int = BUCKET_BLOCKS, intervals: DataFrame | None = None
) -> DataFrame:
    """Add ``round_id`` and ``state`` (the state just before the row) to ``rows``.

    ``rows`` needs D and the three position columns; ``events`` is the event
    log. An ``ElectionCreated`` row gets its own round and Created. Rows before
    the first creation of their deployment get nulls. One output row per input
    row. ``intervals`` are those of ``events`` if they are known already.
    """
    timeline = round_intervals(events, bucket_blocks) if intervals is None else intervals
    bounded = timeline.filter(F.col("to_pos").isNotNull()).select(
        F.col("chain_id").alias("_b_chain"),
        F.col("contract_address").alias("_b_contract"),
        F.explode(
            F.sequence(
                _bucket(F.col("from_pos.block_number"), F.col("width")),
                _bucket(F.col("to_pos.block_number"), F.col("width")),
            )
        ).alias("_b_bucket"),
        F.col("from_pos").alias("_b_from"),
        F.col("to_pos").alias("_b_to"),
        F.col("round_id").alias("_b_round"),
        F.col("state").alias("_b_state"),
    )
    tail = timeline.filter(F.col("to_pos").isNull()).select(
        F.col("chain_id").alias("_t_chain"),
        F.col("contract_address").alias("_t_contract"),
        F.col("from_pos").alias("_t_from"),
        F.col("round_id").alias("_t_round"),
        F.col("state").alias("_t_state"),
        F.col("width").alias("_t_width"),
    )
    bounded = small_side(bounded)
    tail = small_side(tail)

    has_event = "event_name" in rows.columns
    own_round = F.col("round_id") if "round_id" in rows.columns else F.lit(None)
    r = rows.withColumn("_pos", position()).join(
        tail,
        (F.col("chain_id") == F.col("_t_chain")) & (F.col("contract_address") == F.col("_t_contract")),
        "left",
    ).withColumn("_bucket", _bucket(F.col("block_number"), F.col("_t_width")))
    r = r.join(
        bounded,
        (F.col("chain_id") == F.col("_b_chain"))
        & (F.col("contract_address") == F.col("_b_contract"))
        & (F.col("_bucket") == F.col("_b_bucket"))
        & (F.col("_b_from") < F.col("_pos"))
        & (F.col("_pos") <= F.col("_b_to")),
        "left",
    )
    in_tail = F.col("_t_from") < F.col("_pos")
    created = (F.col("event_name") == "ElectionCreated") if has_event else F.lit(False)
    round_id = F.when(created, own_round).otherwise(F.coalesce(F.col("_b_round"), F.when(in_tail, F.col("_t_round"))))
    state = F.when(created, F.lit("Created")).otherwise(F.coalesce(F.col("_b_state"), F.when(in_tail, F.col("_t_state"))))
    keep = [c for c in rows.columns if c not in ("round_id", "state")]
    return r.select(*keep, round_id.cast("bigint").alias("round_id"), state.alias("state"))
