"""Block ranges of incremental loads and chunked extraction from a chain node.

``pending_ranges`` works out what the next load reads per deployment;
``log_chunk_plan`` splits it into the fixed-size requests a node accepts; and
``extract_logs`` runs those requests on the executors, retrying a chunk that
times out with half the step, so one slow range never restarts the whole load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.addresses import canon
from ballotlake.session import ship_package, small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY, voting_deployments
from ballotlake.sources.tables import INPUT_SCHEMAS

CONFIRMATIONS = 3
FIRST_RUN_LOOKBACK = 120_000
CHUNK_BLOCKS = 12_000
MIN_CHUNK_BLOCKS = 500
# Error texts that mean "ask for fewer blocks" (compared without case).
RETRYABLE_ERRORS = ("timed out", "timeout", "maximum block range")

RAW_LOG_COLUMNS = [
    "chain_id", "contract_address", "block_number", "tx_index", "log_index", "tx_hash",
    "block_time", "topics", "data", "fetched_at",
]

RANGE_COLUMNS = ["chain_id", "contract_address", "from_block", "to_block", "latest_block", "is_empty"]


def cursors(sync_state: DataFrame) -> DataFrame:
    """Last scanned block per deployment, lower-case keys."""
    return sync_state.withColumn("contract_address", canon(F.col("contract_address"))).dropDuplicates(
        DEPLOYMENT_KEY
    )


def pending_ranges(
    deployments: DataFrame, heads: DataFrame, sync_state: DataFrame, confirmations: int = CONFIRMATIONS
) -> DataFrame:
    """Inclusive block range of the next load of every voting deployment with a head."""
    deps = voting_deployments(deployments)
    head = small_side(heads.dropDuplicates(["chain_id"]))
    cur = small_side(cursors(sync_state).select(*DEPLOYMENT_KEY, "last_scanned_block"))
    r = deps.join(head, "chain_id", "inner").join(cur, DEPLOYMENT_KEY, "left")
    to_block = F.greatest(F.lit(0), F.col("latest_block") - confirmations)
    r = r.withColumn("to_block", to_block)
    from_block = (
        F.when(F.col("last_scanned_block").isNotNull(), F.col("last_scanned_block") + 1)
        .when(F.col("start_block").isNotNull(), F.col("start_block"))
        .otherwise(F.greatest(F.lit(0), F.col("to_block") - FIRST_RUN_LOOKBACK))
    )
    r = r.withColumn("from_block", from_block)
    return r.select(
        "chain_id", "contract_address", "from_block", "to_block", "latest_block",
        (F.col("from_block") > F.col("to_block")).alias("is_empty"),
    )


def log_chunk_plan(ranges: DataFrame, step: int = CHUNK_BLOCKS) -> DataFrame:
    """Consecutive ``step``-block chunks covering each non-empty range exactly."""
    live = ranges.filter(~F.col("is_empty"))
    k = F.explode(F.sequence(F.lit(0), F.floor((F.col("to_block") - F.col("from_block")) / step).cast("int")))
    chunks = live.select(*DEPLOYMENT_KEY, "from_block", "to_block", k.alias("chunk_index"))
    start = F.col("from_block") + F.lit(step) * F.col("chunk_index")
    return chunks.select(
        *DEPLOYMENT_KEY,
        F.col("chunk_index").cast("int").alias("chunk_index"),
        start.alias("chunk_from"),
        F.least(start + step - 1, F.col("to_block")).alias("chunk_to"),
    )


def logs_of_chunks(ranges: DataFrame, raw_logs: DataFrame, step: int = CHUNK_BLOCKS) -> DataFrame:
    """Stored log rows of every chunk of ``log_chunk_plan``, with its ``chunk_index``.

    This serves a load from logs that were fetched already. The overall bounds are literals, so the scan
    skips files and row groups outside the pending blocks; a row's chunk follows from its block.
    """
    live = ranges.filter(~F.col("is_empty")).select(*DEPLOYMENT_KEY, "from_block", "to_block")
    low, high = live.agg(F.min("from_block"), F.max("to_block")).first()
    if low is None:
        low, high = 0, -1
    rows = raw_logs.select(*RAW_LOG_COLUMNS).filter(F.col("block_number").between(low, high))
    inside = rows.withColumn("contract_address", canon(F.col("contract_address"))).join(small_side(live), DEPLOYMENT_KEY).filter(
        F.col("block_number").between(F.col("from_block"), F.col("to_block"))
    )
    chunk = F.floor((F.col("block_number") - F.col("from_block")) / step).cast("int")
    return inside.select(*RAW_LOG_COLUMNS, chunk.alias("chunk_index"))


class ChunkFailed(RuntimeError):
    """A chunk could not be fetched even at the smallest step."""


def _retryable(error: Exception) -> bool:
    text = str(error).lower()
    return any(marker in text for marker in RETRYABLE_ERRORS)


def fetch_with_halving(
    fetch: Callable[[int, str, int, int], pd.DataFrame],
    chain_id: int, contract: str, start: int, end: int,
    step: int = CHUNK_BLOCKS, min_step: int = MIN_CHUNK_BLOCKS,
) -> Iterator[pd.DataFrame]:
    """Fetch ``[start, end]`` in ``step`` sub-ranges, halving the step on a timeout.

    Only the failing sub-range is retried; the step never drops below
    ``min_step``, and a timeout at ``min_step`` or any other error is raised.
    """
    pos = start
    while pos <= end:
        upper = min(pos + step - 1, end)
        try:
            yield fetch(chain_id, contract, pos, upper)
        except Exception as error:
            if not _retryable(error) or step <= min_step:
                raise ChunkFailed(f"{chain_id}:{contract} blocks {pos}-{upper}: {error}") from error
            step = max(step // 2, min_step)
            continue
        pos = upper + 1


def extract_logs(
    chunks: DataFrame,
    fetch: Callable[[int, str, int, int], pd.DataFrame],
    step: int = CHUNK_BLOCKS,
    partitions: int | None = None,
) -> DataFrame:
    """Run the chunk plan against ``fetch`` on the executors; rows as in raw_logs.

    ``fetch(chain_id, contract, from_block, to_block)`` returns a pandas frame
    with the raw_logs columns. Chunks are spread over ``partitions`` tasks so
    requests run in parallel; a failed task is retried by Spark as a whole.
    """
    ship_package(chunks.sparkSession)
    schema = INPUT_SCHEMAS["raw_logs"]
    columns = RAW_LOG_COLUMNS
    plan = chunks.select(*DEPLOYMENT_KEY, "chunk_from", "chunk_to")
    if partitions:
        plan = plan.repartition(partitions, *DEPLOYMENT_KEY, "chunk_from")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for logs in fetch_with_halving(
                    fetch, int(row.chain_id), row.contract_address,
                    int(row.chunk_from), int(row.chunk_to), step=step,
                ):
                    if len(logs):
                        yield logs[columns]

    return plan.mapInPandas(run, schema)
