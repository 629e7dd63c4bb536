"""Audits of recorded calls against the voting contract's rules.

Nothing is simulated: the event log says what the state was at each position.
Every check is an equi-join on the round (deadline, candidates) or on the round
and wallet (first registration, first vote), followed by a position compare,
so no check needs a whole round or contract in one task. The first failing
check names the verdict, in the contract's order; otherwise it is ACCEPTED.

Ballots follow "validate, then deduplicate": a ballot is *valid* when it passes
every check except the voted-set one, the first valid ballot of a wallet in a
round is the accepted one, and a rejected attempt never uses up the vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.abi import epoch_to_timestamp
from ballotlake.functions.addresses import ZERO_ADDRESS, canon
from ballotlake.operators.asof import attach_round, position
from ballotlake.operators.rounds import ROUND_KEY
from ballotlake.session import materialize, small_side
from ballotlake.sources.logs import DEPLOYMENT_KEY

CALL_KEY = ["chain_id", "block_number", "tx_index"]

NEEDS_CREATED = ["registerVoter", "registerVoters", "addCandidate", "startElection"]
NEEDS_VOTING = ["vote", "endElection"]

CALL_AUDIT_COLUMNS = [
    "chain_id", "contract_address", "block_number", "tx_index", "tx_hash", "method",
    "sender", "round_id", "verdict",
]


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call position, with lower-case contract and sender."""
    return (
        calls.withColumn("contract_address", canon(F.col("contract_address")))
        .withColumn("sender", canon(F.col("sender")))
        .dropDuplicates(CALL_KEY)
    )


def voting_calls(calls: DataFrame, voting_deployments: DataFrame) -> DataFrame:
    """Distinct calls to multi-round voting contracts, with the admin flag."""
    deps = small_side(voting_deployments.select(*DEPLOYMENT_KEY, "admin_address"))
    return (
        distinct_calls(calls)
        .join(deps, DEPLOYMENT_KEY, "inner")
        .withColumn("is_admin", F.col("sender") == F.col("admin_address"))
    )


def wallet_facts(attached: DataFrame) -> DataFrame:
    """Per round and wallet: position of its first registration and of its first vote."""
    name = F.col("event_name")
    return (
        attached.filter(name.isin("VoterRegistered", "VoteCast") & F.col("round_id").isNotNull())
        .groupBy(*ROUND_KEY, F.col("voter").alias("wallet"))
        .agg(
            F.min(F.when(name == "VoterRegistered", position())).alias("first_registered"),
            F.min(F.when(name == "VoteCast", position())).alias("first_voted"),
        )
    )


def round_facts(attached: DataFrame) -> DataFrame:
    """Per round: deadline, first candidate position and number of candidates."""
    name = F.col("event_name")
    return (
        attached.filter(F.col("round_id").isNotNull() & name.isin("ElectionStarted", "CandidateAdded"))
        .groupBy(*ROUND_KEY)
        .agg(
            F.min_by("end_time", F.when(name == "ElectionStarted", position())).alias("deadline"),
            F.min(F.when(name == "CandidateAdded", position())).alias("first_candidate"),
            F.count_if(name == "CandidateAdded").alias("n_candidates"),
        )
    )


def call_context(calls: DataFrame, attached: DataFrame) -> DataFrame:
    """Calls with round, state, wallet facts and round facts attached.

    ``calls`` comes from ``voting_calls``; ``attached`` is the event log with
    rounds. The wallet is the sender of a vote and the argument of a single
    registration; other calls get a unique key that matches nothing, so they
    spread evenly instead of piling up on a null key.
    """
    ctx = attach_round(calls, attached).withColumn("_pos", position())
    wallet = (
        F.when(F.col("method") == "vote", F.col("sender"))
        .when(F.col("method") == "registerVoter", canon(F.col("voter")))
    )
    ctx = ctx.withColumn("wallet", F.coalesce(wallet, F.concat(F.lit("#"), F.col("tx_hash"))))
    ctx = ctx.join(wallet_facts(attached), ROUND_KEY + ["wallet"], "left")
    ctx = ctx.join(small_side(round_facts(attached)), ROUND_KEY, "left")
    return ctx


def _before(first: str) -> F.Column:
    return F.coalesce(F.col(first) < F.col("_pos"), F.lit(False))


def judge_calls(ctx: DataFrame) -> DataFrame:
    """Add ``verdict`` to every call of ``call_context`` by its method's rules."""
    m = F.col("method")
    state = F.col("state")
    not_admin = ~F.col("is_admin")
    wrong_state = (
        state.isNull()
        | (m.isin(*NEEDS_CREATED) & (state != "Created"))
        | (m.isin(*NEEDS_VOTING) & (state != "Voting"))
    )
    block_time = F.col("block_time")
    deadline = F.col("deadline")
    past_deadline = F.coalesce(block_time > deadline, F.lit(False))
    cid = F.col("candidate_id")
    bad_candidate = cid.isNull() | (cid < 1) | (cid > F.coalesce(F.col("n_candidates"), F.lit(0)))
    whitelisted = _before("first_registered")

    # Ballots: the first valid attempt per round and wallet is the accepted one.
    valid = (m == "vote") & ~wrong_state & whitelisted & ~past_deadline & ~bad_candidate
    ctx = ctx.withColumn("_valid", valid)
    first_valid = (
        ctx.filter(F.col("_valid"))
        .groupBy(*ROUND_KEY, "wallet")
        .agg(F.min("_pos").alias("first_valid"))
    )
    ctx = ctx.join(first_valid, ROUND_KEY + ["wallet"], "left")
    already_voted = _before("first_voted") | _before("first_valid")

    voter = canon(F.col("voter"))
    verdict = (
        F.when(m == "vote",
               F.when(wrong_state, "WRONG_STATE")
               .when(~whitelisted, "NOT_WHITELISTED")
               .when(already_voted, "ALREADY_VOTED")
               .when(past_deadline, "PAST_DEADLINE")
               .when(bad_candidate, "BAD_CANDIDATE")
               .otherwise("ACCEPTED"))
        .when(not_admin, "NOT_ADMIN")
        .when(m == "createElection",
              F.when(state.isNull() | (state != "Ended"), "ROUND_NOT_ENDED").otherwise("ACCEPTED"))
        .when(wrong_state, "WRONG_STATE")
        .when(m == "registerVoter",
              F.when(voter.isNull() | (voter == ZERO_ADDRESS), "ZERO_ADDRESS")
              .when(whitelisted, "ALREADY_REGISTERED")
              .otherwise("ACCEPTED"))
        .when(m == "registerVoters",
              F.when(F.coalesce(F.size("voters"), F.lit(0)) <= 0, "EMPTY_BATCH").otherwise("ACCEPTED"))
        .when(m == "addCandidate",
              F.when(F.col("name").isNull() | (F.octet_length("name") == 0), "EMPTY_NAME")
              .otherwise("ACCEPTED"))
        .when(m == "startElection",
              F.when(~_before("first_candidate"), "NO_CANDIDATES")
              .when(F.col("duration_s").isNull() | (F.col("duration_s") == 0), "BAD_DURATION")
              .otherwise("ACCEPTED"))
        .when(m == "endElection",
              F.when(F.coalesce(block_time < deadline, F.lit(False)), "TOO_EARLY").otherwise("ACCEPTED"))
    )
    return ctx.withColumn("verdict", verdict)


def audit_calls(calls: DataFrame, voting_deployments: DataFrame, attached: DataFrame) -> DataFrame:
    """Every distinct call to a voting contract with its verdict (call_audit rows and context)."""
    ctx = materialize(call_context(voting_calls(calls, voting_deployments), attached))
    return judge_calls(ctx)


def call_audit(judged: DataFrame) -> DataFrame:
    return judged.select(*CALL_AUDIT_COLUMNS)


def write_verdicts(judged: DataFrame, path: str) -> None:
    """Write the call verdicts below ``path``, partitioned by chain."""
    call_audit(judged).write.mode("errorifexists").partitionBy("chain_id").parquet(path)


def verdict_totals(audited: DataFrame) -> DataFrame:
    """Audited calls per round, method and verdict."""
    return audited.groupBy(*ROUND_KEY, "method", "verdict").agg(
        F.count("*").cast("bigint").alias("n_calls")
    )


def admin_calls(calls: DataFrame, voting_deployments: DataFrame) -> DataFrame:
    """Administrative calls with NOT_ADMIN when the sender is not the admin, else PASS."""
    c = voting_calls(calls, voting_deployments).filter(F.col("method") != "vote")
    return c.select(
        "chain_id", "contract_address", "block_number", "tx_index", "method", "sender",
        F.when(F.col("is_admin"), "PASS").otherwise("NOT_ADMIN").alias("verdict"),
    )


def call_phase(judged: DataFrame) -> DataFrame:
    """Calls that need a phase, with PASS or WRONG_STATE (no admin check)."""
    m = F.col("method")
    state = F.col("state")
    phased = judged.filter(m.isin(*(NEEDS_CREATED + NEEDS_VOTING)))
    need = F.when(m.isin(*NEEDS_CREATED), "Created").otherwise("Voting")
    ok = F.coalesce(state == need, F.lit(False))
    return phased.select(
        "chain_id", "contract_address", "block_number", "tx_index", "method", "round_id", "state",
        F.when(ok, "PASS").otherwise("WRONG_STATE").alias("verdict"),
    )


def registrations(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("method") == "registerVoter").select(
        "chain_id", "contract_address", "block_number", "tx_index", "round_id",
        canon(F.col("voter")).alias("voter"), "verdict",
    )


def candidate_additions(judged: DataFrame) -> DataFrame:
    """addCandidate calls with verdict and, when accepted, the id and image they got."""
    adds = judged.filter(F.col("method") == "addCandidate")
    accepted = F.col("verdict") == "ACCEPTED"
    w = Window.partitionBy(*ROUND_KEY).orderBy("block_number", "tx_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return adds.select(
        "chain_id", "contract_address", "block_number", "tx_index", "round_id", "name",
        F.when(accepted, F.coalesce("image", F.lit(""))).alias("image"),
        F.when(accepted, F.sum(accepted.cast("bigint")).over(w)).alias("candidate_id"),
        "verdict",
    )


def starts(judged: DataFrame) -> DataFrame:
    """startElection calls with verdict and the start time and deadline they set."""
    s = judged.filter(F.col("method") == "startElection")
    accepted = F.col("verdict") == "ACCEPTED"
    end = epoch_to_timestamp(F.try_add(F.unix_seconds("block_time"), F.col("duration_s")))
    return s.select(
        "chain_id", "contract_address", "block_number", "tx_index", "round_id", "duration_s",
        F.when(accepted, F.col("block_time")).alias("start_time"),
        F.when(accepted, end).alias("deadline"),
        "verdict",
    )


def round_changes(judged: DataFrame) -> DataFrame:
    c = judged.filter(F.col("method").isin("endElection", "createElection"))
    new_round = F.when(
        (F.col("method") == "createElection") & (F.col("verdict") == "ACCEPTED"),
        F.col("round_id") + 1,
    )
    return c.select(
        "chain_id", "contract_address", "block_number", "tx_index", "method", "round_id",
        new_round.alias("new_round_id"), "verdict",
    )


def ballots(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("method") == "vote").select(
        "chain_id", "contract_address", "block_number", "tx_index", "tx_hash", "round_id",
        F.col("sender").alias("voter"), "candidate_id", "verdict",
    )


def register_batches(judged: DataFrame, attached: DataFrame) -> DataFrame:
    """Batch registrations per element: the call's verdict and each wallet's outcome."""
    batches = judged.filter(F.col("method") == "registerVoters").select(
        *DEPLOYMENT_KEY, "block_number", "tx_index", "round_id", "_pos",
        F.col("verdict").alias("call_verdict"), "voters",
    )
    elements = batches.select(
        "*", F.posexplode_outer("voters").alias("element_index", "_element")
    ).drop("voters").withColumn("wallet", canon(F.col("_element")))
    facts = wallet_facts(attached).select(*ROUND_KEY, "wallet", "first_registered")
    elements = elements.join(facts, ROUND_KEY + ["wallet"], "left")
    same_call = Window.partitionBy(*CALL_KEY, "wallet")
    earlier_in_batch = F.min("element_index").over(same_call) < F.col("element_index")
    status = (
        F.when(F.col("call_verdict") != "ACCEPTED", F.lit(None))
        .when(F.col("wallet") == ZERO_ADDRESS, "SKIPPED_ZERO")
        .when(earlier_in_batch | _before("first_registered"), "SKIPPED_REPEAT")
        .otherwise("REGISTERED")
    )
    return elements.select(
        "chain_id", "contract_address", "block_number", "tx_index", "round_id", "call_verdict",
        F.col("element_index").cast("int").alias("element_index"), "wallet",
        F.when(F.col("element_index").isNotNull(), status).alias("element_status"),
    )


def log_completeness(judged: DataFrame, batches: DataFrame, events: DataFrame) -> DataFrame:
    """Expected against found events of every transaction of a voting contract.

    ``batches`` are the rows of ``register_batches``, ``events`` the event log. Status NO_CALL marks
    events without a recorded call, such as relayed votes.
    """
    registered = batches.groupBy(*CALL_KEY).agg(F.count_if(F.col("element_status") == "REGISTERED").alias("_registered"))
    accepted = F.col("verdict") == "ACCEPTED"
    expected = F.when(~accepted, 0).when(F.col("method") == "registerVoters", F.coalesce("_registered", F.lit(0))).otherwise(1)
    calls = judged.join(registered, CALL_KEY, "left").select(
        *CALL_KEY, F.col("tx_hash").alias("_call_hash"), "method", "verdict", expected.cast("bigint").alias("expected_events")
    )
    found = events.groupBy(*CALL_KEY).agg(F.count("*").alias("_found"), F.min("tx_hash").alias("_event_hash"))
    n, wanted = F.coalesce("_found", F.lit(0)).cast("bigint"), F.col("expected_events")
    status = F.when(wanted.isNull(), "NO_CALL").when(n < wanted, "MISSING").when(n > wanted, "UNEXPECTED").otherwise("COMPLETE")
    return calls.join(found, CALL_KEY, "full").select(
        *CALL_KEY, F.coalesce("_call_hash", "_event_hash").alias("tx_hash"), "method", "verdict", "expected_events",
        n.alias("found_events"), status.alias("status"),
    )


def assign_ids(judged: DataFrame) -> DataFrame:
    """Gapless ids of accepted additions (per round) and new rounds (per deployment)."""
    accepted = judged.filter(F.col("verdict") == "ACCEPTED")
    order = ["block_number", "tx_index"]
    adds = accepted.filter(F.col("method") == "addCandidate").withColumn(
        "assigned_id", F.row_number().over(Window.partitionBy(*ROUND_KEY).orderBy(*order))
    )
    creates = accepted.filter(F.col("method") == "createElection").withColumn(
        "assigned_id", F.row_number().over(Window.partitionBy(*DEPLOYMENT_KEY).orderBy(*order)) + 1
    )
    cols = ["chain_id", "contract_address", "block_number", "tx_index", "method", "round_id"]
    return adds.select(*cols, F.col("assigned_id").cast("bigint").alias("assigned_id")).unionByName(
        creates.select(*cols, F.col("assigned_id").cast("bigint").alias("assigned_id"))
    )


def first_valid_ballots(judged: DataFrame) -> DataFrame:
    """One row per round and voter with an accepted ballot, and the number of attempts.

    A vote relayed through another contract before a wallet's own ballots uses up its vote.
    """
    votes = judged.filter((F.col("method") == "vote") & F.col("round_id").isNotNull())
    return votes.groupBy(*ROUND_KEY, F.col("sender").alias("voter")).agg(
        F.min(F.when(F.col("verdict") == "ACCEPTED", F.struct("block_number", "tx_index", "candidate_id"))).alias("b"),
        F.count("*").cast("bigint").alias("attempts"),
    ).filter(F.col("b").isNotNull()).select(
        *ROUND_KEY, "voter", "b.candidate_id", "b.block_number", "b.tx_index", "attempts"
    )


def decide_ballots(ballots: DataFrame, key: list[str], order: str) -> DataFrame:
    """Verdicts of ballots from their check flags, in the contract's order.

    ``ballots`` carries boolean columns ``wrong_state``, ``whitelisted``,
    ``past_deadline``, ``bad_candidate`` and optionally ``voted_before`` (a
    vote already recorded elsewhere), plus the ordering column ``order``. The
    first valid ballot of each ``key`` is accepted; later ballots that pass
    the state and whitelist checks are ALREADY_VOTED.
    """
    if "voted_before" not in ballots.columns:
        ballots = ballots.withColumn("voted_before", F.lit(False))
    valid = ~F.col("wrong_state") & F.col("whitelisted") & ~F.col("past_deadline") & ~F.col("bad_candidate")
    b = ballots.withColumn("_valid", valid)
    first = b.filter("_valid").groupBy(*key).agg(F.min(order).alias("_first_valid"))
    b = b.join(first, key, "left")
    already = F.col("voted_before") | F.coalesce(F.col("_first_valid") < F.col(order), F.lit(False))
    verdict = (
        F.when(F.col("wrong_state"), "WRONG_STATE")
        .when(~F.col("whitelisted"), "NOT_WHITELISTED")
        .when(already, "ALREADY_VOTED")
        .when(F.col("past_deadline"), "PAST_DEADLINE")
        .when(F.col("bad_candidate"), "BAD_CANDIDATE")
        .otherwise("ACCEPTED")
    )
    return b.withColumn("verdict", verdict).drop("_valid", "_first_valid")
