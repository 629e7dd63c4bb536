"""Lead changes, certified results, late events, legacy results and moved images."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ballotlake.operators import certification, legacy
from ballotlake.plans import history_jobs, results_jobs
from ballotlake.plans.warehouse_jobs import LoadInputs, run_extract_logs
from ballotlake.sources.ranges import log_chunk_plan
from ballotlake.sources.store import Warehouse
from ballotlake.sources.tables import Tables

A, B = "0x" + "ab" * 20, "0x" + "cd" * 20
T0 = dt.datetime(2026, 9, 1)
EVENT = (
    "chain_id long, contract_address string, round_id long, event_name string, voter string, candidate_id long, block_number long, "
    "tx_index int, log_index int, tx_hash string, block_time timestamp, state string, end_time timestamp"
)


def event(name, block, voter=None, candidate=None, state="Voting", contract=A, minutes=0, end=None):
    return (1, contract, 1, name, voter, candidate, block, 0, block % 3, f"0x{block}", T0 + dt.timedelta(minutes=minutes), state, end)


def test_lead_changes_equal_a_plain_count(spark):
    rng = random.Random(5)
    # Made-up votes: repeated ones, voters who name two candidates, and an unknown candidate 9.
    casts = [(c, b, f"w{rng.randrange(60)}", rng.choice([1, 2, 3, 9])) for c in (A, B) for b in rng.sample(range(400), 120)]
    attached = spark.createDataFrame([event("VoteCast", b, v, k, contract=c) for c, b, v, k in casts], EVENT)
    candidates = spark.createDataFrame([(1, c, 1, k, f"n{k}") for c in (A, B) for k in (1, 2, 3, 4)], "chain_id long, contract_address string, round_id long, candidate_id long, name string")
    want = set()
    for contract in (A, B):
        counts, seen, leader, number = dict.fromkeys((1, 2, 3), 0), set(), None, 0
        for _, block, voter, k in sorted(c for c in casts if c[0] == contract):
            if k == 9 or (voter, k) in seen:
                continue
            seen.add((voter, k))
            counts[k] += 1
            best = min(counts, key=lambda i: (-counts[i], i))
            if best != leader:
                number += 1
                want.add((contract, number, block, best, f"n{best}", counts[best], leader))
                leader = best
    for stretch in (7, 4096):
        got = certification.lead_changes(candidates, attached, stretch).collect()
        assert {(r.contract_address, r.change_no, r.block_number, r.leader_id, r.leader_name, r.leader_votes, r.previous_id) for r in got} == want
        assert len(got) == len(want) > 8


def test_votes_a_contract_cannot_have_accepted(spark):
    rows = [event("VoterRegistered", b, f"w{b}", state="Created") for b in range(6)]
    rows += [event("CandidateAdded", 6, candidate=1, state="Created"), event("ElectionStarted", 7, end=T0 + dt.timedelta(minutes=9), state="Created")]
    rows += [event("VoteCast", 10, "w0", 1), event("VoteCast", 11, "w0", 1), event("VoteCast", 12, "w1", 2), event("VoteCast", 13, "stranger", 1),
             event("VoteCast", 14, "w2", 1, minutes=10), event("VoteCast", 15, "w3", 1, minutes=9), event("VoteCast", 16, "w4", 1, state="Ended"),
             event("VoteCast", 17, "w5", 1, state=None)]
    got = {r.block_number: r.reason for r in certification.invalid_votes(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {11: "ALREADY_VOTED", 12: "BAD_CANDIDATE", 13: "NOT_WHITELISTED", 14: "PAST_DEADLINE", 16: "WRONG_STATE", 17: "WRONG_STATE"}


def test_a_certificate_needs_all_three_checks(spark):
    key = "chain_id long, contract_address string, round_id long"
    rounds = spark.createDataFrame([(1, A, n, "Ended" if n < 6 else "Voting", 5) for n in range(1, 7)], key + ", state string, vote_count long")
    winners = spark.createDataFrame([(1, A, n, 1, "x", 5) for n in range(1, 7)], key + ", winner_id long, winner_name string, winner_votes long")
    of = lambda *numbers: spark.createDataFrame([(1, A, n) for n in numbers], key)
    counters = of(1, 4).withColumn("matches", F.col("round_id") == 1)
    read = of(1, 2, 3, 4).withColumn("contract_address", F.upper("contract_address"))
    got = certification.certify_rounds(rounds, winners, of(2, 2), of(3), counters, read).collect()
    assert {r.round_id: (r.invalid_votes, r.broken_transactions, r.counter_gaps, r.certified) for r in got} == {
        1: (0, 0, 0, True), 2: (2, 0, 0, False), 3: (0, 1, 0, False), 4: (0, 0, 1, False), 5: (0, 0, None, None)}


def test_the_last_leader_wins(spark, data_dir):
    root, key = f"{data_dir}/sf0.001", ["chain_id", "contract_address", "round_id"]
    last = history_jobs.run_lead_changes(spark, root).groupBy(*key).agg(F.max_by("leader_id", "change_no").alias("winner_id"))
    winners = results_jobs.run_winner(spark, root).filter("winner_id IS NOT NULL").select(*last.columns)
    assert sorted(map(str, last.collect())) == sorted(map(str, winners.collect())) != []


def test_late_events_reach_the_state_of_a_punctual_load(spark, data_dir, tmp_path):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    # Made-up arrival times: every third block comes in behind the cursor.
    late = F.when(F.col("block_number") % 3 == 0, F.lit(dt.datetime(2030, 1, 1))).otherwise(F.lit(dt.datetime(2020, 1, 1)))
    slow = Tables(spark, tables.root, raw_logs=tables.raw_logs.withColumn("fetched_at", late))
    punctual = Tables(spark, tables.root, raw_logs=tables.raw_logs.withColumn("fetched_at", F.lit(dt.datetime(2020, 1, 1))))
    store = Warehouse(spark, f"{tmp_path}/slow")
    got = history_jobs.backfill_late_events(slow, store).collect()
    want = history_jobs.backfill_late_events(punctual, Warehouse(spark, f"{tmp_path}/punctual")).collect()
    after = lambda rows: sorted(str((*r[:3], r.state_after, r.whitelist_after, r.votes_after, r.winner_after)) for r in rows)
    assert after(got) == after(want) != []
    assert sum(r.late_events for r in got) > 0 == sum(r.late_events for r in want)
    assert all((r.state_before, r.votes_before, r.winner_before) == (r.state_after, r.votes_after, r.winner_after) for r in want)
    assert store.read("sync_state") is None
    again = history_jobs.backfill_late_events(slow, store).collect()
    assert after(again) == after(got) and all(r.late_events == 0 and r.votes_before == r.votes_after for r in again)


def test_legacy_votes_and_winners(spark):
    calls = spark.createDataFrame(
        [(1, A, 1, 0, "addCandidate", "0xO", " Ann", "0xAA", None), (1, A, 2, 0, "addCandidate", "0xO", " Ann", None, None), (1, B, 3, 0, "addCandidate", "0xO", "Bo", None, None)]
        + [(1, A, b, 0, "vote", f"0x{b}", None, None, k) for b, k in ((4, 2), (5, 1), (6, 2), (7, 1))],
        "chain_id long, contract_address string, block_number long, tx_index int, method string, sender string, name string, candidate_address string, candidate_id long")
    audited = calls.withColumn("verdict", F.when(F.col("block_number") == 7, "PAST_DEADLINE").otherwise("ACCEPTED")).select(*legacy.LEGACY_COLUMNS)
    got = legacy.legacy_results(calls.unionAll(calls), audited).orderBy("contract_address", "candidate_id").collect()
    assert [(r.candidate_id, r.name, r.candidate_address, r.vote_count, r.is_winner) for r in got] == [
        (1, " Ann", "0xaa", 1, False), (2, " Ann", None, 2, True), (1, "Bo", None, 0, False)]


def test_states_follow_each_other_and_chunks_hold_their_logs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = history_jobs.run_round_timeline(spark, root).collect()
    starts = {(r.chain_id, r.contract_address, r.from_block, r.from_tx, r.from_log) for r in rows}
    assert all(r.to_block is None or (r.chain_id, r.contract_address, r.to_block, r.to_tx, r.to_log) in starts for r in rows) and rows
    logs = run_extract_logs(spark, root)
    chunks = log_chunk_plan(LoadInputs(spark, root).ranges)
    placed = logs.join(chunks, ["chain_id", "contract_address", "chunk_index"]).filter("block_number BETWEEN chunk_from AND chunk_to")
    assert placed.count() == logs.count() > 0
