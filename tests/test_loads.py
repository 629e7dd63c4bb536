"""Loads in a row, change capture, the catalog's tables, completeness of the log and turnout."""

import datetime as dt

import pytest
from pyspark.sql import Row, functions as F

from ballotlake.operators import audit, results
from ballotlake.plans import results_jobs
from ballotlake.plans.warehouse_jobs import LoadInputs, sync_warehouse
from ballotlake.sources.catalog import TABLES, create_warehouse
from ballotlake.sources.store import Warehouse
from ballotlake.sources.tables import INPUT_SCHEMAS

A, B = "0x" + "ab" * 20, "0x" + "cd" * 20


def same_rows(left, right):
    return sorted(map(str, left.collect())) == sorted(map(str, right.select(*left.columns).collect()))


def test_the_catalog_warehouse_can_be_reset_and_read_when_empty(spark, data_dir):
    store = create_warehouse(spark, "test_warehouse")
    assert [store.table(name).count() for name in TABLES] == [0] * 6 and store.summary().count() == 0
    log = LoadInputs(spark, f"{data_dir}/sf0.001", spark.createDataFrame([], INPUT_SCHEMAS["sync_state"]))
    sync_warehouse(log, store)
    first = store.summary().collect()
    assert store.table("sync_state").count() > 0 and sum(r.vote_count for r in first) > 0
    sync_warehouse(log, store)  # a second load of the same range changes nothing
    assert sorted(map(str, store.summary().collect())) == sorted(map(str, first))
    assert create_warehouse(spark, "test_warehouse").summary().count() == 0


def test_missing_and_unexpected_events_are_told_apart(spark):
    calls = [(1, "vote", "ACCEPTED"), (2, "vote", "ACCEPTED"), (3, "vote", "WRONG_STATE"), (4, "registerVoters", "ACCEPTED"), (5, "vote", "WRONG_STATE"), (6, "registerVoters", "ACCEPTED")]
    judged = spark.createDataFrame([(1, A, n, 0, f"0x{n}", m, v) for n, m, v in calls], "chain_id long, contract_address string, block_number long, tx_index int, tx_hash string, method string, verdict string")
    batches = spark.createDataFrame([(1, A, 4, 0, s) for s in ("REGISTERED", "SKIPPED_ZERO", "REGISTERED")], "chain_id long, contract_address string, block_number long, tx_index int, element_status string")
    events = spark.createDataFrame([(1, A, n, 0, f"0x{n}") for n in (1, 3, 4, 7, 7)], "chain_id long, contract_address string, block_number long, tx_index int, tx_hash string")
    got = {r.block_number: (r.expected_events, r.found_events, r.status) for r in audit.log_completeness(judged, batches, events).collect()}
    assert got == {1: (1, 1, "COMPLETE"), 2: (1, 0, "MISSING"), 3: (0, 1, "UNEXPECTED"), 4: (2, 1, "MISSING"), 5: (0, 0, "COMPLETE"), 6: (0, 0, "COMPLETE"), 7: (None, 2, "NO_CALL")}


def test_a_relayed_vote_uses_up_the_vote(spark):
    rows = [(1, 5, "ALREADY_VOTED"), (2, 6, "BAD_CANDIDATE"), (2, 8, "ACCEPTED"), (2, 9, "ALREADY_VOTED")]
    judged = spark.createDataFrame([(1, A, 1, f"0x{w}", 7, b, 0, "vote", v) for w, b, v in rows], "chain_id long, contract_address string, round_id long, sender string, candidate_id long, block_number long, tx_index int, method string, verdict string")
    assert [(r.voter, r.block_number, r.attempts) for r in audit.first_valid_ballots(judged).collect()] == [("0x2", 8, 3)]


def test_turnout_fills_empty_hours(spark):
    start = dt.datetime(2026, 9, 1, 10, 30)
    rounds = spark.createDataFrame([(1, A, 1, start), (1, A, 2, start), (1, B, 1, None)], "chain_id long, contract_address string, round_id long, start_time timestamp")
    cast = [(A, 1, 5), (A, 1, 59), (A, 1, 200), (B, 1, 3)]
    votes = spark.createDataFrame([(1, c, r, start + dt.timedelta(minutes=m)) for c, r, m in cast], "chain_id long, contract_address string, round_id long, voted_at timestamp")
    wallets = spark.createDataFrame([(1, A, 1, w) for w in "wxyzw"], "chain_id long, contract_address string, round_id long, wallet string")
    got = results.turnout_by_hour(rounds, votes, wallets).orderBy("hour_no").collect()
    assert [(r.hour_no, r.votes, r.votes_so_far, r.turnout) for r in got] == [(0, 2, 2, 0.5), (1, 0, 2, 0.5), (2, 0, 2, 0.5), (3, 1, 3, 0.75)]


def test_the_last_turnout_is_the_vote_count_of_the_summary(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = results_jobs.run_turnout_by_hour(spark, root).groupBy("chain_id", "contract_address", "round_id").agg(F.max("votes_so_far").alias("n"))
    summary = results_jobs.run_election_summary(spark, root).filter("vote_count > 0 AND start_time IS NOT NULL")
    assert same_rows(last, summary.select("chain_id", "contract_address", "round_id", F.col("vote_count").alias("n")))
    assert results_jobs.run_tally(spark, root).agg(F.sum("vote_count")).first()[0] == summary.agg(F.sum("vote_count")).first()[0]


@pytest.mark.parametrize("job", [results_jobs.run_tally, results_jobs.run_winner, results_jobs.run_build_rounds])
def test_reports_copy_no_images(spark, data_dir, job, monkeypatch):
    kept = []
    from ballotlake.plans import context

    store = context.materialize
    monkeypatch.setattr(context, "materialize", lambda df: kept.append(df.columns) or store(df))
    job(spark, f"{data_dir}/sf0.001")
    assert kept and not any({"image", "name"} & set(columns) for columns in kept)


def test_appends_read_touched_blocks_only_and_hashes_have_filters(spark, tmp_path):
    store = Warehouse(spark, f"{tmp_path}/w")
    schema = "chain_id long, contract_address string, block_number long, log_index int, tx_hash string"
    blocks = [(1, 5), (1, 99_999), (1, 100_000), (1, 250_000), (2, 5), (2, 250_000)]
    store.append("event_log", spark.createDataFrame([(c, A, b, 0, f"0x{b}") for c, b in blocks], schema))
    spans = [Row(chain_id=1, low=100_007, high=199_999), Row(chain_id=2, low=0, high=9)]
    touched = store.table("event_log", spans)
    assert {(r.chain_id, r.block_number) for r in touched.collect()} == {(1, 100_000), (2, 5)}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "block_range" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert store.table("event_log", []).isEmpty()
    reader, conf = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader, spark._jsc.hadoopConfiguration()
    for file in (tmp_path / "w/event_log").rglob("*.parquet"):
        columns = reader.readFooter(conf, spark._jvm.org.apache.hadoop.fs.Path(str(file))).getBlocks()[0].getColumns()
        assert [c.getPath().toDotString() for c in columns if c.getBloomFilterOffset() > 0] == ["tx_hash"]
