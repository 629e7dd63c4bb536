"""Streams over several files, with stops, late rounds, moved heads and empty logs, against the batch tables."""

import os

import pytest
from pyspark.sql import functions as F

from ballotlake.functions.abi import EVENT_TOPICS
from ballotlake.plans.results_jobs import run_tally
from ballotlake.plans.warehouse_jobs import full_tables
from ballotlake.plans.context import ElectionLog
from ballotlake.sources.logs import decode_logs, event_log
from ballotlake.sources.store import Warehouse
from ballotlake.sources.tables import INPUT_SCHEMAS, Tables
from ballotlake.streaming import jobs


def test_late_rounds_moved_heads_and_restarts_equal_the_batch_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tables = Tables(spark, root)
    # Made-up delay: all ElectionCreated logs but a chain's first ones arrive last, with some rows repeated.
    created = F.lower(F.get("topics", F.lit(0))) == EVENT_TOPICS["ElectionCreated"]
    late = created & (F.col("block_number") % 2 == 0)
    cuts = [tables.raw_logs.filter(~late & (F.col("log_index") == 0)), tables.raw_logs.filter(~late), tables.raw_logs.filter(late)]
    store, tally_store = Warehouse(spark, f"{tmp_path}/w"), Warehouse(spark, f"{tmp_path}/t")
    low, high = (tables.heads.select("chain_id", (F.lit(n).cast("long")).alias("latest_block")) for n in (0, 1 << 40))
    for part in cuts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/input/raw_logs.parquet")
        jobs.stream_sync(spark, f"{tmp_path}/input", store, f"{tmp_path}/c", deployments=tables.deployments, heads=high if part is not cuts[2] else low)
        live = jobs.live_tally(spark, f"{tmp_path}/input", tally_store, f"{tmp_path}/ct", deployments=tables.deployments)
    # Nothing arrives any more; the head alone releases what was held.
    rounds = jobs.stream_sync(spark, f"{tmp_path}/input", store, f"{tmp_path}/c", deployments=tables.deployments, heads=high)
    want = full_tables(ElectionLog(spark, root))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(rounds) == rows(want["rounds"].select(*rounds.columns))
    for name, skip in (("candidates", []), ("votes", []), ("whitelist", []), ("event_log", ["ingested_at"])):
        got = store.table(name).drop(*skip)
        assert rows(got) == rows(want[name].select(*got.columns)), name
    assert rows(jobs.compare_tallies(live, run_tally(spark, root)).filter("NOT matches")) == []


def test_an_empty_log_gives_an_empty_tally(spark, tmp_path):
    for name in ("raw_logs", "deployments", "heads"):
        spark.createDataFrame([], INPUT_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.run_live_tally(spark, str(tmp_path)).count() == 0
    assert jobs.run_stream_sync(spark, str(tmp_path)).count() == 0
    assert jobs.run_release_confirmed(spark, str(tmp_path)).count() == 0
    assert jobs.run_release_on_heads(spark, str(tmp_path)).count() == 0


def test_heads_release_held_events_however_the_stream_is_cut(spark, data_dir, tmp_path):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    # Made-up arrival: in the order of blocks, but every fifth block comes 40 blocks' time late and some rows come twice.
    late = F.when(F.col("block_number") % 5 == 0, 40).otherwise(0)
    logs = tables.raw_logs.withColumn("fetched_at", F.timestamp_seconds(F.col("block_number") % 1_000_000 + late))
    logs = logs.unionByName(logs.filter("log_index % 4 = 0").withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 90 SECONDS")))
    rows = logs.select("chain_id", "block_number", "log_index", "fetched_at").collect()
    known = event_log(decode_logs(tables.raw_logs, tables.deployments)).select("chain_id", "block_number", "log_index").collect()
    heads, arrived = {}, {}
    for r in rows:
        heads.setdefault(r.chain_id, []).append((r.fetched_at, r.block_number))
        place = r.chain_id, r.block_number, r.log_index
        arrived[place] = min(arrived.get(place, r.fetched_at), r.fetched_at)
    want = {}
    for place in map(tuple, known):
        deep = min((at for at, block in heads[place[0]] if block >= place[1] + 3), default=None)
        want[place] = arrived[place], deep and max(deep, arrived[place])
    times = sorted(r.fetched_at for r in rows)
    for name, cuts in (("whole", []), ("parts", [times[len(times) // 3], times[len(times) // 2]])):
        edges, root, store = [None, *cuts, None], f"{tmp_path}/{name}", Warehouse(spark, f"{tmp_path}/{name}/w")
        for low, high in zip(edges, edges[1:]):
            part = logs if low is None else logs.filter(F.col("fetched_at") > F.lit(low))
            part = part if high is None else part.filter(F.col("fetched_at") <= F.lit(high))
            part.coalesce(1).write.mode("append").parquet(f"{root}/raw_logs.parquet")
            out = jobs.release_on_heads(spark, root, store, f"{root}/c", deployments=tables.deployments)
        got = out.collect()
        assert {(r.chain_id, r.block_number, r.log_index): (r.arrived_at, r.released_at) for r in got} == want and len(got) == len(want)
        assert all(r.was_held == (r.released_at != r.arrived_at) for r in got) and {r.was_held for r in got} == {True, False}


def batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


@pytest.mark.parametrize("job", [jobs.stream_sync, jobs.release_confirmed, jobs.release_on_heads, jobs.live_tally])
def test_a_backlog_of_many_files_is_one_batch(spark, data_dir, tmp_path, job):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    rows = {}
    for files in (1, 6):
        root = f"{tmp_path}/{files}"
        tables.raw_logs.repartition(files, "block_number").write.parquet(f"{root}/raw_logs.parquet")
        out = job(spark, root, Warehouse(spark, f"{root}/w"), f"{root}/c", deployments=tables.deployments, heads=tables.heads)
        rows[files] = sorted(map(str, out.collect()))
        assert batches(f"{root}/c") == 1
    assert rows[1] == rows[6] != []


def test_repeated_logs_are_dropped_whatever_the_order_of_files(spark, data_dir, tmp_path):
    logs = Tables(spark, f"{data_dir}/sf0.001").raw_logs
    on_time = logs.filter("fetched_at <= block_time + INTERVAL 10 MINUTES")
    want = sorted(map(tuple, on_time.select(*jobs.LOG_POSITION).distinct().collect()))
    middle = logs.approxQuantile("block_number", [0.5], 0.01)[0]
    for part in (logs.filter(F.col("block_number") > middle), logs.filter(F.col("block_number") <= middle), logs.limit(50)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_logs.parquet")  # the newest blocks come first, some rows again
        out = jobs.dedupe_stream(spark, str(tmp_path), Warehouse(spark, f"{tmp_path}/w"), f"{tmp_path}/c")
    assert sorted(map(tuple, out.select(*jobs.LOG_POSITION).collect())) == want


def test_events_are_computed_once_to_find_when_they_are_deep(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(block):
        seen.add(1)
        return block

    logs = spark.range(200).selectExpr("id % 2 AS chain_id", "id * 1000 AS block_number", "timestamp_seconds(id) AS fetched_at")
    events = logs.select("chain_id", F.udf(count, "long")("block_number").alias("block_number"))
    rows = jobs.first_deep(events, logs).collect()
    assert len(rows) == 200 and sum(r.deep_at is None for r in rows) == 2
    assert seen.value == 200
