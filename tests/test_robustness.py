"""Inputs made to break decoding, typed numbers and warehouse loads."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ballotlake.functions.abi import EVENT_TOPICS
from ballotlake.functions.addresses import address_label
from ballotlake.operators.intake import resolve_durations
from ballotlake.functions.text import read_number
from ballotlake.plans.warehouse_jobs import LoadInputs, sync_warehouse
from ballotlake.sources.logs import decode_logs
from ballotlake.sources.store import Warehouse
from ballotlake.sources.tables import INPUT_SCHEMAS

CONTRACT = "0x" + "ab" * 20


def word(n):
    return f"{n:064x}"


@pytest.mark.parametrize("data", [
    word(2**63 - 1) + word(64), word(64) + word(2**63 - 1), word(64) + word(96) + word(2**63 - 1) + word(0), word(64), "zz", "",
    word(64) + word(96) + word(0) + word(0) + "\n",
])
def test_bad_layouts_are_malformed(spark, data):
    topics = [EVENT_TOPICS["CandidateAdded"], "0x" + word(1)]
    row = (1, CONTRACT, 5, 0, 0, "0x1", None, topics, "0x" + data, None)  # deliberately corrupted log data
    logs = spark.createDataFrame([row], INPUT_SCHEMAS["raw_logs"])
    deployments = spark.createDataFrame([(1, CONTRACT, CONTRACT, 0, None)], INPUT_SCHEMAS["deployments"])
    assert [r.status for r in decode_logs(logs, deployments).collect()] == ["MALFORMED"]


def test_a_trailing_newline_is_no_address(spark):
    rows = spark.createDataFrame([(CONTRACT,), (CONTRACT + "\n",)], "a string").select(address_label(F.col("a")))
    assert [r[0] for r in rows.collect()] == ["VALID", "MALFORMED"]


def test_typed_numbers_are_never_rounded(spark):
    typed = {"1e-10": None, "1.0000000001": None, "10e-1": Decimal(1), "2.50000000000000": Decimal("2.5"), "0e99": Decimal(0), "": Decimal(0)}
    rows = spark.createDataFrame([(t,) for t in typed], "t string").select("t", read_number(F.col("t"))[1].alias("v"))
    assert {r.t: r.v for r in rows.collect()} == typed
    asked = spark.createDataFrame([(1, 1, CONTRACT, 1, "1e-10"), (2, 1, CONTRACT, 1, "1.5")], INPUT_SCHEMAS["requests"])
    assert [(r.status, r.duration_s) for r in resolve_durations(asked).orderBy("request_id").collect()] == [("INVALID", None), ("OK", 90)]


def content(store):
    names = {"rounds": [], "candidates": [], "whitelist": [], "votes": [], "event_log": ["ingested_at"], "quarantine": []}
    return {n: sorted(map(str, store.table(n).drop(*skip).collect())) for n, skip in names.items()}


def test_first_load_and_rerun_after_a_failure_equal_a_clean_run(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    nothing = spark.createDataFrame([], INPUT_SCHEMAS["sync_state"])
    clean, broken = Warehouse(spark, f"{tmp_path}/clean"), Warehouse(spark, f"{tmp_path}/broken")
    sync_warehouse(LoadInputs(spark, root, nothing), clean)
    append = Warehouse.append

    def fail_at_votes(self, name, df):
        if name == "event_log" and self.read("whitelist") is not None:
            raise OSError("made-up failure")
        append(self, name, df)

    monkeypatch.setattr(Warehouse, "append", fail_at_votes)
    with pytest.raises(OSError):
        sync_warehouse(LoadInputs(spark, root, nothing), broken)
    monkeypatch.setattr(Warehouse, "append", append)
    for _ in range(2):  # a second full run changes nothing either
        sync_warehouse(LoadInputs(spark, root, nothing), broken)
    assert content(broken) == content(clean)
    assert clean.table("votes").count() > 0


def test_a_load_scans_only_its_pending_blocks(spark, data_dir, capsys):
    log = LoadInputs(spark, f"{data_dir}/sf0.001")
    log.pending_decoded.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters") and "block_number" in line]
    assert pushed and all("GreaterThanOrEqual(block_number" in line and "LessThanOrEqual(block_number" in line for line in pushed)
