"""Hand-made cases for the verdict order, the as-of join and the client rules."""

import datetime as dt

from pyspark.sql import functions as F

from ballotlake.functions.text import is_usable_image_url, normalize_image_url
from ballotlake.operators import audit, intake, results, rounds
from ballotlake.operators.asof import attach_round
from ballotlake.sources.ranges import fetch_with_halving, log_chunk_plan

EVENT_SCHEMA = (
    "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, log_index INT, "
    "tx_hash STRING, block_time TIMESTAMP, event_name STRING, round_id BIGINT, voter STRING, "
    "candidate_id BIGINT, name STRING, image STRING, created_at TIMESTAMP, start_time TIMESTAMP, "
    "end_time TIMESTAMP, ended_at TIMESTAMP"
)
C = "0x" + "c" * 40
ADMIN = "0x" + "d" * 40


def ts(t):
    return dt.datetime(2026, 9, 1) + dt.timedelta(seconds=t)


def wallet(ch):
    return "0x" + ch * 40


def _event(t, event, **kw):
    row = dict(chain_id=1, contract_address=C, block_number=t, tx_index=0, log_index=kw.pop("li", 0),
               tx_hash=f"0x{t:064x}", block_time=ts(t), event_name=event, round_id=None, voter=None,
               candidate_id=None, name=None, image=None, created_at=None, start_time=None, end_time=None,
               ended_at=None)
    row.update(kw)
    return row


def ballot_world(spark):
    ev = [
        _event(1, "ElectionCreated", round_id=1, created_at=ts(1)),
        _event(2, "CandidateAdded", candidate_id=1, name="Ann", image=""),
        _event(3, "CandidateAdded", candidate_id=2, name="Binh", image=""),
        _event(4, "CandidateAdded", candidate_id=3, name="Chi", image=""),
        _event(5, "VoterRegistered", voter=wallet("a")),
        _event(6, "VoterRegistered", voter=wallet("b")),
        _event(7, "VoterRegistered", voter=wallet("e")),
        _event(100, "ElectionStarted", start_time=ts(100), end_time=ts(200)),
        _event(210, "ElectionEnded", ended_at=ts(210)),
    ]
    ballots = [(90, "a", 1), (110, "f", 9), (120, "a", 0), (125, "a", 4), (130, "a", 2), (140, "a", 9),
               (200, "b", 1), (201, "b", 1), (202, "e", 9), (220, "e", 1)]
    for t, who, cid in ballots:
        if (t, who) in {(130, "a"), (200, "b")}:
            ev.append(_event(t, "VoteCast", voter=wallet(who), candidate_id=cid, li=1))
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    calls = spark.createDataFrame(
        [(1, C, t, 0, -1, f"0x{t:064x}", ts(t), wallet(who), "vote", None, None, None, None, None, cid, None)
         for t, who, cid in ballots],
        "chain_id BIGINT, contract_address STRING, block_number BIGINT, tx_index INT, log_index INT, "
        "tx_hash STRING, block_time TIMESTAMP, sender STRING, method STRING, voter STRING, "
        "voters ARRAY<STRING>, name STRING, image STRING, candidate_address STRING, candidate_id BIGINT, "
        "duration_s BIGINT",
    )
    deployments = spark.createDataFrame([(1, C, ADMIN, None, None)],
                                        "chain_id BIGINT, contract_address STRING, admin_address STRING, "
                                        "start_block BIGINT, legacy_end_time TIMESTAMP")
    return events, calls, deployments


def test_ballot_verdict_order(spark):
    events, calls, deployments = ballot_world(spark)
    attached = attach_round(events, events)
    judged = audit.audit_calls(calls, deployments, attached)
    got = {r.block_number: r.verdict for r in audit.ballots(judged).collect()}
    assert got == {
        90: "WRONG_STATE", 110: "NOT_WHITELISTED", 120: "BAD_CANDIDATE", 125: "BAD_CANDIDATE",
        130: "ACCEPTED", 140: "ALREADY_VOTED", 200: "ACCEPTED", 201: "ALREADY_VOTED",
        202: "PAST_DEADLINE", 220: "WRONG_STATE",
    }


def test_tally_winner_and_co_winners(spark):
    events, _, deployments = ballot_world(spark)
    attached = attach_round(events, events)
    built = rounds.build_rounds(attached, deployments)
    tally = results.tally(results.round_candidates(attached), results.round_votes(attached))
    assert sorted((r.candidate_id, r.vote_count) for r in tally.collect()) == [(1, 1), (2, 1), (3, 0)]
    w = results.winner(built, tally).collect()[0]
    assert (w.winner_id, w.winner_name, w.winner_votes) == (1, "Ann", 1)
    assert sorted(r.candidate_id for r in results.co_winners(tally).collect()) == [1, 2]
    state = built.collect()[0]
    assert state.state == "Ended" and state.candidate_count == 3


def test_rows_before_first_round_have_no_round(spark):
    events, _, _ = ballot_world(spark)
    early = spark.createDataFrame([_event(0, "VoterRegistered", voter=wallet("z"))], EVENT_SCHEMA)
    out = attach_round(early.unionByName(events), events).filter("block_number = 0").collect()[0]
    assert out.round_id is None and out.state is None


def test_image_urls(spark):
    rows = ["IPFS://Qm1", "//a.example/x", "a.example/x", "photo", "ftp://a.example/x", "  ", "data:image/png;base64,AA"]
    df = spark.createDataFrame([(r,) for r in rows], "u STRING")
    got = [(r.n, r.ok) for r in df.select(
        normalize_image_url(F.col("u")).alias("n")).select("n", is_usable_image_url(F.col("n")).alias("ok")).collect()]
    assert got[0] == ("https://ipfs.io/ipfs/Qm1", True)
    assert got[1] == ("https://a.example/x", True)
    assert got[2] == ("https://a.example/x", True)
    assert got[3] == ("photo", False)
    assert got[4][0] == "https://ftp://a.example/x"
    assert got[5] == ("", False)
    assert got[6][1] is True


def test_durations(spark):
    rows = [(1, ""), (2, "0"), (3, "2"), (4, "1.5"), (5, "1e3"), (6, "abc"), (7, None), (8, "-1"),
            (9, "１２"), (10, "999999999999999999999999")]
    df = spark.createDataFrame(rows, "request_id BIGINT, minutes STRING")
    got = {r.request_id: (r.duration_s, r.status) for r in intake.resolve_durations(df).collect()}
    assert got[1] == (300, "OK") and got[2] == (300, "OK") and got[3] == (120, "OK")
    assert got[4] == (90, "OK") and got[5] == (60000, "OK") and got[6] == (300, "OK")
    assert got[7] == (300, "OK") and got[8] == (None, "INVALID") and got[9] == (300, "OK")
    assert got[10] == (None, "INVALID")


def test_chunk_plan(spark):
    ranges = spark.createDataFrame([(1, C, 0, 24000, 24003, False), (1, "0xe", 5, 4, 7, True)],
                                   "chain_id BIGINT, contract_address STRING, from_block BIGINT, "
                                   "to_block BIGINT, latest_block BIGINT, is_empty BOOLEAN")
    got = [(r.chunk_from, r.chunk_to) for r in log_chunk_plan(ranges).orderBy("chunk_index").collect()]
    assert got == [(0, 11999), (12000, 23999), (24000, 24000)]


def test_fetch_halves_on_timeout():
    calls = []

    def node(chain, contract, start, end):
        calls.append((start, end))
        if end - start + 1 > 3000:
            raise RuntimeError("request timed out")
        return [start, end]

    got = list(fetch_with_halving(node, 1, C, 0, 5999))
    assert got == [[0, 2999], [3000, 5999]]
    assert calls == [(0, 5999), (0, 5999), (0, 2999), (3000, 5999)]


def test_import_whitelist_stops_at_first_bad(spark):
    a, b, c = wallet("a"), wallet("b"), wallet("c")
    uploads = spark.createDataFrame(
        [(1, C, 1, 1, f"{a}, {b};;junk {c}"), (1, C, 1, 2, f"{a} {a} {b}")],
        "chain_id BIGINT, contract_address STRING, round_id BIGINT, upload_id BIGINT, text STRING",
    )
    known = spark.createDataFrame([], "chain_id BIGINT, contract_address STRING, round_id BIGINT, wallet STRING")
    got = {(r.upload_id, r.token_index): r.status for r in intake.import_whitelists(uploads, known).collect()}
    assert got[(1, 0)] == "REGISTERED" and got[(1, 1)] == "REGISTERED"
    assert got[(1, 2)] == "MALFORMED" and got[(1, 3)] == "NOT_REACHED"
    assert got[(2, 0)] == "ALREADY" and got[(2, 1)] == "NOT_REACHED"
