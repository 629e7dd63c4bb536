"""Made-up calls for every rule of the contracts, and plain sequential versions of the distributed jobs."""

import random

from ballotlake.operators import audit, intake, legacy, lookups, results, rounds
from ballotlake.operators.asof import attach_round
from ballotlake.sources.tables import INPUT_SCHEMAS
from test_hand_cases import ADMIN, C, EVENT_SCHEMA, _event, ts, wallet

ZERO = "0x" + "0" * 40
ROUND_WALLET = "chain_id BIGINT, contract_address STRING, round_id BIGINT, wallet STRING"


def call(t, method, sender=ADMIN, voter=None, voters=None, name=None, candidate=None, duration=None):
    return (1, C, t, 0, -1, f"0x{t:064x}", ts(t), sender, method, voter, voters, name, None, None, candidate, duration)


CALLS = [
    (call(2, "addCandidate", name="Ann"), "ACCEPTED"),
    (call(3, "addCandidate", name="Binh"), "ACCEPTED"),
    (call(5, "registerVoter", voter=wallet("a")), "ACCEPTED"),
    (call(50, "createElection"), "ROUND_NOT_ENDED"),
    (call(51, "registerVoter", wallet("f"), voter=wallet("b")), "NOT_ADMIN"),
    (call(52, "registerVoter", voter=ZERO), "ZERO_ADDRESS"),
    (call(53, "registerVoter", voter=wallet("A")), "ALREADY_REGISTERED"),
    (call(54, "registerVoters", voters=[]), "EMPTY_BATCH"),
    (call(55, "registerVoters", voters=[wallet("a"), ZERO, wallet("e"), wallet("E")]), "ACCEPTED"),
    (call(56, "addCandidate", name=""), "EMPTY_NAME"),
    (call(57, "startElection", duration=0), "BAD_DURATION"),
    (call(58, "endElection"), "WRONG_STATE"),
    (call(100, "startElection", duration=100), "ACCEPTED"),
    (call(110, "addCandidate", name="Chi"), "WRONG_STATE"),
    (call(150, "endElection"), "TOO_EARLY"),
    (call(210, "endElection"), "ACCEPTED"),
    (call(300, "createElection"), "ACCEPTED"),
    (call(310, "startElection", duration=60), "NO_CANDIDATES"),
]


def world(spark):
    events = spark.createDataFrame([
        _event(1, "ElectionCreated", round_id=1, created_at=ts(1)),
        _event(2, "CandidateAdded", candidate_id=1, name="Ann", image=""),
        _event(3, "CandidateAdded", candidate_id=2, name="Binh", image=""),
        _event(5, "VoterRegistered", voter=wallet("a")),
        _event(55, "VoterRegistered", voter=wallet("e")),
        _event(100, "ElectionStarted", start_time=ts(100), end_time=ts(200)),
        _event(120, "VoteCast", voter=wallet("a"), candidate_id=2),
        _event(210, "ElectionEnded", ended_at=ts(210)),
        _event(300, "ElectionCreated", round_id=2, created_at=ts(300)),
    ], EVENT_SCHEMA)
    deployments = spark.createDataFrame([(1, C, ADMIN, 0, None)], INPUT_SCHEMAS["deployments"])
    return attach_round(events, events), deployments


def test_every_administrative_rule(spark):
    attached, deployments = world(spark)
    calls = spark.createDataFrame([c for c, _ in CALLS] * 2, INPUT_SCHEMAS["calls"])  # repeated rows count once
    judged = audit.audit_calls(calls, deployments, attached)
    assert {r.block_number: r.verdict for r in audit.call_audit(judged).collect()} == {c[2]: v for c, v in CALLS}
    batch = sorted((r.element_index, r.element_status) for r in audit.register_batches(judged, attached).filter("block_number = 55").collect())
    assert batch == [(0, "SKIPPED_REPEAT"), (1, "SKIPPED_ZERO"), (2, "REGISTERED"), (3, "SKIPPED_REPEAT")]
    assert {r.block_number: r.assigned_id for r in audit.assign_ids(judged).collect()} == {2: 1, 3: 2, 300: 2}
    start = audit.starts(judged).filter("verdict = 'ACCEPTED'").collect()
    assert [(r.start_time, r.deadline) for r in start] == [(ts(100), ts(200))]
    assert {r.block_number: r.new_round_id for r in audit.round_changes(judged).collect()} == {50: None, 58: None, 150: None, 210: None, 300: 2}
    phases = {r.block_number: r.verdict for r in audit.call_phase(judged).collect()}
    assert phases[51] == "PASS" and phases[110] == "WRONG_STATE" and 50 not in phases
    admins = audit.admin_calls(calls, deployments)
    assert [r.block_number for r in admins.filter("verdict = 'NOT_ADMIN'").collect()] == [51]


def test_lookups_of_known_and_unknown_rounds(spark):
    attached, deployments = world(spark)
    built = rounds.build_rounds(attached, deployments)
    probes = spark.createDataFrame(
        [(1, 1, C, 1, wallet("A"), 2), (2, 1, C, 1, wallet("e"), 9), (3, 1, C, None, wallet("a"), 1), (4, 1, C, 7, wallet("a"), 1), (5, 1, C, 1, None, 1)],
        INPUT_SCHEMAS["probes"],
    )
    resolved = lookups.resolve_probes(probes, built)
    facts = lookups.with_wallet_facts(resolved, audit.wallet_facts(attached))
    assert {r.probe_id: r.is_registered for r in lookups.is_registered(facts).collect()} == {1: True, 2: True, 3: False, 4: None, 5: False}
    assert {r.probe_id: r.has_voted for r in lookups.has_voted(facts).collect()} == {1: True, 2: False, 3: False, 4: None, 5: False}
    tally = results.tally(results.round_candidates(attached), results.round_votes(attached))
    found = {r.probe_id: (r.candidate_id, r.name, r.vote_count) for r in lookups.lookup_candidates(resolved, tally).collect()}
    assert found == {1: (2, "Binh", 1), 2: (0, "", 0), 3: (0, "", 0), 4: (None, None, None), 5: (1, "Ann", 0)}
    states = {r.probe_id: (r.round_id, r.status, r.state) for r in lookups.lookup_rounds(resolved).collect()}
    assert states[1] == (1, "OK", "Ended") and states[3] == (2, "OK", "Created") and states[4] == (7, "UNKNOWN_ROUND", None)


def test_legacy_contract_rules(spark):
    expected = [
        (call(10, "addCandidate"), "ACCEPTED"), (call(11, "addCandidate", wallet("a")), "NOT_ADMIN"),
        (call(20, "vote", candidate=1), "OWNER_CANNOT_VOTE"), (call(21, "vote", wallet("a"), candidate=2), "BAD_CANDIDATE"),
        (call(22, "vote", wallet("a"), candidate=1), "ACCEPTED"), (call(23, "vote", wallet("A"), candidate=1), "ALREADY_VOTED"),
        (call(200, "vote", wallet("b"), candidate=1), "PAST_DEADLINE"), (call(201, "addCandidate"), "PAST_DEADLINE"),
    ]
    deployments = spark.createDataFrame([(1, C, ADMIN, 0, ts(200))], INPUT_SCHEMAS["deployments"])
    calls = spark.createDataFrame([c for c, _ in expected], INPUT_SCHEMAS["calls"])
    assert {r.block_number: r.verdict for r in legacy.audit_legacy_calls(calls, deployments).collect()} == {c[2]: v for c, v in expected}


def test_round_attribution_equals_a_replay(spark):
    rnd, events, expected = random.Random(8), [], {}
    for contract in ("0xa", "0xb"):
        current, state, n = None, None, 0
        for t in sorted(rnd.sample(range(500), 60) + rnd.sample(range(10**6, 10**8), 60)):
            kind = rnd.choice(["ElectionCreated", "ElectionStarted", "ElectionEnded", *["VoteCast"] * 4])
            n += kind == "ElectionCreated"
            own = n if kind == "ElectionCreated" else None
            events.append(_event(t, kind, contract_address=contract, round_id=own))
            expected[contract, t] = (own, "Created") if own else (current, state)
            if own:
                current, state = own, "Created"
            elif current and kind != "VoteCast":
                state = "Voting" if kind == "ElectionStarted" else "Ended"
    log = spark.createDataFrame(events, EVENT_SCHEMA)
    for width in (1, 4096):
        assert {(r.contract_address, r.block_number): (r.round_id, r.state) for r in attach_round(log, log, width).collect()} == expected


def test_many_uploads_of_a_round_equal_one_after_another(spark):
    rnd = random.Random(2)
    wallets = [wallet(c) for c in "123456789abcdef"] + [f"0x{k:040x}" for k in range(1, 60)]
    uploads = [(1, C, k % 2, k, " ".join(rnd.choice([*wallets, "junk"]) for _ in range(rnd.randint(1, 6)))) for k in range(60)]
    known, expected = {(0, wallets[0]), (1, wallets[1])}, {}
    before = spark.createDataFrame([(1, C, r, w) for r, w in known], ROUND_WALLET)
    for _, _, r, upload, text in uploads:
        stopped = False
        for i, token in enumerate(text.split()):
            bad = "MALFORMED" if token == "junk" else "ALREADY" if (r, token) in known else None
            expected[upload, i] = "NOT_REACHED" if stopped else bad or "REGISTERED"
            stopped = stopped or bad is not None
            if not stopped:
                known.add((r, token))
    frame = spark.createDataFrame(uploads, INPUT_SCHEMAS["uploads"])
    assert {(r.upload_id, r.token_index): r.status for r in intake.import_whitelists(frame, before).collect()} == expected
