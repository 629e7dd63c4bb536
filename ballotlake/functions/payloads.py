"""The JSON payload stored with each event of the audit log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "voter STRING, candidateId BIGINT"


def pack_payload(event_name: Column, voter: Column, candidate_id: Column) -> Column:
    """{"voter":V} for registrations, {"voter":V,"candidateId":N} for votes, {} otherwise."""
    return (
        F.when(event_name == "VoterRegistered", F.to_json(F.struct(voter.alias("voter"))))
        .when(
            event_name == "VoteCast",
            F.to_json(F.struct(voter.alias("voter"), candidate_id.alias("candidateId"))),
        )
        .otherwise(F.lit("{}"))
    )


def unpack_payload(payload: Column) -> Column:
    """Struct of (voter, candidateId); absent keys are null."""
    return F.from_json(payload, PAYLOAD_SCHEMA)
