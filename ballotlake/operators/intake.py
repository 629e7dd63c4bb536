"""Admin-client intake rules applied to whole tables of typed input.

Whitelist uploads, candidate forms, typed durations, image URLs, address
arguments and the client's single-contract lock. Each rule is a column
expression; only the whitelist import needs ordering across uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.abi import epoch_to_timestamp
from ballotlake.functions.addresses import ZERO_ADDRESS, address_label, canon, chain_hex, is_well_formed
from ballotlake.functions.text import is_usable_image_url, normalize_image_url, read_number, trim_all
from ballotlake.functions.text import split_tokens
from ballotlake.operators.audit import CALL_KEY, distinct_calls
from ballotlake.operators.rounds import ROUND_KEY
from ballotlake.session import materialize

MAX_BIGINT = 9223372036854775807


def resolve_durations(requests: DataFrame) -> DataFrame:
    """Typed minutes -> seconds; null, zero or non-numeric means 5 minutes."""
    is_number, minutes = read_number(F.col("minutes"))
    default = F.col("minutes").isNull() | ~is_number | (minutes == 0)
    too_large = F.coalesce(is_number & minutes.isNull(), F.lit(False))
    seconds = F.when(default & ~too_large, F.lit(300).cast("decimal(38,9)")).otherwise(
        F.try_multiply(minutes, F.lit(60).cast("decimal(38,9)"))
    )
    ok = (
        ~too_large
        & seconds.isNotNull()
        & (seconds == F.floor(seconds))
        & (seconds >= 1)
        & (seconds <= F.lit(MAX_BIGINT).cast("decimal(38,0)"))
    )
    ok = F.coalesce(ok, F.lit(False))
    return requests.select(
        "request_id", "minutes",
        F.when(ok, seconds.cast("decimal(38,0)").cast("bigint")).alias("duration_s"),
        F.when(ok, "OK").otherwise("INVALID").alias("status"),
    )


def clean_image_urls(submissions: DataFrame) -> DataFrame:
    s = submissions.filter(F.col("image_url").isNotNull()).withColumn(
        "normalized", normalize_image_url(F.col("image_url"))
    )
    return s.select(
        "submission_id", "image_url", "normalized",
        is_usable_image_url(F.col("normalized")).alias("is_valid"),
    )


def clean_candidate_submissions(submissions: DataFrame) -> DataFrame:
    """Accept or reject candidate forms; accepted rows carry the name and image sent."""
    state = trim_all(F.col("state"))
    name = trim_all(F.col("name"))
    is_number, form_id = read_number(F.col("form_id"))
    missing = (
        F.col("form_id").isNull() | ~is_number | F.coalesce(form_id == 0, F.lit(False))
        | name.isNull() | (name == "")
    )
    file_url = F.col("file_data_url")
    has_file = F.coalesce(F.length(file_url) > 0, F.lit(False))
    url = normalize_image_url(F.col("image_url"))
    s = submissions.withColumn("_url", url)
    u = F.col("_url")
    verdict = (
        F.when(F.coalesce((state != "") & (F.lower(state) != "created"), F.lit(False)), "WRONG_STATE")
        .when(missing, "MISSING_ID_OR_NAME")
        .when(has_file & ~file_url.rlike("(?i)^data:image/"), "NOT_AN_IMAGE")
        .when(~has_file & F.coalesce(F.length(u) > 0, F.lit(False)) & ~is_usable_image_url(u), "BAD_IMAGE_URL")
        .when(~has_file & ~F.coalesce(F.length(u) > 0, F.lit(False)), "NO_IMAGE")
        .otherwise("ACCEPTED")
    )
    s = s.withColumn("verdict", verdict)
    accepted = F.col("verdict") == "ACCEPTED"
    return s.select(
        "submission_id", "chain_id", "contract_address", "round_id", "verdict",
        F.when(accepted, name).alias("name"),
        F.when(accepted, F.when(has_file, file_url).otherwise(u)).alias("image"),
    )


def audit_contract_changes(observations: DataFrame) -> DataFrame:
    """What the single-contract lock does with each (locked, configured) pair."""
    locked = F.lower(F.col("locked"))
    configured = F.lower(F.col("configured"))
    in_previous = F.coalesce(
        F.exists(F.col("previous"), lambda a: F.lower(a) == locked), F.lit(False)
    )
    outcome = (
        F.when(F.coalesce(~F.col("enabled"), F.lit(False)), "LOCK_OFF")
        .when(F.col("locked").isNull() | (F.col("locked") == ""), "FIRST_USE")
        .when(locked == configured, "SAME")
        .when(in_previous, "MIGRATION")
        .when(F.coalesce(F.col("allow_override"), F.lit(False)), "OVERRIDE")
        .otherwise("BLOCKED")
    )
    o = observations.withColumn("outcome", outcome)
    changes = F.col("outcome").isin("FIRST_USE", "MIGRATION", "OVERRIDE")
    return o.select(
        "observation_id", "outcome",
        F.when(changes, F.col("configured")).otherwise(F.col("locked")).alias("stored_after"),
        (F.col("outcome") == "OVERRIDE").alias("override_cleared"),
    )


def classify_addresses(calls: DataFrame) -> DataFrame:
    """Label every address argument of every distinct call."""

    def argument(slot: str, index: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(slot).alias("slot"), index.cast("int").alias("element_index"), value.alias("value"))

    singles = F.array(*(argument(c, F.lit(None), F.col(c)) for c in ("sender", "voter", "candidate_address")))
    batch = F.transform("voters", lambda address, index: argument("voters", index, address))
    arguments = F.coalesce(F.concat(singles, batch), singles)  # most calls have no batch
    rows = calls.dropDuplicates(CALL_KEY).select(*CALL_KEY, F.explode(arguments).alias("_a")).select(*CALL_KEY, "_a.*")
    return rows.filter(F.col("value").isNotNull()).withColumn("label", address_label(F.col("value")))


def normalize_keys(calls: DataFrame) -> DataFrame:
    """Canonical spelling of every call's chain id and addresses (repeats kept)."""
    return calls.select(
        "chain_id",
        chain_hex(F.col("chain_id")).alias("chain_hex"),
        "block_number", "tx_index",
        canon(F.col("contract_address")).alias("contract_address"),
        canon(F.col("sender")).alias("sender"),
        canon(F.col("voter")).alias("voter"),
        F.transform("voters", lambda a: F.lower(a)).alias("voters"),
        canon(F.col("candidate_address")).alias("candidate_address"),
    )


def import_whitelists(uploads: DataFrame, registered: DataFrame) -> DataFrame:
    """Registrations the client submits for each upload, stopping at the first bad address.

    ``registered`` holds R + ``wallet`` of wallets already whitelisted by the
    event log. Uploads of a round count in ``upload_id`` order. All uploads are
    judged at once by what they and the log hold; only wallets that several
    uploads of one round reach are then settled among those uploads.
    """
    u = uploads.dropDuplicates(["upload_id"]).withColumn("contract_address", canon(F.col("contract_address")))
    tokens = u.select(
        *ROUND_KEY, "upload_id", F.posexplode(split_tokens(F.col("text"))).alias("token_index", "token")
    )
    well_formed = is_well_formed(F.col("token"))
    tokens = tokens.withColumn("wallet", F.when(well_formed, F.lower("token")).otherwise(F.col("token")))
    same_upload = Window.partitionBy("upload_id", "wallet")
    tokens = tokens.withColumn("_repeat", F.min("token_index").over(same_upload) < F.col("token_index"))
    known = registered.select(*ROUND_KEY, "wallet").distinct().withColumn("_known", F.lit(True))
    tokens = tokens.join(known, ROUND_KEY + ["wallet"], "left")
    tokens = materialize(tokens.withColumn(
        "_bad",
        F.when(~well_formed, "MALFORMED").when(F.col("wallet") == ZERO_ADDRESS, "ZERO")
        .when(F.col("_known").isNotNull() | F.col("_repeat"), "ALREADY"),
    ))
    stops = tokens.filter("_bad IS NOT NULL").groupBy("upload_id").agg(F.min("token_index").alias("_stop"))
    tokens = tokens.join(stops, "upload_id", "left")
    earlier = _stops_at_earlier_uploads(tokens.filter("_stop IS NULL OR token_index < _stop"))
    tokens = tokens.join(earlier, "upload_id", "left")
    index, stop = F.col("token_index"), F.least("_stop", "_taken")
    status = (
        F.when(stop.isNull() | (index < stop), "REGISTERED")
        .when(index == stop, F.coalesce("_bad", F.lit("ALREADY")))
        .otherwise("NOT_REACHED")
    )
    return tokens.select("upload_id", index.cast("int").alias("token_index"), *ROUND_KEY, "wallet", status.alias("status"))


def _stops_at_earlier_uploads(reached: DataFrame) -> DataFrame:
    """upload_id and the first token (``_taken``) whose wallet an earlier upload of its round registers.

    An upload that stops sooner registers fewer wallets, which may let later
    uploads go further, so stops are worked out anew until none changes. Each
    pass is final for one more upload of every chain of uploads that share
    wallets, and mostly for all.
    """
    wallet = ROUND_KEY + ["wallet"]
    shared = reached.groupBy(*wallet).agg(F.count("*").alias("_uploads")).filter("_uploads > 1").drop("_uploads")
    shared = materialize(reached.select(*wallet, "upload_id", "token_index").join(shared, wallet))
    stops = shared.select("upload_id", F.col("token_index").alias("_taken")).limit(0)
    while True:
        registers = shared.join(stops, "upload_id", "left").filter("_taken IS NULL OR token_index < _taken")
        first = registers.groupBy(*wallet).agg(F.min("upload_id").alias("_first"))
        late = shared.join(first, wallet).filter("_first < upload_id")
        new = materialize(late.groupBy("upload_id").agg(F.min("token_index").alias("_taken")))
        before = stops.withColumnRenamed("_taken", "_before")
        if new.join(before, "upload_id", "full").filter("NOT (_taken <=> _before)").isEmpty():
            return new
        stops = new


def decode_round_snapshots(snapshots: DataFrame) -> DataFrame:
    """State names and deadline timestamps of the raw getter values."""
    raw = F.col("raw_state")
    state = F.when(raw == 1, "Voting").when(raw == 2, "Ended").otherwise("Created")
    return snapshots.select(
        "chain_id", canon(F.col("contract_address")).alias("contract_address"), "round_id",
        "read_block", canon(F.col("admin_address")).alias("admin_address"),
        state.alias("state"),
        F.when(F.col("end_epoch") > 0, epoch_to_timestamp(F.col("end_epoch"))).alias("deadline"),
        F.size("candidates").cast("int").alias("n_candidates"),
    )
