"""Column expressions that read ABI-encoded log topics and data.

A log carries up to four 32-byte topics (``0x`` + 64 hex digits) and a data
blob of 32-byte words. Integers are read only when they fit 63 bits, so they
become BIGINT exactly; anything wider is reported as malformed by the caller.
Strings are a byte offset to a length word followed by the UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic 0 of each voting event: Keccak-256 of the event signature.
EVENT_TOPICS = {
    "ElectionCreated": "0x9bd8efb2f619c1191776b58dd410ef81e29be036d21bb19c4e2e0261d2d56681",
    "VoterRegistered": "0xb6be2187d059cc2a55fe29e0e503b566e1e0f8c8780096e185429350acffd3dd",
    "CandidateAdded": "0xe64f834082661dd9ed89427b87edb6270fd6dad17198b0938f0edd058914c87f",
    "ElectionStarted": "0xff6a30dd22f5e8b783044c7d895a6e8592b55c56f139978d44dc39daf596731f",
    "VoteCast": "0xa36cc2bebb74db33e9f88110a07ef56e1b31b24b4c4f51b54b1664266e29f45b",
    "ElectionEnded": "0x562cd572b2ba3b666cd989fc4ca98419ec81e75f04528df9d9d76fdb7807ee71",
}

# Largest epoch second that a Spark timestamp can hold (microsecond precision).
MAX_EPOCH_SECONDS = 9_223_372_036_854


def event_name_of(topic0: Column) -> Column:
    """Name of the voting event whose signature hash is ``topic0`` (any case), else null."""
    t = F.lower(topic0)
    expr = None
    for name, topic in EVENT_TOPICS.items():
        expr = (F.when(t == topic, name) if expr is None else expr.when(t == topic, name))
    return expr


def word_hex(data: Column, index: int) -> Column:
    """Hex digits of the ``index``-th 32-byte word of ``data`` (``0x``-prefixed)."""
    return F.substring(data, 3 + 64 * index, 64)


def word_at_byte(data: Column, byte_offset: Column) -> Column:
    """Hex digits of the 32-byte word starting at ``byte_offset`` of ``data``."""
    return data.substr(F.lit(3) + byte_offset * 2, F.lit(64))


def uint63(word: Column) -> Column:
    """The unsigned integer of a 64-digit hex word when it fits 63 bits, else null."""
    fits = word.rlike("^0{48}[0-7][0-9a-fA-F]{15}\\z")
    return F.when(fits, F.conv(F.substring(word, 49, 16), 16, 10).cast("bigint"))


def topic_word(topic: Column) -> Column:
    """The 64 hex digits of a well-formed topic, else null."""
    return F.when(topic.rlike("^0x[0-9a-fA-F]{64}\\z"), F.substring(topic, 3, 64))


def topic_address(topic: Column) -> Column:
    """The lower-case address held in an indexed address topic (24 leading zero digits)."""
    return F.when(
        topic.rlike("^0x0{24}[0-9a-fA-F]{40}\\z"),
        F.concat(F.lit("0x"), F.lower(F.substring(topic, 27, 40))),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """UTC timestamp of epoch ``seconds``; null when outside the timestamp range."""
    return F.when(
        (seconds >= 0) & (seconds <= MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def data_byte_length(data: Column) -> Column:
    """Byte length of a data blob made of whole 32-byte words, else null."""
    n_hex = F.length(data) - 2
    whole = data.rlike("^0x[0-9a-fA-F]*\\z") & (n_hex % 64 == 0)
    return F.when(whole, (n_hex / 2).cast("bigint"))


def abi_string_length(data: Column, offset: Column, n_bytes: Column) -> Column:
    """Length word of a dynamic string at ``offset``; null when the bytes overrun the blob."""
    length = uint63(word_at_byte(data, offset))
    return F.when(length <= n_bytes - 32 - offset, length)


def abi_string_text(data: Column, offset: Column, length: Column) -> Column:
    """The string's bytes as text when they are valid UTF-8, else null."""
    raw = F.unhex(data.substr(F.lit(3) + (offset + 32) * 2, length * 2))
    return F.try_validate_utf8(raw.cast("string"))
