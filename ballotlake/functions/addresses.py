"""Address and chain-id spellings.

Addresses are ``0x`` + 40 hex digits and compare without case, so every key
column is lower-cased before a join. Only the shape is checked: no checksum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x" + "0" * 40

ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"


def canon(address: Column) -> Column:
    """Lower-case spelling of an address (null stays null)."""
    return F.lower(address)


def is_well_formed(address: Column) -> Column:
    """``0x`` followed by exactly 40 hex digits, either case."""
    return address.rlike(ADDRESS_PATTERN)


def is_zero(address: Column) -> Column:
    return F.lower(address) == ZERO_ADDRESS


def address_label(address: Column) -> Column:
    """MALFORMED, ZERO, CHECKSUM_UNVERIFIED (mixed-case letters) or VALID."""
    digits = F.substring(address, 3, 40)
    mixed = digits.rlike("[a-f]") & digits.rlike("[A-F]")
    return (
        F.when(~F.coalesce(is_well_formed(address), F.lit(False)), "MALFORMED")
        .when(digits == "0" * 40, "ZERO")
        .when(mixed, "CHECKSUM_UNVERIFIED")
        .otherwise("VALID")
    )


def chain_hex(chain_id: Column) -> Column:
    """``0x`` + lower-case hex of a chain id without leading zeros (11155111 -> 0xaa36a7)."""
    return F.concat(F.lit("0x"), F.lower(F.hex(chain_id)))


def short_address(address: Column) -> Column:
    """First 6 and last 4 characters joined by ``...``."""
    a = F.lower(address)
    return F.concat(F.substring(a, 1, 6), F.lit("..."), F.substring(a, -4, 4))
