"""Text cleaning the admin client applies to typed input: trimming, URLs, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers see it: ASCII white space, Unicode separators, BOM.
SPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"
NON_SPACE_CLASS = r"[^\s\p{Z}\x{FEFF}]"

# A number as the client reads typed text: sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

IPFS_GATEWAY = "https://ipfs.io/ipfs/"


def trim_all(text: Column) -> Column:
    """Remove all Unicode white space at both ends."""
    return F.regexp_replace(text, rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def split_tokens(text: Column) -> Column:
    """Tokens separated by runs of white space, commas or semicolons; empties dropped."""
    parts = F.split(text, rf"({SPACE_CLASS}|[,;])+")
    return F.filter(parts, lambda t: t != "")


def read_number(text: Column, scale: int = 9) -> tuple[Column, Column]:
    """Read typed text as a number: ``(is_number, value)``.

    Surrounding white space is ignored and empty text counts as 0. ``value`` is
    exact: it is null when the number is too large to hold or has more than
    ``scale`` decimals, so it is never rounded.
    """
    t = trim_all(text)
    is_number = (t == "") | t.rlike(NUMBER_PATTERN)
    digits = F.regexp_extract(t, r"^[+-]?([0-9.]*)", 1)
    power = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1)
    power = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    fraction = F.when(digits.contains("."), F.length(F.substring_index(digits, ".", -1))).otherwise(0)
    plain = F.regexp_replace(digits, "[.]", "")
    decimals = fraction - F.length(F.regexp_extract(plain, r"(0*)\z", 1)) - power
    value = F.when(~digits.rlike("[1-9]"), F.lit(0).cast(f"decimal(38,{scale})")).when(
        decimals <= scale, t.try_cast(f"decimal(38,{scale})")
    )
    return is_number, F.when(is_number, value)


def normalize_image_url(url: Column) -> Column:
    """The client's image URL normalisation; the first matching rule wins."""
    t = trim_all(url)
    return (
        F.when(t == "", t)
        .when(t.rlike("(?i)^data:image/"), t)
        .when(t.rlike("(?i)^ipfs://"), F.concat(F.lit(IPFS_GATEWAY), F.substring(t, 8, 1 << 30)))
        .when(t.startswith("//"), F.concat(F.lit("https:"), t))
        .when(t.rlike("(?i)^https?://"), t)
        .when(t.rlike(rf"^{NON_SPACE_CLASS}+\.{NON_SPACE_CLASS}+"), F.concat(F.lit("https://"), t))
        .otherwise(t)
    )


def is_usable_image_url(url: Column) -> Column:
    """A data:image/ value, or http(s):// with a host of letters, digits, dots, hyphens."""
    return F.coalesce(
        url.rlike("(?i)^data:image/")
        | url.rlike(r"(?is)^https?://[a-z0-9.-]+(:[0-9]*)?([/?#].*)?$"),
        F.lit(False),
    )
