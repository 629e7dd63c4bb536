"""Countdown texts of the status line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_left(deadline: Column, as_of: Column) -> Column:
    """Whole seconds from ``as_of`` to ``deadline``; null without a deadline."""
    return F.unix_seconds(deadline) - F.unix_seconds(as_of)


def countdown(left_s: Column) -> Column:
    """MM:SS with unbounded minutes; '--:--' without a deadline, '00:00' once expired."""
    return (
        F.when(left_s.isNull(), "--:--")
        .when(left_s <= 0, "00:00")
        .otherwise(F.format_string("%02d:%02d", F.floor(left_s / 60), left_s % 60))
    )


def hms(left_s: Column) -> Column:
    """HH:MM:SS (hours unbounded) while time is left, else null."""
    return F.when(
        left_s > 0,
        F.format_string("%02d:%02d:%02d", F.floor(left_s / 3600), F.floor(left_s % 3600 / 60), left_s % 60),
    )
