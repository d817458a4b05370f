"""Epoch numbers to timestamps, and window bounds as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_seconds(col: str | Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def from_millis(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def to_timestamp_ltz(col: str | Column, precision: int) -> Column:
    """Epoch number to a timestamp: precision 0 for seconds, 3 for milliseconds."""
    if precision == 0:
        return from_seconds(col)
    if precision == 3:
        return from_millis(col)
    raise ValueError("precision must be 0 or 3")


def format_bound(col: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text, for printing window bounds."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, pattern)


def floor_to(col: Column, size: int) -> Column:
    """Start of the epoch-aligned interval of ``size`` units holding ``col``.

    Uses floor division so negative values land in the right interval.
    """
    return col - F.pmod(col, F.lit(size).cast("long"))
