"""Joins with a side that may be small: broadcast behind a count, shuffled beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarerisk.session import checkpoint

BROADCAST_ROWS = 200_000


def small_if_counted(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised, and marked for broadcast if it has at most ``most_rows`` rows.

    Meant for narrow rows of a few numbers or short strings. Larger tables join by a shuffle,
    with the same result.
    """
    held = checkpoint(df)
    return F.broadcast(held) if held.count() <= most_rows else held
