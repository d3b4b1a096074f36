"""Joins against a side that is small only when a size check proves it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every executor as a broadcast side. Keys and a few short columns of a million
# rows stay in the tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts no further than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after checking its row count.

    A broadcast join leaves ``big`` where it is: no shuffle, and no skew from hot keys on the big side. When the
    check fails the join falls back to Spark's own choice (a shuffled join, re-planned at run time by adaptive
    execution, which splits skewed partitions).
    """
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)
