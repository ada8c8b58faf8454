"""Joins against a side that may be small: broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 5_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count is a partial aggregation in every task; a ``limit`` before counting would
    instead funnel the limited rows of every partition through a single task.
    """
    return df.count() <= max_rows


def join_checked(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join, broadcasting ``right`` only when it is proven small.

    Otherwise the join is left to a shuffle join, where adaptive execution splits skewed
    partitions of the large side (``spark.sql.adaptive.skewJoin.enabled``).
    """
    side = F.broadcast(right) if small_enough(right, max_rows) else right
    return left.join(side, on, how)
