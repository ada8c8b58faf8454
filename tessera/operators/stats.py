"""Summary statistics of series stored one value per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by…, n_values, min_value, max_value, avg_value)`` of non-null ``value`` per group.

    One partial aggregation per task, then a merge, so a group holding most of the rows is
    still summed across all tasks. A group whose values are all null has ``n_values`` 0 and
    null statistics.
    """
    return df.groupBy(*by).agg(
        F.count(value).alias("n_values"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.avg(value).alias("avg_value"),
    )
