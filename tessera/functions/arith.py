"""Integer arithmetic on column pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def truncating_div(x: str, y: str) -> Column:
    """``x / y`` truncated toward zero (SQL ``div``); null when ``y`` is 0 instead of an error."""
    return F.expr(f"CAST(`{x}` AS BIGINT) div NULLIF(CAST(`{y}` AS BIGINT), 0)")


def pair_arithmetic(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``add``, ``minus``, ``mult`` and ``div`` of each pair; any null operand gives null."""
    a, b = F.col(x).cast("long"), F.col(y).cast("long")
    return df.withColumns({"add": a + b, "minus": a - b, "mult": a * b, "div": truncating_div(x, y)})
