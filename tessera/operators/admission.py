"""First come, first served: which rows of a batch may enter a table whose columns must stay unique."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_checked
from tessera.session import stored

# So few undecided rows are decided one after the other in a single task.
FEW_ROWS = 100_000


def unique_values(rows: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """``(keys…, field, value)``: one row per value of ``columns`` that is not null."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns])
    return rows.select(*keys, F.inline(fields)).filter(F.col("value").isNotNull())


def _in_turn(columns: Sequence[str]):
    """Decides rows one at a time, in the order they come in."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken: set[tuple[str, str]] = set()
        for frame in frames:
            admitted = []
            for values in zip(*(frame[c] for c in columns)):
                keys = {(c, v) for c, v in zip(columns, values) if v is not None}
                admitted.append(taken.isdisjoint(keys))
                if admitted[-1]:
                    taken |= keys
            yield pd.DataFrame({"turn": frame["turn"], "admitted": admitted})

    return run


def admit_in_turn(rows: DataFrame, turn: str, columns: Sequence[str], few_rows: int = FEW_ROWS) -> DataFrame:
    """``(turn, admitted)``: whether each row enters when rows come one at a time in order of ``turn`` (unique, not null).

    A row is refused if one of its ``columns`` equals that of a row admitted before; null equals nothing.

    Rows are decided in rounds. A row that is the first undecided one for each of its values enters, and
    whoever shares a value with it is refused; so a value held by a third of all rows is settled
    at once. Each refusal may let later rows in, and such chains can be of any length: once few rows
    are undecided, they are decided in turn by one task.
    """
    values = [F.col(c).cast("string").alias(c) for c in columns]
    left = stored(rows.select(F.col(turn).cast("long").alias("turn"), *values), "undecided-rows")
    decided = []
    while True:
        keyed = unique_values(left, columns, "turn")
        firsts = keyed.groupBy("field", "value").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
        shared = stored(firsts.filter(F.col("first") < F.col("last")).select("field", "value", "first"), "shared-values")
        holders = join_checked(keyed, shared, ["field", "value"])
        behind = stored(holders.filter(F.col("turn") != F.col("first")).select("turn", "first"), "later-holders")
        later = behind.select("turn").distinct()
        entering = left.join(later, "turn", "left_anti")
        decided.append(entering.select("turn", F.lit(True).alias("admitted")))
        beaten = behind.join(later.select(F.col("turn").alias("first")), "first", "left_anti").select("turn").distinct()
        decided.append(beaten.select("turn", F.lit(False).alias("admitted")))
        left = stored(left.join(later, "turn", "left_semi").join(beaten, "turn", "left_anti"), "undecided-rows")
        n_left = left.count()
        if n_left <= few_rows:
            break
    if n_left:
        decided.append(left.coalesce(1).sortWithinPartitions("turn").mapInPandas(_in_turn(columns), "turn long, admitted boolean"))
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return stored(out, "decided-rows")
