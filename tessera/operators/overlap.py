"""How many sets two items share, for all pairs of items that meet in any set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pairs are counted in tiles of so many items by as many: 4 MB each.
TILE = 1024


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up one tile at a time; rows come in order of their tile."""

    def counted() -> pa.RecordBatch:
        i, j = np.nonzero(tile)
        columns = [pa.array(here[0] * TILE + i, pa.int64()), pa.array(here[1] * TILE + j, pa.int64()), pa.array(tile[i, j], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "n_both"])

    here, tile = None, np.zeros((TILE, TILE), np.int32)
    for batch in batches:
        for left, right, a, b in zip(*(batch.column(n).to_pylist() for n in range(2)), batch.column(2), batch.column(3)):
            if here != (left, right):
                if here is not None:
                    yield counted()
                here = left, right
                tile[:] = 0
            tile[np.ix_(a.values.to_numpy(), b.values.to_numpy())] += 1
    if here is not None:
        yield counted()


def shared_sets(members: DataFrame, set_col: str, item_col: str) -> DataFrame:
    """``(a, b, n_both)``, a < b: in how many sets both items are. ``members`` has one row per item of a set.

    Item ids are whole numbers from 0 on. Each set is cut by item range, and each pair of its parts becomes one row
    for the tile of those two ranges: a set that holds every item gives many small rows, not one large one,
    and its pairs are never rows at all. Tasks add up tiles where the sets lie; only nonzero counts are
    shuffled.
    """
    item = F.col(item_col).cast("long")
    parts = members.groupBy(F.col(set_col).alias("set"), F.floor(item / TILE).cast("long").alias("part")).agg(
        F.collect_set((item % TILE).cast("int")).alias("items")
    )
    sets = parts.groupBy("set").agg(F.array_sort(F.collect_list(F.struct("part", "items"))).alias("parts"))
    several = sets.filter((F.size("parts") > 1) | (F.size(F.col("parts")[0]["items"]) > 1))
    left = several.select("parts", F.posexplode("parts").alias("at", "left"))
    pairs = left.select("left", F.explode(F.slice("parts", F.col("at") + 1, F.size("parts"))).alias("right"))
    rows = pairs.select(F.col("left.part").alias("i"), F.col("right.part").alias("j"), F.col("left.items").alias("a"), F.col("right.items").alias("b"))
    counts = rows.sortWithinPartitions("i", "j").mapInArrow(_count_tiles, "a long, b long, n_both long")
    return counts.filter(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum("n_both").alias("n_both"))


def closest_items(members: DataFrame, set_col: str, item_col: str, top: int = 5) -> DataFrame:
    """``(item, rank, partner, n_both, share)``: the ``top`` items whose sets overlap most with each item's own.

    ``share`` is the number of sets with both items over that of sets with either; equal shares rank by partner.
    """
    members = members.select(set_col, item_col).distinct()
    sizes = members.groupBy(item_col).agg(F.count(F.lit(1)).alias("n"))
    counts = shared_sets(members, set_col, item_col)
    for side in ("a", "b"):
        counts = counts.join(sizes.select(F.col(item_col).cast("long").alias(side), F.col("n").alias(f"n_{side}")), side)
    pairs = counts.select("a", "b", "n_both", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("share"))
    ends = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("partner")), F.struct(F.col("b").alias("item"), F.col("a").alias("partner")))
    both = pairs.select(F.inline(ends), "n_both", "share")
    order = Window.partitionBy("item").orderBy(F.col("share").desc(), "partner")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item", "rank", "partner", "n_both", "share")
