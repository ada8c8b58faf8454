"""Contiguous blocks of an ordered table: split, pad, merge and per-block transforms.

These are the table forms of scatter and gather: a block is a pair of ordinary columns
(``block``, ``pos``) computed from each row's global position, never a Spark partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import OrderBy, with_global_index


def block_size(n: int, n_blocks: int, strict: bool = False) -> int:
    """Rows per block when ``n`` rows are cut into ``n_blocks`` contiguous blocks: ceil(n / P).

    With ``strict`` the cut must be even, as a fixed-size exchange requires.
    """
    if n_blocks < 1:
        raise ValueError("n_blocks must be at least 1")
    if strict and n % n_blocks:
        raise ValueError(f"{n} rows do not split evenly into {n_blocks} blocks")
    return max(1, math.ceil(n / n_blocks))


def split_blocks(
    df: DataFrame,
    order: OrderBy,
    size: int | None = None,
    n_blocks: int | None = None,
    strict: bool = False,
    seq: str = "seq",
) -> DataFrame:
    """Adds ``seq`` (0-based global position), ``block = seq div size`` and ``pos = seq mod size``.

    Give either ``size`` or ``n_blocks`` (then ``size = ceil(n / n_blocks)``). Unlike ``ntile``,
    every block but the last is full: 10 rows in 4 blocks are 3, 3, 3, 1.
    """
    if (size is None) == (n_blocks is None):
        raise ValueError("give exactly one of size and n_blocks")
    if n_blocks is not None:
        size = block_size(df.count(), n_blocks, strict)
    if size < 1:
        raise ValueError("size must be at least 1")
    indexed = with_global_index(df, order, name=seq)
    return indexed.withColumns(
        {"block": F.floor(F.col(seq) / F.lit(size)).cast("long"), "pos": (F.col(seq) % F.lit(size)).cast("long")}
    )


def pad_blocks(
    df: DataFrame,
    order: OrderBy,
    n_blocks: int,
    fill: Mapping[str, object],
    seq: str = "seq",
) -> DataFrame:
    """Numbers rows by ``order`` and appends pad rows up to ``ceil(n / P) * P`` rows.

    Input rows get ``is_pad = false``; pad rows take ``seq`` n .. size*P - 1, the values in
    ``fill`` and null elsewhere. The pad rows number fewer than P, so they come from a tiny
    ``range`` and the input is never collected.
    """
    n = df.count()
    size = block_size(n, n_blocks)
    numbered = with_global_index(df, order, name=seq).withColumn("is_pad", F.lit(False))
    spark = df.sparkSession
    pads = spark.range(n, size * n_blocks).withColumnRenamed("id", seq)
    for field in df.schema.fields:
        value = fill.get(field.name)
        pads = pads.withColumn(field.name, F.lit(value).cast(field.dataType))
    pads = pads.withColumn("is_pad", F.lit(True))
    return numbered.unionByName(pads)


def tag_blocks(df: DataFrame, size: int, seq: str = "seq") -> DataFrame:
    """Adds ``block`` and ``pos`` to rows that already carry a global position."""
    return df.withColumns(
        {"block": F.floor(F.col(seq) / F.lit(size)).cast("long"), "pos": (F.col(seq) % F.lit(size)).cast("long")}
    )


def merge_blocks(blocks: DataFrame, size: int, n: int, seq: str = "seq") -> DataFrame:
    """Gather: ``seq = block * size + pos`` for every row with ``seq < n``; pad rows drop out.

    This is one projection and one filter, so it stays distributed.
    """
    merged = blocks.withColumn(seq, (F.col("block") * F.lit(size) + F.col("pos")).cast("long"))
    return merged.filter(F.col(seq) < F.lit(n))


def map_blocks(df: DataFrame, f: Callable[[Column, Column], Column], value: str = "v", block: str = "block") -> DataFrame:
    """Replaces ``value`` by ``f(value, block)``, a Column expression Catalyst can compile."""
    return df.withColumn(value, f(F.col(value), F.col(block)))


def attach_params(df: DataFrame, params: Mapping[str, object] | DataFrame) -> DataFrame:
    """Makes one parameter record available to every row, as a broadcast does.

    ``params`` is a mapping or a one-row DataFrame. Its values become literals that Catalyst
    folds into the projection, so no join or exchange is planned.
    """
    if isinstance(params, DataFrame):
        rows = params.limit(2).collect()
        if len(rows) != 1:
            raise ValueError("a parameter record must have exactly one row")
        types = {f.name: f.dataType for f in params.schema.fields}
        cols = {k: F.lit(v).cast(types[k]) for k, v in rows[0].asDict().items()}
    else:
        cols = {k: F.lit(v) for k, v in params.items()}
    return df.withColumns(cols)
