"""Results of collective operations, as grouped table operators.

Each contributor is one row with an explicit order key (``rank``) and a short array
(``buf``); a group (``by``, e.g. a run) plays the part of a communicator. Element-wise work is
done on exploded ``(group, pos)`` rows, so a group with very many contributors is still summed
by partial aggregation across tasks rather than gathered into one array first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _length(col: str):
    """Array length, null for a null array whatever the session's size-of-null setting."""
    return F.when(F.col(col).isNotNull(), F.size(F.col(col)))


def _exploded(df: DataFrame, col: str, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).select(
        *by, *keep, F.posexplode(col).alias("pos", "_v")
    )


def sum_by_position(df: DataFrame, col: str = "buf", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Reduce-scatter: ``(by…, pos, n_values, total)``, the column sums of a group's arrays."""
    return _exploded(df, col, by).groupBy(*by, "pos").agg(
        F.count("_v").alias("n_values"), F.sum("_v").alias("total")
    ).select(*by, F.col("pos").cast("int").alias("pos"), "n_values", "total")


def sum_vectors(df: DataFrame, col: str = "buf", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Reduce: ``(by…, n_ranks, total)``; ``total[p]`` sums position p of the group's non-null arrays.

    ``total`` is as long as the longest array, empty when all arrays are empty and null when
    the group has no non-null array.
    """
    per_pos = _exploded(df, col, by).groupBy(*by, "pos").agg(F.sum("_v").alias("t"))
    arrays = per_pos.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("pos", "t"))).alias("_s"))
    arrays = arrays.select(*by, F.transform("_s", lambda s: s["t"]).alias("_total"))
    counts = df.groupBy(*by).agg(F.count(col).alias("n_ranks"))
    elem = df.schema[col].dataType.elementType
    sum_type = T.LongType() if isinstance(elem, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) else elem
    empty = F.array().cast(T.ArrayType(sum_type))
    return counts.join(arrays, list(by), "left").select(
        *by, "n_ranks", F.when(F.col("n_ranks") > 0, F.coalesce("_total", empty)).alias("total")
    )


def attach_vector_sum(df: DataFrame, col: str = "buf", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """All-reduce: every row gets its group's ``total`` from :func:`sum_vectors`."""
    totals = sum_vectors(df, col, by).select(*by, "total")
    return df.join(totals, list(by), "left")


def collect_ordered(
    df: DataFrame, value: str, order: str = "rank", by: Sequence[str] = ("run_id",), name: str = "values"
) -> DataFrame:
    """Gather: ``(by…, <order>s, values)``, one value per contributor in ascending ``order``."""
    gathered = df.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("_s"))
    return gathered.select(
        *by,
        F.transform("_s", lambda s: s[order]).alias(f"{order}s"),
        F.transform("_s", lambda s: s[value]).alias(name),
    )


def attach_collected(
    df: DataFrame, value: str, order: str = "rank", by: Sequence[str] = ("run_id",), name: str = "values"
) -> DataFrame:
    """All-gather: every row gets its group's ordered array from :func:`collect_ordered`."""
    gathered = collect_ordered(df, value, order, by, name).select(*by, name)
    return df.join(gathered, list(by), "left")


def transpose_buffers(df: DataFrame, col: str = "buf", order: str = "rank", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """All-to-all: one row per (group, pos) holding element ``pos`` of every contributor, by ``order``.

    ``pos`` runs over 0 .. longest array - 1; a contributor whose array is null or too short
    gives null at that position.
    """
    members = df.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.col(order))).alias(f"{order}s"),
        F.max(_length(col)).alias("_len"),
    )
    cells = _exploded(df, col, by, keep=[order]).groupBy(*by, "pos").agg(
        F.map_from_entries(F.collect_list(F.struct(order, "_v"))).alias("_m")
    )
    out = cells.join(members, list(by), "inner").filter(F.col("pos") < F.col("_len"))
    return out.select(
        *by,
        F.col("pos").cast("int").alias("pos"),
        F.col(f"{order}s"),
        F.transform(f"{order}s", lambda r: F.try_element_at(F.col("_m"), r)).alias("values"),
    )


def prefix_sum_arrays(
    df: DataFrame, col: str = "buf", order: str = "rank", by: Sequence[str] = ("run_id",), name: str = "running"
) -> DataFrame:
    """Scan: per row, the inclusive running element-wise sum of arrays over ``order`` within the group.

    ``running`` is as long as the longest array so far; null while all arrays so far are null.
    Each position is a separate running sum over a window partitioned by (group, pos), so the
    cost is linear in the data, never quadratic in the number of contributors.
    """
    upto = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lengths = df.select(*by, order, F.max(_length(col)).over(upto).alias("_len"))
    queries = lengths.filter(F.col("_len") > 0).select(
        *by, order, F.explode(F.sequence(F.lit(0), F.col("_len") - 1)).alias("pos"),
        F.lit(None).cast("long").alias("_v"), F.lit(1).alias("_kind"),
    )
    data = _exploded(df, col, by, keep=[order]).select(
        *by, order, F.col("pos").cast("int").alias("pos"), F.col("_v").cast("long").alias("_v"), F.lit(0).alias("_kind")
    )
    w = Window.partitionBy(*by, "pos").orderBy(order, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = data.unionByName(queries).withColumn("_s", F.sum("_v").over(w)).filter(F.col("_kind") == 1)
    arrays = sums.groupBy(*by, order).agg(F.array_sort(F.collect_list(F.struct("pos", "_s"))).alias("_a"))
    arrays = arrays.select(*by, order, F.transform("_a", lambda a: a["_s"]).alias("_arr"))
    empty = F.array().cast(T.ArrayType(T.LongType()))
    return lengths.join(arrays, [*by, order], "left").select(
        *by, order, F.when(F.col("_len").isNotNull(), F.coalesce("_arr", empty)).alias(name)
    )
