"""Per-group quantiles: the exact floor-rank rule and a bounded-error approximation.

The floor-rank p-quantile of n values is the value at 1-based position ``max(1, floor(p*n))``
in ascending order (for 1..10 and p = 0.95 that is 9, where ``percentile_disc`` gives 10).

Exact selection is skew-safe. Ordinary groups are ranked with a window partitioned by group.
A group holding more than ``hot_rows`` values is never sorted whole: its values are counted
between probes from a mergeable sketch, the search narrows to the one interval that holds the
wanted rank, and this repeats until few enough values are left to rank, or only one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

HOT_GROUP_ROWS = 5_000_000
PROBES = 64


def floor_rank_position(q: float, n: Column) -> Column:
    return F.greatest(F.lit(1).cast("long"), F.floor(F.lit(q) * n).cast("long"))


def _rank_in_window(values: DataFrame, by: Sequence[str], q: float) -> DataFrame:
    group = Window.partitionBy(*by)
    ordered = group.orderBy("_v")
    ranked = values.select(
        *by, "_v", F.row_number().over(ordered).alias("_rn"), F.count(F.lit(1)).over(group).alias("_n")
    )
    return ranked.filter(F.col("_rn") == floor_rank_position(q, F.col("_n"))).select(*by, "_v")


def _narrow(values: DataFrame, by: Sequence[str], bounds: DataFrame) -> DataFrame:
    """``bounds`` (by…, _lo, _hi, _want, _n) drawn closer around the values of rank ``_want`` between them.

    Probes are values of the group. One bucket holds the values equal to a probe, the next those up to the
    following probe, so the bucket with the wanted rank is either a single value or excludes at least one.
    """
    inside = _between(values, by, bounds)
    fractions = [k / PROBES for k in range(1, PROBES)]
    sketch = F.percentile_approx("_v", fractions, 100 * PROBES)
    probes = inside.groupBy(*[F.col(c).alias(f"_of_{c}") for c in by]).agg(F.array_distinct(F.array_append(sketch, F.max("_v"))).alias("_probes"))
    tagged = inside.join(F.broadcast(probes), [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]).select(
        *[inside[c] for c in by], "_want", "_v",
        (2 * F.size(F.filter("_probes", lambda p: p < F.col("_v"))) + F.array_contains("_probes", F.col("_v")).cast("int")).alias("_bucket"),
    )
    counts = tagged.groupBy(*by, "_want", "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    # At most two buckets a probe and group.
    upto = F.sum("_n").over(Window.partitionBy(*by).orderBy("_bucket"))
    before = counts.withColumn("_before", upto - F.col("_n"))
    holds = (F.col("_before") < F.col("_want")) & (F.col("_want") <= F.col("_before") + F.col("_n"))
    return before.filter(holds).select(*by, "_lo", "_hi", (F.col("_want") - F.col("_before")).alias("_want"), "_n")


def _between(values: DataFrame, by: Sequence[str], bounds: DataFrame) -> DataFrame:
    """The values within their group's bounds, with the wanted rank among them: by…, _v, _want."""
    near = [values["_v"] >= bounds["_lo"], values["_v"] <= bounds["_hi"]]
    joined = values.join(F.broadcast(bounds), [*by_all_null_safe(values, bounds, by), *near])
    return joined.select(*[values[c] for c in by], values["_v"], "_want")


def floor_rank_quantile(
    df: DataFrame,
    value: str,
    q: float,
    by: Sequence[str] = (),
    name: str = "value",
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """``(by…, name)``: the floor-rank ``q``-quantile of non-null ``value`` per group.

    Groups compare keys null-safely, so a null key is a group of its own.
    """
    keys = list(by) or ["_all"]
    values = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    if not by:
        values = values.withColumn("_all", F.lit(0))
    counts = values.groupBy(*keys).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).select(*keys, "_lo", "_hi", floor_rank_position(q, F.col("_n")).alias("_want"), "_n")
    spark, schema = df.sparkSession, counts.schema
    # Hot groups hold more than `hot_rows` values each, so there are at most total / hot_rows.
    searched = counts.filter(F.col("_n") > hot_rows).collect()
    if not searched:
        return _rank_in_window(values, keys, q).select(*by, F.col("_v").alias(name))
    hot = spark.createDataFrame(searched, schema)
    cold = _rank_in_window(values.join(F.broadcast(hot), by_all_null_safe(values, hot, keys), "left_anti"), keys, q)

    found = []
    while searched:
        found += [r for r in searched if r["_lo"] == r["_hi"] or r["_n"] <= hot_rows]
        wide = [r for r in searched if r["_lo"] != r["_hi"] and r["_n"] > hot_rows]
        searched = _narrow(values, keys, spark.createDataFrame(wide, schema)).collect() if wide else []
    settled = spark.createDataFrame([r for r in found if r["_lo"] == r["_hi"]], schema).select(*keys, F.col("_lo").alias("_v"))
    few = _between(values, keys, spark.createDataFrame([r for r in found if r["_lo"] != r["_hi"]], schema))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_v"))
    ranked = few.withColumn("_rn", place).filter(F.col("_rn") == F.col("_want")).select(*keys, "_v")
    return cold.unionByName(settled).unionByName(ranked).select(*by, F.col("_v").alias(name))


def by_all_null_safe(left: DataFrame, right: DataFrame, by: Sequence[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in by]


def approx_quantile(
    df: DataFrame, value: str, q: float, by: Sequence[str] = (), name: str = "value", accuracy: int = 10_000
) -> DataFrame:
    """``(by…, n, name)``: exact count and an approximate ``q``-quantile per group.

    The result is a value present in the group whose rank is within ``n / accuracy`` of
    ``q * n``. The sketch is merged across tasks, so a hot group never lands in one task.
    """
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, q, accuracy).alias(name)
    )


def latency_summary(df: DataFrame, value: str, by: Sequence[str], q: float = 0.95) -> DataFrame:
    """``(by…, n_probes, avg_ms, p95_ms)``: count, mean and floor-rank ``q``-quantile of non-null ``value``.

    Count and mean are one partial aggregation; the quantile is :func:`floor_rank_quantile`. Both read the
    values from a table written once, so whatever prepares ``df`` runs once.
    """
    by = list(by)
    present = stored(df.filter(F.col(value).isNotNull()).select(*by, value), "latencies")
    stats = present.groupBy(*by).agg(F.count(F.lit(1)).alias("n_probes"), F.avg(value).alias("avg_ms"))
    p95 = floor_rank_quantile(present, value, q, by=by, name="p95_ms")
    on = [stats[c].eqNullSafe(p95[c]) for c in by]
    return stats.join(p95, on).select(*[stats[c] for c in by], "n_probes", "avg_ms", "p95_ms")
