"""Whole-table order without a single-task window.

A window with no ``partitionBy`` sends every row to one task. These helpers keep the work
spread out in two levels:

1. Bounds are taken from a bounded random sample of the order key and frozen as literals, so
   each row's *bucket* is a deterministic, order-preserving function of its own key. The
   bucket survives task retries unchanged, unlike ``spark_partition_id()``.
2. Per-bucket totals (a small, partially aggregated table of one row per bucket) give each
   bucket its offset; a window partitioned by bucket finishes the job.

Up to 1024 buckets the bounds are one literal search tree; beyond that a second level splits
every bucket up to 256 ways again (see :func:`tag_buckets`), so a table of any size keeps its
buckets near ``ROWS_PER_BUCKET`` rows.

The order key should be unique (ties are then broken arbitrarily but consistently within a
bucket). Because bounds come from the full composite key, a heavily repeated leading column
is still split by the later columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.literals import typed_literal
from tessera.operators.joins import small_enough
from tessera.session import checkpoint_root

ROWS_PER_BUCKET = 2_000_000
TREE_BUCKETS = 1024
SUB_BUCKETS = 256
MAX_BUCKETS = TREE_BUCKETS * SUB_BUCKETS
SAMPLE_PER_BUCKET = 40
SUB_SAMPLE_PER_BUCKET = 16
_BUCKET = "__order_bucket"


@dataclass(frozen=True)
class OrderBy:
    """Ascending order over ``columns``; nulls sort last when ``nulls_last`` else first."""

    columns: tuple[str, ...]
    nulls_last: bool = True

    @classmethod
    def of(cls, columns: str | Sequence[str], nulls_last: bool = True) -> OrderBy:
        cols = (columns,) if isinstance(columns, str) else tuple(columns)
        return cls(cols, nulls_last)

    def sort_columns(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() if self.nulls_last else F.col(c).asc_nulls_first() for c in self.columns]

    def key(self) -> Column:
        """A struct whose natural ordering equals this order (null flags before values)."""
        fields = []
        for n, c in enumerate(self.columns):
            flag = F.col(c).isNull() if self.nulls_last else F.col(c).isNotNull()
            fields += [flag.alias(f"f{n}"), F.col(c).alias(f"k{n}")]
        return F.struct(*fields)

    def key_literal(self, row, types) -> Column:
        fields = []
        for n, (value, dtype) in enumerate(zip(row, types)):
            flag = value is None if self.nulls_last else value is not None
            fields += [F.lit(flag).alias(f"f{n}"), typed_literal(value, dtype).alias(f"k{n}")]
        return F.struct(*fields)


def _bucket_tree(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Binary search over sorted ``bounds`` as nested CASE WHEN: number of bounds <= key."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key >= bounds[mid - 1], _bucket_tree(key, bounds, mid, hi)).otherwise(
        _bucket_tree(key, bounds, lo, mid - 1)
    )


def _count_at_most(bounds: Column, key: Column, max_len: int) -> Column:
    """Number of elements of the sorted array ``bounds`` that are <= ``key``, by binary search.

    A fixed number of halving steps runs inside one higher-order function, so the cost per
    row is logarithmic in the array length and the plan stays small.
    """
    steps = max(1, math.ceil(math.log2(max_len + 1)) + 1)

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        return (
            F.when(lo >= hi, acc)
            .when(F.element_at(bounds, mid + 1) <= key, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), mid.alias("hi")))
        )

    start = F.struct(F.lit(0).alias("lo"), F.coalesce(F.size(bounds), F.lit(0)).cast("int").alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def _picked_bounds(sample: list, n_buckets: int) -> list[tuple]:
    step = len(sample) / n_buckets
    picked: list[tuple] = []
    for b in range(1, n_buckets):
        row = tuple(sample[min(len(sample) - 1, int(b * step))])
        if not picked or row != picked[-1]:
            picked.append(row)
    return picked


def tag_buckets(df: DataFrame, order: OrderBy, **options) -> DataFrame:
    """Adds an order-preserving bucket number (column ``__order_bucket``) to each row of ``df``."""
    return _tag_buckets(df, order, **options)[0]


def _tag_buckets(
    df: DataFrame,
    order: OrderBy,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    min_buckets: int | None = None,
    sample_from: DataFrame | None = None,
    tree_buckets: int = TREE_BUCKETS,
    sub_buckets: int = SUB_BUCKETS,
) -> tuple[DataFrame, int]:
    """Adds an order-preserving bucket number to each row of ``df``; also returns the bucket id bound.

    Up to ``tree_buckets`` buckets, the bounds are literals searched by a nested CASE WHEN.
    Beyond that, a second level splits each first-level bucket again: its bounds come from a
    larger sample ranked per first-level bucket inside Spark, are kept in a small broadcast
    table (one row per first-level bucket) and are located by binary search. ``sample_from``
    may be a cheaper frame with the same key distribution (for example the raw table before
    de-duplication) to draw the bounds from.
    """
    source = sample_from if sample_from is not None else df
    n = n_rows if n_rows is not None else source.count()
    floor = min_buckets if min_buckets is not None else df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(1, min(max_buckets, max(floor, math.ceil(n / rows_per_bucket))))
    if n_buckets == 1 or n <= 1:
        return df.withColumn(_BUCKET, F.lit(0).cast("long")), 1
    first = min(n_buckets, tree_buckets) if n_buckets <= tree_buckets else min(tree_buckets, math.ceil(n_buckets / sub_buckets))
    wanted = first * SAMPLE_PER_BUCKET
    keys = source.select(*order.columns)
    fraction = min(1.0, wanted / n)
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=20260101)
    # The sample is bounded by construction (about `wanted` rows), so it is safe to collect.
    sample = keys.orderBy(*order.sort_columns()).limit(4 * wanted).collect()
    if len(sample) < 2:
        return df.withColumn(_BUCKET, F.lit(0).cast("long")), 1
    types = [df.schema[c].dataType for c in order.columns]
    bounds = [order.key_literal(r, types) for r in _picked_bounds(sample, first)]
    level1 = _bucket_tree(order.key(), bounds, 0, len(bounds)).cast("long")
    if n_buckets <= tree_buckets:
        return df.withColumn(_BUCKET, level1), len(bounds) + 1

    second = math.ceil(n_buckets / first)
    fraction2 = min(1.0, n_buckets * SUB_SAMPLE_PER_BUCKET / n)
    keys2 = source.select(*order.columns)
    if fraction2 < 1.0:
        keys2 = keys2.sample(withReplacement=False, fraction=fraction2, seed=20260102)
    ranked = keys2.select(level1.alias("_b1"), order.key().alias("_key")).withColumns(
        {
            "_rn": F.row_number().over(Window.partitionBy("_b1").orderBy("_key")),
            "_cnt": F.count(F.lit(1)).over(Window.partitionBy("_b1")),
        }
    )
    def sub_index(rn: Column) -> Column:
        return F.floor((rn - 1) * F.lit(second) / F.col("_cnt"))

    starts = ranked.filter((F.col("_rn") > 1) & (sub_index(F.col("_rn")) > sub_index(F.col("_rn") - 1)))
    # At most `first` rows of at most `second` bounds each: a small table, broadcast by construction.
    sub = starts.groupBy("_b1").agg(F.array_sort(F.array_distinct(F.collect_list("_key"))).alias("_sub"))
    # A sample depends on row order, which may change when it is drawn again: all passes must use this one.
    checkpoint_root(df.sparkSession)
    sub = sub.checkpoint()
    tagged = df.withColumn("_b1", level1).join(F.broadcast(sub), "_b1", "left")
    level2 = _count_at_most(F.col("_sub"), order.key(), second).cast("long")
    bucket = F.col("_b1") * F.lit(second + 1) + level2
    return tagged.withColumn(_BUCKET, bucket).drop("_b1", "_sub"), (len(bounds) + 1) * (second + 1)


LITERAL_OFFSETS = 4096


def _with_offsets(tagged: DataFrame, n_buckets: int, measure: Column) -> DataFrame:
    """Adds ``_off``: the exclusive prefix of per-bucket totals.

    Up to ``LITERAL_OFFSETS`` buckets the totals (one small row each) are fetched once and the
    offsets become a literal array lookup; beyond that they stay in Spark as a small table
    joined back by broadcast.
    """
    totals = tagged.groupBy(_BUCKET).agg(measure.alias("_t"))
    if n_buckets <= LITERAL_OFFSETS:
        got = dict(totals.collect())
        kind = totals.schema["_t"].dataType
        acc, prefix = 0, []
        for b in range(max(got, default=-1) + 1):
            prefix.append(acc)
            acc += got.get(b, 0) or 0
        if not prefix:
            return tagged.withColumn("_off", F.lit(0).cast(kind))
        table = F.array(*[F.lit(p).cast(kind) for p in prefix])
        return tagged.withColumn("_off", F.element_at(table, F.col(_BUCKET).cast("int") + 1))
    # One row per bucket (bounded by the bucket count), so this window runs over a small table.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, F.coalesce(F.sum("_t").over(before), F.lit(0).cast(totals.schema["_t"].dataType)).alias("_off"))
    return tagged.join(F.broadcast(offsets), _BUCKET, "left")


def with_global_index(
    df: DataFrame,
    order: OrderBy,
    name: str = "seq",
    start: int = 0,
    **bucket_options,
) -> DataFrame:
    """Adds ``name``: the row's position in ``order`` over the whole table, counting from ``start``."""
    tagged = _with_offsets(*_tag_buckets(df, order, **bucket_options), measure=F.count(F.lit(1)))
    w = Window.partitionBy(_BUCKET).orderBy(*order.sort_columns())
    return tagged.withColumn(name, F.row_number().over(w) - 1 + F.col("_off") + F.lit(start)).drop(_BUCKET, "_off")


def with_global_running_sum(
    df: DataFrame,
    order: OrderBy,
    value: str,
    name: str = "running",
    **bucket_options,
) -> DataFrame:
    """Adds ``name``: inclusive running total of ``value`` (nulls as 0) in ``order`` over the whole table.

    Integer values are summed as longs; decimals keep exact decimal arithmetic.
    """
    dtype = df.schema[value].dataType
    kind = dtype if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)) else T.LongType()
    v = F.coalesce(F.col(value).cast(kind), F.lit(0).cast(kind))
    tagged = _with_offsets(*_tag_buckets(df, order, **bucket_options), measure=F.sum(v))
    w = (
        Window.partitionBy(_BUCKET)
        .orderBy(*order.sort_columns())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return tagged.withColumn(name, F.sum(v).over(w) + F.col("_off")).drop(_BUCKET, "_off")


def with_earlier_max(df: DataFrame, key: str, value: str, name: str = "earlier", **bucket_options) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among all rows with a smaller ``key`` (an integer; null if there are none).

    Rows with a null ``key`` get null and count for no other row.
    """
    known = F.when(F.col(key).isNotNull(), F.col(value))
    tagged = tag_buckets(df, OrderBy.of(key), **bucket_options)
    # One row per bucket, so this window runs over a small table.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tops = tagged.groupBy(_BUCKET).agg(F.max(known).alias("_t")).select(_BUCKET, F.max("_t").over(before).alias("_before"))
    smaller = Window.partitionBy(_BUCKET).orderBy(F.col(key).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    joined = tagged.join(F.broadcast(tops), _BUCKET)
    found = F.when(F.col(key).isNotNull(), F.greatest(F.max(known).over(smaller), F.col("_before")))
    return joined.withColumn(name, found).drop(_BUCKET, "_before")


def with_running_sum(
    df: DataFrame,
    order: OrderBy,
    value: str | None,
    by: Sequence[str] = (),
    name: str = "running",
    **bucket_options,
) -> DataFrame:
    """Inclusive running total of ``value`` (nulls as 0) in ``order`` within each group of ``by``.

    With ``value=None`` it counts rows instead, so ``running - 1`` is the 0-based position in
    the group. Buckets are cut in the combined order (group, then ``order``), so a group
    holding a third of all rows spans many buckets and is never sorted in one task: each
    bucket's per-group totals (a small, aggregated table) give the offsets, and the window runs
    per (bucket, group). Group keys compare null-safely.
    """
    by = list(by)
    if not by:
        if value is None:
            return with_global_index(df, order, name=name, start=1, **bucket_options)
        return with_global_running_sum(df, order, value, name=name, **bucket_options)
    full = OrderBy(tuple(by) + order.columns, order.nulls_last)
    tagged = tag_buckets(df, full, **bucket_options)
    v = F.lit(1).cast("long") if value is None else F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))
    totals = tagged.groupBy(_BUCKET, *by).agg(F.sum(v).alias("_t"))
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, *by, F.coalesce(F.sum("_t").over(before), F.lit(0).cast("long")).alias("_o"))
    offsets = offsets.select(*[F.col(c).alias(f"_g{n}") for n, c in enumerate([_BUCKET, *by])], "_o")
    keys = [_BUCKET, *by]
    cond = [tagged[c].eqNullSafe(offsets[f"_g{n}"]) for n, c in enumerate(keys)]
    side = F.broadcast(offsets) if small_enough(offsets) else offsets
    joined = tagged.join(side, cond, "left").drop(*[f"_g{n}" for n in range(len(keys))])
    w = Window.partitionBy(_BUCKET, *by).orderBy(*order.sort_columns()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn(name, F.sum(v).over(w) + F.col("_o")).drop(_BUCKET, "_o")


def sequence_gaps(df: DataFrame, by: Sequence[str], seq: str, start: int | None = None) -> DataFrame:
    """Runs of missing integers in ``seq`` within each group: ``(by…, first_missing, last_missing, n_missing)``.

    Gaps lie between the group's least and greatest present value, plus, when ``start`` is
    given, before the least value down to ``start``. Gap edges are found by anti-joins on
    ``seq ± 1`` (unique keys, so no group concentrates in one task); the k-th gap start is then
    paired with the k-th gap end by the two-level ranking of :func:`with_running_sum`.
    """
    by = list(by)
    present = df.select(*by, F.col(seq).cast("long").alias("_s")).filter(F.col("_s").isNotNull()).distinct()
    bounds = present.groupBy(*by).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    after = present.select(*by, (F.col("_s") - 1).alias("_s"))
    before = present.select(*by, (F.col("_s") + 1).alias("_s"))
    starts = present.join(after, [*by, "_s"], "left_anti").join(bounds, by).filter(F.col("_s") < F.col("_hi"))
    ends = present.join(before, [*by, "_s"], "left_anti").join(bounds, by).filter(F.col("_s") > F.col("_lo"))
    order = OrderBy.of("_s")
    starts = with_running_sum(starts.select(*by, "_s"), order, None, by=by, name="_k").withColumnRenamed("_s", "_a")
    ends = with_running_sum(ends.select(*by, "_s"), order, None, by=by, name="_k").withColumnRenamed("_s", "_b")
    inner = starts.join(ends, [*by, "_k"]).select(
        *by, (F.col("_a") + 1).alias("first_missing"), (F.col("_b") - 1).alias("last_missing")
    )
    if start is not None:
        lead = bounds.filter(F.col("_lo") > F.lit(start)).select(
            *by, F.lit(start).cast("long").alias("first_missing"), (F.col("_lo") - 1).alias("last_missing")
        )
        inner = inner.unionByName(lead)
    return inner.withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)


def assign_round_robin(df: DataFrame, order: OrderBy, targets: Sequence[str], seq: str = "seq") -> DataFrame:
    """Adds ``seq`` (0-based position in ``order``) and ``target = targets[seq mod len(targets)]``.

    The first row goes to the first target and the counts per target differ by at most one.
    """
    if not targets:
        raise ValueError("targets must not be empty")
    numbered = with_global_index(df, order, name=seq)
    pick = F.element_at(F.array(*[F.lit(t) for t in targets]), (F.col(seq) % F.lit(len(targets))).cast("int") + 1)
    return numbered.withColumn("target", pick)
