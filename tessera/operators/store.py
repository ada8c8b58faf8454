"""The store's three tables as Parquet, with their integrity rules enforced before writing.

Parquet has no constraints, so each rule of the relational schema is a Column predicate or a
grouped check here, applied to a whole batch at once:

* ``not_null:COL``   a required column is null
* ``length:COL``     text longer than its ``VARCHAR(n)`` (code points, trailing spaces ignored)
* ``unique:COL``     a value shared by two input rows (every row of the group; null never collides)
* ``primary_key``    a key shared by two different rows (or a null key)
* ``check:quantity`` quantity present and outside 1..3
* ``foreign_key:COL`` a reference to no existing parent row (a null reference passes)
* ``bounds:COL``     an amount that does not fit ``DECIMAL(10,2)``

Uniqueness checks count the values of all unique columns in one aggregate and join the repeated
ones back, so a value held by a third of the rows is counted by partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.literals import typed_literal
from tessera.operators.joins import BROADCAST_MAX_ROWS, small_enough
from tessera.session import checkpoint_root

MONEY = T.DecimalType(10, 2)
MONEY_MAX = "99999999.99"


@dataclass(frozen=True)
class TableSpec:
    """Declared columns (in order) and the rules of one store table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str = "id"
    required: tuple[str, ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()
    unique: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.columns])


# The store's schema: column names, types, required columns, text limits and defaults.
PRODUCTS = TableSpec(
    name="products",
    columns=(
        ("id", T.LongType()), ("name", T.StringType()), ("description", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("slogan", T.StringType()),
        ("stock", T.IntegerType()), ("created_at", T.TimestampNTZType()),
    ),
    required=("name", "price", "stock"),
    max_lengths=(("name", 100), ("category", 50), ("slogan", 255)),
    defaults={"stock": 500},
)
USERS = TableSpec(
    name="users",
    columns=(
        ("id", T.LongType()), ("sid", T.StringType()), ("username", T.StringType()),
        ("email", T.StringType()), ("password_hash", T.StringType()), ("created_at", T.TimestampNTZType()),
    ),
    required=("sid", "username", "password_hash"),
    max_lengths=(("sid", 15), ("username", 50), ("email", 255), ("password_hash", 255)),
    unique=("sid", "username", "email"),
)
ORDERS = TableSpec(
    name="orders",
    columns=(
        ("id", T.LongType()), ("user_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("total_price", MONEY), ("created_at", T.TimestampNTZType()),
    ),
    required=("total_price",),
)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in declared order and types (absent columns as null)."""
    return df.select(
        *[(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in spec.columns]
    )


def apply_defaults(df: DataFrame, spec: TableSpec, now: dt.datetime | None = None) -> DataFrame:
    """Columns absent from the batch take their defaults (``created_at``: ``now``).

    An explicit null stays null: a default applies only to an omitted column.
    """
    fills = dict(spec.defaults)
    if now is not None:
        fills.setdefault("created_at", now)
    types = dict(spec.columns)
    missing = {c: typed_literal(v, types[c]) for c, v in fills.items() if c in types and c not in df.columns}
    return df.withColumns(missing) if missing else df


def fill_unset(df: DataFrame, column: str, value: object) -> DataFrame:
    """Treats null in ``column`` as "not given" and stores ``value`` instead."""
    return df.withColumn(column, F.coalesce(F.col(column), typed_literal(value, df.schema[column].dataType)))


def text_length(c: Column) -> Column:
    """Length in Unicode code points after removing trailing spaces only."""
    return F.char_length(F.rtrim(c))


def not_null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in columns]


def length_rules(limits: Sequence[tuple[str, int]]) -> list[tuple[str, Column]]:
    return [(f"length:{c}", F.coalesce(text_length(F.col(c)) > F.lit(n), F.lit(False))) for c, n in limits]


def quantity_rule(column: str = "quantity", low: int = 1, high: int = 3) -> tuple[str, Column]:
    """``CHECK (quantity > 0 AND quantity <= 3)``; a null quantity passes."""
    q = F.col(column)
    return (f"check:{column}", F.coalesce(~((q >= low) & (q <= high)), F.lit(False)))


def flag_shared(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the row's non-null ``column`` value occurs in more than one row."""
    return flag_shared_many(df, {column: flag})


def flag_shared_many(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Adds one boolean per ``column -> flag``: the row's non-null value occurs in more than one row.

    One aggregate counts the values of all columns in a single pass over ``df``. The repeated ones are kept
    in a checkpoint and joined back, by broadcast if they prove few: then no row moves, and nulls never meet.
    """
    checkpoint_root(df.sparkSession)
    columns = list(flags)
    counts = df.groupingSets([[c] for c in columns], *columns).agg(F.count(F.lit(1)).alias("_c"))
    known = reduce(or_, [F.col(c).isNotNull() for c in columns])
    repeated = counts.filter(known & (F.col("_c") > 1)).checkpoint()
    few = small_enough(repeated)
    out = df
    for column, flag in flags.items():
        # Each counted row has a value in the one column that it was counted by.
        shared = repeated.filter(F.col(column).isNotNull()).select(F.col(column).alias(f"_{flag}_v"), F.lit(True).alias(flag))
        out = out.join(F.broadcast(shared) if few else shared, F.col(column) == F.col(f"_{flag}_v"), "left").drop(f"_{flag}_v")
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def flag_missing_parent(
    df: DataFrame, column: str, parent_keys: DataFrame, flag: str, broadcast: bool | None = None
) -> DataFrame:
    """Adds boolean ``flag``: non-null ``column`` names no row of ``parent_keys`` (one column of keys).

    The parent key list is de-duplicated and broadcast only when it is proven small; otherwise
    the check is a shuffle join. ``broadcast`` may carry a size check made on a cheaper
    upper bound of the parents (for example the raw table they were validated from).
    """
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(f"_{flag}_k")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    if broadcast is None:
        broadcast = small_enough(keys, BROADCAST_MAX_ROWS)
    side = F.broadcast(keys) if broadcast else keys
    joined = df.join(side, df[column] == side[f"_{flag}_k"], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(f"_{flag}_hit").isNull()).drop(
        f"_{flag}_k", f"_{flag}_hit"
    )


def with_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "rules") -> DataFrame:
    """Adds ``rules``: the names of the rules each row breaks (empty when it passes)."""
    if not rules:
        return df.withColumn(name, F.array().cast(T.ArrayType(T.StringType())))
    named = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])
    return df.withColumn(name, F.filter(named, lambda r: r.isNotNull()))


@dataclass
class Validated:
    """A validated batch: every row with the names of the rules it breaks (``rules``, empty when it passes)."""

    flagged: DataFrame
    columns: tuple[str, ...]

    @property
    def accepted(self) -> DataFrame:
        return self.flagged.filter(F.size("rules") == 0).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.flagged.filter(F.size("rules") > 0).select(*self.columns, "rules")

    def materialized(self) -> Validated:
        """The same batch with its flags computed once and checkpointed to reliable storage
        (``spark.checkpoint.dir``), so both outputs are written from one validation."""
        checkpoint_root(self.flagged.sparkSession)
        return Validated(self.flagged.checkpoint(eager=True), self.columns)


def split_valid(df: DataFrame, columns: Sequence[str], rules: str = "rules") -> Validated:
    return Validated(df.select(*columns, rules), tuple(columns))


def collapse_versions(df: DataFrame, key: str = "id") -> DataFrame:
    """Exact repeated rows once each, plus ``_versions``: how many different rows share the key.

    One shuffle by key; ``collect_set`` drops repeats in the map-side partial aggregate, so a
    key repeated a million times as copies costs one small set.
    """
    cols = df.columns
    grouped = df.groupBy(key).agg(F.collect_set(F.struct(*[F.col(c) for c in cols if c != key])).alias("_set"))
    exploded = grouped.select(key, F.size("_set").alias("_versions"), F.explode("_set").alias("_r"))
    return exploded.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in cols], "_versions")


def key_rule(key: str = "id") -> tuple[str, Column]:
    return ("primary_key", F.col(key).isNull() | (F.col("_versions") > 1))


def validate_products(raw: DataFrame, now: dt.datetime | None) -> Validated:
    """The product rules: key present and not shared, name/price/stock present, text limits.

    A ``created_at`` that is not given becomes ``now``, here and in the other tables; with None it stays null.
    """
    spec = PRODUCTS
    df = fill_unset(conform(apply_defaults(raw, spec, now), spec), "created_at", now)
    df = flag_shared(df, spec.key, "_key_shared")
    rules = [("primary_key", F.col(spec.key).isNull() | F.col("_key_shared"))]
    rules += not_null_rules(spec.required) + length_rules(spec.max_lengths)
    return split_valid(with_rules(df, rules), [n for n, _ in spec.columns])


def validate_users(raw: DataFrame, now: dt.datetime | None) -> Validated:
    """The user rules, uniqueness of sid, username and email judged over all input rows first."""
    spec = USERS
    df = fill_unset(conform(raw, spec), "created_at", now)
    df = flag_shared_many(df, {spec.key: "_key_shared", **{c: f"_dup_{c}" for c in spec.unique}})
    rules = [("primary_key", F.col(spec.key).isNull() | F.col("_key_shared"))]
    rules += [(f"unique:{c}", F.col(f"_dup_{c}")) for c in spec.unique]
    rules += not_null_rules(spec.required) + length_rules(spec.max_lengths)
    return split_valid(with_rules(df, rules), [n for n, _ in spec.columns])


def order_total(quantity: Column, price: Column) -> Column:
    """``quantity * price`` exactly, in a decimal wide enough never to overflow."""
    return quantity.cast(T.DecimalType(10, 0)) * price.cast(MONEY)


def validate_orders(
    raw: DataFrame,
    users: DataFrame,
    products: DataFrame,
    now: dt.datetime | None,
    broadcast_users: bool | None = None,
    broadcast_products: bool | None = None,
) -> Validated:
    """The order rules against accepted ``users`` and ``products``; ``total_price`` is recomputed.

    Exact repeats collapse; a key held by two different rows rejects both. The product
    catalogue is joined by a size-checked broadcast, so the best-selling product's many
    orders never meet in one task.
    """
    spec = ORDERS
    # Row identity covers every submitted column; the submitted total is then replaced.
    df = collapse_versions(conform(raw, spec), spec.key).drop("total_price")
    df = fill_unset(df, "created_at", now)
    prices = products.select(F.col("id").alias("_pid"), F.col("price").alias("_price"))
    if broadcast_products is None:
        broadcast_products = small_enough(prices)
    side = F.broadcast(prices) if broadcast_products else prices
    df = df.join(side, df["product_id"] == side["_pid"], "left")
    df = df.withColumn("_total", order_total(F.col("quantity"), F.col("_price")))
    fits = F.col("_total") <= F.lit(MONEY_MAX).cast("decimal(21,2)")
    df = df.withColumn("total_price", F.when(fits, F.col("_total").cast(MONEY)))
    df = flag_missing_parent(df, "user_id", users.select("id"), "_no_user", broadcast_users)
    df = flag_missing_parent(df, "product_id", products.select("id"), "_no_product", broadcast_products)
    rules = [
        key_rule(spec.key),
        quantity_rule(),
        ("foreign_key:user_id", F.col("_no_user")),
        ("foreign_key:product_id", F.col("_no_product")),
        ("not_null:total_price", F.col("_total").isNull()),
        ("bounds:total_price", F.coalesce(F.col("_total") > F.lit(MONEY_MAX).cast("decimal(21,2)"), F.lit(False))),
    ]
    return split_valid(with_rules(df, rules), [n for n, _ in spec.columns])


def violations(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]], key: str = "id") -> DataFrame:
    """One row per (table_name, row_id, rule) broken."""
    flagged = with_rules(df, rules)
    return flagged.select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("row_id"), F.explode("rules").alias("rule")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Violations ``(key, rule)`` of ``NOT NULL`` on ``columns``."""
    return _violations_of(df, not_null_rules(columns), key)


def check_predicate(df: DataFrame, cond: Column, rule: str, key: str = "id") -> DataFrame:
    """Violations of a ``CHECK`` constraint: rows where ``cond`` is false (null passes, as in SQL)."""
    return _violations_of(df, [(rule, ~F.coalesce(cond, F.lit(True)))], key)


def fits_decimal(c: Column, precision: int, scale: int) -> Column:
    """True when a non-null value is representable as ``DECIMAL(precision, scale)``."""
    return c.try_cast(T.DecimalType(precision, scale)).isNotNull() | c.isNull()


def check_type_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of the declared text lengths and of decimal precision (``bounds:COL``)."""
    rules = length_rules(spec.max_lengths)
    for name, dtype in spec.columns:
        if isinstance(dtype, T.DecimalType) and name in df.columns:
            rules.append((f"bounds:{name}", ~fits_decimal(F.col(name), dtype.precision, dtype.scale)))
    return _violations_of(df, rules, spec.key)


def check_unique(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """Violations of ``UNIQUE``: every row whose non-null ``column`` value is shared."""
    return _violations_of(flag_shared(df, column, "_shared"), [(f"unique:{column}", F.col("_shared"))], key)


def check_foreign_key(child: DataFrame, column: str, parent_keys: DataFrame, key: str = "id") -> DataFrame:
    """Violations of a foreign key: non-null ``column`` values with no parent (null passes)."""
    flagged = flag_missing_parent(child, column, parent_keys, "_orphan")
    return _violations_of(flagged, [(f"foreign_key:{column}", F.col("_orphan"))], key)


def delete_cascade(
    parent: DataFrame, child: DataFrame, parent_key: str, child_fk: str, deleted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deletes the ``deleted`` keys (one column) from ``parent`` and, by cascade, the child rows
    that reference them. Keys not present in ``parent`` delete nothing.

    Returns the surviving ``(parent, child)``. The deleted key list is broadcast only after a
    size check.
    """
    from tessera.operators.joins import join_checked

    gone = deleted.select(F.col(deleted.columns[0]).alias(parent_key)).distinct().join(
        parent.select(parent_key), parent_key, "left_semi"
    )
    kept_parent = join_checked(parent, gone, parent_key, "left_anti")
    kept_child = join_checked(child, gone.withColumnRenamed(parent_key, child_fk), child_fk, "left_anti")
    return kept_parent, kept_child


def _violations_of(df: DataFrame, rules: Sequence[tuple[str, Column]], key: str) -> DataFrame:
    flagged = with_rules(df, rules)
    return flagged.select(F.col(key), F.explode("rules").alias("rule"))
