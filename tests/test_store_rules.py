import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import store
from tests.oracle import rows_of

NOW = dt.datetime(2026, 7, 1)


def test_defaults_and_checks(spark):
    omitted = spark.createDataFrame([(1, "A", 1.0)], "id long, name string, price double")
    assert store.apply_defaults(store.conform(omitted, store.PRODUCTS).drop("stock"), store.PRODUCTS, NOW).first()["stock"] == 500
    explicit = spark.createDataFrame([(1, "A", 1.0, None)], "id long, name string, price double, stock int")
    assert rows_of(store.check_not_null(explicit, ["stock"])) == [(1, "not_null:stock")]
    q = spark.createDataFrame([(k, v) for k, v in enumerate([0, 1, 3, 4, None])], "id long, quantity int")
    bad = rows_of(store.check_predicate(q, (F.col("quantity") > 0) & (F.col("quantity") <= 3), "check:quantity"))
    assert sorted(r[0] for r in bad) == [0, 3]
    long_sid = spark.createDataFrame([(1, "1234567890123456", 123456789.0)], "id long, sid string, price double")
    spec = store.TableSpec("t", (("id", store.T.LongType()), ("sid", store.T.StringType()), ("price", store.MONEY)),
                           max_lengths=(("sid", 15),))
    assert sorted(r[1] for r in rows_of(store.check_type_bounds(long_sid, spec))) == ["bounds:price", "length:sid"]
    users = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, "x@y", "AB")], "id long, email string, username string")
    assert rows_of(store.check_unique(users, "email")) == []
    assert sorted(rows_of(store.check_unique(users, "username"))) == [(1, "unique:username"), (2, "unique:username")]


@pytest.mark.parametrize("few", [True, False])
def test_shared_values_of_several_columns(spark, monkeypatch, few):
    monkeypatch.setattr(store, "small_enough", lambda df: few)
    rows = [(1, "a", None), (1, "b", "x"), (2, "b", None), (None, "c", "x"), (None, None, "1"), (3, "1", "y")]
    df = spark.createDataFrame(rows, "id long, sid string, email string")
    out = store.flag_shared_many(df, {"id": "same_id", "sid": "same_sid", "email": "same_email"})
    want = [tuple(v is not None and [r[c] for r in rows].count(v) > 1 for c, v in enumerate(row)) for row in rows]
    assert sorted(map(repr, rows_of(out))) == sorted(repr((*r, *w)) for r, w in zip(rows, want))


def test_foreign_keys_and_cascade(spark):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    orders = spark.createDataFrame([(10, 1, 1), (11, None, 1), (12, 9, 2), (13, 2, None), (14, 2, 2)],
                                   "id long, user_id long, product_id long")
    assert rows_of(store.check_foreign_key(orders, "user_id", users)) == [(12, "foreign_key:user_id")]
    products = spark.createDataFrame([(1,), (2,)], "id long")
    kept_products, kept_orders = store.delete_cascade(products, orders, "id", "product_id", spark.createDataFrame([(1,), (7,)], "id long"))
    assert sorted(r[0] for r in kept_products.collect()) == [2]
    assert sorted(r["id"] for r in kept_orders.collect()) == [12, 13, 14]
