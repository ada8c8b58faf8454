import json

from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.ordering import with_earlier_max
from tessera.plans import accounts, calls, probes, stock
from tests.oracle import assert_matches_sql, rows_of


def test_duplicate_accounts_match_sql(spark, sf, odd):
    for d in (sf, odd):
        assert_matches_sql(accounts.duplicate_accounts(spark, d), d, accounts.DUPLICATE_ACCOUNTS_SQL)


def test_components_of_paths_and_stars(spark):
    path, star = [(n, n + 1) for n in range(1000)], [(2000, 2000 + n) for n in range(1, 1000)]
    found = rows_of(connected_components(spark.createDataFrame([*path, *star, (5000, 5000)], "a long, b long")))
    groups = {}
    for node, root in found:
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(1001)), list(range(2000, 3000))]


def test_stock_shortfalls_match_sql(spark, sf, odd):
    for d in (sf, odd):
        assert_matches_sql(stock.stock_shortfalls(spark, d), d, stock.STOCK_SHORTFALLS_SQL)


def test_earlier_max_with_repeated_and_null_keys(spark):
    rows = [(n // 3, (n * 7919) % 1000) for n in range(900)] + [(None, 5000), (None, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    want = [(k, v, None if k is None else max((w for j, w in rows if j is not None and j < k), default=None)) for k, v in rows]
    got = rows_of(with_earlier_max(df, "k", "v", rows_per_bucket=50))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_availability_matches_sql(spark, sf, odd):
    for d in (sf, odd):
        assert_matches_sql(probes.instance_availability(spark, d), d, probes.INSTANCE_AVAILABILITY_SQL)


def test_rest_replies_say_what_the_calls_return(spark, sf, odd):
    for d in (sf, odd):
        want = {r["call_id"]: {"message": r["message"]} for r in calls.greeting_answers(spark, d).filter("transport = 'rest'").collect()}
        for r in calls.multiply_answers(spark, d).filter(F.col("transport") == "rest").collect():
            finite = r["result"] is not None and abs(r["result"]) < float("inf")
            want[r["call_id"]] = {k: r[k] for k in ("xin", "yin", "result")} if finite else None
        got = {r["call_id"]: r["reply"] and json.loads(r["reply"]) for r in calls.rest_replies(spark, d).collect()}
        assert got == want
