import pytest
from pyspark.sql import functions as F

from tessera.operators import blocks
from tessera.operators.ordering import OrderBy, with_global_index, with_global_running_sum
from tessera.plans import vectors
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (vectors.split_vector, vectors.SPLIT_VECTOR_SQL),
    (vectors.pad_vector, vectors.PAD_VECTOR_SQL),
    (vectors.merge_vector, vectors.MERGE_VECTOR_SQL),
    (vectors.map_vector_blocks, vectors.MAP_VECTOR_BLOCKS_SQL),
    (vectors.vector_with_params, vectors.VECTOR_WITH_PARAMS_SQL),
    (vectors.vector_pair_arithmetic, vectors.VECTOR_PAIR_ARITHMETIC_SQL),
    (vectors.vector_running_total, vectors.VECTOR_RUNNING_TOTAL_SQL),
    (vectors.vector_dot_product, vectors.VECTOR_DOT_PRODUCT_SQL),
    (vectors.vector_block_dot_products, vectors.VECTOR_BLOCK_DOT_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_vector_jobs_match_sql(spark, sf, odd, job, sql):
    for d in (sf, odd):
        assert_matches_sql(job(spark, d), d, sql)


def test_global_index_many_buckets_matches_brute_force(spark):
    # Unique keys with gaps, split into many small buckets.
    df = spark.createDataFrame([(k * 7 % 1009, k) for k in range(1009)], "key long, v long").repartition(5)
    out = with_global_index(df, OrderBy.of("key"), name="seq", rows_per_bucket=50, min_buckets=2)
    got = sorted(rows_of(out.select("key", "seq")))
    assert got == [(k, k) for k in range(1009)]


def test_composite_order_with_hot_leading_key(spark):
    # A third of the rows share the same leading value, and some have null leading values.
    rows = [(None if k % 10 == 0 else (5 if k % 3 == 0 else k), k) for k in range(600)]
    df = spark.createDataFrame(rows, "t long, id long")
    out = with_global_index(df, OrderBy.of(["t", "id"]), name="serial", start=1, rows_per_bucket=40, min_buckets=2)
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(rows_of(out.select("t", "id", "serial")), key=lambda r: r[2])
    assert [(r[0], r[1]) for r in got] == expect
    assert [r[2] for r in got] == list(range(1, 601))


def test_running_sum_nulls_count_as_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (2, None), (3, 2), (4, 3)], "idx long, x long")
    out = with_global_running_sum(df, OrderBy.of("idx"), "x", rows_per_bucket=2, min_buckets=3)
    assert sorted(rows_of(out.select("idx", "running"))) == [(0, 0), (1, 1), (2, 1), (3, 3), (4, 6)]


def test_split_pad_merge_golden(spark):
    df = spark.createDataFrame([(i, i) for i in range(20)], "idx long, v long")
    split = blocks.split_blocks(df, OrderBy.of("idx"), size=5)
    mapped = blocks.map_blocks(split, lambda v, b: v + F.lit(100) * b)
    assert sorted(r[0] for r in mapped.select("v").collect()) == (
        list(range(0, 5)) + list(range(105, 110)) + list(range(210, 215)) + list(range(315, 320))
    )
    ten = spark.createDataFrame([(i,) for i in range(10)], "idx long")
    sizes = blocks.split_blocks(ten, OrderBy.of("idx"), n_blocks=4).groupBy("block").count()
    assert sorted(rows_of(sizes)) == [(0, 3), (1, 3), (2, 3), (3, 1)]
    with pytest.raises(ValueError):
        blocks.split_blocks(ten, OrderBy.of("idx"), n_blocks=4, strict=True)
    five_hundred = spark.createDataFrame([(i, i) for i in range(500)], "idx long, v long")
    for p, total in [(8, 504), (16, 512), (32, 512)]:
        assert blocks.pad_blocks(five_hundred, OrderBy.of("idx"), p, fill={"v": 0}).count() == total
    padded = blocks.pad_blocks(five_hundred, OrderBy.of("idx"), 8, fill={"v": 0})
    merged = blocks.merge_blocks(blocks.tag_blocks(padded, 63).drop("seq"), 63, 500)
    assert sorted(rows_of(merged.select("seq", "idx", "v"))) == [(i, i, i) for i in range(500)]


def test_pair_arithmetic_golden(spark):
    from tessera.functions.arith import pair_arithmetic

    df = spark.createDataFrame([(200, 100), (6, 2), (-7, 2), (7, 0), (None, 3)], "x long, y long")
    got = rows_of(pair_arithmetic(df).select("add", "minus", "mult", "div"))
    assert got == [(300, 100, 20000, 2), (8, 4, 12, 3), (-5, -9, -14, -3), (7, 7, 0, None), (None, None, None, None)]


def test_dot_product_does_not_wrap(spark):
    from tessera.operators.linalg import dot_product

    df = spark.range(4_000_000).select(F.col("id").alias("x"), F.col("id").alias("y"))
    row = dot_product(df).first()
    assert row["n_terms"] == 4_000_000
    assert int(row["dot"]) == 21333325333334000000


def test_grouped_running_sum_with_hot_and_null_groups(spark):
    import random

    from tessera.operators.ordering import with_running_sum

    rnd = random.Random(5)
    rows = [(("hot" if k % 3 else None) if k % 5 else f"g{k % 7}", k, rnd.choice([None, 1, 2, 5])) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, t long, x long").repartition(4)
    out = with_running_sum(df, OrderBy.of("t"), "x", by=["g"], rows_per_bucket=60, min_buckets=2)
    got = {(r["g"], r["t"]): r["running"] for r in out.collect()}
    want, acc = {}, {}
    for g, t, x in sorted(rows, key=lambda r: r[1]):
        acc[g] = acc.get(g, 0) + (x or 0)
        want[(g, t)] = acc[g]
    assert got == want
    counted = with_running_sum(df, OrderBy.of("t"), None, by=["g"], rows_per_bucket=60, min_buckets=2)
    pos = {(r["g"], r["t"]): r["running"] for r in counted.collect()}
    seen = {}
    for g, t, _ in sorted(rows, key=lambda r: r[1]):
        seen[g] = seen.get(g, 0) + 1
        assert pos[(g, t)] == seen[g]


def test_two_level_buckets_match_brute_force(spark):
    rows = [(None if k % 11 == 0 else (7 if k % 4 == 0 else k * 13 % 997), k) for k in range(2000)]
    df = spark.createDataFrame(rows, "t long, id long").repartition(5)
    opts = dict(rows_per_bucket=25, min_buckets=2, tree_buckets=4, sub_buckets=8)
    out = with_global_index(df, OrderBy.of(["t", "id"]), name="serial", start=1, **opts)
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(rows_of(out.select("t", "id", "serial")), key=lambda r: r[2])
    assert [(r[0], r[1]) for r in got] == expect and [r[2] for r in got] == list(range(1, 2001))
    from tessera.operators.ordering import tag_buckets

    sizes = [r[1] for r in tag_buckets(df, OrderBy.of(["t", "id"]), **opts).groupBy("__order_bucket").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 200
    summed = with_global_running_sum(df.withColumn("x", F.lit(1)), OrderBy.of(["t", "id"]), "x", **opts)
    assert sorted(r[0] for r in summed.select("running").collect()) == list(range(1, 2001))


def test_block_dot_products_golden(spark):
    from tessera.operators.linalg import block_dot_products, dot_product

    df = spark.createDataFrame([(i, i, i) for i in range(9)], "idx long, x long, y long")
    assert int(dot_product(df).first()["dot"]) == 204
    got = sorted((r["block"], int(r["dot"])) for r in block_dot_products(df, OrderBy.of("idx"), 3).collect())
    assert got == [(0, 5), (1, 50), (2, 149)]


def test_round_robin_twenty_requests(spark):
    from tessera.plans.calls import assign_targets

    calls = spark.createDataFrame([(100 + k,) for k in range(20)], "call_id long")
    got = sorted(rows_of(assign_targets(calls, ["node1:5000", "node2:5001"])))
    assert [r[2] for r in got] == ["node1:5000", "node2:5001"] * 10
    assert [r[1] for r in got] == list(range(20))


def test_two_level_positions_stay_unique_when_row_order_changes(spark):
    # A shuffle by a random value gives the rows another order every time they are computed.
    df = spark.range(20_000).select(F.col("id").alias("key")).repartition(6, F.rand())
    out = with_global_index(df, OrderBy.of("key"), name="seq", rows_per_bucket=100, tree_buckets=16, sub_buckets=32)
    assert sorted(r["seq"] for r in out.select("seq").collect()) == list(range(20_000))
