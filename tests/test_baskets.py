import random
from collections import defaultdict
from itertools import combinations

from tessera.operators.overlap import closest_items, shared_sets
from tessera.plans.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together
from tests.oracle import assert_matches_sql


def _made_up_baskets():
    """Made-up baskets over three tiles of products; one buyer owns every product."""
    rng = random.Random(9)
    products = [*range(20), *range(1020, 1030), *range(5000, 5010)]
    baskets = {user: set(rng.sample(products, rng.randint(1, 6))) for user in range(200)}
    return baskets | {999: set(products)}


def test_pairs_match_brute_force(spark):
    baskets = _made_up_baskets()
    rows = [(user, p) for user, items in baskets.items() for p in items]
    df = spark.createDataFrame(rows + rows[:50], "buyer long, product long").repartition(6)
    counts = defaultdict(int)
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] += 1
    assert {(r["a"], r["b"]): r["n_both"] for r in shared_sets(df, "buyer", "product").collect()} == counts
    buyers = {p: sum(p in items for items in baskets.values()) for p in baskets[999]}
    expected = set()
    for p in buyers:
        partners = [(-n / (buyers[p] + buyers[q] - n), q, n) for pair, n in counts.items() if p in pair for q in set(pair) - {p}]
        expected |= {(p, rank, q, n, -share) for rank, (share, q, n) in enumerate(sorted(partners)[:5], 1)}
    assert set(map(tuple, closest_items(df, "buyer", "product").collect())) == expected


def test_products_bought_together(spark, sf, odd):
    for folder in (sf, odd):
        assert_matches_sql(products_bought_together(spark, folder), folder, PRODUCTS_BOUGHT_TOGETHER_SQL)
