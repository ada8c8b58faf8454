import random

import pytest

from tessera.operators.allocation import allocate_in_turn
from tessera.plans.stock import allocate_stock


def _one_at_a_time(requests, supply):
    left, out = dict(supply), {}
    for item, at, number, quantity in sorted(requests, key=lambda r: (r[1], r[2])):
        left.setdefault(item, 0)
        met = quantity <= left[item]
        left[item] -= quantity * met
        out[number] = (met, left[item])
    return out


@pytest.mark.parametrize("largest", [1, 3, 9])
def test_requests_are_met_as_if_one_at_a_time(spark, largest):
    rng = random.Random(largest)
    requests = [(rng.choice((1, 1, *range(2, 30))), rng.randrange(50), n, rng.randint(1, largest)) for n in range(3000)]
    supply = {item: rng.choice((0, 1, 2, 40, 500, 10_000)) for item in range(1, 29)} | {1: 1000, 77: 5, 2: -3}
    df = spark.createDataFrame(requests, "item long, at long, number long, quantity int").repartition(7)
    supplies = spark.createDataFrame([*supply.items()], "item long, supply int")
    out = allocate_in_turn(df, supplies, "item", ["at", "number"], "quantity", "supply").collect()
    assert {r["number"]: (r["delivered"], r["left_after"]) for r in out} == _one_at_a_time(requests, supply)
    assert len(out) == len(requests)
    assert allocate_in_turn(df.limit(0), supplies, "item", ["at", "number"], "quantity", "supply").count() == 0
