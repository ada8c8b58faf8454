import random

from tessera.operators.admission import admit_in_turn
from tessera.sources.tables import read_table

FIELDS = ("sid", "username", "email")


def _one_at_a_time(rows, taken=()):
    taken, admitted = set(taken), {}
    for turn, *values in sorted(rows):
        keys = {(f, v) for f, v in zip(FIELDS, values) if v is not None}
        admitted[turn] = not keys & taken
        if admitted[turn]:
            taken |= keys
    return admitted


def _made_up_sign_ups():
    """Made-up sign-ups: chance clashes, one value that a third shares, and a chain in which each refusal lets the next row in."""
    rng = random.Random(2)
    rows = [(n, f"s{rng.randrange(900)}", f"u{rng.randrange(900)}", rng.choice((None, "one", f"e{n}"))) for n in range(1500)]
    chain = [(5000 + n, f"c{n // 2}", f"d{(n + 1) // 2}", None) for n in range(400)]
    return rows + chain + [(9000, None, None, None), (9001, None, None, None)]


def test_rows_enter_as_if_one_at_a_time(spark):
    rows = _made_up_sign_ups()
    df = spark.createDataFrame(rows, "id long, sid string, username string, email string").repartition(5)
    for few in (0, 100_000):
        subset = df.filter("id < 5020 or id >= 9000") if few == 0 else df
        out = {r["turn"]: r["admitted"] for r in admit_in_turn(subset, "id", FIELDS, few_rows=few).collect()}
        assert out == _one_at_a_time([r for r in rows if few or r[0] < 5020 or r[0] >= 9000])
