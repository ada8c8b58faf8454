import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.quantiles import floor_rank_quantile
from tessera.plans import probes
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (probes.probe_timings, probes.PROBE_TIMINGS_SQL),
    (probes.run_latency, probes.RUN_LATENCY_SQL),
    (probes.instance_latency, probes.INSTANCE_LATENCY_SQL),
    (probes.instance_lives, probes.INSTANCE_LIVES_SQL),
    (probes.instance_latest_uptime, probes.INSTANCE_LATEST_UPTIME_SQL),
    (probes.probe_alternation_audit, probes.PROBE_ALTERNATION_AUDIT_SQL),
    (probes.instance_downtime, probes.INSTANCE_DOWNTIME_SQL),
    (probes.run_target_latency, probes.RUN_TARGET_LATENCY_SQL),
    (probes.instance_concurrency, probes.INSTANCE_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_probe_jobs_match_sql(spark, sf, odd, job, sql):
    for d in (sf, odd):
        assert_matches_sql(job(spark, d), d, sql)


def test_open_probes_across_full_minutes(spark, tmp_path):
    spans = [("00:59", "01:01"), ("01:00", "01:02"), ("01:02", None), ("01:03", "01:03"), ("01:04", "09:00"), ("02:00", "01:59")]
    rows = [(n, "h", 1, f"2026-01-01 00:{a}", b and f"2026-01-01 00:{b}") for n, (a, b) in enumerate(spans)]
    df = spark.createDataFrame([*rows, rows[0]], "probe_id long, host string, port int, sent_at string, received_at string")
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("sent_at", "received_at")}
    df.withColumns(times).write.parquet(str(tmp_path / "ping_log.parquet"))
    # Open: 0:59-1:01, 1:00-1:02, 1:02-1:05, 1:04-1:07.
    assert sorted(rows_of(probes.instance_concurrency(spark, str(tmp_path)))) == [("h:1", 1, 6_000_000), ("h:1", 2, 2_000_000)]


def _floor_rank(values, q=0.95):
    s = sorted(values)
    return s[max(1, math.floor(q * len(s))) - 1]


def test_floor_rank_golden(spark):
    rows = [("a", float(v)) for v in range(1, 21)] + [("b", float(v)) for v in range(1, 11)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = dict(rows_of(floor_rank_quantile(df, "v", 0.95, by=["g"])))
    assert got == {"a": 19.0, "b": 9.0, "c": 7.0}


def test_floor_rank_hot_group_path_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(3000)]
    rows += [(None, float(rnd.randint(0, 50))) for _ in range(700)]
    rows += [(f"k{k}", float(rnd.random())) for k in range(40) for _ in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = dict(rows_of(floor_rank_quantile(df, "v", 0.95, by=["g"], hot_rows=500)))
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: _floor_rank(vs) for g, vs in groups.items()}
    got_q = dict(rows_of(floor_rank_quantile(df, "v", 0.5, by=["g"], hot_rows=500)))
    assert got_q == {g: _floor_rank(vs, 0.5) for g, vs in groups.items()}


def test_approx_quantile_rank_bound(spark, sf):
    out = probes.instance_latency_p95_approx(spark, sf)
    answered = probes.probes(spark, sf).filter(F.col("latency_ms").isNotNull())
    lat = {}
    for inst, v in answered.select("instance", "latency_ms").collect():
        lat.setdefault(inst, []).append(v)
    for inst, n, p in rows_of(out):
        s = sorted(lat[inst])
        assert n == len(s)
        ranks = [r + 1 for r, x in enumerate(s) if x == p]
        assert ranks and min(abs(r - 0.95 * n) for r in ranks) <= 0.01 * n + 1


def test_uptime_rounding_half_away_from_zero(spark):
    from tessera.functions.timing import endpoint, millis_between, seconds_rounded

    df = spark.sql(
        "SELECT 'node1' AS host, 5000 AS port, timestamp_ntz'2026-01-01 00:00:00' AS s, "
        "timestamp_ntz'2026-01-01 00:01:00' AS sent, timestamp_ntz'2026-01-01 00:01:00.005' AS h, "
        "timestamp_ntz'2026-01-01 00:01:00.0125' AS r"
    )
    row = df.select(
        endpoint(F.col("host"), F.col("port")), millis_between(F.col("sent"), F.col("r")), seconds_rounded(F.col("s"), F.col("h"))
    ).first()
    assert tuple(row) == ("node1:5000", 12.5, 60.01)


def test_instance_p95_through_hot_path_matches_sql(spark, sf):
    from tests.oracle import assert_same_rows, duck

    answered = probes.probes(spark, sf).filter(F.col("latency_ms").isNotNull())
    got = rows_of(floor_rank_quantile(answered, "latency_ms", 0.95, by=["instance"], name="p95", hot_rows=200))
    want = [(r[0], r[3]) for r in duck(sf, probes.INSTANCE_LATENCY_SQL)]
    assert_same_rows(got, want)


def test_floor_rank_hot_group_with_dominant_tie(spark):
    rows = [("hot", 5.0)] * 2000 + [("hot", float(v)) for v in range(300)] + [("cold", 1.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for q in (0.1, 0.5, 0.95):
        got = dict(rows_of(floor_rank_quantile(df, "v", q, by=["g"], hot_rows=100)))
        assert got == {g: _floor_rank(vs, q) for g, vs in groups.items()}


def test_floor_rank_of_one_group_narrows_repeatedly(spark):
    """Far more distinct values than probes, and longs that a double cannot tell apart."""
    spread = [(k * 7919) % 100_003 for k in range(30_000)]
    for values in (spread, [(1 << 60) + k % 5 for k in range(500)]):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        for q in (0.0, 0.37, 1.0):
            assert rows_of(floor_rank_quantile(df, "v", q, hot_rows=20)) == [(_floor_rank(values, q),)]


def test_latency_summary_golden(spark):
    from tessera.operators.quantiles import latency_summary

    rows = [("a", float(v)) for v in range(1, 21)] + [("b", float(v)) for v in range(1, 11)] + [("c", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "target string, latency double")
    got = {r[0]: tuple(r[1:]) for r in latency_summary(df, "latency", ["target"]).collect()}
    assert got == {"a": (20, 10.5, 19.0), "b": (10, 5.5, 9.0), "c": (1, 7.0, 7.0)}
