from pyspark.sql import functions as F

from tessera.plans import logs
from tests.oracle import assert_matches_sql


def test_delivery_lag_matches_sql(spark, sf, odd):
    for d in (sf, odd):
        assert_matches_sql(logs.delivery_lag(spark, d), d, logs.DELIVERY_LAG_SQL)


def test_heartbeat_parse_rejects_near_misses(spark):
    lines = ["Hello at time = 2026-01-01 00:00:14.575055", "Hello at time = 2026-01-01 00:00:14",
             "Hello at time = 2026-01-01 00:00:14.1234567", "Hello at time = 2026-01-01 00:00:14\n",
             "hello at time = 2026-01-01 00:00:14", "Hello at time = 2026-13-01 00:00:14", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(logs.heartbeat_sent_at(F.col("line")).cast("string")).collect()]
    assert got == ["2026-01-01 00:00:14.575055", "2026-01-01 00:00:14", None, None, None, None, None]


def test_message_kinds(spark, sf, odd, tmp_path):
    for d in (sf, odd):
        assert_matches_sql(logs.message_kinds(spark, d), d, logs.MESSAGE_KINDS_SQL)
    values = ["cpu=12.5 mem=300", "cpu=1.25 mem=3", " A-7\n", "٣ 42", "", None]
    rows = [("t", n % 2, n, None if v is None else v.encode()) for n, v in enumerate(values)] + [("t", 0, 0, b"cpu=12.5 mem=300"), ("t", 5, 5, b"\xff1")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    df.withColumn("ts", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(str(tmp_path / "log_records.parquet"))
    got = {r["kind"]: r["n_records"] for r in logs.message_kinds(spark, str(tmp_path)).collect()}
    assert got == {"cpu=#.# mem=#": 2, " A-#\n": 1, "٣ #": 1, "": 1}


def test_offset_gaps_match_sql(spark, sf, odd):
    for d in (sf, odd):
        assert_matches_sql(logs.offset_gaps(spark, d), d, logs.OFFSET_GAPS_SQL)


def test_lost_probes_match_sql(spark, sf, odd):
    from tessera.plans import probes

    for d in (sf, odd):
        assert_matches_sql(probes.lost_probes(spark, d), d, probes.LOST_PROBES_SQL)


def test_sequence_gaps_golden(spark):
    from tessera.operators.ordering import sequence_gaps

    rows = [("a", v) for v in [0, 1, 2, 5, 6, 9, 9]] + [("b", v) for v in [3, 4]] + [("c", 7)]
    df = spark.createDataFrame(rows, "g string, s long")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["g"], "s", start=0).collect())
    assert got == [("a", 3, 4, 2), ("a", 7, 8, 2), ("b", 0, 2, 3), ("c", 0, 6, 7)]
