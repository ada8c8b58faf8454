import pytest
from pyspark.sql import functions as F

from tessera.functions.text import float_text, heartbeat_line
from tessera.functions.timing import micros_between
from tessera.plans import calls
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (calls.report_stats_answers, calls.REPORT_STATS_ANSWERS_SQL),
    (calls.greeting_answers, calls.GREETING_ANSWERS_SQL),
    (calls.multiply_answers, calls.MULTIPLY_ANSWERS_SQL),
    (calls.institution_values, calls.INSTITUTION_VALUES_SQL),
    (calls.calls_round_robin, calls.CALLS_ROUND_ROBIN_SQL),
    (calls.hourly_call_volume, calls.HOURLY_CALL_VOLUME_SQL),
    (calls.multiply_error_breakdown, calls.MULTIPLY_ERROR_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_call_jobs_match_sql(spark, sf, odd, job, sql):
    for d in (sf, odd):
        assert_matches_sql(job(spark, d), d, sql)


def test_float_text_matches_python_repr(spark):
    values = [0.2, 5.0, -3.0, 1e7, 12345678.5, 1e-4, 2.5e-4, 1e-5, 1.5e16, 1e16, 123.456, -0.001,
              1 / 3, 9007199254740993.0, 1e22, 0.1 + 0.2, 1.7976931348623157e308, -2.5e-300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(float_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values]


def test_stats_reply_golden(spark):
    # Made-up request for the test.
    df = spark.createDataFrame(
        [(1, "Ines Farrow", "Delta Lab", [4.0, 0.25, -7.5, 12.0]), (2, "A", None, [])],
        "call_id long, user_name string, institution string, values array<double>",
    )
    got = rows_of(calls.answer_stats(df))
    assert got[0] == (1, -7.5, 12.0, 2.1875, "Hi Ines Farrow from Delta Lab! For [4.0, 0.25, -7.5, 12.0]: min=-7.5; max=12.0, avg=2.1875")
    assert got[1] == (2, None, None, None, None)


def test_greetings_and_multiply_golden(spark):
    # Made-up callers and request bodies for the test.
    df = spark.createDataFrame(
        [(1, "rest", "Tomas", "Quarry Works"), (2, "rest", None, "X"), (3, "rest", "Una", ""), (4, "grpc", "Viktor", None),
         (5, "rmi", None, "Harbour School")],
        "call_id long, transport string, user_name string, institution string",
    )
    assert [r[2] for r in rows_of(calls.answer_greetings(df))] == [
        "Hello Tomas from Quarry Works!", "Hello World!", "Hello Una!", "Hello Viktor from !", "Hello null from Harbour School!"]
    m = spark.createDataFrame(
        [(1, "rest", None, None, '{"xin": 1.5, "yin": 6}'), (2, "grpc", 3.5, 5.0, None), (3, "rest", None, None, '{"xin": 1}'),
         (4, "rest", None, None, "not json"), (5, "rest", None, None, '{"yin": "6", "xin": 2}'), (6, "grpc", 2.0, None, None),
         (7, "rmi", 2.0, None, None), (8, "rest", None, None, '{ "yin":10, "extra": true, "xin":2 }')],
        "call_id long, transport string, xin double, yin double, body string",
    )
    got = [(r[0], r[4], r[5]) for r in rows_of(calls.answer_multiplications(m))]
    assert got == [(1, 9.0, False), (2, 17.5, False), (3, None, True), (4, None, True), (5, None, True), (6, 0.0, False),
                   (7, None, True), (8, 20.0, False)]


def test_heartbeat_line(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00.12' a, timestamp_ntz'2024-01-01 00:00:01' b")
    assert tuple(df.select(heartbeat_line(F.col("a")), heartbeat_line(F.col("b"))).first()) == (
        "Hello at time = 2024-01-01 00:00:00.120000", "Hello at time = 2024-01-01 00:00:01")


def test_round_robin_counts_balanced(spark, sf):
    out = calls.calls_round_robin(spark, sf, targets=["a", "b", "c"])
    counts = sorted(r[1] for r in out.groupBy("target").count().collect())
    assert counts[-1] - counts[0] <= 1


def test_json_operand_problem_causes(spark):
    from tessera.functions.requests import json_operand_problem

    # Made-up request bodies for the test, one per cause.
    bodies = ['{"xin": 1.5, "yin": 6}', "xin=1&yin=2", "[1, 2]", '{"xin": 1}', '{"xin": null, "yin": 2}',
              '{"xin": "3", "yin": 2}', None, '{"xin": 1, "yin": 2} x', '{"xin": 1, "yin": 2}}', '{"xin": 1, "yin": 2}, 3',
              ' {"xin": 1, "yin": 2} \n']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(json_operand_problem(F.col("body"))).collect()]
    assert got == [None, "not_json", "not_json", "missing_key", "null_operand", "non_numeric", "not_json", "not_json", "not_json", "not_json", None]


def test_times_do_not_depend_on_the_session_zone(spark):
    # Two o'clock is skipped that night in Los Angeles, the zone of this session.
    df = spark.sql("SELECT timestamp_ntz'2026-03-08 01:59:59.9' a, timestamp_ntz'2026-03-08 02:00:00.1' b")
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(micros_between(F.col("a"), F.col("b")), micros_between(F.col("b"), F.col("a")), heartbeat_line(F.col("b"))).first()
        assert tuple(got) == (200_000, -200_000, "Hello at time = 2026-03-08 02:00:00.100000")
    spark.conf.set("spark.sql.session.timeZone", before)
