"""Jobs over the assistant service's call log: ``assistant_calls``.

Calls arrive over three transports (``rest``, ``grpc``, ``rmi``) for three methods
(``SayHello``, ``Multiply``, ``ReportStats``). Each job answers a whole table of calls with
column expressions, the way each transport's server would answer one call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.requests import json_operand_problem, list_stats, multiply_operands
from tessera.functions.text import greeting, stats_reply
from tessera.functions.timing import hour_start
from tessera.operators.ordering import OrderBy, assign_round_robin
from tessera.operators.stats import summarize_values
from tessera.sources.tables import read_table

DEFAULT_TARGETS = ("node-a:5000", "node-b:5001")


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assistant_calls")


def answer_stats(calls: DataFrame) -> DataFrame:
    """ReportStats answers: call_id, min_value, max_value, avg_value, message."""
    lo, hi, mean = list_stats(F.col("values"))
    stats = calls.select("call_id", "user_name", "institution", "values", lo.alias("min_value"),
                         hi.alias("max_value"), mean.alias("avg_value"))
    reply = stats_reply(F.col("user_name"), F.col("institution"), F.col("values"),
                        F.col("min_value"), F.col("max_value"), F.col("avg_value"))
    return stats.select("call_id", "min_value", "max_value", "avg_value",
                        F.when(F.col("min_value").isNotNull(), reply).alias("message"))


def answer_greetings(calls: DataFrame) -> DataFrame:
    """SayHello answers: call_id, transport, message."""
    return calls.select("call_id", "transport", greeting(F.col("transport"), F.col("user_name"), F.col("institution")).alias("message"))


def answer_multiplications(calls: DataFrame) -> DataFrame:
    """Multiply answers: call_id, transport, xin, yin, result, error.

    REST reads a JSON body; gRPC reads unset operands as 0.0; Java RMI cannot take a null.
    """
    xin, yin, error = multiply_operands(F.col("transport"), F.col("xin"), F.col("yin"), F.col("body"))
    out = calls.select("call_id", "transport", xin.alias("xin"), yin.alias("yin"), error.alias("error"))
    return out.select("call_id", "transport", "xin", "yin",
                      F.when(~F.col("error"), F.col("xin") * F.col("yin")).alias("result"), "error")


def report_stats_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ReportStats call answered with min, max, mean and the reply sentence."""
    return answer_stats(_calls(spark, data_dir).filter(F.col("method") == "ReportStats"))



REPORT_STATS_ANSWERS_SQL = """
WITH s AS (SELECT call_id, user_name, institution, values,
                  CASE WHEN len(values) > 0 THEN list_min(values) END AS min_value,
                  CASE WHEN len(values) > 0 THEN list_max(values) END AS max_value,
                  CASE WHEN len(values) > 0 THEN list_sum(values) / len(values) END AS avg_value
           FROM assistant_calls WHERE method = 'ReportStats')
SELECT call_id, min_value, max_value, avg_value,
       CASE WHEN min_value IS NOT NULL THEN
         'Hi ' || coalesce(user_name, '') || ' from ' || coalesce(institution, '') || '! For [' ||
         array_to_string(list_transform(values, lambda v: CAST(v AS VARCHAR)), ', ') || ']: min=' ||
         CAST(min_value AS VARCHAR) || '; max=' || CAST(max_value AS VARCHAR) || ', avg=' || CAST(avg_value AS VARCHAR)
       END AS message
FROM s
"""


def greeting_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SayHello call answered with its transport's greeting."""
    return answer_greetings(_calls(spark, data_dir).filter(F.col("method") == "SayHello"))


GREETING_ANSWERS_SQL = """
SELECT call_id, transport,
  CASE transport
    WHEN 'rest' THEN CASE WHEN user_name IS NULL OR user_name = '' THEN 'Hello World!'
                          WHEN institution IS NULL OR institution = '' THEN 'Hello ' || user_name || '!'
                          ELSE 'Hello ' || user_name || ' from ' || institution || '!' END
    WHEN 'grpc' THEN 'Hello ' || coalesce(user_name, '') || ' from ' || coalesce(institution, '') || '!'
    WHEN 'rmi' THEN 'Hello ' || coalesce(user_name, 'null') || ' from ' || coalesce(institution, 'null') || '!'
  END AS message
FROM assistant_calls WHERE method = 'SayHello'
"""


def multiply_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Multiply call answered with its operands and product, or flagged as an error."""
    return answer_multiplications(_calls(spark, data_dir).filter(F.col("method") == "Multiply"))


MULTIPLY_ANSWERS_SQL = """
WITH j AS (SELECT *, CASE WHEN transport = 'rest' AND json_valid(body) AND json_type(body) = 'OBJECT'
                           AND json_type(body, '$.xin') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                           AND json_type(body, '$.yin') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                      THEN true ELSE false END AS ok
           FROM assistant_calls WHERE method = 'Multiply'),
o AS (SELECT call_id, transport,
        CASE transport WHEN 'rest' THEN CASE WHEN ok THEN CAST(json_extract(body, '$.xin') AS DOUBLE) END
                       WHEN 'grpc' THEN coalesce(xin, 0.0) ELSE xin END AS x,
        CASE transport WHEN 'rest' THEN CASE WHEN ok THEN CAST(json_extract(body, '$.yin') AS DOUBLE) END
                       WHEN 'grpc' THEN coalesce(yin, 0.0) ELSE yin END AS y,
        CASE transport WHEN 'rest' THEN NOT ok WHEN 'grpc' THEN false ELSE xin IS NULL OR yin IS NULL END AS error
      FROM j)
SELECT call_id, transport, x AS xin, y AS yin, CASE WHEN NOT error THEN x * y END AS result, error FROM o
"""


def institution_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of all reported values per institution (as stored; null is a group)."""
    calls = _calls(spark, data_dir).filter(F.col("method") == "ReportStats")
    values = calls.select("institution", F.explode_outer("values").alias("v"))
    return summarize_values(values, "v", ["institution"])


INSTITUTION_VALUES_SQL = """
WITH v AS (SELECT institution, unnest(CASE WHEN len(values) > 0 THEN values ELSE [CAST(NULL AS DOUBLE)] END) AS v
           FROM assistant_calls WHERE method = 'ReportStats')
SELECT institution, count(v) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM v GROUP BY institution
"""


def assign_targets(calls: DataFrame, targets: Sequence[str], order: str = "call_id") -> DataFrame:
    """Round-robin by ``order``: call_id, seq, target."""
    return assign_round_robin(calls.select(order), OrderBy.of(order), list(targets)).select(order, "seq", "target")


def calls_round_robin(spark: SparkSession, data_dir: str, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Calls assigned to server targets in turn, by call_id order."""
    return assign_targets(_calls(spark, data_dir), list(targets))


CALLS_ROUND_ROBIN_SQL = """
SELECT call_id, seq, CASE seq % 2 WHEN 0 THEN 'node-a:5000' ELSE 'node-b:5001' END AS target
FROM (SELECT call_id, row_number() OVER (ORDER BY call_id) - 1 AS seq FROM assistant_calls)
"""


def hourly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per transport, method and hour of arrival, flagging each day's busiest hour
    (ties: the earliest), to size the service: transport, method, hour, n_calls, is_peak.

    Calls are first counted per hour (partial aggregation); the ranking window runs over that
    hourly table, not over calls.
    """
    calls = _calls(spark, data_dir)
    hourly = calls.groupBy("transport", "method", hour_start(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls")
    )
    w = Window.partitionBy("transport", "method", F.to_date("hour")).orderBy(F.col("n_calls").desc(), "hour")
    return hourly.withColumn("is_peak", F.row_number().over(w) == 1)


HOURLY_CALL_VOLUME_SQL = """
WITH h AS (SELECT transport, method, date_trunc('hour', received_at) AS hour, count(*) AS n_calls
           FROM assistant_calls GROUP BY transport, method, date_trunc('hour', received_at)),
r AS (SELECT *, row_number() OVER (PARTITION BY transport, method, CAST(hour AS DATE) ORDER BY n_calls DESC, hour) AS rn FROM h)
SELECT transport, method, hour, n_calls, rn = 1 AS is_peak FROM r
"""


def multiply_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply calls that could not be answered, per transport and cause, to fix clients:
    transport, cause, n_calls. REST causes come from the JSON body; a Java RMI call fails on a
    null operand; gRPC reads unset operands as 0.0 and never fails.
    """
    calls = _calls(spark, data_dir).filter(F.col("method") == "Multiply")
    t = F.col("transport")
    cause = (
        F.when(t == "rest", json_operand_problem(F.col("body")))
        .when((t == "rmi") & (F.col("xin").isNull() | F.col("yin").isNull()), F.lit("null_operand"))
    )
    failed = calls.select("transport", cause.alias("cause")).filter(F.col("cause").isNotNull())
    return failed.groupBy("transport", "cause").agg(F.count(F.lit(1)).alias("n_calls"))


MULTIPLY_ERROR_BREAKDOWN_SQL = """
WITH j AS (SELECT transport, xin, yin, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb
           FROM assistant_calls WHERE method = 'Multiply'),
o AS (SELECT *, CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS ob FROM j),
k AS (SELECT *, json_type(ob, '$.xin') AS kx, json_type(ob, '$.yin') AS ky FROM o),
c AS (
  SELECT transport,
    CASE
      WHEN transport = 'rest' THEN CASE
        WHEN ob IS NULL THEN 'not_json'
        WHEN kx IS NULL OR ky IS NULL THEN 'missing_key'
        WHEN kx = 'NULL' OR ky = 'NULL' THEN 'null_operand'
        WHEN kx NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ky NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'non_numeric'
      END
      WHEN transport = 'rmi' AND (xin IS NULL OR yin IS NULL) THEN 'null_operand'
    END AS cause
  FROM k)
SELECT transport, cause, count(*) AS n_calls FROM c WHERE cause IS NOT NULL GROUP BY transport, cause
"""


def rest_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON body the REST service returns per greeting and multiplication: call_id, method, reply.

    The reply is null for a multiplication that cannot be answered or whose result JSON cannot express.
    """
    calls = _calls(spark, data_dir).filter(F.col("transport") == "rest")
    greetings = answer_greetings(calls.filter(F.col("method") == "SayHello"))
    products = answer_multiplications(calls.filter(F.col("method") == "Multiply"))
    finite = F.abs("result") < float("inf")
    return greetings.select("call_id", F.lit("SayHello").alias("method"), F.to_json(F.struct("message")).alias("reply")).unionByName(
        products.select(
            "call_id", F.lit("Multiply").alias("method"), F.when(finite, F.to_json(F.struct("xin", "yin", "result"))).alias("reply")
        )
    )
