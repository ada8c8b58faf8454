"""Batch jobs over the stored message log: ``log_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timing import millis_between
from tessera.operators.ordering import sequence_gaps
from tessera.sources.tables import read_table
from tessera.streaming.logs import LOG_TOPIC, decode_utf8, decoded_records

# A heartbeat line: the fixed prefix, then a timestamp with an optional 1-6 digit fraction.
HEARTBEAT_PATTERN = r"^Hello at time = (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)\z"


def heartbeat_sent_at(line) -> F.Column:
    """The timestamp written in a heartbeat line, or null when the line is not one."""
    stamp = F.regexp_extract(line, HEARTBEAT_PATTERN, 1)
    return F.when(line.rlike(HEARTBEAT_PATTERN), stamp.try_cast("timestamp_ntz"))


def delivery_lag(spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Delay from the time written in each heartbeat line to the time the log stored it.

    Columns: partition, offset, sent_at, ts, lag_ms (negative when the stored time is earlier).
    """
    records = decoded_records(read_table(spark, data_dir, "log_records"), topic)
    parsed = records.withColumn("sent_at", heartbeat_sent_at(F.col("line"))).filter(F.col("sent_at").isNotNull())
    return parsed.select("partition", "offset", "sent_at", "ts", millis_between(F.col("sent_at"), F.col("ts")).alias("lag_ms"))


DELIVERY_LAG_SQL = r"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", ts,
                  CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS line
           FROM log_records WHERE topic = 'log-channel'),
p AS (SELECT partition, "offset", ts, try_cast(substr(line, 17) AS TIMESTAMP) AS sent_at FROM r
      WHERE regexp_matches(line, '^Hello at time = \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z'))
SELECT partition, "offset", sent_at, ts, date_diff('microsecond', sent_at, ts) / 1000.0 AS lag_ms
FROM p WHERE sent_at IS NOT NULL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets absent from the stored log, per topic and partition, to audit delivery."""
    records = read_table(spark, data_dir, "log_records").select("topic", "partition", "offset")
    return sequence_gaps(records, ["topic", "partition"], "offset")


OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM log_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM p)
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS n_missing
FROM l WHERE "offset" - prev > 1
"""


def message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of messages of each topic: topic, kind, n_records, first_ts, last_ts.

    A message's kind is its text with '#' for every run of the digits 0 to 9. Records without valid text are left
    out. Redelivered copies are dropped after the texts have become kinds, so only short texts are shuffled.
    """
    kind = F.regexp_replace(decode_utf8(F.col("value")), "[0-9]+", "#")
    records = read_table(spark, data_dir, "log_records").select("topic", "partition", "offset", "ts", kind.alias("kind"))
    unique = records.filter(F.col("kind").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    return unique.groupBy("topic", "kind").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


MESSAGE_KINDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, ts, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS line
           FROM log_records)
SELECT topic, regexp_replace(line, '[0-9]+', '#', 'g') AS kind, count(*) AS n_records, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE line IS NOT NULL GROUP BY 1, 2
"""
