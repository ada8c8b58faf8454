"""The message log on a Kafka broker, in the record layout the log jobs use.

The connector (``spark-sql-kafka``) must be on the classpath; the jobs themselves only need a
streaming DataFrame with columns ``topic, partition, offset, ts, key, value``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(
    spark: SparkSession, topic: str, options: Mapping[str, str], starting_offsets: str = "earliest"
) -> DataFrame:
    """A stream of the topic's records: ``earliest`` replays history, ``latest`` tails new records.

    The broker's append time is converted to the session's wall-clock ``timestamp_ntz``.
    """
    raw = (
        spark.readStream.format("kafka")
        .options(**dict(options))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("ts"), "key", "value"
    )


def write_kafka(records: DataFrame, topic: str, options: Mapping[str, str]) -> None:
    """Appends a batch of records (``value`` bytes, optional ``key``) to a Kafka topic."""
    cols = [F.col("value")] + ([F.col("key")] if "key" in records.columns else [])
    records.select(*cols).write.format("kafka").options(**dict(options)).option("topic", topic).save()
