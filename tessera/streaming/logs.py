"""The message log on Structured Streaming: publish formatted lines, replay a topic, tail it.

A log record is ``(topic, partition, offset, ts, key, value)`` with ``value`` the UTF-8 bytes of
one line, as a broker stores it. The file-based log used here is a Parquet directory; the
same transformations apply to a Kafka source (``format("kafka")``), whose rows have these
columns too. Every query is checkpointed, so a restart resumes without duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import heartbeat_line
from tessera.operators.ordering import OrderBy, with_global_index
from tessera.sources.kafka import write_kafka

LOG_TOPIC = "log-channel"


def decode_utf8(value) -> F.Column:
    """Bytes decoded as UTF-8, unchanged; null for null or invalid UTF-8, '' for empty bytes."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decoded_records(records: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """A topic's records, each (partition, offset) once, with the value decoded: partition, offset, ts, line.

    Redelivered copies share (partition, offset); on a stream the key set is kept in the
    checkpointed state store, so a copy arriving in a later micro-batch is still dropped.
    """
    of_topic = records.filter(F.col("topic") == topic)
    unique = of_topic.dropDuplicates(["partition", "offset"])
    return unique.select("partition", "offset", "ts", decode_utf8(F.col("value")).alias("line"))


def drain(stream: DataFrame, out_dir: str, checkpoint: str, partition_by: list[str] | None = None):
    """Runs an append-mode stream over everything available now into a Parquet table."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(out_dir)
    query.awaitTermination()
    return query


def replay(records: DataFrame, out_dir: str, checkpoint: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Reads a topic from its first record (``startingOffsets=earliest`` for Kafka) into ``out_dir``."""
    drain(decoded_records(records, topic), out_dir, checkpoint)
    return records.sparkSession.read.parquet(out_dir)


def tail(records: DataFrame, out_dir: str, checkpoint: str, after: int, topic: str = LOG_TOPIC) -> DataFrame:
    """Reads only records published after subscribing: offsets greater than ``after`` in every partition."""
    drain(decoded_records(records.filter(F.col("offset") > F.lit(after)), topic), out_dir, checkpoint)
    return records.sparkSession.read.parquet(out_dir)


def publish_batch(
    fresh: DataFrame, sink: str, epoch: int, topic: str = LOG_TOPIC, kafka_options: dict | None = None
) -> None:
    """Appends one micro-batch of ticks, none of them published before, to the log at ``sink``.

    They get consecutive offsets after the log's end, in tick order. The end is read from the one row that the
    epoch before left, so the cost of a batch does not grow with the log. A replayed epoch overwrites its own
    records and its own end.
    """
    spark = fresh.sparkSession
    ends = os.path.join(sink, "_ends")
    base = spark.read.parquet(os.path.join(ends, f"epoch={epoch - 1}")).first()["end"] if epoch else 0
    numbered = with_global_index(fresh, OrderBy.of("tick_id"), name="offset", start=base)
    records = numbered.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("offset").cast("long").alias("offset"),
        "tick_id", heartbeat_line(F.col("ts")).alias("line"),
    ).withColumn("value", F.encode(F.col("line"), "UTF-8"))
    path = os.path.join(sink, f"epoch={epoch}")
    records.write.mode("overwrite").parquet(path)
    written = spark.read.schema(records.schema).parquet(path)
    written.agg((F.count(F.lit(1)) + base).alias("end")).write.mode("overwrite").parquet(os.path.join(ends, f"epoch={epoch}"))
    if kafka_options is not None:
        # The written epoch is the record of what was published; a broker append is at least once.
        write_kafka(written, topic, kafka_options)


def publish(
    ticks: DataFrame, sink: str, checkpoint: str, topic: str = LOG_TOPIC, kafka_options: dict | None = None
) -> DataFrame:
    """Formats ticks as log lines and appends them to the log, checkpointed: offset, tick_id, line, value.

    The ids of published ticks are kept in the stream's state, so a tick that comes again is left out. With
    ``kafka_options`` each epoch is also sent to the broker topic.
    """
    fresh = ticks.filter(F.col("ts").isNotNull()).dropDuplicates(["tick_id"])
    query = (
        fresh.writeStream.foreachBatch(lambda batch, epoch: publish_batch(batch, sink, epoch, topic, kafka_options))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark: SparkSession = ticks.sparkSession
    return spark.read.parquet(sink).select("offset", "tick_id", "line", "value")
