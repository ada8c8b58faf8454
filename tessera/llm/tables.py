"""Shared building blocks: stored intermediate tables, and per-group values without hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored

HOT_GROUPS = 256
ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 1 << 26
BATCH_BYTES = 1 << 24


def stored_rows(df: DataFrame, label: str) -> DataFrame:
    """As :func:`stored`, with ``_row``: a number that is unique per row and fixed from then on."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), label)


def attach_group_values(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``key``; ``count`` is its number of rows).

    Groups holding more than 1/256 of all rows number fewer than 256, so they are broadcast and
    their rows never meet in one task. The others go through a shuffle join.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_GROUPS > F.lit(total)
    hot = F.broadcast(groups.filter(is_hot))
    cold_rows = rows.join(F.broadcast(groups.filter(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(cold_rows.join(groups.filter(~is_hot), key))


def read_tasks(places: DataFrame, size: str) -> int:
    """Number of tasks to read the files that ``places`` points to, of ``size`` bytes each, in shares of 64 MB.

    Spark sees only the small table of places and would otherwise merge its partitions into one.
    """
    total = places.agg(F.sum(size)).first()[0] or 0
    return max(places.sparkSession.sparkContext.defaultParallelism, math.ceil(total / BYTES_PER_TASK))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a document; only rows with equal ids and texts share it."""
    return F.xxhash64(id_col, text_col)


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``decisions`` (row_key, kept; one row per document) keeps.

    Of repeated rows (equal ids and texts) one stays at most.
    """
    keys = decisions.groupBy("row_key").agg(F.max("kept").alias("any"), F.count(F.lit(1)).alias("n"))
    partly = stored(keys.filter(~F.col("any") | (F.col("n") > 1)), "dropped-rows")
    keyed = docs.withColumn("_key", row_key(id_col, text_col))
    rest = keyed.join(partly.select(F.col("row_key").alias("_key")), "_key", "left_anti")
    repeated = partly.filter("any").select(F.col("row_key").alias("_key"))
    if not repeated.isEmpty():
        rest = rest.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return rest.select(*docs.columns)


def number_within(rows: DataFrame, by: str, name: str) -> DataFrame:
    """Adds ``name``: a gapless number from 0 within each value of ``by``, for rows with a ``_row`` number.

    Every group is dealt over as many buckets as a shuffle has partitions, or more if they would hold
    over a million rows; bucket counts give the offsets, so a group of any size is numbered by many tasks.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(rows.count() / ROWS_PER_TASK))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(by, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(by, "_bucket").orderBy("_row")) - 1
    numbered = dealt.withColumn("_place", place).join(offsets, [by, "_bucket"])
    return numbered.withColumn(name, F.col("_before") + F.col("_place")).drop("_bucket", "_before", "_place")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sized_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of about 16 MB of text and binary values, however long a single one is."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
