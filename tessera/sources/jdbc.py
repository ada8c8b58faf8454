"""Parallel reads of a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Least and greatest value of an integer key, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def scan_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """All rows of ``table``, read in ``num_partitions`` parallel range queries on ``partition_column``.

    Each partition issues its own ``WHERE lo <= key < hi`` query, so no single connection
    carries the table; filters and column pruning applied to the result are pushed into those
    queries. The key range is asked of the database unless ``bounds`` is given.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )
