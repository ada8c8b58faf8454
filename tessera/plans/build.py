"""The whole store in one run: load, delete, publish."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import store
from tessera.operators.store import ORDERS, PRODUCTS, USERS, TableSpec
from tessera.plans.store import DEFAULT_NOW, ORDER_CHECKS, valid_deletion_requests, write_table, write_validated
from tessera.session import fresh_dir, read_if_exists
from tessera.sources.tables import read_table


def _current(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the release that readers see; 0 and None before the first."""
    releases = read_if_exists(spark, os.path.join(path, "releases"))
    newest = releases.agg(F.max(F.struct("number", "folder")).alias("r")).first()["r"] if releases is not None else None
    return (newest["number"], newest["folder"]) if newest else (0, None)


def publish_together(tables: list[tuple[TableSpec, DataFrame]], path: str) -> None:
    """Publishes ``tables`` below ``path`` as one release: readers see all of them or, after a crash, none.

    Each release has a folder of its own, and becomes current when a last, one-row table names it. Earlier releases stay.
    Of two runs that publish at once, one wins as a whole.
    """
    spark = tables[0][1].sparkSession
    number = _current(spark, path)[0] + 1
    folder = f"release-{uuid.uuid4().hex[:12]}"
    for spec, table in tables:
        write_table(table, spec, os.path.join(path, folder, spec.name))
    name = spark.range(number, number + 1, numPartitions=1).select(F.col("id").alias("number"), F.lit(folder).alias("folder"))
    name.write.mode("errorifexists").parquet(os.path.join(path, "releases", f"release={number}"))


def published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The products, users and orders tables of the current release, by name; all of one and the same release."""
    folder = _current(spark, path)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing has been published in {path}")
    return {spec.name: spark.read.schema(spec.schema).parquet(os.path.join(path, folder, spec.name)) for spec in (PRODUCTS, USERS, ORDERS)}


def build_store(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, out_dir: str | None = None) -> DataFrame:
    """Loads all raw batches, applies the deletion requests with cascade and publishes the three tables together.

    Returns what became of the rows read: table_name, n_read, n_repeated, n_rejected, n_deleted, n_stored. Each batch is
    validated once, and orders against the users and products just loaded. Every run keeps, in a ``build-…`` folder
    of its own below ``out_dir``, the rejected rows with the rules they break and the invalid requests.
    """
    out = out_dir or fresh_dir(spark, "store")
    work = os.path.join(out, f"build-{uuid.uuid4().hex[:12]}")
    raw = {spec.name: read_table(spark, data_dir, f"shop_{spec.name}") for spec in (PRODUCTS, USERS, ORDERS)}
    products = write_validated(store.validate_products(raw["products"], now), PRODUCTS, work)
    users = write_validated(store.validate_users(raw["users"], now), USERS, work)
    orders = write_validated(store.validate_orders(raw["orders"], users, products, now), ORDERS, work)

    requests = read_table(spark, data_dir, "shop_deletions")
    valid = valid_deletion_requests(requests)
    requests.filter(F.col("user_id").isNull() == F.col("product_id").isNull()).write.parquet(os.path.join(work, "invalid_requests"))
    kept_users, kept_orders = store.delete_cascade(users, orders, "id", "user_id", valid.select("user_id").dropna())
    kept_products, kept_orders = store.delete_cascade(products, kept_orders, "id", "product_id", valid.select("product_id").dropna())
    publish_together([(PRODUCTS, kept_products), (USERS, kept_users), (ORDERS, kept_orders)], out)

    final, rows = published(spark, out), []
    for name, loaded in (("products", products), ("users", users), ("orders", orders)):
        n_read, n_distinct = raw[name].count(), raw[name].distinct().count()
        n_loaded, n_stored = loaded.count(), final[name].count()
        rows.append((name, n_read, n_read - n_distinct, n_distinct - n_loaded, n_loaded - n_stored, n_stored))
    return spark.createDataFrame(rows, "table_name string, n_read long, n_repeated long, n_rejected long, n_deleted long, n_stored long")


def _counts_sql(table: str, loaded: str, kept: str) -> str:
    return f"""
SELECT '{table}' AS table_name, n_read, n_read - n_distinct AS n_repeated, n_distinct - n_loaded AS n_rejected, n_loaded - n_stored AS n_deleted, n_stored
FROM (SELECT (SELECT count(*) FROM shop_{table}) AS n_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_{table})) AS n_distinct,
             (SELECT count(*) FROM {loaded}) AS n_loaded, (SELECT count(*) FROM {loaded} WHERE {kept}) AS n_stored)"""


BUILD_STORE_SQL = f"""
WITH {ORDER_CHECKS},
du AS (SELECT user_id AS id FROM shop_deletions WHERE user_id IS NOT NULL AND product_id IS NULL),
dp AS (SELECT product_id AS id FROM shop_deletions WHERE product_id IS NOT NULL AND user_id IS NULL)
{_counts_sql("products", "ap", "id NOT IN (SELECT id FROM dp)")} UNION ALL
{_counts_sql("users", "au", "id NOT IN (SELECT id FROM du)")} UNION ALL
{_counts_sql("orders", "ok", "product_id NOT IN (SELECT id FROM dp) AND (user_id IS NULL OR user_id NOT IN (SELECT id FROM du))")}
"""
