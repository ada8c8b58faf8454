"""Stock against accepted orders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.allocation import allocate_in_turn
from tessera.operators.joins import join_checked
from tessera.operators.ordering import OrderBy, with_running_sum
from tessera.operators.store import PRODUCTS
from tessera.plans.store import LOAD_ORDERS_SQL, LOAD_PRODUCTS_SQL, load_orders, load_products, write_table
from tessera.session import fresh_dir, stored


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted product: stock, units ordered, what remains, and the first order that stock could not cover.

    The running sum is cut into ranges of (product, time), so the best seller is summed by many tasks.
    """
    products = load_products(spark, data_dir).select(F.col("id").alias("product_id"), "stock")
    orders = load_orders(spark, data_dir).select("product_id", "created_at", "id", "quantity")
    running = with_running_sum(orders, OrderBy.of(["created_at", "id"]), "quantity", by=["product_id"])
    short = F.col("running") > F.col("stock")
    sums = (
        join_checked(running, products, "product_id")
        .groupBy("product_id")
        .agg(F.max("running").alias("units"), F.min(F.when(short, F.struct("created_at", "id"))).alias("short"))
    )
    units = F.coalesce("units", F.lit(0).cast("long"))
    return products.join(sums, "product_id", "left").select(
        "product_id", "stock", units.alias("units"), (F.col("stock") - units).alias("remaining"),
        F.col("short.id").alias("short_order_id"), F.col("short.created_at").alias("short_since"),
    )


STOCK_SHORTFALLS_SQL = f"""
WITH p AS ({LOAD_PRODUCTS_SQL}), o AS ({LOAD_ORDERS_SQL}),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY created_at, id) AS running FROM o),
s AS (SELECT p.id, p.stock, coalesce(max(running), 0)::BIGINT AS units,
             min({{'t': r.created_at, 'i': r.id}}) FILTER (WHERE running > p.stock) AS short
      FROM p LEFT JOIN r ON r.product_id = p.id GROUP BY p.id, p.stock)
SELECT id AS product_id, stock, units, stock - units AS remaining, short.i AS short_order_id, short.t AS short_since FROM s
"""


def allocate_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which accepted orders the stock can deliver, first come, first served: order_id, product_id, delivered, left_after.

    The products table with the stock that is left is written to ``out_dir``.
    """
    products = load_products(spark, data_dir)
    orders = load_orders(spark, data_dir).select("id", "product_id", "created_at", "quantity")
    decided = stored(allocate_in_turn(orders, products.withColumnRenamed("id", "product_id"), "product_id", ["created_at", "id"], "quantity", "stock"), "allocated-orders")
    left = decided.groupBy(F.col("product_id").alias("id")).agg(F.min("left_after").alias("left"))
    remaining = join_checked(products, left, "id", "left").withColumn("stock", F.coalesce("left", "stock"))
    write_table(remaining, PRODUCTS, os.path.join(out_dir or fresh_dir(spark, "stock"), PRODUCTS.name))
    return decided.select(F.col("id").alias("order_id"), "product_id", "delivered", "left_after")
