"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.overlap import closest_items
from tessera.plans.store import LOAD_ORDERS_SQL, accepted_orders


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five products whose buyers overlap most with its own: product_id, rank, partner_id, n_both, share."""
    orders = accepted_orders(spark, data_dir).accepted.filter(F.col("user_id").isNotNull())
    found = closest_items(orders, "user_id", "product_id")
    return found.select(F.col("item").alias("product_id"), "rank", F.col("partner").alias("partner_id"), "n_both", "share")


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id AS u, product_id AS p FROM ({LOAD_ORDERS_SQL}) WHERE user_id IS NOT NULL),
size AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
both_ AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM bought x JOIN bought y ON x.u = y.u AND x.p <> y.p GROUP BY x.p, y.p),
scored AS (SELECT a, b, both_.n, both_.n / CAST(sa.n + sb.n - both_.n AS DOUBLE) AS share
           FROM both_ JOIN size sa ON sa.p = a JOIN size sb ON sb.p = b)
SELECT a AS product_id, CAST(r AS INTEGER) AS rank, b AS partner_id, n AS n_both, share
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY share DESC, b) AS r FROM scored) WHERE r <= 5
"""
