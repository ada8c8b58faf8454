"""Sign-ups that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.joins import join_checked
from tessera.session import stored
from tessera.sources.tables import read_table

SHARED_FIELDS = ("sid", "username", "email")


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked by an equal student id, username or email, directly or through others: user_id, group_id, n_accounts.

    Capitals and outer spaces do not count, and empty values link nobody. Every user is linked to the
    smallest id with the same value only, so a value held by many users gives no more links than users.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.lower(F.trim(c)).alias("value")) for c in SHARED_FIELDS])
    users = read_table(spark, data_dir, "shop_users").filter(F.col("id").isNotNull())
    values = users.select("id", F.inline(fields)).filter(F.col("value") != "")
    first = values.groupBy("field", "value").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter(F.col("a") < F.col("last"))
    links = join_checked(values, stored(first.drop("last"), "shared-values"), ["field", "value"]).select("a", F.col("id").alias("b"))
    members = connected_components(links)
    groups = members.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("n_accounts"))
    return members.join(groups, "root").select(F.col("node").alias("user_id"), "group_id", "n_accounts")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE v AS (
  SELECT id, 's' || lower(trim(sid, ' ')) AS k FROM shop_users UNION SELECT id, 'u' || lower(trim(username, ' ')) FROM shop_users
  UNION SELECT id, 'e' || lower(trim(email, ' ')) FROM shop_users),
l AS (SELECT DISTINCT x.id AS a, y.id AS b FROM v x JOIN v y ON x.k = y.k AND x.id <> y.id WHERE length(x.k) > 1),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS user_id, least(a, min(b)) AS group_id FROM r GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_accounts FROM g
"""
