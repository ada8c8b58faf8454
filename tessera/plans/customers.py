"""What customers do over time and over several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import store
from tessera.operators.joins import join_checked
from tessera.plans.accounts import DUPLICATE_ACCOUNTS_SQL, duplicate_accounts
from tessera.plans.store import LOAD_ORDERS_SQL, LOAD_USERS_SQL, accepted_orders
from tessera.session import stored
from tessera.sources.tables import read_table


def purchase_limit_breaches(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """People with more than ``limit`` units of a product over all their orders and accounts: person_id, product_id, n_accounts, n_orders, units.

    Accounts of one person are those that :func:`duplicate_accounts` groups. Orders are summed per account first, so
    neither heavy buyers nor the best seller's orders meet in one task.
    """
    orders = accepted_orders(spark, data_dir).accepted.filter(F.col("user_id").isNotNull())
    bought = orders.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    groups = stored(duplicate_accounts(spark, data_dir).select("user_id", "group_id"), "account-groups")
    person = F.coalesce("group_id", "user_id").alias("person_id")
    people = join_checked(bought, groups, "user_id", "left").groupBy(person, "product_id")
    sums = people.agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("n").alias("n_orders"), F.sum("q").alias("units"))
    return sums.filter(F.col("units") > limit)


PURCHASE_LIMIT_BREACHES_SQL = f"""
WITH o AS ({LOAD_ORDERS_SQL}), g AS ({DUPLICATE_ACCOUNTS_SQL})
SELECT coalesce(g.group_id, o.user_id) AS person_id, product_id, count(DISTINCT o.user_id) AS n_accounts, count(*) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM o LEFT JOIN g USING (user_id) WHERE o.user_id IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) > 3
"""


def _month(ts: str):
    return F.year(ts) * 12 + F.month(ts)


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's sign-ups that order in that month and in later ones: cohort, month_no, n_users, n_active, share.

    Users and orders of unknown time are left out, as are orders older than their user. A user's orders of one month are
    one row before they meet the users, so heavy buyers weigh no more than others.
    """
    users = stored(store.validate_users(read_table(spark, data_dir, "shop_users"), None).accepted.select("id", "created_at"), "users")
    products = store.validate_products(read_table(spark, data_dir, "shop_products"), None).accepted
    orders = store.validate_orders(read_table(spark, data_dir, "shop_orders"), users, products, None).accepted
    active = orders.filter("user_id IS NOT NULL AND created_at IS NOT NULL").groupBy(F.col("user_id").alias("id"), _month("created_at").alias("month"))
    joined = users.filter("created_at IS NOT NULL").select("id", F.col("created_at").alias("since"), _month("created_at").alias("first_month"))
    later = join_checked(active.agg(F.max("created_at").alias("last")), joined, "id").filter("last >= since")
    n_active = later.groupBy("first_month", (F.col("month") - F.col("first_month")).alias("month_no")).agg(F.count(F.lit(1)).alias("n_active"))
    cohorts = joined.groupBy("first_month").agg(F.min("since").alias("since"), F.count(F.lit(1)).alias("n_users"))
    return join_checked(n_active, cohorts, "first_month").select(
        F.make_date(F.year("since"), F.month("since"), F.lit(1)).alias("cohort"), "month_no", "n_users", "n_active",
        (F.col("n_active") / F.col("n_users")).alias("share"),
    )


SIGNUP_RETENTION_SQL = f"""
WITH u AS (SELECT a.id, a.created_at AS t FROM ({LOAD_USERS_SQL}) a JOIN shop_users s ON s.id = a.id WHERE s.created_at IS NOT NULL),
o AS (SELECT user_id, created_at AS t FROM ({LOAD_ORDERS_SQL}) WHERE id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL AND created_at IS NULL)),
c AS (SELECT date_trunc('month', t) AS cohort, count(*) AS n_users FROM u GROUP BY 1),
a AS (SELECT date_trunc('month', u.t) AS cohort, date_diff('month', u.t, o.t) AS month_no, count(DISTINCT u.id) AS n_active
      FROM u JOIN o ON o.user_id = u.id AND o.t >= u.t GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, CAST(month_no AS INTEGER) AS month_no, n_users, n_active, n_active / n_users AS share
FROM a JOIN c USING (cohort)
"""
