import pytest

from tessera.plans import customers
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (customers.purchase_limit_breaches, customers.PURCHASE_LIMIT_BREACHES_SQL),
        (customers.signup_retention, customers.SIGNUP_RETENTION_SQL),
    ],
)
def test_customer_jobs(spark, sf, odd, job, sql):
    for folder in (sf, odd):
        assert_matches_sql(job(spark, folder), folder, sql)
