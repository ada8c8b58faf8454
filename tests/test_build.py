import pytest

from tessera.operators.store import ORDERS, PRODUCTS, USERS
from tessera.plans.build import BUILD_STORE_SQL, build_store, publish_together, published
from tests.oracle import assert_matches_sql


def test_store_is_built_whole(spark, sf, odd, tmp_path):
    for name, folder in (("sf", sf), ("odd", odd)):
        out = str(tmp_path / name)
        counts = build_store(spark, folder, out_dir=out)
        assert_matches_sql(counts, folder, BUILD_STORE_SQL)
        for r in counts.collect():
            assert r["n_read"] == r["n_repeated"] + r["n_rejected"] + r["n_deleted"] + r["n_stored"]
        tables = published(spark, out)
        for parent in ("user", "product"):
            named = tables["orders"].filter(f"{parent}_id IS NOT NULL")
            assert named.join(tables[f"{parent}s"], named[f"{parent}_id"] == tables[f"{parent}s"]["id"], "left_anti").isEmpty()
        requests = spark.read.parquet(f"{out}/build-*/invalid_requests")
        assert requests.filter("(user_id IS NULL) <> (product_id IS NULL)").isEmpty()
        assert spark.read.parquet(f"{out}/build-*/orders_rejected").filter("size(rules) = 0").isEmpty()


def test_readers_see_whole_releases_only(spark, tmp_path):
    path = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        published(spark, path)

    def tables(n):
        return [(spec, spark.range(n).select("id")) for spec in (PRODUCTS, USERS, ORDERS)]

    publish_together(tables(2), path)
    before = published(spark, path)
    broken = tables(3)
    broken[2] = (ORDERS, spark.range(3).selectExpr("raise_error('lost') AS id"))
    with pytest.raises(Exception, match="lost"):
        publish_together(broken, path)
    assert {t.count() for t in published(spark, path).values()} == {2}
    publish_together(tables(5), path)
    assert {t.count() for t in published(spark, path).values()} == {5}
    assert {t.count() for t in before.values()} == {2}
