import pytest

from tomeflow.plans import enrichment as en

from .oracle import assert_same


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_enriched_orders_match_sql(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = en.enrich_orders(spark, folder, "2026-07-04 00:00:00", str(tmp_path / "paid"))
    assert got.select("processed_at").distinct().count() == 1
    assert_same(got.drop("processed_at"), folder, en.ENRICH_ORDERS_SQL)
    assert spark.read.parquet(str(tmp_path / "paid")).count() == got.filter("status = 'PAID' and amount is not null").count()


def test_country_codes(spark, tmp_path):
    tables = {"shoppers": [" poland", "poland", "UK", None], "shopper_updates": ["Atlantis "], "authors": ["Germany", "Germany"], "order_exports": ["  ", "United Kingdom"]}
    for table, values in tables.items():
        spark.createDataFrame([(v,) for v in values], f"{en.COUNTRY_COLUMNS[table]} string").write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {tuple(r) for r in en.conform_country_codes(spark, str(tmp_path)).collect()}
    assert got == {
        ("shoppers", " poland", "PL", 1), ("shoppers", "poland", "PL", 1), ("shoppers", "UK", "UK", 1), ("shoppers", None, None, 1),
        ("shopper_updates", "Atlantis ", "ATLANTIS", 1), ("authors", "Germany", "DE", 2), ("order_exports", "  ", None, 1),
        ("order_exports", "United Kingdom", "UK", 1)}
