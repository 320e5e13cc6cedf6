import contextlib
import io
import json

import pytest

from tomeflow.plans import quality_checks as qc

from .oracle import assert_same, duck

CASES = [
    (qc.check_book_rules, qc.CHECK_BOOK_RULES_SQL),
    (qc.duplicate_keys_report, qc.DUPLICATE_KEYS_REPORT_SQL),
    (qc.order_reference_check, qc.ORDER_REFERENCE_CHECK_SQL),
    (qc.bronze_to_silver_customers, qc.BRONZE_TO_SILVER_CUSTOMERS_SQL),
    (qc.land_bronze_orders, qc.LAND_BRONZE_ORDERS_SQL),
    (qc.write_clustered_orders, qc.WRITE_CLUSTERED_ORDERS_SQL),
    (qc.write_paid_subset, qc.WRITE_PAID_SUBSET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_quarantine_counts_and_payload(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    out = qc.quarantine_order_lines(spark, folder, str(tmp_path / "q"))
    got = {r["error_type"]: r["n"] for r in out.groupBy("error_type").count().withColumnRenamed("count", "n").collect()}
    want = dict(duck(folder, """
        WITH l AS (SELECT DISTINCT * FROM order_lines),
        f AS (
          SELECT order_item_id, unnest(list_distinct(list_filter([
            CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY' END,
            CASE WHEN price_each IS NULL THEN 'MISSING_REQUIRED_FIELD' END,
            CASE WHEN price_each < 0 THEN 'INVALID_PRICE' END,
            CASE WHEN order_id NOT IN (SELECT order_id FROM book_orders)
                   OR book_id NOT IN (SELECT book_id FROM books) THEN 'FK_NOT_FOUND' END], lambda x: x IS NOT NULL))) AS e
          FROM l
        )
        SELECT e, count(*) FROM f GROUP BY e
    """).itertuples(index=False, name=None))
    good = duck(folder, "SELECT count(DISTINCT order_item_id) FROM order_lines").iloc[0, 0] - len(
        {r["order_item_id"] for r in out.filter("error_type IS NOT NULL").collect()})
    want[None] = good
    assert got == want
    sample = json.loads(out.first()["raw_payload"])
    assert set(sample) == set(qc.LINE_COLUMNS)
    assert spark.read.parquet(str(tmp_path / "q" / "silver_order_lines")).count() == good


def test_clustered_layout_prunes(spark, odd, tmp_path):
    path = str(tmp_path / "c")
    qc.write_clustered_orders(spark, odd, path)
    one = spark.read.parquet(path).filter("status_part = 'PAID' AND month_part = '2024-05'")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain()
    assert "PartitionFilters: [isnotnull(status_part" in buf.getvalue()
    direct = spark.read.parquet(f"{odd}/book_orders.parquet").filter(
        "upper(trim(order_status)) = 'PAID' AND date_format(placed_at, 'yyyy-MM') = '2024-05'")
    assert sorted(one.select(*qc.ORDER_COLUMNS).collect()) == sorted(direct.collect())


def test_landing_same_batch_twice_keeps_one_copy(spark, odd, tmp_path):
    path = str(tmp_path / "b")
    first = qc.land_bronze_orders(spark, odd, out=path).count()
    second = qc.land_bronze_orders(spark, odd, out=path).count()
    assert first == second
