"""Kept tables and the jobs that write them."""

import os
from datetime import datetime

import pytest

from tests.oracle import assert_same
from tomeflow.plans import silver_shop, stored_orders
from tomeflow.plans import changes, export_reports
from tomeflow.sources.files import read_exact_csv, write_exact_csv


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_shop_rows_are_loaded_or_rejected_with_a_reason(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(silver_shop.bronze_to_silver_shop(spark, folder), folder, silver_shop.LOADED_SHOP_ROWS_SQL)


def test_rejections_pass_down(spark, tmp_path):
    time = datetime(2024, 1, 1)
    for name, schema, data in (
        ("authors", "author_id long, author_name string", [(1, " "), (2, "b")]),
        ("books", "book_id long, author_id long, title string, price int", [(10, 1, "t", 1), (20, 2, "t", None), (30, 2, "t", -1), (40, 9, "t", 1)]),
        ("shoppers", "customer_id long", [(5,)]),
        ("book_orders", "order_id long, customer_id long, order_status string, placed_at timestamp", [(100, 5, "NEW", time), (200, 6, "NEW", time), (300, 5, "", time)]),
        ("order_lines", "order_item_id long, order_id long, book_id long, quantity int, price_each int",
         [(1, 100, 20, 1, 1), (1, 100, 20, 1, 1), (2, 100, 10, 1, 1), (3, 200, 20, 1, 1), (4, 100, 20, 0, 1), (5, 100, 30, 0, -1), (6, 300, 20, None, 1), (7, 100, 40, 1, 1)]),
    ):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.entity, r.id): r.error_type for r in silver_shop.bronze_to_silver_shop(spark, str(tmp_path)).collect()}
    assert found == {
        ("authors", 1): "MISSING_REQUIRED_FIELD", ("authors", 2): None, ("books", 10): "FK_NOT_FOUND", ("books", 20): None, ("books", 30): "INVALID_PRICE",
        ("books", 40): "FK_NOT_FOUND", ("book_orders", 100): None, ("book_orders", 200): "FK_NOT_FOUND", ("book_orders", 300): "MISSING_REQUIRED_FIELD",
        ("order_lines", 1): None, ("order_lines", 2): "FK_NOT_FOUND", ("order_lines", 3): "FK_NOT_FOUND", ("order_lines", 4): "INVALID_QUANTITY",
        ("order_lines", 5): "INVALID_PRICE", ("order_lines", 6): "MISSING_REQUIRED_FIELD", ("order_lines", 7): "FK_NOT_FOUND"}


def test_every_value_survives_the_csv_exchange(spark, tmp_path):
    # Made up to be hard to write as CSV.
    texts = [None, "", " ", '"', '""', "a,b", "\\", "\\\\", "\\n", "\\N", "\\\\N", "line\nbreak", "\r\n", "\r", " x ", "\t", "007", "+1", "null", "é😀", "#c", "'", '\\"', 'a"b,"c\n"', "\\\n\\", " \x0b\x85", "NaN"]
    data = [(a, b, datetime(2024, 5, 6, 7, 8, 9, i)) for i, a in enumerate(texts) for b in texts[:6]] + [(None, None, None)] * 2
    table = spark.createDataFrame(data, "`a b` string, c string, at timestamp")
    write_exact_csv(table, str(tmp_path / "csv"))
    assert rows(read_exact_csv(spark, str(tmp_path / "csv"), table.schema)) == rows(table)
    first = next(p for p in (tmp_path / "csv").iterdir() if p.suffix == ".csv")
    assert first.read_text().startswith("a b,c,at\n")


def test_exported_orders_survive(spark, odd):
    assert rows(stored_orders.exchange_orders_csv(spark, odd)) == rows(spark.read.parquet(os.path.join(odd, "order_exports.parquet")))


@pytest.mark.parametrize("job", [changes.commit_cdc_offsets, changes.apply_order_changes_to_silver, changes.apply_customer_messages_to_silver, export_reports.upsert_exported_orders])
def test_merging_again_changes_nothing(spark, odd, tmp_path, job):
    before = rows(job(spark, odd, out=str(tmp_path)))
    assert before and rows(job(spark, odd, out=str(tmp_path))) == before
