from pyspark.sql import functions as F

from tomeflow.plans import order_reports
from tomeflow.session import prepare, scratch_path


def test_prepare_pins_utc_and_reports_use_utc_days(spark, odd):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        days = order_reports.revenue_by_day(spark, odd)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        placed = spark.read.parquet(f"{odd}/book_orders.parquet").agg(F.min("placed_at")).first()[0]
        assert days.agg(F.min("full_date")).first()[0] >= placed.date()
    finally:
        prepare(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
