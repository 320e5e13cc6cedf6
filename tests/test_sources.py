"""Readers, writers and layouts on small frames and the sample tables."""

from pyspark.sql import functions as F

from tomeflow.plans.inputs import EXPORT_COLUMNS
from tomeflow.sources import files


def test_csv_round_trip_with_declared_and_inferred_schemas(spark, odd, tmp_path):
    exports = spark.read.parquet(f"{odd}/order_exports.parquet").select(*EXPORT_COLUMNS)
    path = str(tmp_path / "csv")
    files.write_csv(exports, path)
    typed = files.read_csv_text(spark, path, EXPORT_COLUMNS)
    # CSV writes empty strings and NULLs the same way; compare with blanks as NULL.
    blank = lambda df: df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in EXPORT_COLUMNS])
    assert sorted(map(tuple, blank(typed).collect()), key=str) == sorted(map(tuple, blank(exports).collect()), key=str)
    inferred = files.read_csv_inferred(spark, path, parse_dates=["order_date"])
    assert inferred.count() == exports.count()
    assert dict(inferred.dtypes)["order_date"] == "timestamp"


def test_catalog_table_stage_and_sql(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    saved = files.save_table(df, "tf_test_db.items", location=str(tmp_path / "db"))
    assert sorted(saved.collect()) == sorted(df.collect())
    staged = files.stage(df, str(tmp_path / "staged"))
    assert sorted(staged.collect()) == sorted(df.collect())
    assert sorted(files.stage(df).collect()) == sorted(df.collect())
    out = files.sql_over_views(spark, "WITH x AS (SELECT * FROM t WHERE s IS NULL) SELECT count(*) AS n FROM x", t=df)
    assert out.first().n == 1
    spark.sql("DROP DATABASE tf_test_db CASCADE")


def test_generated_orders_and_partition_profile(spark):
    orders = files.generate_orders(spark, 20_000, "2025-12-31 00:00:00", seed=7)
    assert orders.count() == 20_000 and orders.select("id").distinct().count() == 20_000
    shares = {r.status: r["count"] / 20_000 for r in orders.groupBy("status").count().collect()}
    assert abs(shares["paid"] - 0.30) < 0.02 and abs(shares["pending"] - 0.10) < 0.02
    again = files.generate_orders(spark, 20_000, "2025-12-31 00:00:00", seed=7)
    assert sorted(again.collect()) == sorted(orders.collect())
    profile = files.partition_profile(orders.repartition(5))
    assert profile.agg(F.sum("count")).first()[0] == 20_000


def test_subset_and_clustered_layouts(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/book_orders.parquet")
    paid = F.upper(F.trim("order_status")) == "PAID"
    files.write_subset(orders, paid, str(tmp_path / "paid"))
    assert spark.read.parquet(str(tmp_path / "paid")).count() == orders.filter(paid).count()
    files.append_rows(str(tmp_path / "paid"), orders.filter(paid).limit(3))
    assert spark.read.parquet(str(tmp_path / "paid")).count() == orders.filter(paid).count() + 3
