"""Library operators on small frames built here, with odd rows, against direct answers."""

from decimal import Decimal

from pyspark.sql import functions as F
from tomeflow.operators import aggregates as agg
from tomeflow.operators import features as ft
from tomeflow.operators import tables as tb
from tomeflow.operators.windows import global_row_number, global_running_sum, ntile_score


def test_update_delete_upsert(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, None, 30)], "id int, s string, v int")
    up = tb.update_where(df, F.col("v") > 15, {"s": F.lit("big"), "v": F.col("v") * 2})
    assert sorted(up.collect()) == [(1, "a", 10), (2, "b", None), (3, "big", 60)]
    assert sorted(r.id for r in tb.delete_where(df, F.col("v") > 15).collect()) == [1, 2]
    src = spark.createDataFrame([(2, "B"), (2, "B"), (4, "D")], "id int, s string")
    assert sorted(tb.update_from(df, src, ["id"], {"s": "s"}).collect()) == [(1, "a", 10), (2, "B", None), (3, None, 30)]
    rows = spark.createDataFrame([(3, "c", 31), (4, "d", 40)], "id int, s string, v int")
    assert sorted(tb.upsert(df, rows, ["id"]).collect()) == [(1, "a", 10), (2, "b", None), (3, "c", 31), (4, "d", 40)]
    older = spark.createDataFrame([(1, "old", 5)], "id int, s string, v int")
    assert sorted(tb.upsert(df, older, ["id"], order=["v"]).collect())[0] == (1, "a", 10)
    added = tb.add_column(df, "w", "bigint", F.col("v") + 1)
    assert added.schema["w"].dataType.simpleString() == "bigint"


def test_cascade_and_restrict(spark):
    parent = spark.createDataFrame([(1, True), (2, False), (3, None)], "pid int, gone boolean")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "cid int, pid int")
    p, c = tb.delete_with_children(parent, child, F.col("gone"), "pid", "pid")
    assert sorted(r.pid for r in p.collect()) == [2, 3]
    assert sorted(r.cid for r in c.collect()) == [11, 12]
    _, blockers = tb.delete_with_children(parent, child, F.col("gone"), "pid", "pid", mode="restrict")
    assert [r.pid for r in blockers.collect()] == [1]


def test_matrix_of_very_many_columns(spark):
    df = spark.range(1300).select((F.col("id") % 2).alias("k"), F.col("id").alias("m"), F.lit(1).alias("v"))
    cells = agg.sum_matrix(df, "k", "m", "v")
    assert cells.agg(F.count("*"), F.sum("v")).first() == (2600, 1300)


def test_matrix_has_every_cell_and_keeps_totals(spark):
    rows = [("PL", "2025-01", 100), ("PL", "2025-02", 25), ("DE", "2025-03", 40), ("UK", "2025-07", 60)]
    df = spark.createDataFrame(rows, "country string, month string, revenue int")
    long = agg.sum_matrix(df, "country", "month", "revenue")
    assert long.count() == 3 * 4
    assert long.agg(F.sum("revenue")).first()[0] == 225


def test_collect_by_key_keeps_order(spark):
    df = spark.createDataFrame([("PL", 3, "c"), ("PL", 1, "a"), ("DE", 2, "b"), ("PL", 2, "b")],
                               "k string, o int, v string")
    got = {r.k: r.vs for r in agg.collect_by_key(df, "k", "v", ["o"]).collect()}
    assert got == {"PL": ["a", "b", "c"], "DE": ["b"]}


def test_global_row_number_tiles_and_running_sum(spark):
    n = 1003
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), (F.col("id") % 5).alias("v"))
    numbered = global_row_number(df, ["k"], "rn", num_partitions=7)
    assert [r.rn for r in numbered.orderBy("k").collect()] == list(range(1, n + 1))
    tiles = ntile_score(df, ["k"], 5, "t", num_partitions=7).orderBy("k").collect()
    sizes = [sum(1 for r in tiles if r.t == t) for t in range(1, 6)]
    assert sizes == [201, 201, 201, 200, 200]
    run = global_running_sum(df, ["k"], "v", "s", num_partitions=7).orderBy("k").collect()
    total = 0
    for r in run:
        total += r.v
        assert r.s == total


def test_features_with_degenerate_inputs(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert {r.min_max for r in ft.min_max_scale(df, "x").collect()} == {None}
    assert {r.z for r in ft.z_score(df, "x").collect()} == {None}
    g = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), (None, 4.0), (None, 6.0)], "g string, x double")
    got = {(r.g, r.x): r.z for r in ft.group_z_score(g, ["g"], "x").collect()}
    assert got[("b", 2.0)] == 0.0 and abs(got[("a", 1.0)] + 0.7071067811865475) < 1e-12
    assert abs(got[(None, 6.0)] - 0.7071067811865475) < 1e-12
    assert ft.correlation(df, "id", "x").first().correlation is None
    q = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "x double")
    buckets = [r.bucket for r in ft.quantile_bucket(q, "x").orderBy("x").collect()]
    assert buckets == [1, 1, 2, 3, 4]


def test_order_rules(spark):
    from tomeflow.plans.inputs import apply_order_rules, clean_exports

    # Made-up dirty export rows for this test.
    rows = [("O-101", "1", "2026-07-01", " paid ", "WEB", "PL", "1", "1", "120.50", "120.50"),
            ("O-102", "2", "2026-07-01", "PAID", None, "DE", "1", "1", "10", None),
            ("O-103", "9", "2026-07-02", "Paid", " mobile", "DE", "1", "1", "310", "310.00"),
            ("O-104", "3", "01.07.2026", "cancelled", "store", "PL", "1", "1", "5", "5.00")]
    cols = "order_id string, customer_id string, order_date string, status string, channel string, country string, " \
           "book_id string, quantity string, price_each string, amount string"
    raw = spark.createDataFrame(rows, cols).withColumn("exported_at", F.current_timestamp())
    ruled = apply_order_rules(clean_exports(raw), "2026-07-04 00:00:00").collect()
    assert sorted((r.order_id, r.amount_band) for r in ruled) == [("O-101", "STANDARD"), ("O-103", "HIGH")]


def test_keyed_scan_with_one_hot_key_matches_plain_windows(spark):
    from pyspark.sql import Window

    from tomeflow.operators.windows import keyed_scan

    # Key 1 holds most rows, so its rows are spread over many range partitions.
    rows = [(1 if i % 10 else (i % 7) + 2, i, (i * 37) % 11 - 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = keyed_scan(df, "k", ["t"], sums={"run": "v"}, lags={"prev": "v"}, row_number="rn", num_partitions=9)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumns({
        "run": F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "prev": F.lag("v").over(w),
        "rn": F.row_number().over(w),
    })
    cols = ["k", "t", "v", "run", "prev", "rn"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_row_numbers_are_consistent_on_shuffled_input(spark):
    # The input comes out of a shuffle, so a second evaluation could see rows
    # in another order and cut range partitions differently.
    base = spark.range(20_000).select((F.col("id") * 7 % 5003).alias("k"), F.col("id"))
    grouped = base.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    numbered = global_row_number(grouped, ["k"], "rn", num_partitions=13).collect()
    assert sorted(r.rn for r in numbered) == list(range(1, len(numbered) + 1))
    assert [r.k for r in sorted(numbered, key=lambda r: r.rn)] == sorted(r.k for r in numbered)
