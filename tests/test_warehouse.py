import pytest
from pyspark.sql import functions as F
from tomeflow.plans import warehouse as wh

from .oracle import assert_same

CASES = [
    (wh.detect_customer_changes, wh.DETECT_CUSTOMER_CHANGES_SQL),
    (wh.load_dim_book, wh.LOAD_DIM_BOOK_SQL),
    (wh.genre_one_hot, wh.GENRE_ONE_HOT_SQL),
    (wh.cascade_deleted_customers, wh.CASCADE_DELETED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def _brute_scd2(shoppers, updates):
    """Sequential reference: apply batches one at a time in plain Python."""
    def clean(r):
        t = lambda v: v.strip() if v is not None else None
        return (t(r["full_name"]), t(r["email"]).lower() if r["email"] is not None else None,
                t(r["country"]).upper() if r["country"] is not None else None, t(r["city"]),
                t(r["segment"]).upper() if r["segment"] is not None else None)
    state = {r["customer_id"]: [(clean(r), r["created_at"], None)] for r in shoppers}
    batches = {}
    for r in updates:
        batches.setdefault(r["extracted_at"], []).append(r)
    for at in sorted(batches):
        latest = {}
        for r in batches[at]:
            k = ((r["updated_at"] is not None, r["updated_at"]), r["update_id"])
            if r["customer_id"] not in latest or k > latest[r["customer_id"]][0]:
                latest[r["customer_id"]] = (k, r)
        for cid, (_, r) in latest.items():
            if r["is_deleted"]:
                continue
            vals, t = clean(r), r["updated_at"] or r["extracted_at"]
            if cid not in state:
                state[cid] = [(vals, t, None)]
                continue
            cur_vals, cur_from, _ = state[cid][-1]
            if vals == cur_vals or t <= cur_from:
                continue
            state[cid][-1] = (cur_vals, cur_from, t)
            state[cid].append((vals, t, None))
    return sorted(((cid, *v[0], v[1], v[2]) for cid, vs in state.items() for v in vs), key=_key)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_scd6_and_segment_history(spark, odd):
    dim6 = wh.scd6_customer_dimension(spark, odd)
    bad = dim6.groupBy("customer_id").agg(F.countDistinct("current_segment").alias("n")).filter("n > 1")
    assert bad.count() == 0
    hist = wh.segment_history_report(spark, odd)
    assert hist.select("order_item_id").distinct().count() == hist.count()


def test_fact_reload_and_reconcile(spark, odd):
    fact = wh.load_fact_order_line(spark, odd)
    assert fact.select("order_item_id").distinct().count() == fact.count()
    dim_c, dim_b = wh.gold_inputs(spark, odd)
    loadable, _ = wh.split_fact_rows(wh.fact_candidates(spark, odd, dim_c, dim_b))
    first = wh.load_fact(None, loadable).checkpoint()
    again = wh.load_fact(first, loadable)
    assert sorted(again.collect()) == sorted(first.collect())
    assert all(r["within"] for r in wh.reconcile_layers(spark, odd).collect())


def test_reconciliation_finds_a_lost_fact_row(spark, odd):
    loadable, dropped = wh.split_fact_rows(wh.fact_candidates(spark, odd, *wh.gold_inputs(spark, odd)).checkpoint())
    valid = wh.inputs.valid_lines(spark, odd)
    lost = loadable.filter("quantity > 0 and price_each > 0").agg({"order_item_id": "min"}).first()[0]
    found = wh.compare_layers(valid, loadable.filter(loadable["order_item_id"] != lost), dropped)
    assert not any(r["within"] for r in found.collect())
    assert all(r["within"] for r in wh.compare_layers(valid, loadable, dropped).collect())


def test_snowflake_equals_star(spark, odd, tmp_path):
    from tomeflow.plans import order_reports as orp

    snow = wh.category_month_snowflake(spark, odd, str(tmp_path / "snow"))
    star = orp.category_month_revenue(spark, odd)
    assert sorted(snow.collect(), key=_key) == sorted(star.collect(), key=_key)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_dim_date_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(wh.dim_date(spark, folder), folder, wh.DIM_DATE_SQL)


def test_dropped_plus_loaded_is_every_line(spark, odd):
    dropped = wh.dropped_fact_lines(spark, odd).count()
    loaded = wh.load_fact_order_line(spark, odd).count()
    distinct = spark.read.parquet(f"{odd}/order_lines.parquet").select("order_item_id").distinct().count()
    assert dropped + loaded == distinct and dropped > 0


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_fact_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(wh.load_fact_order_line(spark, folder), folder, wh.LOAD_FACT_ORDER_LINE_SQL)


def test_segment_history_matches_brute_force(spark, odd):
    dim = wh.scd6_customer_dimension(spark, odd).collect()
    versions = {}
    for v in dim:
        versions.setdefault(v["customer_id"], []).append(v)
    got = {r["order_item_id"]: r for r in wh.segment_history_report(spark, odd).collect()}
    orders = {r["order_id"]: r for r in spark.read.parquet(f"{odd}/book_orders.parquet").collect()}
    lines = {r["order_item_id"]: r for r in spark.read.parquet(f"{odd}/order_lines.parquet").collect()}
    expected = {}
    for item, line in lines.items():
        o = orders.get(line["order_id"])
        if o is None or o["placed_at"] is None or o["customer_id"] not in versions:
            continue
        vs = versions[o["customer_id"]]
        hit = [v for v in vs if v["valid_from"] <= o["placed_at"] and (v["valid_to"] is None or o["placed_at"] < v["valid_to"])]
        cur = [v for v in vs if v["is_current"]][0]
        expected[item] = (hit[0]["segment"] if hit else None, cur["segment"], hit[0]["previous_segment"] if hit else None)
    assert set(got) == set(expected)
    for item, want in expected.items():
        r = got[item]
        assert (r["segment_at_order"], r["current_segment"], r["previous_segment"]) == want


def test_segment_migration_counts_version_changes(spark, odd):
    moves = wh.customer_segment_migration(spark, odd)
    dim = sorted(wh.scd2_customer_dimension(spark, odd).collect(), key=lambda r: (r["customer_id"], r["valid_from"]))
    expected = 0
    for prev, cur in zip(dim, dim[1:]):
        if prev["customer_id"] == cur["customer_id"] and prev["segment"] is not None and prev["segment"] != cur["segment"]:
            expected += 1
    assert moves.agg(F.sum("customers")).first()[0] == expected > 0


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_restricted_deletes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(wh.restricted_deletes(spark, folder), folder, wh.RESTRICTED_DELETES_SQL)
