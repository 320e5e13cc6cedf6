import pytest

from tomeflow.plans import export_reports as er

from .oracle import assert_same

CASES = [
    (er.revenue_by_country, er.REVENUE_BY_COUNTRY_SQL),
    (er.monthly_revenue_by_country, er.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    (er.best_month_per_country, er.BEST_MONTH_PER_COUNTRY_SQL),
    (er.paid_revenue_by_segment, er.PAID_REVENUE_BY_SEGMENT_SQL),
    (er.paid_orders_by_country, er.PAID_ORDERS_BY_COUNTRY_SQL),
    (er.paid_orders_by_country_sql, er.PAID_ORDERS_BY_COUNTRY_SQL),
    (er.country_month_matrix, er.COUNTRY_MONTH_MATRIX_SQL),
    (er.order_ids_by_country, er.ORDER_IDS_BY_COUNTRY_SQL),
    (er.export_daily_country_sales, er.EXPORT_DAILY_COUNTRY_SALES_SQL),
    (er.export_validity_flags, er.EXPORT_VALIDITY_FLAGS_SQL),
    (er.export_quality_metrics, er.EXPORT_QUALITY_METRICS_SQL),
    (er.export_daily_channel_sales, er.EXPORT_DAILY_CHANNEL_SALES_SQL),
    (er.group_z_scores, er.GROUP_Z_SCORES_SQL),
    (er.upsert_exported_orders, er.UPSERT_EXPORTED_ORDERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def test_matrix_keeps_total(spark, sf01):
    from pyspark.sql import functions as F

    cells = er.country_month_matrix(spark, sf01).agg(F.sum("revenue")).first()[0]
    direct = (
        er.monthly_revenue_by_country(spark, sf01)
        .filter(F.col("country").isNotNull())
        .agg(F.sum("revenue"))
        .first()[0]
    )
    assert cells == direct


def test_merge_batches_in_order_equals_one_merge(spark, odd):
    from pyspark.sql import functions as F

    from tomeflow.plans.inputs import raw_exports

    raw = raw_exports(spark, odd)
    days = sorted(r[0] for r in raw.select(F.to_date("exported_at")).distinct().collect())
    target = raw.select(*er.UPSERT_COLUMNS).limit(0)
    # Apply a handful of multi-day batches in order, replaying one of them.
    cuts = days[:: max(1, len(days) // 4)] + [None]
    lo = None
    for hi in cuts:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.to_date("exported_at") >= lo)
        if hi is not None:
            cond = cond & (F.to_date("exported_at") < hi)
        batch = raw.filter(cond)
        target = er.merge_export_batch(target, batch)
        target = er.merge_export_batch(target, batch)
        lo = hi
    once = er.upsert_exported_orders(spark, odd)
    assert sorted(target.collect()) == sorted(once.collect())


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_pandas_api_form_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(er.monthly_revenue_by_country_pandas_api(spark, folder), folder, er.MONTHLY_REVENUE_BY_COUNTRY_SQL)
