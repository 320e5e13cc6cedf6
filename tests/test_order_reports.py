import pytest

from tomeflow.plans import order_reports as orp

from .oracle import assert_same, duck

CASES = [
    (orp.cohort_retention, orp.COHORT_RETENTION_SQL),
    (orp.rfm_scores, orp.RFM_SCORES_SQL),
    (orp.top3_orders_per_customer, orp.TOP3_ORDERS_PER_CUSTOMER_SQL),
    (orp.best_order_per_customer, orp.BEST_ORDER_PER_CUSTOMER_SQL),
    (orp.order_gaps, orp.ORDER_GAPS_SQL),
    (orp.running_revenue_per_customer, orp.RUNNING_REVENUE_PER_CUSTOMER_SQL),
    (orp.daily_revenue_trend, orp.DAILY_REVENUE_TREND_SQL),
    (orp.daily_revenue_calendar, orp.DAILY_REVENUE_CALENDAR_SQL),
    (orp.latest_orders, orp.LATEST_ORDERS_SQL),
    (orp.orders_by_status_month, orp.ORDERS_BY_STATUS_MONTH_SQL),
    (orp.orders_by_month_of_year, orp.ORDERS_BY_MONTH_OF_YEAR_SQL),
    (orp.trailing_period_orders, orp.TRAILING_PERIOD_ORDERS_SQL),
    (orp.first_large_paid_order, orp.FIRST_LARGE_PAID_ORDER_SQL),
    (orp.order_value_scaling, orp.ORDER_VALUE_SCALING_SQL),
    (orp.orders_without_lines, orp.ORDERS_WITHOUT_LINES_SQL),
    (orp.price_quartiles, orp.PRICE_QUARTILES_SQL),
    (orp.tiered_discount_revenue, orp.TIERED_DISCOUNT_REVENUE_SQL),
    (orp.quantity_price_correlation, orp.QUANTITY_PRICE_CORRELATION_SQL),
    (orp.running_totals_tied_dates, orp.RUNNING_TOTALS_TIED_DATES_SQL),
    (orp.revenue_by_genre, orp.REVENUE_BY_GENRE_SQL),
    (orp.revenue_by_customer, orp.REVENUE_BY_CUSTOMER_SQL),
    (orp.revenue_by_segment, orp.REVENUE_BY_SEGMENT_SQL),
    (orp.revenue_by_day, orp.REVENUE_BY_DAY_SQL),
    (orp.revenue_by_month, orp.REVENUE_BY_MONTH_SQL),
    (orp.revenue_by_author, orp.REVENUE_BY_AUTHOR_SQL),
    (orp.category_month_revenue, orp.CATEGORY_MONTH_REVENUE_SQL),
    (orp.sales_by_calendar, orp.SALES_BY_CALENDAR_SQL),
    (orp.promotion_performance, orp.PROMOTION_PERFORMANCE_SQL),
    (orp.build_fact_order_items_report, orp.BUILD_FACT_ORDER_ITEMS_SQL),
    (orp.build_fact_orders, orp.BUILD_FACT_ORDERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_approx_quartiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = orp.approx_price_quartiles(spark, folder).first()
    prices = [
        r[0]
        for r in duck(
            folder,
            "SELECT price_each FROM (SELECT DISTINCT order_item_id, price_each FROM order_lines "
            "WHERE price_each IS NOT NULL) ORDER BY 1",
        ).itertuples(index=False)
    ]
    n = len(prices)
    for p, value in zip((0.25, 0.5, 0.75), (got.q1, got.q2, got.q3)):
        assert value in set(prices)
        lo = prices.index(value)
        hi = n - 1 - prices[::-1].index(value)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_sales_by_attribute_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(orp.sales_by_attribute(spark, folder), folder, orp.SALES_BY_ATTRIBUTE_SQL)


def test_sales_by_calendar_attributes_equal_calendar_report(spark, odd):
    got = orp.sales_by_attribute(spark, odd, ("year", "quarter", "is_weekend"))
    assert sorted(got.collect()) == sorted(orp.sales_by_calendar(spark, odd).collect())


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_repeat_purchase_rate_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(orp.repeat_purchase_rate(spark, folder), folder, orp.REPEAT_PURCHASE_RATE_SQL)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_book_price_drift_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(orp.book_price_drift(spark, folder), folder, orp.BOOK_PRICE_DRIFT_SQL)
