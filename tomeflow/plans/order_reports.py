"""Order and order-line analytics over the book shop's orders.

Shared rules (see :mod:`tomeflow.plans.inputs`): identical repeated lines
count once; a valid line has quantity above 0 and a price; an order total is
the sum of ``quantity * price_each`` over its valid lines; "sold" means
order status PAID or SHIPPED after trimming and upper-casing. Days and
months are UTC.

Groupings that grow with the data (customers, orders) run as partitioned
aggregates or per-key windows; whole-table orderings (tiles, running
totals) use the distributed helpers in :mod:`tomeflow.operators.windows`;
windows without a partition key run only over results bounded by the
calendar (days, months).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_name, days_between, iso_weekday, month_start, months_between_calendar
from ..functions.money import exact_percent
from ..functions.text import normalize_text, upper_code
from ..operators.aggregates import count_by_period
from ..operators.windows import (
    calendar_spine,
    global_running_sum,
    keyed_scan,
    ntile_score,
    top_n_per_group,
)
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from . import inputs

# Reference statement fragments: distinct valid lines and order totals.
_VALID_LINES_SQL = """
WITH vl AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, price_each, promo_code, discount_pct
  FROM order_lines WHERE quantity > 0 AND price_each IS NOT NULL
),
ot AS (
  SELECT o.order_id, o.customer_id, o.placed_at,
         CAST(sum(CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each) AS DECIMAL(38,2)) AS order_total
  FROM book_orders o JOIN vl ON vl.order_id = o.order_id
  GROUP BY o.order_id, o.customer_id, o.placed_at
)"""

_SOLD_LINES_SQL = _VALID_LINES_SQL + """,
sl AS (
  SELECT vl.*, o.customer_id, o.placed_at, CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each AS line_total
  FROM vl JOIN book_orders o ON o.order_id = vl.order_id
  WHERE upper(trim(o.order_status)) IN ('PAID', 'SHIPPED')
)"""


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# ------------------------------------------------------------ cohort_retention

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort active in each later month.

    All statuses; orders without a placement time are ignored. The
    (customer, month) activity set is deduplicated before the shuffle, so a
    customer with very many orders contributes one row per month.
    """
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull())
    active = orders.select("customer_id", month_start("placed_at").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_id")
        .withColumn("month_offset", months_between_calendar("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "active_customers",
        "cohort_size",
        exact_percent("active_customers", "cohort_size").cast("decimal(5,2)").alias("retention_pct"),
    )


COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', {_utc_date('placed_at')}) AS month
  FROM book_orders WHERE placed_at IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (
  SELECT f.cohort_month,
         CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, c.month_offset, c.active_customers, s.cohort_size,
       CAST(CAST((c.active_customers * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS retention_pct
FROM c JOIN s USING (cohort_month)
"""


# ----------------------------------------------------------------- rfm_scores

def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary values and 1-5 scores per customer.

    The reference date is the latest placement time of all orders. Each
    score is an equal-count tile over all customers (5 best), computed with
    the distributed whole-table tiling, ties broken by customer id.
    """
    orders = read_table(spark, folder, "book_orders").select("order_id", "customer_id", "placed_at")
    lines = inputs.valid_lines(spark, folder)
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("order_value"))
    ref = orders.agg(F.max("placed_at")).scalar()
    base = (
        orders.join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(
            F.max("placed_at").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("order_value").cast("decimal(38,2)").alias("monetary"),
        )
        .withColumn("recency_days", days_between(ref, F.col("last_order")).cast("int"))
        .drop("last_order")
    )
    scored = ntile_score(base, [F.col("recency_days").desc_nulls_first(), F.col("customer_id")], 5, "r_score")
    scored = ntile_score(scored, [F.col("frequency"), F.col("customer_id")], 5, "f_score")
    scored = ntile_score(scored, [F.col("monetary"), F.col("customer_id")], 5, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


RFM_SCORES_SQL = _VALID_LINES_SQL + f"""
, base AS (
  SELECT customer_id,
         CAST(datediff('day', {_utc_date('max(placed_at)')},
                       (SELECT {_utc_date('max(placed_at)')} FROM book_orders)) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(order_total) AS DECIMAL(38,2)) AS monetary
  FROM ot GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM base
"""


# ---------------------------------------------------- top3_orders_per_customer

def top3_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's three largest orders by total, ties by order id."""
    totals = inputs.order_totals(spark, folder)
    ranked = top_n_per_group(
        totals, ["customer_id"], [F.col("order_total").desc(), F.col("order_id")], 3
    )
    return ranked.select("customer_id", "order_id", "order_total", "rank")


TOP3_ORDERS_PER_CUSTOMER_SQL = _VALID_LINES_SQL + """
SELECT customer_id, order_id, order_total, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_total DESC, order_id) AS rk FROM ot
) WHERE rk <= 3
"""


# ----------------------------------------------------- best_order_per_customer

def best_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One order per customer: the largest total, ties to the lowest order id.

    ``max(struct(total, -order_id))`` aggregates map-side, so a customer with
    a large share of all orders is reduced before the shuffle.
    """
    totals = inputs.order_totals(spark, folder)
    best = totals.groupBy("customer_id").agg(
        F.max(F.struct("order_total", (-F.col("order_id")).alias("neg_id"), "order_id")).alias("b")
    )
    return best.select("customer_id", F.col("b.order_id").alias("order_id"), F.col("b.order_total").alias("order_total"))


BEST_ORDER_PER_CUSTOMER_SQL = _VALID_LINES_SQL + """
SELECT customer_id, order_id, order_total FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_total DESC, order_id) AS rk FROM ot
) WHERE rk = 1
"""


# ------------------------------------------------------------------ order_gaps

def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer order sequence with the previous amount, date and gap in days.

    Uses the skew-safe keyed scan, so a customer with a very large share of
    all orders is spread over several tasks.
    """
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull())
    totals = inputs.valid_lines(spark, folder).groupBy("order_id").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("amount")
    )
    base = orders.select("order_id", "customer_id", "placed_at").join(totals, "order_id", "left")
    out = keyed_scan(base, "customer_id", ["placed_at", "order_id"],
                     lags={"prev_amount": "amount", "prev_placed_at": "placed_at"}, row_number="seq")
    return out.select(
        "customer_id",
        "order_id",
        F.col("seq").cast("int").alias("seq"),
        "amount",
        "prev_amount",
        "prev_placed_at",
        days_between("placed_at", "prev_placed_at").cast("int").alias("days_since_prev"),
    )


ORDER_GAPS_SQL = _VALID_LINES_SQL + f"""
, t AS (SELECT order_id, order_total FROM ot),
b AS (
  SELECT o.order_id, o.customer_id, o.placed_at, t.order_total AS amount
  FROM book_orders o LEFT JOIN t USING (order_id) WHERE o.placed_at IS NOT NULL
)
SELECT customer_id, order_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, amount,
       lag(amount) OVER w AS prev_amount, lag(placed_at) OVER w AS prev_placed_at,
       CAST(datediff('day', {_utc_date('lag(placed_at) OVER w')}, {_utc_date('placed_at')}) AS INTEGER) AS days_since_prev
FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY placed_at, order_id)
"""


# ------------------------------------------------ running_revenue_per_customer

def running_revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per customer in placement order, row by row (skew-safe keyed scan)."""
    totals = inputs.order_totals(spark, folder).filter(F.col("placed_at").isNotNull())
    out = keyed_scan(totals, "customer_id", ["placed_at", "order_id"], sums={"running_revenue": "order_total"})
    return out.select(
        "customer_id", "order_id", "placed_at", "order_total",
        F.col("running_revenue").cast("decimal(38,2)").alias("running_revenue"),
    )


RUNNING_REVENUE_PER_CUSTOMER_SQL = _VALID_LINES_SQL + """
SELECT customer_id, order_id, placed_at, order_total,
       CAST(sum(order_total) OVER (PARTITION BY customer_id ORDER BY placed_at, order_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM ot WHERE placed_at IS NOT NULL
"""


# ------------------------------------------------------- daily revenue series

def _daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per UTC day over distinct valid lines of placed orders (all statuses)."""
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull())
    lines = inputs.valid_lines(spark, folder)
    return (
        lines.join(orders.select("order_id", "placed_at"), "order_id")
        .groupBy(F.to_date("placed_at").alias("day"))
        .agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
    )


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, cumulative revenue and the mean of the last seven rows.

    Days without sales are absent. The windows run over the daily result,
    whose size is bounded by the calendar.
    """
    daily = _daily_revenue(spark, folder)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last7 = Window.orderBy("day").rowsBetween(-6, 0)
    return daily.select(
        "day",
        "revenue",
        F.sum("revenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.round(F.avg("revenue").over(last7), 2).cast("decimal(38,2)").alias("moving_avg_7"),
    )


_DAILY_SQL = _VALID_LINES_SQL + f"""
, d AS (
  SELECT {_utc_date('o.placed_at')} AS day,
         CAST(sum(CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each) AS DECIMAL(38,2)) AS revenue
  FROM vl JOIN book_orders o USING (order_id) WHERE o.placed_at IS NOT NULL GROUP BY 1
)"""

DAILY_REVENUE_TREND_SQL = _DAILY_SQL + """
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(round(avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS moving_avg_7
FROM d
"""


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue on a gap-free calendar with a 7-day mean and month-to-date sum.

    Empty days are 0 and count toward the 7-calendar-day mean.
    """
    daily = _daily_revenue(spark, folder)
    spine = calendar_spine(daily, "day")
    filled = spine.join(daily, "day", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,2)"))
    )
    last7 = Window.orderBy("day").rowsBetween(-6, 0)
    mtd = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day",
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(last7).alias("rolling_mean_7"),
        F.sum("revenue").over(mtd).cast("decimal(38,2)").alias("month_to_date"),
    )


DAILY_REVENUE_CALENDAR_SQL = _DAILY_SQL + """
, s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,2)) AS revenue FROM s LEFT JOIN d USING (day))
SELECT day, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
       CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', day) ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS month_to_date
FROM f
"""


# -------------------------------------------------------------- latest_orders

def latest_orders(spark: SparkSession, folder: str, status: str | None = None, k: int = 100,
                  days: int = 30) -> DataFrame:
    """The ``k`` latest orders of the last ``days`` days, optionally of one status.

    The window starts at the table's newest placement time minus ``days``
    (a scalar subquery evaluated once). ``orderBy().limit(k)`` runs as a
    top-k per partition plus a final merge, never a full sort.
    """
    orders = read_table(spark, folder, "book_orders")
    newest = orders.agg(F.max("placed_at")).scalar()
    recent = orders.filter(F.col("placed_at") >= newest - F.expr(f"INTERVAL {int(days)} DAYS"))
    if status is not None:
        recent = recent.filter(upper_code("order_status") == status.strip().upper())
    top = recent.orderBy(F.col("placed_at").desc(), F.col("order_id").desc()).limit(k)
    w = Window.orderBy(F.col("placed_at").desc(), F.col("order_id").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "order_id", "customer_id", "order_status", "placed_at",
    )


LATEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY placed_at DESC, order_id DESC) AS INTEGER) AS position,
       order_id, customer_id, order_status, placed_at
FROM book_orders
WHERE timezone('UTC', placed_at) >= (SELECT timezone('UTC', max(placed_at)) FROM book_orders) - INTERVAL 30 DAYS
ORDER BY placed_at DESC, order_id DESC LIMIT 100
"""


# ----------------------------------------------------- orders_by_status_month

def orders_by_status_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts by cleaned status and calendar month (NULL month its own group)."""
    orders = read_table(spark, folder, "book_orders")
    return orders.groupBy(
        upper_code("order_status").alias("order_status"), month_start("placed_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"))


ORDERS_BY_STATUS_MONTH_SQL = f"""
SELECT upper(trim(order_status)) AS order_status,
       CAST(date_trunc('month', {_utc_date('placed_at')}) AS DATE) AS month, count(*) AS orders
FROM book_orders GROUP BY 1, 2
"""


# ---------------------------------------------------- orders_by_month_of_year

def orders_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal pattern: order counts by cleaned status and month number, all years together."""
    counts = count_by_period(inputs.clean_orders(spark, folder), "order_status", "placed_at", "month_of_year")
    return counts.withColumnsRenamed({"period": "month", "rows": "orders"})


ORDERS_BY_MONTH_OF_YEAR_SQL = f"""
SELECT upper(trim(order_status)) AS order_status, CAST(month({_utc_date('placed_at')}) AS INTEGER) AS month, count(*) AS orders
FROM book_orders GROUP BY 1, 2
"""


# ----------------------------------------------------- trailing_period_orders

def trailing_period_orders(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Orders placed within ``days`` days of the newest order, columns as given."""
    orders = read_table(spark, folder, "book_orders")
    newest = orders.agg(F.max("placed_at")).scalar()
    return orders.filter(F.col("placed_at") >= newest - F.expr(f"INTERVAL {int(days)} DAYS")).select(
        "order_id", "customer_id", "order_status", "placed_at", "channel"
    )


TRAILING_PERIOD_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, placed_at, channel FROM book_orders
WHERE timezone('UTC', placed_at) >= (SELECT timezone('UTC', max(placed_at)) FROM book_orders) - INTERVAL 30 DAYS
"""


# ------------------------------------------------------ first_large_paid_order

def first_large_paid_order(spark: SparkSession, folder: str, threshold: Decimal | str = "100.00") -> DataFrame:
    """The earliest PAID order whose valid-line total exceeds ``threshold``, or no row."""
    totals = inputs.order_totals(spark, folder)
    paid = inputs.clean_orders(spark, folder).filter(F.col("order_status") == "PAID").select("order_id")
    hits = totals.join(paid, "order_id").filter(
        F.col("placed_at").isNotNull() & (F.col("order_total") > F.lit(Decimal(str(threshold))))
    )
    return hits.orderBy("placed_at", "order_id").limit(1).select("order_id", "placed_at", "order_total")


FIRST_LARGE_PAID_ORDER_SQL = _VALID_LINES_SQL + """
SELECT ot.order_id, ot.placed_at, ot.order_total FROM ot JOIN book_orders o USING (order_id)
WHERE upper(trim(o.order_status)) = 'PAID' AND ot.placed_at IS NOT NULL AND ot.order_total > 100.00
ORDER BY ot.placed_at, ot.order_id LIMIT 1
"""


# -------------------------------------------------------- order_value_scaling

def order_value_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled and standard (population) scores of order totals.

    The four statistics are scalar subqueries over the same aggregate,
    which the optimizer merges into one pass. Both scores are NULL when
    their denominator is 0.
    """
    totals = inputs.order_totals(spark, folder).select("order_id", "order_total")
    x = F.col("order_total").cast("double")
    stats = totals.agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd")
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    mu = stats.select("mu").scalar()
    sd = stats.select("sd").scalar()
    return totals.select(
        "order_id",
        "order_total",
        F.when(hi - lo != 0, (x - lo) / (hi - lo)).alias("min_max"),
        F.when(sd != 0, (x - mu) / sd).alias("z"),
    )


ORDER_VALUE_SCALING_SQL = _VALID_LINES_SQL + """
, s AS (SELECT min(order_total::DOUBLE) lo, max(order_total::DOUBLE) hi,
               avg(order_total::DOUBLE) mu, stddev_pop(order_total::DOUBLE) sd FROM ot)
SELECT order_id, order_total,
       CASE WHEN s.hi - s.lo <> 0 THEN (order_total::DOUBLE - s.lo) / (s.hi - s.lo) END AS min_max,
       CASE WHEN s.sd <> 0 THEN (order_total::DOUBLE - s.mu) / s.sd END AS z
FROM ot, s
"""


# ----------------------------------------------------- orders_without_lines

def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order tagged MATCHED or MISSING with its count of distinct lines."""
    orders = read_table(spark, folder, "book_orders").select("order_id")
    counts = read_table(spark, folder, "order_lines").groupBy("order_id").agg(
        F.countDistinct("order_item_id").alias("line_count")
    )
    joined = orders.join(counts, "order_id", "left")
    return joined.select(
        "order_id",
        F.when(F.col("line_count").isNotNull(), F.lit("MATCHED")).otherwise(F.lit("MISSING")).alias("match_status"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.order_id, CASE WHEN c.n IS NULL THEN 'MISSING' ELSE 'MATCHED' END AS match_status,
       coalesce(c.n, 0) AS line_count
FROM book_orders o LEFT JOIN (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_lines GROUP BY 1) c
USING (order_id)
"""


# ------------------------------------------------------------ price quartiles

def _priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.distinct_lines(spark, folder).filter(F.col("price_each").isNotNull())


def price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, linearly interpolated quartiles of line prices and each line's bucket.

    Lines are counted per price, and the running count tells which price stands at a
    rank. A price equal to an edge goes in the lower bucket.
    """
    lines = _priced_lines(spark, folder)
    counts = lines.groupBy("price_each").agg(F.count(F.lit(1)).alias("n"))
    ranked = stage(global_running_sum(counts, ["price_each"], "n", "last_rank"), scratch_path(spark, "price-ranks"))
    last = ranked.agg(F.max("last_rank")).scalar()
    p = F.col("price_each").cast("double")

    def edge(share: float) -> Column:
        place = (last - 1) * F.lit(share)
        low, high = (F.min(F.when(F.col("last_rank") > whole, p)) for whole in (F.floor(place), F.ceil(place)))
        return low + (high - low) * (place - F.floor(place))

    edges = ranked.agg(F.array(edge(0.25), edge(0.5), edge(0.75))).scalar()
    found = lines.select("order_item_id", "price_each", *[edges[i].alias(f"q{i + 1}") for i in range(3)])
    return found.withColumn("bucket", 1 + sum(((p > F.col(q)).cast("int") for q in ("q1", "q2", "q3")), F.lit(0)))


PRICE_QUARTILES_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, price_each FROM order_lines WHERE price_each IS NOT NULL),
q AS (SELECT quantile_cont(price_each::DOUBLE, 0.25) q1, quantile_cont(price_each::DOUBLE, 0.5) q2,
             quantile_cont(price_each::DOUBLE, 0.75) q3 FROM l)
SELECT order_item_id, price_each, q1, q2, q3,
       CAST(1 + (price_each::DOUBLE > q1)::INT + (price_each::DOUBLE > q2)::INT + (price_each::DOUBLE > q3)::INT AS INTEGER) AS bucket
FROM l, q
"""


def approx_price_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of line prices within a rank error of ``1 / accuracy`` of the row count.

    ``percentile_approx`` keeps a bounded quantile sketch per task and merges
    them, and returns values present in the data.
    """
    lines = _priced_lines(spark, folder)
    q = F.percentile_approx("price_each", [0.25, 0.5, 0.75], accuracy)
    return lines.agg(q.alias("q")).select(
        F.col("q")[0].cast("decimal(9,2)").alias("q1"),
        F.col("q")[1].cast("decimal(9,2)").alias("q2"),
        F.col("q")[2].cast("decimal(9,2)").alias("q3"),
    )


# ------------------------------------------------------ tiered_discount_revenue

def tiered_discount_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gross revenue and revenue after a price-tier discount (10% from 50, 20% from 150)."""
    lines = inputs.valid_lines(spark, folder)
    rate = (
        F.when(F.col("price_each") >= 150, F.lit(Decimal("0.20")))
        .when(F.col("price_each") >= 50, F.lit(Decimal("0.10")))
        .otherwise(F.lit(Decimal("0.00")))
    )
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast("decimal(38,2)").alias("gross"),
        F.round(F.sum(F.col("line_total") * (F.lit(Decimal("1.00")) - rate)), 2).cast("decimal(38,2)").alias("discounted"),
    )


TIERED_DISCOUNT_REVENUE_SQL = _VALID_LINES_SQL + """
SELECT count(*) AS lines, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price_each) AS DECIMAL(38,2)) AS gross,
       CAST(round(sum(CAST(quantity AS DECIMAL(10,0)) * price_each *
             (1.00 - CASE WHEN price_each >= 150 THEN 0.20 WHEN price_each >= 50 THEN 0.10 ELSE 0.00 END)), 2)
            AS DECIMAL(38,2)) AS discounted
FROM vl
"""


# --------------------------------------------------- quantity_price_correlation

def quantity_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of quantity and price over distinct valid lines.

    NULL when either column is constant (zero deviation).
    """
    lines = inputs.valid_lines(spark, folder)
    q = F.col("quantity").cast("double")
    p = F.col("price_each").cast("double")
    return lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(q, p).alias("_cov"),
        F.stddev_pop(q).alias("_sq"),
        F.stddev_pop(p).alias("_sp"),
    ).select(
        "n",
        F.when((F.col("_sq") > 0) & (F.col("_sp") > 0), F.col("_cov") / (F.col("_sq") * F.col("_sp"))).alias(
            "correlation"
        ),
    )


QUANTITY_PRICE_CORRELATION_SQL = _VALID_LINES_SQL + """
SELECT count(*) AS n,
       CASE WHEN stddev_pop(quantity::DOUBLE) > 0 AND stddev_pop(price_each::DOUBLE) > 0
            THEN corr(quantity::DOUBLE, price_each::DOUBLE) END AS correlation
FROM vl
"""


# --------------------------------------------------- running_totals_tied_dates

def running_totals_tied_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Running transfer totals by request day in a ROWS and a RANGE frame.

    ``rows_total`` is a whole-table running sum in (day, transfer id) order,
    computed with the distributed running sum. ``range_total`` is the
    running sum of per-day totals (one row per day, bounded by the
    calendar), so rows of one day share it.
    """
    transfers = (
        read_table(spark, folder, "transfer_requests")
        .dropDuplicates(["transfer_id"])
        .filter(F.col("amount").isNotNull())
        .select("transfer_id", F.to_date("requested_at").alias("request_date"), "amount")
    )
    rows = global_running_sum(transfers, ["request_date", "transfer_id"], "amount", "rows_total")
    per_day = transfers.groupBy("request_date").agg(F.sum("amount").alias("_day_total"))
    upto = Window.orderBy("request_date").rowsBetween(Window.unboundedPreceding, 0)
    day_running = per_day.select("request_date", F.sum("_day_total").over(upto).alias("range_total"))
    return rows.join(day_running, "request_date").select(
        "transfer_id", "request_date", "amount",
        F.col("rows_total").cast("decimal(38,2)").alias("rows_total"),
        F.col("range_total").cast("decimal(38,2)").alias("range_total"),
    )


RUNNING_TOTALS_TIED_DATES_SQL = f"""
WITH t AS (
  SELECT DISTINCT transfer_id, {_utc_date('requested_at')} AS request_date, amount
  FROM transfer_requests WHERE amount IS NOT NULL
)
SELECT transfer_id, request_date, amount,
       CAST(sum(amount) OVER (ORDER BY request_date, transfer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS rows_total,
       CAST(sum(amount) OVER (ORDER BY request_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS range_total
FROM t
"""


# ---------------------------------------------------------- sold-line reports

def _books(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "books").select(
        "book_id", "author_id", normalize_text("genre", "lower").alias("genre")
    )


def revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue, units and line count per cleaned book genre."""
    sold = inputs.sold_lines(spark, folder).join(_books(spark, folder), "book_id")
    return sold.groupBy("genre").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


REVENUE_BY_GENRE_SQL = _SOLD_LINES_SQL + """
SELECT lower(trim(b.genre)) AS genre, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM sl JOIN books b USING (book_id) GROUP BY 1
"""


def _shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers").select(
        "customer_id", normalize_text("full_name").alias("full_name"), upper_code("segment").alias("segment")
    )


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and units per customer name and segment (namesakes merge)."""
    sold = inputs.sold_lines(spark, folder).join(_shoppers(spark, folder), "customer_id")
    return sold.groupBy("full_name", "segment").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


REVENUE_BY_CUSTOMER_SQL = _SOLD_LINES_SQL + """
SELECT trim(s.full_name) AS full_name, upper(trim(s.segment)) AS segment,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sl JOIN shoppers s USING (customer_id) GROUP BY 1, 2
"""


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and units per cleaned customer segment."""
    sold = inputs.sold_lines(spark, folder).join(_shoppers(spark, folder), "customer_id")
    return sold.groupBy("segment").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


REVENUE_BY_SEGMENT_SQL = _SOLD_LINES_SQL + """
SELECT upper(trim(s.segment)) AS segment, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM sl JOIN shoppers s USING (customer_id) GROUP BY 1
"""


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and distinct orders per UTC day, with the day's full name."""
    sold = inputs.sold_lines(spark, folder).filter(F.col("placed_at").isNotNull())
    return sold.groupBy(F.to_date("placed_at").alias("full_date")).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    ).select("full_date", day_name("full_date").alias("day_name"), "revenue", "orders")


REVENUE_BY_DAY_SQL = _SOLD_LINES_SQL + f"""
SELECT {_utc_date('placed_at')} AS full_date, dayname({_utc_date('placed_at')}) AS day_name,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM sl WHERE placed_at IS NOT NULL GROUP BY 1, 2
"""


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and distinct orders per UTC year and month."""
    sold = inputs.sold_lines(spark, folder).filter(F.col("placed_at").isNotNull())
    return sold.groupBy(
        F.year("placed_at").alias("year"), F.month("placed_at").alias("month")
    ).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )


REVENUE_BY_MONTH_SQL = _SOLD_LINES_SQL + f"""
SELECT CAST(year({_utc_date('placed_at')}) AS INTEGER) AS year, CAST(month({_utc_date('placed_at')}) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM sl WHERE placed_at IS NOT NULL GROUP BY 1, 2
"""


def revenue_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and units per trimmed author name and author country."""
    authors = read_table(spark, folder, "authors").select(
        "author_id", normalize_text("author_name").alias("author_name"), "author_country"
    )
    sold = inputs.sold_lines(spark, folder).join(_books(spark, folder), "book_id").join(authors, "author_id")
    return sold.groupBy("author_name", "author_country").agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


REVENUE_BY_AUTHOR_SQL = _SOLD_LINES_SQL + """
SELECT trim(a.author_name) AS author_name, a.author_country,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sl JOIN books b USING (book_id) JOIN authors a ON a.author_id = b.author_id GROUP BY 1, 2
"""


def category_month_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of placed orders (all statuses) with an existing book: month, book, amount."""
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull())
    return (
        inputs.valid_lines(spark, folder)
        .join(orders.select("order_id", "placed_at"), "order_id")
        .select("book_id", month_start("placed_at").alias("month"), "line_total")
    )


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and cleaned genre over all order statuses."""
    lines = category_month_lines(spark, folder).join(_books(spark, folder), "book_id")
    return lines.groupBy("month", "genre").agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))


CATEGORY_MONTH_REVENUE_SQL = _VALID_LINES_SQL + f"""
SELECT CAST(date_trunc('month', {_utc_date('o.placed_at')}) AS DATE) AS month, lower(trim(b.genre)) AS genre,
       CAST(sum(CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each) AS DECIMAL(38,2)) AS revenue
FROM vl JOIN book_orders o USING (order_id) JOIN books b USING (book_id)
WHERE o.placed_at IS NOT NULL GROUP BY 1, 2
"""


def sales_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Sold revenue and units by year, quarter and ISO weekend flag."""
    sold = inputs.sold_lines(spark, folder).filter(F.col("placed_at").isNotNull())
    return sold.groupBy(
        F.year("placed_at").alias("year"),
        F.quarter("placed_at").alias("quarter"),
        (iso_weekday(F.to_date("placed_at")) >= 6).alias("is_weekend"),
    ).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


SALES_BY_CALENDAR_SQL = _SOLD_LINES_SQL + f"""
SELECT CAST(year({_utc_date('placed_at')}) AS INTEGER) AS year, CAST(quarter({_utc_date('placed_at')}) AS INTEGER) AS quarter,
       isodow({_utc_date('placed_at')}) >= 6 AS is_weekend,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sl WHERE placed_at IS NOT NULL GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------- promotions

def _promotion(col: str = "promo_code"):
    return F.coalesce(upper_code(col), F.lit("No Promotion"))


def _line_discount():
    return F.round(
        F.col("line_total") * F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00"))) / 100, 2
    )


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, uses (distinct orders) and discount given per promotion code.

    Lines without a code form the ``No Promotion`` member. The discount is
    rounded half up per line.
    """
    sold = inputs.sold_lines(spark, folder).select(
        "order_id", _promotion().alias("promotion"), "line_total", _line_discount().alias("discount")
    )
    agg = sold.groupBy("promotion").agg(
        F.countDistinct("order_id").alias("uses"),
        F.sum("line_total").cast("decimal(38,2)").alias("gross_revenue"),
        F.sum("discount").cast("decimal(38,2)").alias("discount_given"),
    )
    return agg.withColumn(
        "net_revenue", (F.col("gross_revenue") - F.col("discount_given")).cast("decimal(38,2)")
    )


PROMOTION_PERFORMANCE_SQL = _SOLD_LINES_SQL + """
, p AS (
  SELECT order_id, coalesce(upper(trim(promo_code)), 'No Promotion') AS promotion, line_total,
         round(line_total * coalesce(discount_pct, 0) * 0.01, 2) AS discount
  FROM sl
)
SELECT promotion, count(DISTINCT order_id) AS uses, CAST(sum(line_total) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discount_given,
       CAST(sum(line_total) - sum(discount) AS DECIMAL(38,2)) AS net_revenue
FROM p GROUP BY 1
"""


def build_fact_order_items(spark: SparkSession, folder: str, tax_rate: Decimal | str = "0.23") -> DataFrame:
    """Line-grain fact with gross, discount, net, tax and final amounts.

    One row per distinct valid line of an existing order (any status).
    Discount and tax are rounded half up per line.
    """
    rate = F.lit(Decimal(str(tax_rate)))
    orders = read_table(spark, folder, "book_orders").select("order_id")
    lines = inputs.valid_lines(spark, folder).join(orders, "order_id")
    gross = F.col("line_total")
    out = lines.select(
        "order_item_id", "order_id", "quantity", _promotion().alias("promotion"),
        gross.alias("gross_amount"), _line_discount().alias("discount_amount"),
    ).withColumn("net_amount", F.col("gross_amount") - F.col("discount_amount"))
    out = out.withColumn("tax_amount", F.round(F.col("net_amount") * rate, 2))
    out = out.withColumn("final_amount", F.col("net_amount") + F.col("tax_amount"))
    return out.select(
        "order_item_id", "order_id", "promotion", "quantity",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in
          ("gross_amount", "discount_amount", "net_amount", "tax_amount", "final_amount")],
    )


def build_fact_order_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """``build_fact_order_items`` with its published columns (no quantity)."""
    return build_fact_order_items(spark, folder).drop("quantity")


_FACT_ITEMS_SQL = _VALID_LINES_SQL + """
, fi0 AS (
  SELECT vl.order_item_id, vl.order_id, vl.quantity, coalesce(upper(trim(vl.promo_code)), 'No Promotion') AS promotion,
         CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each AS gross,
         round(CAST(vl.quantity AS DECIMAL(10,0)) * vl.price_each * coalesce(vl.discount_pct, 0) * 0.01, 2) AS discount
  FROM vl JOIN book_orders o USING (order_id)
),
fi AS (
  SELECT order_item_id, order_id, quantity, promotion, gross, discount, gross - discount AS net,
         round((gross - discount) * 0.23, 2) AS tax
  FROM fi0
)"""

BUILD_FACT_ORDER_ITEMS_SQL = _FACT_ITEMS_SQL + """
SELECT order_item_id, order_id, promotion,
       CAST(gross AS DECIMAL(18,2)) AS gross_amount, CAST(discount AS DECIMAL(18,2)) AS discount_amount,
       CAST(net AS DECIMAL(18,2)) AS net_amount, CAST(tax AS DECIMAL(18,2)) AS tax_amount,
       CAST(net + tax AS DECIMAL(18,2)) AS final_amount
FROM fi
"""


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order-grain totals summed from the line-grain fact (tax rate 0.23)."""
    items = build_fact_order_items(spark, folder)
    status = inputs.clean_orders(spark, folder).select("order_id", "order_status")
    agg = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in
          ("gross_amount", "discount_amount", "net_amount", "tax_amount", "final_amount")],
    )
    return agg.join(status, "order_id").select(
        "order_id", "order_status", "line_count", "units",
        "gross_amount", "discount_amount", "net_amount", "tax_amount", "final_amount",
    )


BUILD_FACT_ORDERS_SQL = _FACT_ITEMS_SQL + """
SELECT fi.order_id, upper(trim(o.order_status)) AS order_status, count(*) AS line_count,
       CAST(sum(fi.quantity) AS BIGINT) AS units,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross_amount, CAST(sum(discount) AS DECIMAL(38,2)) AS discount_amount,
       CAST(sum(net) AS DECIMAL(38,2)) AS net_amount, CAST(sum(tax) AS DECIMAL(38,2)) AS tax_amount,
       CAST(sum(net + tax) AS DECIMAL(38,2)) AS final_amount
FROM fi JOIN book_orders o USING (order_id) GROUP BY fi.order_id, o.order_status
"""


# ------------------------------------------------------------ sales_by_attribute

def _attribute_columns():
    return {
        "year": F.year("placed_at"),
        "quarter": F.quarter("placed_at"),
        "month": F.month("placed_at"),
        "is_weekend": iso_weekday(F.to_date("placed_at")) >= 6,
        "genre": F.col("genre"),
        "publisher": F.col("publisher"),
        "author_country": F.col("author_country"),
        "country": F.col("country"),
        "city": F.col("city"),
        "segment": F.col("segment"),
    }


def sales_by_attribute(spark: SparkSession, folder: str,
                       attrs: tuple[str, ...] = ("publisher", "country")) -> DataFrame:
    """Sold revenue and units grouped by any chosen attributes.

    Attributes: ``year``, ``quarter``, ``month``, ``is_weekend`` (of the UTC
    placement time), ``genre``, ``publisher``, ``author_country`` (of the
    book; unknown books give NULL), ``country``, ``city``, ``segment`` (of
    the customer; unknown customers give NULL). Sold lines of placed orders.
    """
    table = _attribute_columns()
    unknown = [a for a in attrs if a not in table]
    if unknown:
        raise ValueError(f"unknown attributes: {unknown}")
    books = read_table(spark, folder, "books").select(
        "book_id", "author_id", normalize_text("genre", "lower").alias("genre"),
        normalize_text("publisher").alias("publisher"),
    )
    authors = read_table(spark, folder, "authors").select("author_id", "author_country")
    shoppers = read_table(spark, folder, "shoppers").select(
        "customer_id", upper_code("country").alias("country"), normalize_text("city").alias("city"),
        upper_code("segment").alias("segment"),
    )
    sold = (
        inputs.sold_lines(spark, folder)
        .filter(F.col("placed_at").isNotNull())
        .join(books.join(authors, "author_id", "left"), "book_id", "left")
        .join(shoppers, "customer_id", "left")
    )
    return sold.groupBy(*[table[a].alias(a) for a in attrs]).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


SALES_BY_ATTRIBUTE_SQL = _SOLD_LINES_SQL + """
SELECT trim(b.publisher) AS publisher, upper(trim(s.country)) AS country,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sl LEFT JOIN books b USING (book_id) LEFT JOIN shoppers s ON s.customer_id = sl.customer_id
WHERE sl.placed_at IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------- repeat_purchase_rate

REPEAT_WINDOWS = (30, 60, 90)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again within 30, 60 and 90 days.

    All statuses; orders without a placement time are ignored. A customer's
    first and second orders are the two earliest by placement time, then
    order id; the per-customer top-two is cut before the shuffle, so a
    customer with very many orders sends at most two rows per task. The
    second order counts when placed at most N days after the first.
    """
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull()).select(
        "customer_id", "order_id", "placed_at"
    )
    firsts = top_n_per_group(orders, ["customer_id"], [F.col("placed_at"), F.col("order_id")], 2, "nth")
    pair = firsts.groupBy("customer_id").agg(
        F.min(F.when(F.col("nth") == 1, F.col("placed_at"))).alias("first_at"),
        F.min(F.when(F.col("nth") == 2, F.col("placed_at"))).alias("second_at"),
    )
    gap = F.col("second_at") - F.col("first_at")
    flags = {f"r{n}": (gap <= F.expr(f"INTERVAL {n} DAYS")) for n in REPEAT_WINDOWS}
    per_cohort = pair.groupBy(month_start("first_at").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in flags.items()],
    )
    return per_cohort.select(
        "cohort_month", "customers",
        *[exact_percent(f"r{n}", "customers").cast("decimal(5,2)").alias(f"repeat_{n}d_pct") for n in REPEAT_WINDOWS],
    )


REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (
  SELECT customer_id, placed_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS nth
  FROM book_orders WHERE placed_at IS NOT NULL
),
p AS (
  SELECT customer_id, min(placed_at) FILTER (WHERE nth = 1) AS first_at, min(placed_at) FILTER (WHERE nth = 2) AS second_at
  FROM o WHERE nth <= 2 GROUP BY customer_id
),
c AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', first_at) AS DATE)) AS DATE) AS cohort_month, count(*) AS customers,
         count(*) FILTER (WHERE timezone('UTC', second_at) <= timezone('UTC', first_at) + INTERVAL 30 DAYS) AS r30,
         count(*) FILTER (WHERE timezone('UTC', second_at) <= timezone('UTC', first_at) + INTERVAL 60 DAYS) AS r60,
         count(*) FILTER (WHERE timezone('UTC', second_at) <= timezone('UTC', first_at) + INTERVAL 90 DAYS) AS r90
  FROM p GROUP BY 1
)
SELECT cohort_month, customers,
       CAST(CAST((r30 * 20000 + customers) // (2 * customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS repeat_30d_pct,
       CAST(CAST((r60 * 20000 + customers) // (2 * customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS repeat_60d_pct,
       CAST(CAST((r90 * 20000 + customers) // (2 * customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS repeat_90d_pct
FROM c
"""


# ----------------------------------------------------------------- book_price_drift

def book_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and UTC month: sold lines, lines priced below list, their share, and the
    mean discount against list price (percent, over lines of books with a positive list price)."""
    books = read_table(spark, folder, "books").select("book_id", F.col("price").alias("list_price"))
    sold = inputs.sold_lines(spark, folder).filter(F.col("placed_at").isNotNull()).join(books, "book_id")
    below = F.col("price_each") < F.col("list_price")
    discount = F.when(
        F.col("list_price") > 0,
        (F.col("list_price") - F.col("price_each")).cast("double") * 100 / F.col("list_price").cast("double"),
    )
    per = sold.groupBy("book_id", month_start("placed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(below, F.lit(False))).alias("below_list_lines"),
        F.avg(discount).alias("avg_discount_pct"),
    )
    return per.select(
        "book_id", "month", "lines", "below_list_lines",
        exact_percent("below_list_lines", "lines").cast("decimal(5,2)").alias("below_list_pct"),
        "avg_discount_pct",
    )


BOOK_PRICE_DRIFT_SQL = _SOLD_LINES_SQL + f"""
, s AS (
  SELECT sl.book_id, CAST(date_trunc('month', {_utc_date('sl.placed_at')}) AS DATE) AS month, sl.price_each,
         b.price AS list_price
  FROM sl JOIN books b USING (book_id) WHERE sl.placed_at IS NOT NULL
),
g AS (
  SELECT book_id, month, count(*) AS lines, count(*) FILTER (WHERE price_each < list_price) AS below_list_lines,
         avg(CASE WHEN list_price > 0 THEN (list_price - price_each)::DOUBLE * 100 / list_price::DOUBLE END)
           AS avg_discount_pct
  FROM s GROUP BY 1, 2
)
SELECT book_id, month, lines, below_list_lines,
       CAST(CAST((below_list_lines * 20000 + lines) // (2 * lines) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
         AS below_list_pct,
       avg_discount_pct
FROM g
"""
