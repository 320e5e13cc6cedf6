"""Reports over the raw flat order exports.

The export file is one text row per exported order; orders can be exported
again later with the same content. Every report reads the file with a
declared all-text schema, cleans it with the shared rules in
:mod:`tomeflow.plans.inputs` and counts a re-exported order once.

Each ``*_SQL`` constant is an independent DuckDB statement of the same
result over the raw tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label
from ..functions.text import upper_code
from ..functions.money import exact_average
from ..operators.aggregates import sum_matrix
from ..operators.relational import latest_per_key
from ..session import scratch_path
from ..sources.files import stage
from ..sources.kept import KeptTables
from ..sources.tables import read_table
from . import inputs

# Latest export per order id, shared by the reference statements below.
_LATEST_EXPORT_SQL = """
e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn
    FROM order_exports) WHERE rn = 1
),
paid AS (
  SELECT order_id, exported_at, customer_id, upper(trim(country)) AS country,
         try_strptime(order_date, '%Y-%m-%d')::DATE AS order_day,
         CAST(TRY_CAST(trim(quantity) AS INTEGER) AS DECIMAL(10,0))
           * TRY_CAST(trim(price_each) AS DECIMAL(12,2)) AS revenue
  FROM e
  WHERE upper(trim(status)) = 'PAID'
    AND TRY_CAST(trim(quantity) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(price_each) AS DECIMAL(12,2)) IS NOT NULL
)"""


# --------------------------------------------------------- revenue_by_country

def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue and order count per country code, largest revenue first.

    One row per order id (latest export), status PAID, revenue =
    quantity * price_each. ``rank`` 1 is the largest revenue, ties by
    country ascending (NULL country is a group and sorts first). The rank
    window runs over the aggregated result, one row per country.
    """
    per_country = (
        inputs.paid_export_revenue_rows(spark, folder)
        .groupBy(F.col("country_clean").alias("country"))
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_first())
    return per_country.withColumn("rank", F.row_number().over(w).cast("int"))


REVENUE_BY_COUNTRY_SQL = f"""
WITH {_LATEST_EXPORT_SQL}
SELECT country, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
       CAST(row_number() OVER (ORDER BY sum(revenue) DESC, country ASC NULLS FIRST) AS INTEGER) AS rank
FROM paid GROUP BY country
"""


# ------------------------------------------------- monthly_revenue_by_country

def _monthly_paid_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue and rows per country and ``yyyy-MM`` month of a parseable order date."""
    return (
        inputs.paid_export_revenue_rows(spark, folder)
        .filter(F.col("order_day").isNotNull())
        .groupBy(F.col("country_clean").alias("country"), month_label("order_day").alias("month"))
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
WITH {_LATEST_EXPORT_SQL}
SELECT country, strftime(order_day, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM paid WHERE order_day IS NOT NULL GROUP BY 1, 2
"""


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue per country and calendar month (``yyyy-MM``)."""
    return _monthly_paid_groups(spark, folder).select("country", "month", "revenue")


def monthly_revenue_by_country_pandas_api(spark: SparkSession, folder: str) -> DataFrame:
    """``monthly_revenue_by_country`` written with the pandas API on Spark.

    The pandas-style calls build the same distributed plan (grouped sum,
    no data on the driver); the result is handed back as a DataFrame.
    """
    paid = inputs.paid_export_revenue_rows(spark, folder).filter(F.col("order_day").isNotNull()).select(
        F.col("country_clean").alias("country"), month_label("order_day").alias("month"), "revenue"
    )
    psdf = paid.pandas_api()
    grouped = psdf.groupby(["country", "month"], dropna=False)["revenue"].sum().reset_index()
    return grouped.to_spark().select("country", "month", F.col("revenue").cast("decimal(38,2)").alias("revenue"))


# ---------------------------------------------------- best_month_per_country

def best_month_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Highest paid-revenue month per country, ties to the earliest month.

    ``max(struct(revenue, -month))`` per country aggregates map-side; the
    month text is negated through an order-reversing key.
    """
    monthly = _monthly_paid_groups(spark, folder)
    best = monthly.groupBy("country").agg(
        F.max(
            F.struct(
                F.col("revenue"),
                # Earlier month wins a tie: compare on the negated yyyyMM number.
                (-F.regexp_replace("month", "-", "").cast("int")).alias("neg_month"),
                F.col("month"),
                F.col("orders"),
            )
        ).alias("b")
    )
    return best.select(
        "country",
        F.col("b.month").alias("month"),
        F.col("b.revenue").alias("revenue"),
        F.col("b.orders").alias("orders"),
    )


BEST_MONTH_PER_COUNTRY_SQL = f"""
WITH {_LATEST_EXPORT_SQL},
m AS (
  SELECT country, strftime(order_day, '%Y-%m') AS month,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
  FROM paid WHERE order_day IS NOT NULL GROUP BY 1, 2
)
SELECT country, month, revenue, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, month ASC) AS rn FROM m
) WHERE rn = 1
"""


# -------------------------------------------------- paid_revenue_by_segment

def _matched_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers").select(
        F.col("customer_id").alias("customer_key"),
        upper_code("segment").alias("segment"),
        upper_code("country").alias("shopper_country"),
    )


def paid_revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Paid export revenue and distinct orders per customer segment.

    Orders whose customer id (trimmed, read as an integer) is not a known
    shopper are dropped by the inner join.
    """
    paid = inputs.paid_export_revenue_rows(spark, folder).filter(F.col("customer_key").isNotNull())
    joined = paid.join(_matched_shoppers(spark, folder), "customer_key")
    return joined.groupBy("segment").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )


PAID_REVENUE_BY_SEGMENT_SQL = f"""
WITH {_LATEST_EXPORT_SQL}
SELECT upper(trim(s.segment)) AS segment, CAST(sum(p.revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT p.order_id) AS orders
FROM paid p JOIN shoppers s ON s.customer_id = TRY_CAST(trim(p.customer_id) AS BIGINT)
GROUP BY 1
"""


# ---------------------------------------------------- paid_orders_by_country

def paid_orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paid orders per shopper country, matched customers only.

    Export rows with status PAID and an amount readable as a decimal. The
    same result is available in SQL form (``paid_orders_by_country_sql``).
    """
    clean = inputs.clean_exports(inputs.raw_exports(spark, folder))
    paid = clean.filter(
        (F.col("status_clean") == "PAID") & F.col("amount_dec").isNotNull() & F.col("customer_key").isNotNull()
    )
    joined = paid.join(_matched_shoppers(spark, folder), "customer_key")
    return joined.groupBy(F.col("shopper_country").alias("country")).agg(
        F.countDistinct("order_id").alias("paid_orders")
    )


def paid_orders_by_country_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``paid_orders_by_country`` written in Spark SQL over temporary views."""
    inputs.raw_exports(spark, folder).createOrReplaceTempView("tf_order_exports")
    read_table(spark, folder, "shoppers").createOrReplaceTempView("tf_shoppers")
    return spark.sql(
        """
        SELECT upper(trim(s.country)) AS country, count(DISTINCT e.order_id) AS paid_orders
        FROM tf_order_exports e
        JOIN tf_shoppers s ON s.customer_id = try_cast(trim(e.customer_id) AS BIGINT)
        WHERE upper(trim(e.status)) = 'PAID'
          AND try_cast(trim(e.amount) AS DECIMAL(12,2)) IS NOT NULL
        GROUP BY upper(trim(s.country))
        """
    )


PAID_ORDERS_BY_COUNTRY_SQL = """
SELECT upper(trim(s.country)) AS country, count(DISTINCT e.order_id) AS paid_orders
FROM order_exports e JOIN shoppers s ON s.customer_id = TRY_CAST(trim(e.customer_id) AS BIGINT)
WHERE upper(trim(e.status)) = 'PAID' AND TRY_CAST(trim(e.amount) AS DECIMAL(12,2)) IS NOT NULL
GROUP BY 1
"""


# ------------------------------------------------------ country_month_matrix

def country_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Country-by-month paid revenue matrix in long form, with every cell.

    Cells without sales are 0.00, so the cell total equals the total paid revenue.
    """
    monthly = monthly_revenue_by_country(spark, folder).filter(F.col("country").isNotNull()).select("country", "month", "revenue")
    monthly = stage(monthly, scratch_path(spark, "country-months"))
    return sum_matrix(monthly, "country", "month", "revenue").withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))


COUNTRY_MONTH_MATRIX_SQL = f"""
WITH {_LATEST_EXPORT_SQL},
m AS (
  SELECT country, strftime(order_day, '%Y-%m') AS month, sum(revenue) AS revenue
  FROM paid WHERE order_day IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT DISTINCT country FROM m),
mo AS (SELECT DISTINCT month FROM m)
SELECT c.country, mo.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM c CROSS JOIN mo LEFT JOIN m ON m.country = c.country AND m.month = mo.month
"""


# ----------------------------------------------------- order_ids_by_country

def order_ids_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Paid order ids per country as a list sorted by export time, then id.

    The list is the requested output, so each country's ids end in one row;
    the collect runs as a partial aggregate before the shuffle.
    """
    paid = inputs.paid_export_revenue_rows(spark, folder)
    return paid.groupBy(F.col("country_clean").alias("country")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("exported_at", "order_id"))),
            lambda s: s["order_id"],
        ).alias("order_ids")
    )


ORDER_IDS_BY_COUNTRY_SQL = f"""
WITH {_LATEST_EXPORT_SQL}
SELECT country, list(order_id ORDER BY exported_at, order_id) AS order_ids
FROM paid GROUP BY country
"""


# ------------------------------------------------ export_daily_country_sales

def export_daily_country_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders and revenue per order day and shopper country from the raw exports.

    Cleans each row, keeps PAID rows with an amount, counts a re-exported
    order once (latest export), matches the customer id to the shopper
    master (unmatched rows dropped) and aggregates. The result is written as
    a Parquet table (``out``, or a new folder under the checkpoint folder)
    and read back.
    """
    clean = inputs.clean_exports(inputs.raw_exports(spark, folder))
    kept = clean.filter((F.col("status_clean") == "PAID") & F.col("amount_dec").isNotNull())
    latest = latest_per_key(kept, ["order_id"], ["exported_at"])
    shoppers = _matched_shoppers(spark, folder)
    joined = latest.join(shoppers, "customer_key")
    result = joined.groupBy(
        F.col("order_day").alias("order_date"), F.col("shopper_country").alias("country")
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.round(F.sum("amount_dec"), 2).cast("decimal(38,2)").alias("revenue"),
    )
    out = out or scratch_path(spark, "daily_country_sales")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


EXPORT_DAILY_COUNTRY_SALES_SQL = """
WITH c AS (
  SELECT order_id, exported_at, TRY_CAST(trim(customer_id) AS BIGINT) AS cid,
         try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
         TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount
  FROM order_exports WHERE upper(trim(status)) = 'PAID'
),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn
    FROM c WHERE amount IS NOT NULL) WHERE rn = 1
)
SELECT k.order_date, upper(trim(s.country)) AS country, count(DISTINCT k.order_id) AS orders,
       CAST(round(sum(k.amount), 2) AS DECIMAL(38,2)) AS revenue
FROM k JOIN shoppers s ON s.customer_id = k.cid
GROUP BY 1, 2
"""


# ---------------------------------------------------- export_validity_flags

def export_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw export row tagged VALID or INVALID; nothing is dropped.

    Lenient parsing (``try_*``) means no value can fail the job.
    """
    flagged = inputs.export_validity(inputs.clean_exports(inputs.raw_exports(spark, folder)))
    return flagged.select(
        "order_id",
        F.col("status_clean").alias("status"),
        F.col("channel_clean").alias("channel"),
        F.col("order_day").alias("order_date"),
        F.col("amount_dec").alias("amount"),
        F.when(F.col("is_valid"), F.lit("VALID")).otherwise(F.lit("INVALID")).alias("data_quality_status"),
    )


EXPORT_VALIDITY_FLAGS_SQL = """
SELECT order_id, upper(trim(status)) AS status, coalesce(lower(trim(channel)), 'unknown') AS channel,
       try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
       TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount,
       CASE WHEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) >= 0
             AND customer_id IS NOT NULL AND trim(customer_id) <> ''
             AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
            THEN 'VALID' ELSE 'INVALID' END AS data_quality_status
FROM order_exports
"""


# --------------------------------------------------- export_quality_metrics

def export_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row of data-quality counts over all raw export rows (repeats included).

    A single aggregation pass with ``count_if``.
    """
    flagged = inputs.export_validity(inputs.clean_exports(inputs.raw_exports(spark, folder)))
    invalid_amount = F.col("amount_dec").isNull() | (F.col("amount_dec") < 0)
    missing_customer = F.col("customer_id_raw").isNull() | (F.trim("customer_id_raw") == "")
    return flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(invalid_amount).alias("invalid_amount_rows"),
        F.count_if(missing_customer).alias("missing_customer_id_rows"),
        F.count_if(F.col("is_valid") & (F.col("status_clean") == "PAID")).alias("valid_paid_rows"),
    )


EXPORT_QUALITY_METRICS_SQL = """
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE TRY_CAST(trim(amount) AS DECIMAL(12,2)) IS NULL
                         OR TRY_CAST(trim(amount) AS DECIMAL(12,2)) < 0) AS invalid_amount_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = '') AS missing_customer_id_rows,
       count(*) FILTER (WHERE TRY_CAST(trim(amount) AS DECIMAL(12,2)) >= 0
                         AND customer_id IS NOT NULL AND trim(customer_id) <> ''
                         AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
                         AND upper(trim(status)) = 'PAID') AS valid_paid_rows
FROM order_exports
"""


# ------------------------------------------------ export_daily_channel_sales

def daily_channel_sales(valid_paid: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per order day and channel.

    ``valid_paid`` holds one valid PAID row per order id.
    """
    agg = valid_paid.groupBy(
        F.col("order_day").alias("order_date"), F.col("channel_clean").alias("channel")
    ).agg(
        F.countDistinct("order_id").alias("orders_count"),
        F.sum("amount_dec").cast("decimal(38,2)").alias("revenue"),
    )
    return agg.withColumn("average_order_value", exact_average("revenue", "orders_count"))


def export_daily_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid paid exports per day and channel: orders, revenue, average order value."""
    return daily_channel_sales(inputs.valid_paid_exports(spark, folder))


EXPORT_DAILY_CHANNEL_SALES_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT order_id, exported_at, coalesce(lower(trim(channel)), 'unknown') AS channel,
           try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
           TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount,
           row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn
    FROM order_exports
    WHERE TRY_CAST(trim(amount) AS DECIMAL(12,2)) >= 0
      AND customer_id IS NOT NULL AND trim(customer_id) <> ''
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
      AND upper(trim(status)) = 'PAID') WHERE rn = 1
)
SELECT order_date, channel, count(DISTINCT order_id) AS orders_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       -- half-up rounding of revenue / orders done exactly in integer cents
       CAST(CAST((CAST(sum(amount) * 100 AS HUGEINT) * 2 + count(DISTINCT order_id))
                 // (2 * count(DISTINCT order_id)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS average_order_value
FROM v GROUP BY 1, 2
"""


# ------------------------------------------------------------ group_z_scores

def group_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country standard score of export amounts with the sample deviation.

    One row per order id whose amount reads as a decimal (latest export).
    Group statistics are aggregated per country and joined back. ``z`` is 0 for one-row groups and zero deviation.
    """
    clean = inputs.clean_exports(inputs.raw_exports(spark, folder)).filter(F.col("amount_dec").isNotNull())
    rows = latest_per_key(clean, ["order_id"], ["exported_at"]).select(
        "order_id", F.col("country_clean").alias("country"), F.col("amount_dec").alias("amount")
    )
    stats = rows.groupBy(F.col("country").alias("stat_country")).agg(
        F.avg(F.col("amount").cast("double")).alias("mu"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd"),
    )
    joined = rows.join(stats, F.col("country").eqNullSafe(F.col("stat_country")))
    z = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(0.0)).otherwise(
        (F.col("amount").cast("double") - F.col("mu")) / F.col("sd")
    )
    return joined.select("order_id", "country", "amount", z.alias("z"))


GROUP_Z_SCORES_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT order_id, upper(trim(country)) AS country, TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount,
           row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn
    FROM order_exports WHERE TRY_CAST(trim(amount) AS DECIMAL(12,2)) IS NOT NULL) WHERE rn = 1
),
s AS (SELECT country, avg(amount::DOUBLE) AS mu, stddev_samp(amount::DOUBLE) AS sd FROM r GROUP BY country)
SELECT r.order_id, r.country, r.amount,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (r.amount::DOUBLE - s.mu) / s.sd END AS z
FROM r JOIN s ON r.country IS NOT DISTINCT FROM s.country
"""


# --------------------------------------------------- upsert_exported_orders

UPSERT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "amount", "exported_at"]


def merge_export_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one export batch into the orders table keyed by order id.

    New ids are inserted, known ids replaced when the batch holds a later
    export; inside a batch the latest export wins. Replaying a batch yields
    the same table, because the merge keeps the maximum export per id.
    """
    both = target.select(*UPSERT_COLUMNS).unionByName(batch.select(*UPSERT_COLUMNS))
    return latest_per_key(both, ["order_id"], ["exported_at"])


def upsert_exported_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all landed exports into the kept orders table under ``out``.

    Because a later batch only replaces a row with a later export, merging many batches at
    once gives the same table as one after the other.
    """
    raw = inputs.raw_exports(spark, folder)
    change = KeptTables(spark, out or scratch_path(spark, "exported-orders")).change()
    stored = change.read("orders")
    change.replace("orders", merge_export_batch(raw.limit(0) if stored is None else stored, raw))
    return change.commit().read("orders")


UPSERT_EXPORTED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, amount, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn FROM order_exports
) WHERE rn = 1
"""
