"""Exported orders joined with what other sources know about them, and one code per country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import map_values
from ..functions.text import normalize_text, upper_code
from ..operators.relational import latest_per_key, left_join_status
from ..session import scratch_path
from ..sources.files import stage, write_subset
from ..sources.tables import read_table
from . import inputs

COUNTRY_CODES = {
    "POLAND": "PL", "GERMANY": "DE", "UNITED KINGDOM": "UK", "SPAIN": "ES", "FRANCE": "FR",
    "NETHERLANDS": "NL", "IRELAND": "IE", "SWEDEN": "SE", "ITALY": "IT", "PORTUGAL": "PT",
}
#: Tables that name countries, and the column that does.
COUNTRY_COLUMNS = {"shoppers": "country", "shopper_updates": "country", "authors": "author_country", "order_exports": "country"}


def enrich_orders(spark: SparkSession, folder: str, as_of=None, paid_path: str | None = None) -> DataFrame:
    """Latest export of each order with the business rules applied and its customer attached.

    Orders of unknown customers stay, marked ``MISSING``. Paid orders that have an amount are
    also written to ``paid_path`` (by default a new folder of the shared storage), for the
    jobs that read only those.
    """
    columns = ["status_clean", "channel_clean", "order_day", "amount_dec", "customer_key"]
    orders = inputs.with_order_rules(inputs.latest_exports(spark, folder, columns), as_of).withColumnRenamed("customer_key", "customer_id")
    customers = read_table(spark, folder, "shoppers").select(
        F.col("customer_id").cast("long"), normalize_text("full_name").alias("customer_name"), upper_code("country").alias("country"))
    matched = left_join_status(orders, latest_per_key(customers, ["customer_id"], []), ["customer_id"], "customer_match_status")
    enriched = stage(matched.select(
        "order_id", "customer_id", F.col("status_clean").alias("status"), F.col("channel_clean").alias("channel"),
        F.col("order_day").alias("order_date"), F.col("amount_dec").alias("amount"), "amount_band", "is_paid", "processed_at",
        "customer_match_status", "customer_name", "country"), scratch_path(spark, "enriched-orders"))
    write_subset(enriched, F.col("is_paid") & F.col("amount").isNotNull(), paid_path or scratch_path(spark, "paid-orders"))
    return enriched


ENRICH_ORDERS_SQL = """
WITH e AS (
  SELECT order_id, TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, upper(trim(status)) AS status,
         coalesce(lower(trim(channel)), 'unknown') AS channel, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
         TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount
  FROM order_exports QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
),
s AS (SELECT customer_id, max(trim(full_name)) AS name, max(upper(trim(country))) AS country FROM shoppers GROUP BY 1)
SELECT order_id, e.customer_id, status, channel, order_date, amount,
       CASE WHEN amount >= 200 THEN 'HIGH' ELSE 'STANDARD' END AS amount_band, status = 'PAID' AS is_paid,
       CASE WHEN s.customer_id IS NULL THEN 'MISSING' ELSE 'MATCHED' END AS customer_match_status,
       s.name AS customer_name, s.country
FROM e LEFT JOIN s ON s.customer_id = e.customer_id
"""


def conform_country_codes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Lookup from every spelling of a country, per source table, to one code.

    Unknown names are kept in upper case; null and blank ones have no code. The lookup is
    written to ``path``, by default a new folder of the shared storage.
    """
    named = [read_table(spark, folder, table).select(F.lit(table).alias("source"), F.col(column).alias("raw_country"))
             for table, column in COUNTRY_COLUMNS.items()]
    counts = reduce(DataFrame.unionByName, named).groupBy("source", "raw_country").agg(F.count(F.lit(1)).alias("row_count"))
    code = map_values(F.nullif(upper_code("raw_country"), F.lit("")), COUNTRY_CODES)
    return stage(counts.select("source", "raw_country", code.alias("country_code"), "row_count"), path or scratch_path(spark, "country-codes"))
