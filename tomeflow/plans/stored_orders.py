"""Handing order tables over and keeping stored ones in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import upper_code
from ..operators.tables import add_column, delete_where, update_from, update_where
from ..session import scratch_path
from ..sources.files import read_exact_csv, write_exact_csv
from ..sources.kept import KeptTables
from ..sources.tables import read_table


def exchange_orders_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the order exports as CSV files under ``path`` and read those back with declared types."""
    path = path or scratch_path(spark, "exchanged-orders")
    exports = read_table(spark, folder, "order_exports")
    write_exact_csv(exports, path)
    return read_exact_csv(spark, path, exports.schema)


def maintain_orders(stored: KeptTables, customers: DataFrame) -> KeptTables:
    """Delete orders without a placement time, name missing channels and fill in the customers' countries.

    The changed table takes the place of the stored one in one step. If nothing is to change,
    nothing is written.
    """
    orders = stored.read("orders")
    countries = customers.select("customer_id", upper_code("country").alias("country"))
    kept = delete_where(orders, F.col("placed_at").isNull())
    named = update_where(kept, F.col("channel").isNull(), {"channel": F.lit("unknown")})
    if "customer_country" in orders.columns:
        unusable = orders.filter(F.col("placed_at").isNull() | F.col("channel").isNull())
        moved = orders.join(countries, "customer_id", "left").filter(~F.col("customer_country").eqNullSafe(F.col("country")))
        if unusable.isEmpty() and moved.isEmpty():
            return stored
    # Customers who are gone leave no country behind.
    blank = add_column(named, "customer_country", "string")
    change = stored.change()
    change.replace("orders", update_from(blank, countries, ["customer_id"], {"customer_country": "country"}))
    return change.commit()


def maintain_orders_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain the orders table kept under ``out``, which starts as a copy of the source's orders."""
    stored = KeptTables(spark, out or scratch_path(spark, "stored-orders"))
    if stored.read("orders") is None:
        change = stored.change()
        change.replace("orders", read_table(spark, folder, "book_orders"))
        stored = change.commit()
    return maintain_orders(stored, read_table(spark, folder, "shoppers")).read("orders")


MAINTAINED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.placed_at, coalesce(o.channel, 'unknown') AS channel,
       o.created_at, o.updated_at, upper(trim(s.country)) AS customer_country
FROM book_orders o LEFT JOIN shoppers s USING (customer_id)
WHERE o.placed_at IS NOT NULL
"""
EXCHANGED_ORDERS_SQL = "SELECT * FROM order_exports"
