"""Cleaned views of the source tables shared by the report jobs.

Each function takes the data folder and returns a lazy DataFrame; reports
build on these so the cleaning rules live in one place:

* order exports: raw text rows, cleaned and deduplicated per order id;
* order lines: identical repeated lines counted once, validity rules;
* book orders: codes trimmed and upper-cased;
* sold lines: valid lines of PAID or SHIPPED orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date, stamp
from ..functions.money import band
from ..functions.text import normalize_text, read_bigint, read_decimal, read_int, upper_code
from ..operators.relational import latest_per_key
from ..sources.tables import read_table

EXPORT_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "channel", "country",
    "book_id", "quantity", "price_each", "amount",
]

#: Declared schema of the raw export files: every business field is text.
EXPORT_SCHEMA = ", ".join(f"{c} STRING" for c in EXPORT_COLUMNS) + ", exported_at TIMESTAMP"

SOLD_STATUSES = ("PAID", "SHIPPED")


# ---------------------------------------------------------------- exports

def raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export rows read with the declared all-text schema."""
    from ..session import prepare
    from ..sources.tables import table_path

    prepare(spark)
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(folder, "order_exports"))


def clean_exports(raw: DataFrame) -> DataFrame:
    """Typed and normalized export columns next to the raw ones.

    status upper-case, channel lower-case (``unknown`` when NULL), country
    upper-case, order date parsed strictly as ``yyyy-MM-dd``, amount,
    quantity, price and customer id read leniently (NULL when unreadable).
    """
    return raw.select(
        "order_id",
        F.col("customer_id").alias("customer_id_raw"),
        read_bigint("customer_id").alias("customer_key"),
        upper_code("status").alias("status_clean"),
        F.coalesce(normalize_text("channel", "lower"), F.lit("unknown")).alias("channel_clean"),
        upper_code("country").alias("country_clean"),
        parse_date("order_date", "yyyy-MM-dd").alias("order_day"),
        read_decimal("amount", 12, 2).alias("amount_dec"),
        read_int("quantity").alias("qty"),
        read_decimal("price_each", 12, 2).alias("price"),
        "exported_at",
    )


def latest_exports(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One cleaned export row per order id: the latest export.

    ``columns`` limits the cleaned columns carried through the per-key
    aggregate (and so through its shuffle) to the ones a report needs.
    """
    clean = clean_exports(raw_exports(spark, folder))
    if columns is not None:
        clean = clean.select("order_id", "exported_at", *[c for c in columns if c not in ("order_id", "exported_at")])
    return latest_per_key(clean, ["order_id"], ["exported_at"])


def paid_export_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest export per order id, status PAID, with readable quantity and price.

    Adds ``revenue = quantity * price_each``.
    """
    needed = ["status_clean", "qty", "price", "country_clean", "order_day", "customer_key"]
    return (
        latest_exports(spark, folder, needed)
        .filter((F.col("status_clean") == "PAID") & F.col("qty").isNotNull() & F.col("price").isNotNull())
        .withColumn("revenue", (F.col("qty").cast("decimal(10,0)") * F.col("price")))
    )


def export_validity(clean: DataFrame) -> DataFrame:
    """Adds ``is_valid``: amount readable and >= 0, customer id present, date parsed."""
    present = F.col("customer_id_raw").isNotNull() & (F.trim("customer_id_raw") != "")
    valid = (
        F.col("amount_dec").isNotNull()
        & (F.col("amount_dec") >= 0)
        & present
        & F.col("order_day").isNotNull()
    )
    return clean.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def valid_paid_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Valid PAID export rows, one per order id (latest export)."""
    flagged = export_validity(clean_exports(raw_exports(spark, folder)))
    kept = flagged.filter(F.col("is_valid") & (F.col("status_clean") == "PAID")).select(
        "order_id", "exported_at", "order_day", "channel_clean", "amount_dec"
    )
    return latest_per_key(kept, ["order_id"], ["exported_at"])


# ------------------------------------------------------------ order lines

def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with identical repeats counted once.

    Repeats are equal in every column, so one row per ``order_item_id``
    is the same as full-row distinct; the aggregate combines map-side.
    """
    return read_table(spark, folder, "order_lines").dropDuplicates(["order_item_id"])


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with quantity above 0 and a price, with ``line_total``."""
    return (
        distinct_lines(spark, folder)
        .filter((F.col("quantity") > 0) & F.col("price_each").isNotNull())
        .withColumn("line_total", F.col("quantity").cast("decimal(10,0)") * F.col("price_each"))
    )


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Book orders with the status trimmed and upper-cased."""
    return read_table(spark, folder, "book_orders").withColumn("order_status", upper_code("order_status"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order with at least one valid line: ``order_total`` over its distinct valid lines.

    Lines of unknown orders are left out (inner join to the orders).
    """
    totals = (
        valid_lines(spark, folder)
        .groupBy("order_id")
        .agg(F.sum("line_total").cast("decimal(38,2)").alias("order_total"))
    )
    orders = read_table(spark, folder, "book_orders").select("order_id", "customer_id", "placed_at")
    return orders.join(totals, "order_id")


def sold_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of orders whose status is PAID or SHIPPED, with order columns."""
    orders = (
        clean_orders(spark, folder)
        .filter(F.col("order_status").isin(*SOLD_STATUSES))
        .select("order_id", "customer_id", "placed_at", "order_status")
    )
    return valid_lines(spark, folder).join(orders, "order_id")


def with_order_rules(clean: DataFrame, as_of=None) -> DataFrame:
    """Business rules on cleaned export rows: ``amount_band`` (HIGH from 200, else
    STANDARD, NULL amounts included), ``is_paid`` and ``processed_at``."""
    return clean.withColumns(
        {
            "amount_band": band("amount_dec", [(">=", 200, "HIGH")], "STANDARD"),
            "is_paid": F.col("status_clean") == "PAID",
            "processed_at": stamp(as_of),
        }
    )


def apply_order_rules(clean: DataFrame, as_of=None) -> DataFrame:
    """Paid export rows that have an amount, with the business rules applied."""
    return with_order_rules(clean, as_of).filter(F.col("is_paid") & F.col("amount_dec").isNotNull())
