"""Data-quality reports and quarantine over the book shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import case_insensitive_key
from ..operators.quality import duplicate_keys, flag_rows, orphans, violations
from ..session import scratch_path
from ..sources.tables import read_table
from . import inputs

#: Latest valid publication date of the catalog.
LAST_VALID_PUBLICATION = "2025-12-31"


def check_book_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Row-rule violations in the book catalog, one row per broken rule and column."""
    books = read_table(spark, folder, "books")
    rules = [
        ("MISSING_REQUIRED_FIELD", "title", F.col("title").isNull()),
        ("MISSING_REQUIRED_FIELD", "isbn", F.col("isbn").isNull()),
        ("MISSING_REQUIRED_FIELD", "genre", F.col("genre").isNull()),
        ("MISSING_REQUIRED_FIELD", "price", F.col("price").isNull()),
        ("INVALID_ISBN", "isbn", F.length("isbn") != 13),
        ("INVALID_PRICE", "price", F.col("price") < 0),
        ("INVALID_DATE", "published_at", F.col("published_at") > F.lit(LAST_VALID_PUBLICATION).cast("date")),
    ]
    return violations(books, rules, ["book_id"])


CHECK_BOOK_RULES_SQL = """
SELECT book_id, 'MISSING_REQUIRED_FIELD' AS rule, 'title' AS column_name FROM books WHERE title IS NULL
UNION ALL SELECT book_id, 'MISSING_REQUIRED_FIELD', 'isbn' FROM books WHERE isbn IS NULL
UNION ALL SELECT book_id, 'MISSING_REQUIRED_FIELD', 'genre' FROM books WHERE genre IS NULL
UNION ALL SELECT book_id, 'MISSING_REQUIRED_FIELD', 'price' FROM books WHERE price IS NULL
UNION ALL SELECT book_id, 'INVALID_ISBN', 'isbn' FROM books WHERE length(isbn) <> 13
UNION ALL SELECT book_id, 'INVALID_PRICE', 'price' FROM books WHERE price < 0
UNION ALL SELECT book_id, 'INVALID_DATE', 'published_at' FROM books WHERE published_at > DATE '2025-12-31'
"""


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys held by more than one row: ISBNs, and e-mails ignoring case and space."""
    books = duplicate_keys(read_table(spark, folder, "books"), F.col("isbn"), "book_id", "books")
    emails = duplicate_keys(read_table(spark, folder, "shoppers"), case_insensitive_key("email"), "customer_id",
                            "shoppers")
    return books.unionByName(emails)


DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'books' AS entity, isbn AS key_value, count(DISTINCT book_id) AS rows, list_sort(list(DISTINCT book_id)) AS ids
FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(DISTINCT book_id) > 1
UNION ALL
SELECT 'shoppers', lower(trim(email)), count(DISTINCT customer_id), list_sort(list(DISTINCT customer_id))
FROM shoppers WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(DISTINCT customer_id) > 1
"""


def order_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, per relation and missing key."""
    t = {n: read_table(spark, folder, n) for n in ("order_lines", "book_orders", "shoppers", "books", "authors")}
    parts = [
        orphans(t["order_lines"], "order_id", t["book_orders"], "order_id", "order_lines.order_id -> book_orders"),
        orphans(t["order_lines"], "book_id", t["books"], "book_id", "order_lines.book_id -> books"),
        orphans(t["book_orders"], "customer_id", t["shoppers"], "customer_id", "book_orders.customer_id -> shoppers"),
        orphans(t["books"], "author_id", t["authors"], "author_id", "books.author_id -> authors"),
        orphans(t["authors"], "mentor_id", t["authors"], "author_id", "authors.mentor_id -> authors"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_sql(child: str, fk: str, parent: str, pk: str, relation: str) -> str:
    return (f"SELECT '{relation}' AS relation, c.{fk} AS missing_key, count(*) AS child_rows FROM {child} c "
            f"WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk}) GROUP BY c.{fk}")


ORDER_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join([
    _orphan_sql("order_lines", "order_id", "book_orders", "order_id", "order_lines.order_id -> book_orders"),
    _orphan_sql("order_lines", "book_id", "books", "book_id", "order_lines.book_id -> books"),
    _orphan_sql("book_orders", "customer_id", "shoppers", "customer_id", "book_orders.customer_id -> shoppers"),
    _orphan_sql("books", "author_id", "authors", "author_id", "books.author_id -> authors"),
    _orphan_sql("authors", "mentor_id", "authors", "author_id", "authors.mentor_id -> authors"),
])


LINE_COLUMNS = ["order_item_id", "order_id", "book_id", "quantity", "price_each", "promo_code", "discount_pct",
                "created_at", "updated_at"]


def flag_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines flagged with each failed rule (NULL ``error_type`` when good)."""
    lines = inputs.distinct_lines(spark, folder)
    orders = read_table(spark, folder, "book_orders").select(F.col("order_id").alias("_o"))
    books = read_table(spark, folder, "books").select(F.col("book_id").alias("_b"))
    checked = lines.join(orders, F.col("order_id") == F.col("_o"), "left").join(
        books, F.col("book_id") == F.col("_b"), "left"
    )
    rules = [
        ("INVALID_QUANTITY", "quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("MISSING_REQUIRED_FIELD", "price_each", F.col("price_each").isNull()),
        ("INVALID_PRICE", "price_each", F.col("price_each") < 0),
        ("FK_NOT_FOUND", "order_id", F.col("_o").isNull() | F.col("_b").isNull()),
    ]
    payload = F.to_json(
        F.struct(*[F.col(c) for c in LINE_COLUMNS]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    keep = checked.withColumn("raw_payload", payload)
    return flag_rows(keep, rules, ["raw_payload", *LINE_COLUMNS]).withColumnRenamed(
        "rule", "error_type"
    )


def quarantine_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split order lines into good rows (written to silver) and typed error rows (written
    to the quality error table); returns both, good rows with a NULL error type."""
    out = out or scratch_path(spark, "quarantine")
    flagged = flag_order_lines(spark, folder).checkpoint(eager=True)
    flagged.filter(F.col("error_type").isNull()).select(*LINE_COLUMNS).write.mode("errorifexists").parquet(
        f"{out}/silver_order_lines"
    )
    flagged.filter(F.col("error_type").isNotNull()).select(
        F.lit("order_lines").alias("source_table"), F.col("order_item_id").cast("string").alias("business_key"),
        "error_type", "raw_payload",
    ).write.mode("errorifexists").parquet(f"{out}/data_quality_errors")
    return flagged.select("order_item_id", "error_type", "raw_payload")


# ------------------------------------------------------------- layers

def bronze_to_silver_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the customer extract into silver and write it (``out`` or a scratch folder)."""
    out = out or scratch_path(spark, "silver_customers")

    def clean(c: str, case: str | None = None):
        v = F.trim(F.col(c))
        v = F.upper(v) if case == "upper" else F.lower(v) if case == "lower" else v
        return F.when(v == "", F.lit(None)).otherwise(v).alias(c)

    shoppers = read_table(spark, folder, "shoppers").filter(F.col("customer_id").isNotNull())
    silver = shoppers.select(
        "customer_id", clean("full_name"), clean("email", "lower"), clean("country", "upper"), clean("city"),
        clean("segment", "upper"), "created_at", "updated_at", F.lit(False).alias("is_deleted"),
    )
    silver.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


BRONZE_TO_SILVER_CUSTOMERS_SQL = """
SELECT customer_id, nullif(trim(full_name), '') AS full_name, nullif(lower(trim(email)), '') AS email,
       nullif(upper(trim(country)), '') AS country, nullif(trim(city), '') AS city,
       nullif(upper(trim(segment)), '') AS segment, created_at, updated_at, false AS is_deleted
FROM shoppers WHERE customer_id IS NOT NULL
"""

TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def bronze_order_rows(orders: DataFrame, batch_id: str, source_system: str, as_of) -> DataFrame:
    """Order rows as text with ingestion metadata; the id keeps its integer value."""
    def text(c: str):
        dtype = dict(orders.dtypes)[c]
        v = F.date_format(c, TEXT_TIMESTAMP) if dtype.startswith("timestamp") else F.col(c).cast("string")
        return v.alias(c)

    return orders.select(
        "order_id", *[text(c) for c in ("customer_id", "order_status", "placed_at", "channel", "created_at",
                                         "updated_at")],
        F.lit(as_of).cast("timestamp").alias("ingested_at"), F.lit(batch_id).alias("batch_id"),
        F.lit(source_system).alias("source_system"),
    )


def land_batch(spark: SparkSession, bronze_path: str, rows: DataFrame, batch_id: str) -> bool:
    """Append a batch to the bronze folder unless that batch id is already landed."""
    from ..sources.tables import path_exists

    if path_exists(spark, bronze_path):
        landed = spark.read.parquet(bronze_path).filter(F.col("batch_id") == batch_id).limit(1).count()
        if landed:
            return False
    rows.write.mode("append").parquet(bronze_path)
    return True


def land_bronze_orders(spark: SparkSession, folder: str, batch_id: str = "book_orders_full",
                       source_system: str = "shop_db", as_of=None, out: str | None = None) -> DataFrame:
    """Land the order extract unchanged as text in bronze with ingestion metadata.

    ``as_of`` defaults to the extract's latest update time so reruns agree.
    """
    out = out or scratch_path(spark, "bronze_orders_batch")
    orders = read_table(spark, folder, "book_orders")
    if as_of is None:
        as_of = orders.agg(F.max("updated_at")).first()[0]
    land_batch(spark, out, bronze_order_rows(orders, batch_id, source_system, as_of), batch_id)
    return spark.read.parquet(out)


def _text_ts(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S.%f')"


LAND_BRONZE_ORDERS_SQL = f"""
SELECT order_id, CAST(customer_id AS VARCHAR) AS customer_id, order_status, {_text_ts('placed_at')} AS placed_at,
       channel, {_text_ts('created_at')} AS created_at, {_text_ts('updated_at')} AS updated_at,
       (SELECT max(updated_at) FROM book_orders) AS ingested_at, 'book_orders_full' AS batch_id,
       'shop_db' AS source_system
FROM book_orders
"""


# ------------------------------------------------------------- layouts

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "placed_at", "channel", "created_at", "updated_at"]


def write_clustered_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lay orders out by cleaned status and placement month, sorted by time inside.

    Filters on status and month then prune folders, and filters on time skip
    row groups. Returns the folder read back, which holds exactly the input rows.
    """
    from ..sources.files import write_clustered

    out = out or scratch_path(spark, "orders_clustered")
    orders = read_table(spark, folder, "book_orders").withColumns(
        {"status_part": F.upper(F.trim("order_status")),
         "month_part": F.date_format("placed_at", "yyyy-MM")}
    )
    write_clustered(orders, out, ["status_part", "month_part"], ["placed_at"])
    return spark.read.parquet(out).select(*ORDER_COLUMNS)


WRITE_CLUSTERED_ORDERS_SQL = "SELECT order_id, customer_id, order_status, placed_at, channel, created_at, updated_at FROM book_orders"


def write_paid_subset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Persist only the PAID orders, the rows read most often, and read them back."""
    from ..sources.files import write_subset

    out = out or scratch_path(spark, "orders_paid")
    orders = read_table(spark, folder, "book_orders").select("order_id", "customer_id", "order_status", "placed_at")
    write_subset(orders, F.upper(F.trim("order_status")) == "PAID", out)
    return spark.read.parquet(out)


WRITE_PAID_SUBSET_SQL = """
SELECT order_id, customer_id, order_status, placed_at FROM book_orders WHERE upper(trim(order_status)) = 'PAID'
"""
