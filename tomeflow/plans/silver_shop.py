"""Loading the silver shop tables, parents before children.

A row that breaks a rule is rejected with the first reason that applies. Children of a rejected
or unknown row are rejected in turn, so whatever is in silver is complete: every order line has
its order and book, every book its author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from ..session import scratch_path
from ..sources.kept import Change, KeptTables
from ..sources.tables import read_table
from . import inputs

MISSING, PRICE, QUANTITY, PARENT = "MISSING_REQUIRED_FIELD", "INVALID_PRICE", "INVALID_QUANTITY", "FK_NOT_FOUND"


def trimmed(rows: DataFrame) -> DataFrame:
    """All text columns trimmed, blank text as null."""
    return rows.withColumns({name: normalize_text(name, blank_as_null=True) for name, kind in rows.dtypes if kind == "string"})


def load_entity(change: Change, entity: str, rows: DataFrame, rules: list[tuple[str, Column]], parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """Write the good ``rows`` of an entity to silver and the others to ``quality_errors``.

    ``parents`` are pairs of a column and a table whose first column has the known values.
    """
    known = []
    for column, parent in parents:
        keys = parent.select(F.col(parent.columns[0]).alias(f"_{column}")).distinct()
        rows = rows.join(keys, F.col(column) == F.col(f"_{column}"), "left")
        known.append(F.col(f"_{column}").isNotNull())
    checks = [F.when(broken, F.lit(reason)) for reason, broken in rules] + [F.when(~found, F.lit(PARENT)) for found in known]
    checked = rows.withColumn("error_type", F.coalesce(*checks)).drop(*[f"_{column}" for column, _ in parents]).checkpoint()
    bad = checked.filter(F.col("error_type").isNotNull())
    change.append("quality_errors", bad.select(F.lit(entity).alias("entity"), F.col(checked.columns[0]).alias("id"), "error_type"))
    return change.replace(entity, checked.filter(F.col("error_type").isNull()).drop("error_type"))


def load_shop(spark: SparkSession, folder: str, silver: str) -> KeptTables:
    """Load authors, books, book_orders and order_lines into the tables kept under ``silver``."""
    change = KeptTables(spark, silver).change()
    change.replace("quality_errors", spark.createDataFrame([], "entity string, id long, error_type string"))
    missing = lambda *columns: (MISSING, F.expr(" OR ".join(f"{column} IS NULL" for column in columns)))
    authors = load_entity(change, "authors", trimmed(read_table(spark, folder, "authors")), [missing("author_name")], [])
    books = load_entity(change, "books", trimmed(read_table(spark, folder, "books")), [missing("title"), (PRICE, F.col("price") < 0)], [("author_id", authors)])
    orders = load_entity(change, "book_orders", trimmed(read_table(spark, folder, "book_orders")), [missing("placed_at", "order_status")],
                         [("customer_id", read_table(spark, folder, "shoppers").select("customer_id"))])
    load_entity(change, "order_lines", trimmed(inputs.distinct_lines(spark, folder)),
                [missing("price_each", "quantity"), (PRICE, F.col("price_each") < 0), (QUANTITY, F.col("quantity") <= 0)], [("order_id", orders), ("book_id", books)])
    return change.commit()


def bronze_to_silver_shop(spark: SparkSession, folder: str, silver: str | None = None) -> DataFrame:
    """Load the silver shop tables and tell of each source row whether it was loaded, or why not."""
    tables = load_shop(spark, folder, silver or scratch_path(spark, "silver-shop"))
    result = tables.read("quality_errors").select("entity", "id", F.lit(False).alias("loaded"), "error_type")
    for entity in ("authors", "books", "book_orders", "order_lines"):
        rows = tables.read(entity)
        result = result.unionByName(rows.select(F.lit(entity).alias("entity"), F.col(rows.columns[0]).alias("id"), F.lit(True).alias("loaded"), F.lit(None).cast("string").alias("error_type")))
    return result


LOADED_SHOP_ROWS_SQL = """
WITH a AS (SELECT author_id AS id, CASE WHEN coalesce(trim(author_name), '') = '' THEN 'MISSING_REQUIRED_FIELD' END AS e FROM authors),
b AS (SELECT book_id AS id, CASE WHEN coalesce(trim(title), '') = '' THEN 'MISSING_REQUIRED_FIELD' WHEN price < 0 THEN 'INVALID_PRICE'
             WHEN author_id IS NULL OR author_id NOT IN (SELECT id FROM a WHERE e IS NULL) THEN 'FK_NOT_FOUND' END AS e FROM books),
o AS (SELECT order_id AS id, CASE WHEN placed_at IS NULL OR coalesce(trim(order_status), '') = '' THEN 'MISSING_REQUIRED_FIELD'
             WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers) THEN 'FK_NOT_FOUND' END AS e FROM book_orders),
l AS (SELECT order_item_id AS id, CASE WHEN price_each IS NULL OR quantity IS NULL THEN 'MISSING_REQUIRED_FIELD' WHEN price_each < 0 THEN 'INVALID_PRICE'
             WHEN quantity <= 0 THEN 'INVALID_QUANTITY' WHEN order_id NOT IN (SELECT id FROM o WHERE e IS NULL)
             OR book_id NOT IN (SELECT id FROM b WHERE e IS NULL) THEN 'FK_NOT_FOUND' END AS e FROM (SELECT DISTINCT * FROM order_lines))
SELECT 'authors' AS entity, id, e IS NULL AS loaded, e AS error_type FROM a UNION ALL SELECT 'books', id, e IS NULL, e FROM b
UNION ALL SELECT 'book_orders', id, e IS NULL, e FROM o UNION ALL SELECT 'order_lines', id, e IS NULL, e FROM l
"""
