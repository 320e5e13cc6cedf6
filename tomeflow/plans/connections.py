"""What belongs together: customers who are one person, and books that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import case_insensitive_key, normalize_text
from ..operators.graph import connected_components
from ..session import scratch_path
from ..sources.kept import KeptTables
from ..sources.tables import read_table
from . import inputs

#: Books of an order that are paired in one step.
BLOCK_BOOKS = 1_000


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer: customers who share an address, now or earlier, directly or through others, are one.

    Every customer is linked with the first one of each address, so an address that very many
    share makes no more links than customers.
    """
    held = read_table(spark, folder, "shoppers").select("customer_id", "email").unionByName(read_table(spark, folder, "shopper_updates").select("customer_id", "email"))
    addresses = held.select("customer_id", case_insensitive_key("email").alias("email")).distinct().checkpoint()
    firsts = addresses.filter("email <> ''").groupBy("email").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    persons = connected_components(addresses.join(firsts, "email"), "customer_id", "first").checkpoint()
    customers = addresses.select("customer_id").distinct().join(persons, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = persons.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("customers"))
    return customers.join(sizes, "person_id", "left").select("customer_id", "person_id", F.coalesce("customers", F.lit(1)).cast("long").alias("customers"))


MERGED = {"full_name": None, "email": "lower", "country": "upper", "city": None, "segment": "upper"}


def merge_customer_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One best record for each person, kept under ``out`` beside all orders with the person they belong to.

    Every column takes its own latest value among all records of the person's customers; change
    batches win over the extract at equal times. Deleted records give no values.
    """
    change = KeptTables(spark, out or scratch_path(spark, "merged-customers")).change()
    persons = resolve_customer_identities(spark, folder).checkpoint()
    orders = change.replace("orders", read_table(spark, folder, "book_orders").join(persons.select("customer_id", "person_id"), "customer_id", "left"))

    cleaned = [normalize_text(c, case, blank_as_null=True).alias(c) for c, case in MERGED.items()]
    extract = read_table(spark, folder, "shoppers").select("customer_id", F.struct(F.col("updated_at").alias("at"), F.lit(0).alias("rank"), F.col("customer_id").alias("row")).alias("age"), *cleaned)
    updates = read_table(spark, folder, "shopper_updates").select(
        "customer_id", F.struct(F.coalesce("updated_at", "extracted_at").alias("at"), F.lit(1).alias("rank"), F.col("update_id").alias("row")).alias("age"),
        *[F.when(~F.coalesce("is_deleted", F.lit(False)), value).alias(c) for c, value in zip(MERGED, cleaned)])
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("age", c)))[c].alias(c) for c in MERGED]
    best = extract.unionByName(updates).join(persons, "customer_id").groupBy("person_id").agg(*latest, F.first("customers").alias("customers"))
    counts = orders.filter("person_id is not null").groupBy("person_id").agg(F.count(F.lit(1)).alias("orders"))
    merged = best.join(counts, "person_id", "left").select("person_id", *MERGED, "customers", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
    change.replace("customers", merged)
    return change.commit().read("customers")


def pair_books(held: DataFrame, block: int = BLOCK_BOOKS) -> DataFrame:
    """``book_a``, ``book_b`` and ``orders_together`` from distinct rows (order_id, book_id).

    A very large order is cut into blocks, and each pair of blocks is a step of its own.
    """
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = held.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("book_id"), F.col("blocks")).cast("int"))
    spread = dealt.select("order_id", "book_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    spread = spread.select("order_id", "book_id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    left = spread.filter("own = i").select("order_id", "i", "j", F.col("book_id").alias("x"))
    right = spread.filter("own = j").select("order_id", "i", "j", F.col("book_id").alias("y"))
    pairs = left.join(right, ["order_id", "i", "j"]).filter("i < j or x < y")
    return pairs.groupBy(F.least("x", "y").alias("book_a"), F.greatest("x", "y").alias("book_b")).agg(F.count(F.lit(1)).alias("orders_together"))


def books_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of books sold in the same order, how often, and how much more than by chance (``lift``)."""
    books = read_table(spark, folder, "books").select("book_id")
    held = inputs.sold_lines(spark, folder).join(books, "book_id").select("order_id", "book_id").distinct().checkpoint()
    orders = held.groupBy("book_id").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    side = lambda name: orders.select(F.col("book_id").alias(f"book_{name}"), F.col("orders").alias(f"orders_{name}"))
    total = held.agg(F.count_distinct("order_id")).first()[0]
    lift = F.col("orders_together").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pair_books(held).join(side("a"), "book_a").join(side("b"), "book_b").select("book_a", "book_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, price_each FROM order_lines),
h AS (SELECT DISTINCT l.order_id, l.book_id FROM l JOIN book_orders o USING (order_id) JOIN books b USING (book_id)
      WHERE l.quantity > 0 AND l.price_each IS NOT NULL AND upper(trim(o.order_status)) IN ('PAID', 'SHIPPED')),
n AS (SELECT book_id, count(*) AS orders FROM h GROUP BY 1),
p AS (SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.book_id < b.book_id GROUP BY 1, 2)
SELECT book_a, book_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (x.orders::DOUBLE * y.orders) AS lift
FROM p JOIN n x ON x.book_id = book_a JOIN n y ON y.book_id = book_b
"""
