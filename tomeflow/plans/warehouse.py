"""Gold star loads: customer and book dimensions, the order-line fact and checks.

Silver inputs are the cleaned source extracts. The customer dimension is
type 2 (with a type 6 view adding previous and current segment), built by
loading the customer extract and then applying every daily change batch in
order. The book dimension and the fact are insert-only with surrogate keys
above the current maximum, so reloads add nothing and never change a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.money import line_amount
from ..functions.text import case_insensitive_key, normalize_text, upper_code
from ..operators.dimensions import assign_keys, check_versions, scd2_apply, scd6_columns
from ..operators.relational import latest_per_key, point_in_time_join
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from . import inputs

TRACKED = ["full_name", "email", "country", "city", "segment"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", *TRACKED, "valid_from", "valid_to", "is_current"]


def clean_customer_attributes(df: DataFrame) -> DataFrame:
    """Tracked customer attributes cleaned for comparison: trimmed, e-mail lower-case,
    country and segment upper-case."""
    return df.withColumns(
        {
            "full_name": normalize_text("full_name"),
            "email": case_insensitive_key("email"),
            "country": upper_code("country"),
            "city": normalize_text("city"),
            "segment": upper_code("segment"),
        }
    )


def initial_customer_dimension(shoppers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One open version per customer of the extract, valid from its creation, added to ``existing`` ones."""
    base = clean_customer_attributes(shoppers).select(
        "customer_id", *TRACKED, F.col("created_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    keyed = assign_keys(base, "customer_key", ["customer_id"], existing=existing).select(*DIM_CUSTOMER_COLUMNS)
    return keyed if existing is None else existing.select(*DIM_CUSTOMER_COLUMNS).unionByName(keyed)


def customer_change_batches(updates: DataFrame) -> DataFrame:
    """One change row per customer and batch: the latest by ``updated_at`` then
    ``update_id``; deletes carry no attribute change and are dropped."""
    latest = latest_per_key(
        clean_customer_attributes(updates).select(
            "customer_id", "extracted_at", "updated_at", "update_id", "is_deleted", *TRACKED
        ),
        ["customer_id", "extracted_at"],
        ["updated_at", "update_id"],
    )
    return latest.filter(~F.col("is_deleted")).select(
        "customer_id", *TRACKED,
        F.coalesce("updated_at", "extracted_at").alias("change_at"),
        F.col("extracted_at").alias("batch_at"),
        "update_id",
    )


def build_customer_dimension(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Type 2 customer dimension after all change batches, and the rejected changes."""
    dim = initial_customer_dimension(read_table(spark, folder, "shoppers"))
    changes = customer_change_batches(read_table(spark, folder, "shopper_updates"))
    out, rejected = scd2_apply(dim, changes, "customer_id", "customer_key", TRACKED)
    return out.select(*DIM_CUSTOMER_COLUMNS), rejected


def scd2_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 customer dimension after applying every change batch in order."""
    return build_customer_dimension(spark, folder)[0]


def scd6_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions with the previous version's segment and the current segment."""
    dim = scd6_columns(scd2_customer_dimension(spark, folder), "customer_id", "segment")
    return dim.select("customer_id", "valid_from", "valid_to", "segment", "previous_segment", "current_segment",
                      "is_current")


def check_scd_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Version-rule violations of the customer dimension built from the tables (none when correct)."""
    return check_versions(scd2_customer_dimension(spark, folder), "customer_id")


def detect_customer_changes(spark: SparkSession, folder: str, extracted_at=None) -> DataFrame:
    """Old and new values of tracked attributes that one batch changes.

    Current values are the customer extract overlaid with all earlier
    batches (the latest batch of each customer). The row that counts in any
    batch is the customer's latest by ``updated_at`` then ``update_id``. The default batch is the
    newest. New customers are not listed.
    """
    updates = clean_customer_attributes(read_table(spark, folder, "shopper_updates"))
    batch_at = (F.lit(extracted_at).cast("timestamp") if extracted_at is not None
                else updates.agg(F.max("extracted_at")).scalar())
    earlier = latest_per_key(
        updates.filter(F.col("extracted_at") < batch_at).select("customer_id", "extracted_at", "updated_at", "update_id", *TRACKED),
        ["customer_id"], ["extracted_at", "updated_at", "update_id"],
    ).select("customer_id", *TRACKED)
    shoppers = clean_customer_attributes(read_table(spark, folder, "shoppers")).select("customer_id", *TRACKED)
    current = shoppers.join(earlier.select("customer_id"), "customer_id", "left_anti").unionByName(earlier)
    batch = latest_per_key(
        updates.filter(F.col("extracted_at") == batch_at).select("customer_id", "updated_at", "update_id", *TRACKED),
        ["customer_id"], ["updated_at", "update_id"],
    ).select("customer_id", *TRACKED)
    old = current.select("customer_id", *[F.col(c).alias(f"o_{c}") for c in TRACKED])
    joined = batch.join(old, "customer_id")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(c).alias("new_value"),
                 (~F.col(c).eqNullSafe(F.col(f"o_{c}"))).alias("differs"))
        for c in TRACKED
    ])
    return joined.select("customer_id", F.explode(pairs).alias("p")).filter("p.differs").select(
        "customer_id", "p.column_name", "p.old_value", "p.new_value"
    )


def _clean_sql(prefix: str = "") -> str:
    return (f"trim({prefix}full_name) AS full_name, lower(trim({prefix}email)) AS email, "
            f"upper(trim({prefix}country)) AS country, trim({prefix}city) AS city, "
            f"upper(trim({prefix}segment)) AS segment")


DETECT_CUSTOMER_CHANGES_SQL = f"""
WITH u AS (SELECT customer_id, update_id, extracted_at, updated_at, {_clean_sql()} FROM shopper_updates),
b AS (SELECT max(extracted_at) AS batch_at FROM u),
e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, update_id DESC) rn
                 FROM u WHERE extracted_at < (SELECT batch_at FROM b)) WHERE rn = 1
),
cur AS (
  SELECT customer_id, {_clean_sql()} FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM e)
  UNION ALL SELECT customer_id, full_name, email, country, city, segment FROM e
),
n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) rn
                 FROM u WHERE extracted_at = (SELECT batch_at FROM b)) WHERE rn = 1
),
p AS (
  SELECT n.customer_id, unnest([
    {{'column_name': 'full_name', 'old_value': c.full_name, 'new_value': n.full_name}},
    {{'column_name': 'email', 'old_value': c.email, 'new_value': n.email}},
    {{'column_name': 'country', 'old_value': c.country, 'new_value': n.country}},
    {{'column_name': 'city', 'old_value': c.city, 'new_value': n.city}},
    {{'column_name': 'segment', 'old_value': c.segment, 'new_value': n.segment}}]) AS x
  FROM n JOIN cur c USING (customer_id)
)
SELECT customer_id, x.column_name, x.old_value, x.new_value FROM p
WHERE x.old_value IS DISTINCT FROM x.new_value
"""


def segment_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the customer's segment at order time, current segment and
    the previous segment of the version valid at order time."""
    dim = scd6_columns(scd2_customer_dimension(spark, folder), "customer_id", "segment")
    current = dim.filter("is_current").select("customer_id", F.col("segment").alias("current_segment"))
    versions = dim.select("customer_id", "valid_from", "valid_to", F.col("segment").alias("segment_at_order"),
                          "previous_segment")
    orders = read_table(spark, folder, "book_orders").filter(F.col("placed_at").isNotNull()).select(
        "order_id", "customer_id", "placed_at"
    )
    lines = inputs.distinct_lines(spark, folder).select("order_item_id", "order_id")
    facts = lines.join(orders, "order_id").join(current, "customer_id")
    matched = point_in_time_join(facts, versions, "customer_id", "placed_at")
    return matched.select(
        "_f.order_item_id", "_f.order_id", "_f.customer_id", "_f.placed_at", "_d.segment_at_order",
        "_f.current_segment", "_d.previous_segment",
    )


# -------------------------------------------------------------- book dimension

DIM_BOOK_COLUMNS = [
    "book_key", "book_id", "author_id", "title", "isbn", "genre", "publisher", "author_name",
    "author_country", "published_at", "list_price",
]


def book_rows(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books flattened with their authors (books of unknown authors left out), text trimmed."""
    a = authors.select("author_id", normalize_text("author_name").alias("author_name"),
                       normalize_text("author_country").alias("author_country"))
    b = books.select(
        "book_id", "author_id", normalize_text("title").alias("title"), normalize_text("isbn").alias("isbn"),
        normalize_text("genre").alias("genre"), normalize_text("publisher").alias("publisher"),
        "published_at", F.col("price").alias("list_price"),
    )
    return b.join(a, "author_id")


def load_book_dimension(existing: DataFrame | None, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Insert-only load: books not yet in the dimension get keys above the maximum."""
    rows = book_rows(books, authors)
    if existing is not None:
        rows = rows.join(existing.select("book_id"), "book_id", "left_anti")
    keyed = assign_keys(rows, "book_key", ["book_id"], existing=existing).select(*DIM_BOOK_COLUMNS)
    return keyed if existing is None else existing.select(*DIM_BOOK_COLUMNS).unionByName(keyed)


def load_dim_book(spark: SparkSession, folder: str) -> DataFrame:
    """Book dimension: books flattened with their authors, insert-only with surrogate keys."""
    return load_book_dimension(None, read_table(spark, folder, "books"), read_table(spark, folder, "authors"))


LOAD_DIM_BOOK_SQL = """
SELECT row_number() OVER (ORDER BY b.book_id) AS book_key, b.book_id, b.author_id, trim(b.title) AS title,
       trim(b.isbn) AS isbn, trim(b.genre) AS genre, trim(b.publisher) AS publisher,
       trim(a.author_name) AS author_name, trim(a.author_country) AS author_country, b.published_at,
       b.price AS list_price
FROM books b JOIN authors a USING (author_id)
"""


# ----------------------------------------------------------- order-line fact

FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "book_id", "date_key", "order_status", "quantity",
    "price_each", "line_total", "placed_at",
]


def fact_candidates(spark: SparkSession, folder: str, dim_customer: DataFrame, dim_book: DataFrame) -> DataFrame:
    """All distinct lines of a folder joined to their dimensions (see ``join_fact_rows``)."""
    return join_fact_rows(inputs.distinct_lines(spark, folder), inputs.clean_orders(spark, folder), dim_customer, dim_book)


def join_fact_rows(lines: DataFrame, orders: DataFrame, dim_customer: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Lines with order, placement time, status, customer and book keys; keys NULL when a
    dimension row is missing."""
    orders = orders.select("order_id", "customer_id", "order_status", "placed_at")
    cur = dim_customer.filter("is_current").select("customer_id", "customer_key")
    books = dim_book.select("book_id", "book_key")
    return (
        lines.join(orders, "order_id", "left")
        .withColumn("_order_known", F.col("customer_id").isNotNull())
        .join(cur, "customer_id", "left")
        .join(books, "book_id", "left")
        .select(
            "order_item_id", "order_id", "customer_id", "book_id",
            date_key("placed_at").alias("date_key"), "order_status", "quantity", "price_each",
            line_amount("quantity", "price_each").alias("line_total"), "placed_at",
            "customer_key", "book_key", "_order_known",
        )
    )


def split_fact_rows(cands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, dropped rows with the reason) from fact candidates."""
    reason = (
        F.when(~F.col("_order_known"), F.lit("ORDER_NOT_FOUND"))
        .when(F.col("placed_at").isNull(), F.lit("NO_PLACEMENT_TIME"))
        .when(F.col("customer_key").isNull(), F.lit("CUSTOMER_NOT_IN_DIMENSION"))
        .when(F.col("book_key").isNull(), F.lit("BOOK_NOT_IN_DIMENSION"))
    )
    marked = cands.withColumn("drop_reason", reason)
    return marked.filter(F.col("drop_reason").isNull()).drop("drop_reason"), marked.filter(
        F.col("drop_reason").isNotNull()
    )


def load_fact(existing: DataFrame | None, loadable: DataFrame) -> DataFrame:
    """Insert-only fact load on ``order_item_id`` with ``order_line_key`` above the maximum."""
    rows = loadable
    if existing is not None:
        rows = rows.join(existing.select("order_item_id"), "order_item_id", "left_anti")
    keyed = assign_keys(rows, "order_line_key", existing=existing)
    keyed = keyed.select("order_line_key", *FACT_COLUMNS, "customer_key", "book_key")
    return keyed if existing is None else existing.select(*keyed.columns).unionByName(keyed)


def gold_inputs(spark: SparkSession, folder: str):
    dim_customer = scd2_customer_dimension(spark, folder)
    dim_book = load_dim_book(spark, folder)
    return dim_customer, dim_book


def load_fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact with customer, book and date keys; insert-only on the line id."""
    dim_customer, dim_book = gold_inputs(spark, folder)
    loadable, _dropped = split_fact_rows(fact_candidates(spark, folder, dim_customer, dim_book))
    return load_fact(None, loadable).select(*FACT_COLUMNS)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, units and revenue of the silver valid lines against the loaded gold fact."""
    candidates = stage(fact_candidates(spark, folder, *gold_inputs(spark, folder)), scratch_path(spark, "fact-candidates"))
    loadable, dropped = split_fact_rows(candidates)
    fact = stage(load_fact(None, loadable), scratch_path(spark, "order-line-fact"))
    return compare_layers(inputs.valid_lines(spark, folder), fact, dropped)


def compare_layers(valid: DataFrame, fact: DataFrame, dropped: DataFrame) -> DataFrame:
    """Measures of the valid silver lines, of the valid lines in ``fact`` and of those ``dropped`` for a missing dimension.

    ``within`` holds when silver minus gold is exactly what was dropped.
    """
    is_valid = (F.col("quantity") > 0) & F.col("price_each").isNotNull()

    def measures(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("decimal(38,2)").alias("row_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(38,2)").alias("units"),
            F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        ).withColumn("layer", F.lit(layer))

    # Each layer is aggregated once; the three one-row results are reshaped
    # into one row per measure (9 values in all).
    layers = measures(valid, "silver").unionByName(measures(fact.filter(is_valid), "gold")).unionByName(
        measures(dropped.filter(is_valid), "dropped")
    )
    long = layers.unpivot("layer", ["row_count", "units", "revenue"], "measure", "value")
    wide = long.groupBy("measure").pivot("layer", ["silver", "gold", "dropped"]).agg(F.first("value"))
    return wide.select(
        "measure",
        F.col("silver").alias("silver_value"),
        F.col("gold").alias("gold_value"),
        F.col("dropped").alias("dropped_value"),
        ((F.col("silver") - F.col("gold") - F.col("dropped")) == 0).alias("within"),
    )


# --------------------------------------------------------------- snowflake

def normalize_genres(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the cleaned genre into its own keyed table; books then reference ``genre_key``."""
    cleaned = books.withColumn("genre", normalize_text("genre", "lower"))
    genres = assign_keys(cleaned.select("genre").filter(F.col("genre").isNotNull()).distinct(), "genre_key", ["genre"])
    snow_books = cleaned.join(genres, "genre", "left").drop("genre")
    return genres, snow_books


def category_month_snowflake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Revenue per month and genre through a separate genre table with its own keys.

    Writes the genre table and the snowflaked book table under ``out`` (a
    scratch folder by default) and reports through them.
    """
    from .order_reports import category_month_lines

    out = out or scratch_path(spark, "snowflake")
    genres, snow_books = normalize_genres(read_table(spark, folder, "books"))
    genres.write.mode("errorifexists").parquet(f"{out}/dim_genre")
    snow_books.write.mode("errorifexists").parquet(f"{out}/dim_book")
    g = spark.read.parquet(f"{out}/dim_genre")
    b = spark.read.parquet(f"{out}/dim_book").select("book_id", "genre_key")
    lines = category_month_lines(spark, folder).join(b, "book_id").join(g, "genre_key", "left")
    return lines.groupBy("month", "genre").agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))


def genre_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 vector per book over the sorted distinct cleaned genres (all zeros for NULL).

    The category list is one aggregate row (bounded by the number of
    genres) used as a scalar subquery.
    """
    books = read_table(spark, folder, "books").select("book_id", normalize_text("genre", "lower").alias("genre"))
    categories = books.agg(F.sort_array(F.collect_set("genre"))).scalar()
    with_cats = books.withColumn("_categories", categories)
    vector = F.transform("_categories", lambda c: F.when(c == F.col("genre"), 1).otherwise(0))
    return with_cats.select("book_id", "genre", vector.alias("vector"))


GENRE_ONE_HOT_SQL = """
WITH b AS (SELECT book_id, lower(trim(genre)) AS genre FROM books),
c AS (SELECT list_sort(list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL)) AS cats FROM b)
SELECT book_id, genre, list_transform(cats, lambda x: CASE WHEN x = genre THEN 1 ELSE 0 END)::INTEGER[] AS vector FROM b, c
"""


# --------------------------------------------------------------- cascades

def deleted_customers(updates: DataFrame) -> DataFrame:
    """Customers whose latest change row (``extracted_at``, then ``update_id``) is a delete."""
    latest = latest_per_key(updates.select("customer_id", "extracted_at", "update_id", "is_deleted"),
                            ["customer_id"], ["extracted_at", "update_id"])
    return latest.filter("is_deleted").select("customer_id")


def cascade_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that remain after deleting the deleted customers with their orders and lines.

    Lines of unknown orders are kept with a NULL customer.
    """
    gone = deleted_customers(read_table(spark, folder, "shopper_updates"))
    orders = read_table(spark, folder, "book_orders").select("order_id", "customer_id")
    lines = inputs.distinct_lines(spark, folder).select("order_item_id", "order_id")
    with_customer = lines.join(orders, "order_id", "left")
    return with_customer.join(gone, "customer_id", "left_anti").select("order_item_id", "order_id", "customer_id")


def restricted_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """``ON DELETE RESTRICT`` mode: the deleted customers that still have orders."""
    gone = deleted_customers(read_table(spark, folder, "shopper_updates"))
    orders = read_table(spark, folder, "book_orders").select("customer_id")
    return gone.join(orders, "customer_id", "left_semi")


CASCADE_DELETED_CUSTOMERS_SQL = """
WITH g AS (
  SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, update_id DESC) rn
                           FROM shopper_updates) WHERE rn = 1 AND is_deleted
),
l AS (SELECT DISTINCT order_item_id, order_id FROM order_lines)
SELECT l.order_item_id, l.order_id, o.customer_id FROM l LEFT JOIN book_orders o USING (order_id)
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM g)
"""


def _category_month_sql() -> str:
    from .order_reports import CATEGORY_MONTH_REVENUE_SQL

    return CATEGORY_MONTH_REVENUE_SQL


#: The snowflaked report must equal the star report row for row.
CATEGORY_MONTH_SNOWFLAKE_SQL = _category_month_sql()


def dropped_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines the fact load leaves out, with the missing dimension or order as reason."""
    dim_customer, dim_book = gold_inputs(spark, folder)
    _, dropped = split_fact_rows(fact_candidates(spark, folder, dim_customer, dim_book))
    return dropped.select("order_item_id", "order_id", "customer_id", "book_id", "drop_reason")


def rejected_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes the type 2 load rejected (change time not after the open version's start)."""
    return build_customer_dimension(spark, folder)[1]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension covering every day from the first to the last order placement."""
    from ..operators.calendar import build_dim_date

    span = read_table(spark, folder, "book_orders").agg(F.min("placed_at").alias("lo"), F.max("placed_at").alias("hi"))
    return build_dim_date(span)


DIM_DATE_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', min(placed_at)) AS DATE) AS lo, CAST(timezone('UTC', max(placed_at)) AS DATE) AS hi
           FROM book_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM s)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name,
       CAST(day(full_date) AS INTEGER) AS day, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       isodow(full_date) >= 6 AS is_weekend
FROM d
"""


LOAD_FACT_ORDER_LINE_SQL = """
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, extracted_at
                                              ORDER BY updated_at DESC NULLS LAST, update_id DESC) rn
                 FROM shopper_updates) WHERE rn = 1
),
c AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM u WHERE NOT is_deleted),
b AS (SELECT b.book_id FROM books b JOIN authors a USING (author_id)),
l AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, price_each FROM order_lines)
SELECT l.order_item_id, l.order_id, o.customer_id, l.book_id,
       CAST(strftime(timezone('UTC', o.placed_at), '%Y%m%d') AS INTEGER) AS date_key,
       upper(trim(o.order_status)) AS order_status, l.quantity, l.price_each,
       CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.price_each AS DECIMAL(12,2)) AS line_total, o.placed_at
FROM l JOIN book_orders o USING (order_id)
WHERE o.placed_at IS NOT NULL AND o.customer_id IN (SELECT customer_id FROM c)
  AND l.book_id IN (SELECT book_id FROM b)
"""


def customer_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between segments per month, from the type 2 dimension.

    A move is a version whose segment differs from the previous version's;
    it is counted in the UTC month the new version starts.
    """
    dim = scd6_columns(scd2_customer_dimension(spark, folder), "customer_id", "segment")
    moves = dim.filter(F.col("previous_segment").isNotNull() & ~F.col("segment").eqNullSafe(F.col("previous_segment")))
    return moves.groupBy(
        F.trunc(F.to_date("valid_from"), "month").alias("month"),
        F.col("previous_segment").alias("from_segment"),
        F.col("segment").alias("to_segment"),
    ).agg(F.countDistinct("customer_id").alias("customers"))


RESTRICTED_DELETES_SQL = """
WITH g AS (
  SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, update_id DESC) rn
                           FROM shopper_updates) WHERE rn = 1 AND is_deleted
)
SELECT customer_id FROM g WHERE customer_id IN (SELECT customer_id FROM book_orders)
"""
