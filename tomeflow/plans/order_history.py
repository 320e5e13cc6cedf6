"""Order statuses over time, rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import exact_percent
from ..functions.text import normalize_text, upper_code
from ..sources.tables import read_table
from .changes import order_change_lines, typed_order_changes


def daily_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders stood in each status at the end of every day.

    What a day's end shows is the change with the highest log position so far. A late line with
    a lower position changes nothing. Each change of what is shown takes an order out of one
    status and puts it into another, and these steps add up over the calendar.
    """
    typed = typed_order_changes(order_change_lines(spark, folder))
    is_delete = F.col("operation") == "DELETE"
    events = typed.select(F.when(is_delete, F.col("old_order_id")).otherwise(F.coalesce("new_order_id", "old_order_id")).alias("order_id"), F.to_date("captured_at").alias("day"),
                          F.struct("lsn_key", F.col("data").alias("line"), is_delete.alias("gone"), upper_code("new_order_status").alias("status")).alias("change"))
    events = events.checkpoint()
    # An order has few changes, and one row for each day that has any.
    shown = events.filter("order_id is not null").groupBy("order_id", "day").agg(F.max("change").alias("change"))
    by_day = Window.partitionBy("order_id").orderBy("day")
    shown = shown.withColumn("before", F.max("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1))).filter(F.col("before").isNull() | (F.col("change") > F.col("before")))
    steps = F.array(F.struct(F.lit(1).alias("step"), F.col("change.gone").alias("gone"), F.col("change.status").alias("order_status")),
                    F.struct(F.lit(-1).alias("step"), F.coalesce("before.gone", F.lit(True)).alias("gone"), F.col("before.status").alias("order_status")))
    moved = shown.select("day", F.explode(steps).alias("s")).filter("not s.gone").groupBy("day", F.col("s.order_status").alias("order_status")).agg(F.sum("s.step").alias("moved"))

    days = events.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    statuses = events.filter("not change.gone").select(F.col("change.status").alias("order_status")).distinct()
    # As many rows as the report has: the calendar for each status.
    grid = statuses.withColumn("days", days.agg(F.collect_list("day")).scalar()).select("order_status", F.explode("days").alias("day"))
    known = grid.join(moved, (grid["day"] == moved["day"]) & grid["order_status"].eqNullSafe(moved["order_status"]), "left")
    upto = Window.partitionBy(grid["order_status"]).orderBy(grid["day"]).rowsBetween(Window.unboundedPreceding, 0)
    return known.select(grid["day"], grid["order_status"], F.coalesce(F.sum("moved").over(upto), F.lit(0)).cast("long").alias("orders"))


CONVERSION_DAYS = (1, 3, 7)


def channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """New orders per channel and the share of them that was paid within 1, 3 and 7 days."""
    typed = typed_order_changes(order_change_lines(spark, folder)).filter(F.col("operation") != "DELETE")
    events = typed.select(F.col("new_order_id").alias("order_id"), F.col("new_updated_at").alias("at"), upper_code("new_order_status").alias("status")).dropna(subset=["order_id", "at"])
    started = events.withColumn("start", F.min(F.when(F.col("status") == "NEW", F.col("at"))).over(Window.partitionBy("order_id"))).filter("start is not null")
    orders = started.groupBy("order_id").agg(F.first("start").alias("start"), F.min(F.when((F.col("status") == "PAID") & (F.col("at") >= F.col("start")), F.col("at"))).alias("paid"))
    channels = read_table(spark, folder, "book_orders").select("order_id", normalize_text("channel", "lower").alias("channel"))
    placed = orders.join(channels, "order_id", "left").withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    paid = {f"paid_{n}d": F.count_if(F.col("paid") <= F.col("start") + F.expr(f"INTERVAL {n * 24} HOURS")) for n in CONVERSION_DAYS}
    counted = placed.groupBy("channel").agg(F.count(F.lit(1)).alias("new_orders"), *[count.alias(name) for name, count in paid.items()])
    return counted.select("*", *[exact_percent(f"paid_{n}d", "new_orders").cast("decimal(5,2)").alias(f"pct_{n}d") for n in CONVERSION_DAYS])


COMPARED = ("customer_id", "order_status", "amount", "created_at", "updated_at")


def find_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes, revealed losses and the first loss of every order in the log.

    A change reveals a loss if it can't follow the one before it, or if its old row isn't what
    that one left. An order has few changes.
    """
    typed = typed_order_changes(order_change_lines(spark, folder))
    deletes = F.col("operation") == "DELETE"
    changes = typed.withColumn("order_id", F.when(deletes, F.col("old_order_id")).otherwise(F.col("new_order_id"))).filter("order_id is not null")
    in_order = Window.partitionBy("order_id").orderBy("lsn_key", "data")
    left = F.struct("operation", *[F.col(f"new_{c}").alias(c) for c in COMPARED])
    followed = changes.withColumn("before", F.lag(left).over(in_order))
    before = F.col("before.operation")
    old, new = F.struct(*[F.col(f"old_{c}").alias(c) for c in COMPARED]), F.struct(*[F.col(f"before.{c}").alias(c) for c in COMPARED])
    lost = (F.when(before.isNull(), F.col("operation") != "INSERT")
            .when(F.col("operation") == "INSERT", before != "DELETE")
            .when(before == "DELETE", True)
            .otherwise(F.col("old_order_id").isNotNull() & ~old.eqNullSafe(new)))
    return followed.withColumn("lost", lost).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("lost").alias("losses"), F.min(F.when(F.col("lost"), F.struct("lsn_key", "lsn"))).alias("first")).select(
        "order_id", "changes", "losses", F.col("first.lsn").alias("first_loss_lsn"))
