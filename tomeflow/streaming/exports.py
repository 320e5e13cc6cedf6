"""Daily channel sales kept current while export files stream in.

Each micro-batch adds its valid PAID export rows to a state table of
per-batch deltas (latest export per order id in the batch). The current
export of an order is the latest over all deltas, so a re-exported order
counts once. The batch then recomputes the days and channels it touched,
both the groups of its own rows and the groups the same orders belonged to
before, and writes them as a result delta; a group that became empty is
written with zero orders and hidden on read. Late rows for old days
therefore update those days, and the current result always equals the
batch report over everything landed so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import latest_per_key
from ..plans import inputs
from ..sources.tables import path_exists
from ..plans.export_reports import daily_channel_sales
from ..session import prepare
from .changes import _run, replace_batch

GROUP = ["order_day", "channel_clean"]


def _valid_paid(batch: DataFrame) -> DataFrame:
    flagged = inputs.export_validity(inputs.clean_exports(batch))
    kept = flagged.filter(F.col("is_valid") & (F.col("status_clean") == "PAID")).select(
        "order_id", "exported_at", "order_day", "channel_clean", "amount_dec"
    )
    return latest_per_key(kept, ["order_id"], ["exported_at"])


def process_export_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, result: str) -> None:
    rows = _valid_paid(batch).checkpoint(eager=True)
    before = None
    if path_exists(spark, state):
        # A replayed batch must not see its own rows, or the groups that its orders left would be missed.
        earlier = spark.read.parquet(state).filter(F.col("batch_id") < batch_id).drop("batch_id")
        prior = latest_per_key(earlier, ["order_id"], ["exported_at"])
        before = prior.join(rows.select("order_id"), "order_id", "left_semi").checkpoint(eager=True)
    replace_batch(rows.withColumn("batch_id", F.lit(batch_id)), state)
    touched = rows.select(*GROUP)
    if before is not None:
        touched = touched.unionByName(before.select(*GROUP))
    touched = touched.distinct()
    current = latest_per_key(spark.read.parquet(state).drop("batch_id"), ["order_id"], ["exported_at"])
    marks = touched.select(F.col("order_day").alias("_day"), F.col("channel_clean").alias("_channel"))
    affected = current.join(
        marks,
        F.col("order_day").eqNullSafe(F.col("_day")) & F.col("channel_clean").eqNullSafe(F.col("_channel")),
        "left_semi",
    )
    fresh = daily_channel_sales(affected)
    keys = touched.select(F.col("order_day").alias("order_date"), F.col("channel_clean").alias("channel"))
    cols = ["orders_count", "revenue", "average_order_value"]
    filled = keys.join(fresh, ["order_date", "channel"], "left").select(
        "order_date", "channel", *[F.col(c) for c in cols]
    ).fillna({"orders_count": 0})
    filled.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(result)


def current_daily_channel_sales(spark: SparkSession, result: str) -> DataFrame:
    """Latest recomputation of every (day, channel) group; empty groups hidden."""
    deltas = spark.read.parquet(result)
    best = latest_per_key(deltas, ["order_date", "channel"], ["batch_id"])
    return best.filter(F.col("orders_count") > 0).select(
        "order_date", "channel", "orders_count", "revenue", "average_order_value"
    )


def stream_daily_channel_sales(spark: SparkSession, source_dir: str, state_dir: str,
                               max_files_per_trigger: int = 1, trigger: dict | None = None) -> DataFrame:
    """Run (or resume) the export stream over ``source_dir`` and return current daily channel sales."""
    state = os.path.join(state_dir, "latest_exports")
    result = os.path.join(state_dir, "daily_channel_sales")
    prepare(spark)
    stream = (
        spark.readStream.schema(inputs.EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        process_export_batch(batch.sparkSession, batch, batch_id, state, result)

    _run(stream, process, os.path.join(state_dir, "checkpoint"), trigger)
    return current_daily_channel_sales(spark, result)
