"""Load-run metrics and pipeline health.

``run_metrics`` reports, per daily load of order lines, the rows read,
written and failed with a run status; ``load_with_metrics`` shows the same
counts gathered during a real write with ``DataFrame.observe`` (no extra
pass). ``load_health_report`` measures the two change feeds against the
freshness target of five minutes from source to bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..sources.tables import read_table
from . import changes as ch
from .quality_checks import flag_order_lines

#: Source-to-bronze delay target, in seconds.
BRONZE_DELAY_TARGET_SECONDS = 300


def _status(written, failed):
    return (
        F.when(failed == 0, F.lit("SUCCESS"))
        .when(written > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("FAILED"))
    )


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, written and failed per daily load of order lines, with the run status.

    A run is the lines created on one UTC day. Read counts every row
    (repeats included); written counts distinct lines that pass every rule;
    failed counts distinct lines that break at least one. SUCCESS when
    nothing failed, PARTIAL when some rows were written, FAILED otherwise.
    """
    lines = read_table(spark, folder, "order_lines")
    read = lines.groupBy(F.to_date("created_at").alias("run_date")).agg(F.count(F.lit(1)).alias("rows_read"))
    flagged = flag_order_lines(spark, folder).join(
        lines.dropDuplicates(["order_item_id"]).select("order_item_id", F.to_date("created_at").alias("run_date")),
        "order_item_id",
    )
    per_line = flagged.groupBy("run_date", "order_item_id").agg(F.count("error_type").alias("_errors"))
    outcome = per_line.groupBy("run_date").agg(
        F.count_if(F.col("_errors") == 0).alias("rows_written"),
        F.count_if(F.col("_errors") > 0).alias("rows_failed"),
    )
    runs = read.join(outcome, "run_date", "left").fillna({"rows_written": 0, "rows_failed": 0})
    return runs.select(
        F.lit("order_lines_to_silver").alias("pipeline_name"),
        "run_date", "rows_read", "rows_written", "rows_failed",
        _status(F.col("rows_written"), F.col("rows_failed")).alias("status"),
    )


RUN_METRICS_SQL = """
WITH l AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS run_date FROM order_lines),
r AS (SELECT run_date, count(*) AS rows_read FROM l GROUP BY 1),
d AS (SELECT DISTINCT ON (order_item_id) * FROM l),
f AS (
  SELECT d.run_date,
         (d.quantity IS NULL OR d.quantity <= 0 OR d.price_each IS NULL OR d.price_each < 0
          OR d.order_id NOT IN (SELECT order_id FROM book_orders)
          OR d.book_id NOT IN (SELECT book_id FROM books)) AS bad
  FROM d
),
o AS (SELECT run_date, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_failed
      FROM f GROUP BY 1)
SELECT 'order_lines_to_silver' AS pipeline_name, r.run_date, r.rows_read,
       coalesce(o.rows_written, 0) AS rows_written, coalesce(o.rows_failed, 0) AS rows_failed,
       CASE WHEN coalesce(o.rows_failed, 0) = 0 THEN 'SUCCESS' WHEN coalesce(o.rows_written, 0) > 0 THEN 'PARTIAL'
            ELSE 'FAILED' END AS status
FROM r LEFT JOIN o USING (run_date)
"""


def load_with_metrics(flagged: DataFrame, good_path: str, pipeline: str) -> dict:
    """Write the good rows of a flagged frame and return the run's metrics.

    Counts are gathered while the write runs with ``DataFrame.observe``.
    """
    obs = Observation(pipeline)
    watched = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("error_type").isNull()).alias("rows_written"),
        F.count_if(F.col("error_type").isNotNull()).alias("rows_failed"),
    )
    watched.filter(F.col("error_type").isNull()).drop("error_type").write.mode("append").parquet(good_path)
    metrics = dict(obs.get)
    written, failed = metrics["rows_written"], metrics["rows_failed"]
    metrics["status"] = "SUCCESS" if failed == 0 else "PARTIAL" if written else "FAILED"
    metrics["pipeline_name"] = pipeline
    return metrics


def load_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lag, layer counts, errors, duplicates, last arrival and freshness per feed.

    For the change log the lag of an inserted or updated order is its
    capture time minus the new row's ``updated_at``; for the message bus it is the receive time
    minus the event time. ``meets_target`` holds when the 95th percentile
    lag is within the five-minute source-to-bronze target.
    """
    log = read_table(spark, folder, "change_log")
    lines = cdc.classify_changes(log, ch.ORDERS_TABLE)
    typed = ch.typed_order_changes(lines)
    # A DELETE carries the old row, whose updated_at is not the delete time,
    # so only inserts and updates have an event time to measure lag from.
    event_at = F.when(F.col("operation") != "DELETE", F.col("new_updated_at"))
    log_lag = (F.col("captured_at").cast("double") - event_at.cast("double"))
    bronze_keys = lines.select("slot_name", "lsn", "xid", "change_hash").distinct()
    silver_keys = ch.order_change_events(lines).select("order_id").distinct()
    log_row = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("operation") == "").alias("unreadable_rows"),
        F.max("captured_at").alias("last_arrival"),
        F.percentile_approx(log_lag, 0.5, 10_000).alias("p50_lag_seconds"),
        F.percentile_approx(log_lag, 0.95, 10_000).alias("p95_lag_seconds"),
        F.max(log_lag).alias("max_lag_seconds"),
        F.count_if(log_lag > BRONZE_DELAY_TARGET_SECONDS).alias("late_rows"),
    ).select(
        F.lit("change_log:" + ch.ORDERS_TABLE).alias("feed"), "raw_rows",
        bronze_keys.agg(F.count(F.lit(1))).scalar().alias("bronze_rows"),
        silver_keys.agg(F.count(F.lit(1))).scalar().alias("silver_keys"),
        "unreadable_rows", "last_arrival", "p50_lag_seconds", "p95_lag_seconds", "max_lag_seconds", "late_rows",
    )

    msgs = read_table(spark, folder, "cdc_messages")
    decoded = ch.customer_change_rows(msgs)
    msg_lag = F.col("received_at").cast("double") - F.col("event_ms") / 1000.0
    with_lag = msgs.join(decoded.select("kafka_partition", "kafka_offset", "event_ms"),
                         ["kafka_partition", "kafka_offset"], "left")
    msg_row = with_lag.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("msg_value").isNotNull() & F.expr("try_parse_json(msg_value)").isNull()).alias(
            "unreadable_rows"),
        F.max("received_at").alias("last_arrival"),
        F.percentile_approx(msg_lag, 0.5, 10_000).alias("p50_lag_seconds"),
        F.percentile_approx(msg_lag, 0.95, 10_000).alias("p95_lag_seconds"),
        F.max(msg_lag).alias("max_lag_seconds"),
        F.count_if(msg_lag > BRONZE_DELAY_TARGET_SECONDS).alias("late_rows"),
    ).select(
        F.lit("message_bus:customers").alias("feed"), "raw_rows",
        msgs.select("topic", "kafka_partition", "kafka_offset").distinct().agg(F.count(F.lit(1))).scalar().alias(
            "bronze_rows"),
        decoded.select("customer_id").distinct().agg(F.count(F.lit(1))).scalar().alias("silver_keys"),
        "unreadable_rows", "last_arrival", "p50_lag_seconds", "p95_lag_seconds", "max_lag_seconds", "late_rows",
    )
    both = log_row.unionByName(msg_row)
    return both.withColumns({
        "duplicate_rows": F.col("raw_rows") - F.col("bronze_rows"),
        "target_seconds": F.lit(BRONZE_DELAY_TARGET_SECONDS),
        "meets_target": F.col("p95_lag_seconds") <= BRONZE_DELAY_TARGET_SECONDS,
    })
