"""Bulk transfer settlement jobs over the account ledger and transfer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import settlement
from ..session import scratch_path
from ..sources.kept import KeptTables
from ..sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "transfer_requests"), read_table(spark, folder, "bank_accounts")


def settled_transfers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(settled valid transfers, rejected requests with reasons, accounts)."""
    requests, accounts = _inputs(spark, folder)
    valid, rejected = settlement.validate_requests(requests, accounts)
    settled = settlement.settle(valid, accounts).checkpoint(eager=True)
    return settled, rejected, accounts


def settle_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every valid transfer request after bulk debit, credit and refund."""
    return settled_transfers(spark, folder)[0]


def rejected_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid transfer requests with the reason they were rejected."""
    requests, accounts = _inputs(spark, folder)
    return settlement.validate_requests(requests, accounts)[1]


def account_balances_after_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance of every account after settlement."""
    settled, _, accounts = settled_transfers(spark, folder)
    return settlement.closing_balances(settled, accounts)


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement of every account after settlement: each debit, credit and refund with the balance after it."""
    settled, _, accounts = settled_transfers(spark, folder)
    return settlement.statements(settled, accounts)


def transfer_outbox_events(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox events emitted by settlement, one per state change."""
    return settlement.outbox_events(settle_transfers(spark, folder))


def publish_events(spark: SparkSession, events: DataFrame, out: str, as_of) -> DataFrame:
    """Write the NEW events that were not published before to the sink under ``out`` and return them.

    The sink is a kept table that also tells what was published. So an event is written and
    marked in one step, and a run that stops before it leaves nothing to publish twice.
    """
    keys = ["aggregate_id", "event_type"]
    sink = KeptTables(spark, out).change()
    fresh = events.filter(F.col("status") == "NEW")
    published = sink.read("events")
    if published is not None:
        # Well-compressed files make the published events look small to the planner. Sorting keeps them off Spark's driver.
        fresh = fresh.join(published.select(*keys).hint("merge"), keys, "left_anti")
    written = sink.append("events", fresh.select(*keys, "payload", F.lit("PUBLISHED").alias("status"), F.lit(as_of).cast("timestamp").alias("published_at")))
    sink.commit()
    return written.select(*keys, "status", "published_at")


def publish_outbox(spark: SparkSession, folder: str, as_of=None, out: str | None = None) -> DataFrame:
    """Publish the settlement's NEW outbox events once, stamped ``as_of``.

    ``as_of`` defaults to the latest request time, so reruns agree.
    """
    events = transfer_outbox_events(spark, folder)
    if as_of is None:
        as_of = read_table(spark, folder, "transfer_requests").agg(F.max("requested_at")).first()[0]
    return publish_events(spark, events, out or scratch_path(spark, "outbox"), as_of)
