"""Bulk settlement of money transfers.

States: a valid request starts PENDING; a debit that the sender's balance
covers makes it DEBITED; a debited transfer to a known recipient becomes
COMPLETED, to an unknown one COMPENSATED (refunded). Money is handled in
integer cents.

Guarded debits are sequential per sender: transfers are tried in
transfer-id order against the running balance and a refused transfer uses
nothing, so a later, smaller one may still pass. A running sum alone gets
this wrong. Three ways share the work:

1. senders whose balance covers the sum of all their requests: every
   transfer is debited (one aggregate, no ordering needed);
2. other senders with few transfers: their list is folded in one expression;
3. other senders with many: rounds of running sums, each of which may be
   split over many tasks. With a balance from 2**k to below 2**(k+1), every
   amount below 2**k passes until the balance falls below 2**k. A larger
   amount passes only if it fits, and then the balance falls below 2**k as
   well. One running sum finds that point, everything before it is decided,
   and the next round starts behind it. So there are at most as many rounds
   as the balance has binary digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import keyed_scan

#: Transfers of a sender that are folded as one list.
LISTED_ROWS = 500


def to_cents(c) -> Column:
    return (F.col(c) * 100).cast("long") if isinstance(c, str) else (c * 100).cast("long")


def _joined_accounts(accounts: DataFrame, *columns: Column) -> DataFrame:
    """Columns of the accounts as one side of a join.

    There are as many accounts as customers, and well-compressed files make them look small
    to the planner. So both sides are sorted, and the accounts never pass through the driver.
    """
    return accounts.select(*columns).hint("merge")


def validate_requests(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, rejected requests with a reason). Repeated transfer ids count once."""
    unique = requests.dropDuplicates(["transfer_id"])
    senders = _joined_accounts(accounts, F.col("account_id").alias("_sender"))
    checked = unique.join(senders, F.col("from_account_id") == F.col("_sender"), "left")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("AMOUNT_MISSING"))
        .when(F.col("amount") <= 0, F.lit("AMOUNT_NOT_POSITIVE"))
        .when(F.col("from_account_id") == F.col("to_account_id"), F.lit("SAME_ACCOUNT"))
        .when(F.col("_sender").isNull(), F.lit("UNKNOWN_SENDER"))
    )
    marked = checked.withColumn("reject_reason", reason).drop("_sender")
    return marked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), marked.filter(
        F.col("reject_reason").isNotNull()
    )


def _fold_debits(tail: DataFrame) -> DataFrame:
    """Guarded debits of senders with few rows: (sender, left, transfer_id, cents)."""
    listed = tail.groupBy("sender").agg(F.first("left").alias("left"), F.array_sort(F.collect_list(F.struct("transfer_id", "cents"))).alias("moves"))

    def attempt(state: Column, move: Column) -> Column:
        passes = state["left"] >= move["cents"]
        return F.struct(F.when(passes, state["left"] - move["cents"]).otherwise(state["left"]).alias("left"),
                        F.concat(state["passed"], F.array(passes)).alias("passed"))

    start = F.struct(F.col("left"), F.array().cast("array<boolean>").alias("passed"))
    passed = F.aggregate("moves", start, attempt, lambda state: state["passed"])
    moves = listed.select(F.explode(F.arrays_zip("moves", passed.alias("passed"))).alias("m"))
    return moves.select("m.moves.transfer_id", F.col("m.passed").alias("debited"))


def _scan_debits(tail: DataFrame) -> DataFrame:
    """Guarded debits of senders with any number of rows: (sender, left, transfer_id, cents)."""
    decided = None
    while not tail.isEmpty():
        power = F.expr("shiftleft(1L, length(bin(`left`)) - 1)")
        small = F.col("cents") < power
        scanned = keyed_scan(tail.withColumn("small", F.when(small, F.col("cents")).otherwise(0)), "sender", ["transfer_id"], sums={"taken": "small"})
        rest = F.col("left") - F.col("taken")
        # A small amount is part of its own running sum, a large one isn't.
        ends = F.when(small, rest < power).otherwise(F.col("cents") <= rest)
        scanned = scanned.withColumns({"ends": ends, "after": F.when(small, rest).otherwise(rest - F.col("cents")), "passes": small}).checkpoint()
        points = scanned.filter("ends").groupBy("sender").agg(F.min(F.struct("transfer_id", "after")).alias("point"))
        placed = scanned.join(points, "sender", "left")
        at = F.col("point.transfer_id")
        done = placed.filter(at.isNull() | (F.col("transfer_id") <= at)).select("transfer_id", (F.col("passes") | F.coalesce(F.col("transfer_id") == at, F.lit(False))).alias("debited"))
        decided = done if decided is None else decided.unionByName(done)
        tail = placed.filter(F.col("transfer_id") > at).select("sender", F.col("point.after").alias("left"), "transfer_id", "cents").checkpoint()
    return decided


def guarded_debits(valid: DataFrame, accounts: DataFrame, listed_rows: int = LISTED_ROWS) -> DataFrame:
    """``transfer_id`` and ``debited`` for every valid request (see the module notes).

    Senders with up to ``listed_rows`` transfers are folded as a list.
    """
    balances = _joined_accounts(accounts, F.col("account_id").alias("sender"), to_cents("balance").alias("left"))
    requests = valid.select("transfer_id", F.col("from_account_id").alias("sender"), to_cents("amount").alias("cents"))
    totals = requests.groupBy("sender").agg(F.sum("cents").alias("total"), F.count(F.lit(1)).alias("n")).join(balances, "sender")
    joined = requests.join(totals, "sender").checkpoint()
    short = joined.filter("total > left").select("sender", "left", "transfer_id", "cents", "n")
    covered = joined.filter("total <= left").select("transfer_id", F.lit(True).alias("debited"))
    debits = covered.unionByName(_fold_debits(short.filter(F.col("n") <= listed_rows)))
    scanned = _scan_debits(short.filter(F.col("n") > listed_rows).drop("n"))
    return debits if scanned is None else debits.unionByName(scanned)


def settle(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final status of every valid request: PENDING, COMPLETED or COMPENSATED."""
    debits = guarded_debits(valid, accounts)
    recipients = _joined_accounts(accounts, F.col("account_id").alias("_recipient"))
    joined = valid.join(debits, "transfer_id").join(
        recipients, F.col("to_account_id") == F.col("_recipient"), "left"
    )
    status = (
        F.when(~F.col("debited"), F.lit("PENDING"))
        .when(F.col("_recipient").isNotNull(), F.lit("COMPLETED"))
        .otherwise(F.lit("COMPENSATED"))
    )
    return joined.select("transfer_id", "from_account_id", "to_account_id", "amount", status.alias("status"))


def statements(settled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every movement of every account in order, with the balance after it.

    Debits come first, as they were made on opening balances, then credits and refunds. An
    account may have any number of movements.
    """
    moved = settled.filter(F.col("status") != "PENDING")
    completed = F.col("status") == "COMPLETED"
    sides = F.array(
        F.struct(F.lit(0).alias("phase"), F.col("from_account_id").alias("account_id"), F.lit("DEBIT").alias("movement"), (-F.col("amount")).alias("amount")),
        F.struct(F.lit(1).alias("phase"), F.when(completed, F.col("to_account_id")).otherwise(F.col("from_account_id")).alias("account_id"),
                 F.when(completed, F.lit("CREDIT")).otherwise(F.lit("REFUND")).alias("movement"), F.col("amount").alias("amount")))
    movements = moved.select("transfer_id", F.explode(sides).alias("m")).select("transfer_id", "m.*")
    scanned = keyed_scan(movements, "account_id", ["phase", "transfer_id"], sums={"moved": "amount"}, row_number="position")
    opened = scanned.join(_joined_accounts(accounts, F.col("account_id"), F.col("balance")), "account_id")
    return opened.select("account_id", F.col("position").cast("long").alias("position"), "transfer_id", "movement", F.col("amount").cast("decimal(12,2)").alias("amount"),
                         (F.col("balance") + F.col("moved")).cast("decimal(38,2)").alias("balance_after"))


def closing_balances(settled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance minus completed amounts sent plus completed amounts received."""
    done = settled.filter(F.col("status") == "COMPLETED")
    sent = done.groupBy(F.col("from_account_id").alias("account_id")).agg(F.sum("amount").alias("_out"))
    got = done.groupBy(F.col("to_account_id").alias("account_id")).agg(F.sum("amount").alias("_in"))
    out = accounts.select("account_id", F.col("balance").alias("opening_balance")).join(sent, "account_id", "left").join(
        got, "account_id", "left"
    )
    closing = F.col("opening_balance") - F.coalesce("_out", F.lit(0)) + F.coalesce("_in", F.lit(0))
    return out.select("account_id", "opening_balance", closing.cast("decimal(38,2)").alias("closing_balance"))


REFUND_REASON = "RECIPIENT_ACCOUNT_NOT_FOUND"


def outbox_events(settled: DataFrame) -> DataFrame:
    """One NEW outbox event per state change of each settled transfer."""
    payload_fields = [
        F.col("transfer_id").alias("transferId"),
        F.col("from_account_id").alias("fromAccountId"),
        F.col("to_account_id").alias("toAccountId"),
        F.col("amount").alias("amount"),
    ]
    base = F.to_json(F.struct(*payload_fields), {"ignoreNullFields": "false"})
    refund = F.to_json(F.struct(*payload_fields, F.lit(REFUND_REASON).alias("reason")), {"ignoreNullFields": "false"})
    status = F.col("status")
    events = F.array(
        F.struct(F.lit("TransferRequested").alias("event_type"), base.alias("payload"), F.lit(True).alias("emit")),
        F.struct(F.lit("MoneyDebited").alias("event_type"), base.alias("payload"),
                 (status != "PENDING").alias("emit")),
        F.struct(F.lit("MoneyCredited").alias("event_type"), base.alias("payload"),
                 (status == "COMPLETED").alias("emit")),
        F.struct(F.lit("MoneyRefunded").alias("event_type"), refund.alias("payload"),
                 (status == "COMPENSATED").alias("emit")),
    )
    return settled.select(F.col("transfer_id").alias("aggregate_id"), F.explode(events).alias("e")).filter(
        "e.emit"
    ).select("aggregate_id", "e.event_type", "e.payload", F.lit("NEW").alias("status"))
