import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tomeflow.operators import settlement
from tomeflow.plans import ledger


def _brute(requests, accounts):
    balance = {a["account_id"]: a["balance"] for a in accounts}
    seen, valid = set(), []
    for r in sorted(requests, key=lambda r: r["transfer_id"]):
        if r["transfer_id"] in seen:
            continue
        seen.add(r["transfer_id"])
        if r["amount"] is None or r["amount"] <= 0 or r["from_account_id"] == r["to_account_id"]:
            continue
        if r["from_account_id"] not in balance:
            continue
        valid.append(r)
    running = dict(balance)
    status = {}
    for r in valid:
        if running[r["from_account_id"]] >= r["amount"]:
            running[r["from_account_id"]] -= r["amount"]
            status[r["transfer_id"]] = "COMPLETED" if r["to_account_id"] in balance else "COMPENSATED"
        else:
            status[r["transfer_id"]] = "PENDING"
    return status


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_settlement_matches_sequential_fold(spark, request, which):
    folder = request.getfixturevalue(which)
    requests = spark.read.parquet(f"{folder}/transfer_requests.parquet").collect()
    accounts = spark.read.parquet(f"{folder}/bank_accounts.parquet").collect()
    want = _brute(requests, accounts)
    got = {r["transfer_id"]: r["status"] for r in ledger.settle_transfers(spark, folder).collect()}
    assert got == want
    assert {"PENDING", "COMPLETED"} <= set(got.values())


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_money_is_conserved_and_never_negative(spark, request, which):
    folder = request.getfixturevalue(which)
    bal = ledger.account_balances_after_settlement(spark, folder)
    row = bal.agg(F.sum("opening_balance").alias("o"), F.sum("closing_balance").alias("c"),
                  F.min("closing_balance").alias("m")).first()
    assert row["o"] == row["c"] and row["m"] >= 0


def test_refused_debit_lets_later_smaller_one_pass(spark):
    accounts = spark.createDataFrame([(1, "a", Decimal("100.00")), (2, "b", Decimal("0.00"))],
                                     "account_id bigint, owner_name string, balance decimal(12,2)")
    requests = spark.createDataFrame(
        [(1, 1, 2, Decimal("80.00")), (2, 1, 2, Decimal("50.00")), (3, 1, 2, Decimal("20.00")),
         (4, 1, 9, Decimal("1.00")), (5, 2, 1, Decimal("5.00"))],
        "transfer_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(12,2)")
    from tomeflow.operators import settlement as st

    valid, _ = st.validate_requests(requests, accounts)
    got = {r["transfer_id"]: r["status"] for r in st.settle(valid, accounts).collect()}
    assert got == {1: "COMPLETED", 2: "PENDING", 3: "COMPLETED", 4: "PENDING", 5: "PENDING"}
    events = st.outbox_events(st.settle(valid, accounts))
    assert events.filter("aggregate_id = 1").count() == 3


def test_rejected_requests_have_reasons(spark, odd):
    rejected = ledger.rejected_transfers(spark, odd)
    reasons = {r["reject_reason"] for r in rejected.collect()}
    assert reasons <= {"AMOUNT_MISSING", "AMOUNT_NOT_POSITIVE", "SAME_ACCOUNT", "UNKNOWN_SENDER"} and reasons
    valid = ledger.settle_transfers(spark, odd).count()
    distinct = spark.read.parquet(f"{odd}/transfer_requests.parquet").select("transfer_id").distinct().count()
    assert valid + rejected.count() == distinct


def test_balances_and_events_match_brute_force(spark, odd):
    requests = spark.read.parquet(f"{odd}/transfer_requests.parquet").collect()
    accounts = spark.read.parquet(f"{odd}/bank_accounts.parquet").collect()
    status = _brute(requests, accounts)
    by_id = {r["transfer_id"]: r for r in requests}
    closing = {a["account_id"]: a["balance"] for a in accounts}
    events = {}
    for tid, st in status.items():
        r = by_id[tid]
        kinds = ["TransferRequested"] + (["MoneyDebited"] if st != "PENDING" else [])
        kinds += ["MoneyCredited"] if st == "COMPLETED" else ["MoneyRefunded"] if st == "COMPENSATED" else []
        events[tid] = sorted(kinds)
        if st == "COMPLETED":
            closing[r["from_account_id"]] -= r["amount"]
            closing[r["to_account_id"]] += r["amount"]
    got = {r["account_id"]: r["closing_balance"] for r in ledger.account_balances_after_settlement(spark, odd).collect()}
    assert got == closing
    got_events = {}
    for r in ledger.transfer_outbox_events(spark, odd).collect():
        got_events.setdefault(r["aggregate_id"], []).append(r["event_type"])
    assert {k: sorted(v) for k, v in got_events.items()} == events


@pytest.mark.parametrize("listed_rows", [0, 40])
def test_debits_of_large_senders_match_a_sequential_run(spark, listed_rows):
    draw = random.Random(7)
    opening = {1: 1_000_000, 2: 12_345, 3: 0, 4: 7, 5: 2**40}
    requests = [(i, draw.choice([1, 1, 1, 2, 3, 4, 5]), draw.choice([1, 5, 30, 700, 20_000, 400_000, 2**39])) for i in range(900)]
    accounts = spark.createDataFrame([(a, "x", Decimal(b) / 100) for a, b in opening.items()], "account_id bigint, owner_name string, balance decimal(20,2)")
    valid = spark.createDataFrame([(i, a, 9, Decimal(c) / 100) for i, a, c in requests], "transfer_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(20,2)")
    left, expected = dict(opening), {}
    for i, sender, cents in requests:
        expected[i] = left[sender] >= cents
        left[sender] -= cents * expected[i]
    found = settlement.guarded_debits(valid, accounts, listed_rows).collect()
    assert len(found) == len(requests) and {r.transfer_id: r.debited for r in found} == expected


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_statements_add_up_to_the_closing_balances(spark, request, which):
    folder = request.getfixturevalue(which)
    accounts = {r.account_id: r for r in ledger.account_balances_after_settlement(spark, folder).collect()}
    status = {r.transfer_id: r for r in ledger.settle_transfers(spark, folder).collect()}
    expected = []
    for r in status.values():
        if r.status != "PENDING":
            expected.append((r.from_account_id, 0, r.transfer_id, "DEBIT", -r.amount))
            expected.append((r.to_account_id, 1, r.transfer_id, "CREDIT", r.amount) if r.status == "COMPLETED" else (r.from_account_id, 1, r.transfer_id, "REFUND", r.amount))
    rows, account = [], None
    for number, phase, transfer, movement, amount in sorted(expected):
        if number != account:
            account, position, balance = number, 0, accounts[number].opening_balance
        position, balance = position + 1, balance + amount
        rows.append((number, position, transfer, movement, amount, balance))
        assert balance >= 0
    assert sorted(map(tuple, ledger.account_statements(spark, folder).collect())) == rows
    assert all(accounts[a].closing_balance == b for a, b in {r[0]: r[5] for r in rows}.items())


@pytest.fixture(scope="module")
def many_accounts(spark, tmp_path_factory):
    """200,000 accounts whose file is small, and a few transfers between them."""
    folder = str(tmp_path_factory.mktemp("many-accounts"))
    spark.range(200_000).selectExpr("id AS account_id", "'x' AS owner_name", "CAST(10 AS decimal(12,2)) AS balance", "timestamp'2025-01-01' AS created_at").write.parquet(f"{folder}/bank_accounts.parquet")
    spark.range(100).selectExpr("id AS transfer_id", "id % 40 AS from_account_id", "id + 199950 AS to_account_id", "CAST(4 AS decimal(12,2)) AS amount", "timestamp'2025-01-02' AS requested_at").write.parquet(f"{folder}/transfer_requests.parquet")
    return folder


@pytest.mark.parametrize("job,rows", [("settle_transfers", 100), ("transfer_outbox_events", 260), ("publish_outbox", 260), ("account_balances_after_settlement", 200_000)])
def test_accounts_are_not_broadcast(spark, many_accounts, job, rows):
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4m")  # Broadcasting all accounts takes more and fails.
    try:
        assert len(getattr(ledger, job)(spark, many_accounts).collect()) == rows
    finally:
        spark.conf.set(limit, before)


def test_statements_join_all_accounts_by_sorting(spark, many_accounts, capsys):
    ledger.account_statements(spark, many_accounts).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin [account_id" in joins[0]


def test_published_events_are_not_broadcast(spark, tmp_path):
    events = spark.range(200_000).selectExpr("id AS aggregate_id", "'MoneyDebited' AS event_type", "'{}' AS payload", "'NEW' AS status")
    assert ledger.publish_events(spark, events, str(tmp_path), "2025-01-01 00:00:00").count() == 200_000
    more = events.unionByName(events.limit(10).withColumn("event_type", F.lit("MoneyCredited")))
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4m")  # Broadcasting all published events takes more and fails.
    try:
        assert ledger.publish_events(spark, more, str(tmp_path), "2025-01-02 00:00:00").count() == 10
    finally:
        spark.conf.set(limit, before)
