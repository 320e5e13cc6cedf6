"""Status history, conversions, identities and baskets against plain-Python versions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.oracle import assert_same
from tomeflow.plans import changes, connections, order_history


@pytest.fixture(scope="module")
def log_lines(spark, odd):
    return changes.typed_order_changes(changes.order_change_lines(spark, odd)).collect()


def clean(status):
    return None if status is None else status.strip(" ").upper()


def test_daily_statuses_equal_a_replay(spark, odd, log_lines):
    captured = sorted(log_lines, key=lambda r: r.captured_at)
    day, last = captured[0].captured_at.date(), captured[-1].captured_at.date()
    statuses = {clean(r.new_order_status) for r in captured if r.operation != "DELETE"}
    state, expected, at = {}, {}, 0
    while day <= last:
        while at < len(captured) and captured[at].captured_at.date() <= day:
            r = captured[at]
            order = r.old_order_id if r.operation == "DELETE" else r.new_order_id
            if order is not None and (r.lsn_key, r.data) > state.get(order, ((-1, ""), None, None))[0]:
                state[order] = ((r.lsn_key, r.data), r.operation == "DELETE", clean(r.new_order_status))
            at += 1
        counts = Counter(status for _, gone, status in state.values() if not gone)
        expected.update({(day, status): counts[status] for status in statuses})
        day += timedelta(days=1)
    found = order_history.daily_order_status_counts(spark, odd).collect()
    assert len(found) == len(expected) and {(r.day, r.order_status): r.orders for r in found} == expected


def test_conversion_equals_a_plain_count(spark, odd, log_lines):
    channel = {r.order_id: (r.channel or "unknown").strip(" ").lower() for r in spark.read.parquet(f"{odd}/book_orders.parquet").collect()}
    events = defaultdict(list)
    for r in log_lines:
        if r.operation != "DELETE" and r.new_order_id is not None and r.new_updated_at is not None:
            events[r.new_order_id].append((r.new_updated_at, clean(r.new_order_status)))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for order, seen in events.items():
        starts = [t for t, status in seen if status == "NEW"]
        if starts:
            counts = expected[channel.get(order, "unknown")]
            counts[0] += 1
            paid = [t for t, status in seen if status == "PAID" and t >= min(starts)]
            for i, days in enumerate((1, 3, 7), 1):
                counts[i] += bool(paid) and min(paid) - min(starts) <= timedelta(days=days)
    share = lambda n, total: (Decimal(100 * n) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
    found = {r.channel: list(r)[1:] for r in order_history.channel_conversion(spark, odd).collect()}
    assert found == {c: [*n, *[share(x, n[0]) for x in n[1:]]] for c, n in expected.items()} and len(found) > 2


def test_identities_join_chains_of_addresses(spark, tmp_path):
    draw = random.Random(3)
    # A chain of 60 customers, an address that 50 share, and random pairs. All addresses are invented.
    rows = [(i, f"c{i // 2}@example.org") for i in range(60)] + [(i, f" C{(i + 1) // 2}@example.org ") for i in range(60)]
    rows += [(i, "shared@example.org") for i in range(100, 150)] + [(i, draw.choice([None, " ", f"r{draw.randrange(80)}@example.org"])) for i in range(200, 300)]
    spark.createDataFrame(rows[::2], "customer_id long, email string").write.parquet(str(tmp_path / "shoppers.parquet"))
    spark.createDataFrame(rows[1::2], "customer_id long, email string").write.parquet(str(tmp_path / "shopper_updates.parquet"))
    person = {c: c for c, _ in rows}
    for _ in rows:
        lowest = {}
        for c, email in rows:
            if email and email.strip():
                key = email.strip().lower()
                lowest[key] = min(lowest.get(key, c), person[c])
        new = {c: min([person[c], *[lowest[e.strip().lower()] for k, e in rows if k == c and e and e.strip()]]) for c in person}
        if new == person:
            break
        person = new
    sizes = Counter(person.values())
    found = connections.resolve_customer_identities(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(c, p, sizes[p]) for c, p in person.items()} and len(found) == len(person)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_books_bought_together_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(connections.books_bought_together(spark, folder), folder, connections.BOOKS_BOUGHT_TOGETHER_SQL)


def test_pairs_of_a_very_large_order(spark):
    draw = random.Random(4)
    orders = {1: set(range(130)), **{i: set(draw.sample(range(150), draw.randrange(1, 6))) for i in range(2, 40)}}
    held = spark.createDataFrame([(o, b) for o, books in orders.items() for b in books], "order_id long, book_id long")
    expected = Counter((a, b) for books in orders.values() for a in books for b in books if a < b)
    assert {(r.book_a, r.book_b): r.orders_together for r in connections.pair_books(held, block=20).collect()} == expected


def test_lost_changes_equal_a_replay(spark, odd, log_lines):
    fields = ("customer_id", "order_status", "amount", "created_at", "updated_at")
    orders = defaultdict(list)
    for r in log_lines:
        order = r.old_order_id if r.operation == "DELETE" else r.new_order_id
        if order is not None:
            orders[order].append(r)
    expected = {}
    for order, seen in orders.items():
        seen.sort(key=lambda r: (r.lsn_key, r.data))
        lost, before = [], None
        for r in seen:
            if before is None or before.operation == "DELETE":
                bad = r.operation != "INSERT"
            elif r.operation == "INSERT":
                bad = True
            else:
                bad = r.old_order_id is not None and any(r[f"old_{f}"] != before[f"new_{f}"] for f in fields)
            lost += [r.lsn] if bad else []
            before = r
        expected[order] = (len(seen), len(lost), lost[0] if lost else None)
    found = {r.order_id: tuple(r)[1:] for r in order_history.find_lost_changes(spark, odd).collect()}
    assert found == expected


def test_merged_records_take_the_latest_values(spark, odd, tmp_path):
    persons = {r.customer_id: r for r in connections.resolve_customer_identities(spark, odd).collect()}
    case = {"full_name": str, "email": str.lower, "country": str.upper, "city": str, "segment": str.upper}
    best = defaultdict(dict)
    shoppers, updates = (spark.read.parquet(f"{odd}/{t}.parquet").collect() for t in ("shoppers", "shopper_updates"))
    for rank, rows in enumerate((shoppers, updates)):
        for r in rows:
            for column, change in case.items():
                value = change((r[column] or "").strip(" "))
                if value and not (rank and r.is_deleted):
                    age = ((r.updated_at or r.extracted_at) if rank else r.updated_at, rank, r.update_id if rank else r.customer_id)
                    held = best[persons[r.customer_id].person_id]
                    held[column] = max(held.get(column, (age, value)), (age, value))
    orders = Counter(persons[r.customer_id].person_id for r in spark.read.parquet(f"{odd}/book_orders.parquet").collect() if r.customer_id in persons)
    expected = {(p.person_id, *[best[p.person_id].get(c, (None, None))[1] for c in case], p.customers, orders[p.person_id]) for p in persons.values()}
    assert {tuple(r) for r in connections.merge_customer_records(spark, odd, str(tmp_path)).collect()} == expected
