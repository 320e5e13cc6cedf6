import pytest
from pyspark.sql import functions as F

from tomeflow.plans import changes as ch

from .oracle import assert_same

CASES = [
    (ch.parse_change_text, ch.PARSE_CHANGE_TEXT_SQL),
    (ch.commit_cdc_offsets, ch.COMMIT_CDC_OFFSETS_SQL),
    (ch.changes_since_offset, ch.CHANGES_SINCE_OFFSET_SQL),
    (ch.apply_retention, ch.APPLY_RETENTION_SQL),
    (ch.apply_order_changes_to_silver, ch.APPLY_ORDER_CHANGES_TO_SILVER_SQL),
    (ch.decode_customer_messages, ch.DECODE_CUSTOMER_MESSAGES_SQL),
    (ch.apply_customer_messages_to_silver, ch.APPLY_CUSTOMER_MESSAGES_TO_SILVER_SQL),
    (ch.capture_snapshot_changes, ch.CAPTURE_SNAPSHOT_CHANGES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_bronze_once_and_idempotent(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    path = str(tmp_path / "bronze")
    first = ch.change_log_to_bronze(spark, folder, path)
    assert_same(first, folder, ch.CHANGE_LOG_TO_BRONZE_SQL)
    again = ch.change_log_to_bronze(spark, folder, path)
    assert again.count() == first.count()
    offsets = spark.read.parquet(path + "_offsets")
    assert sorted(offsets.collect()) == sorted(ch.commit_cdc_offsets(spark, folder).collect())


def test_changes_since_stored_position(spark, odd):
    full = ch.changes_since_offset(spark, odd)
    keyed = full.withColumn("k", ch.lsn_key("lsn"))
    mid = keyed.orderBy("k").collect()[keyed.count() // 2]
    got = ch.changes_since_offset(spark, odd, {mid["slot_name"]: mid["lsn"]})
    assert got.count() == keyed.filter(F.col("k") > mid["k"]).count() > 0


def test_parse_handles_quotes_colons_and_sections(spark):
    # Made-up change lines with tricky quoting for this test.
    rows = [
        ("s", "0/A", 1, "table shop.orders_source: UPDATE: old-key: order_id[bigint]:7 order_status[text]:'it''s: new-tuple: x' "
         "new-tuple: order_id[bigint]:7 customer_id[bigint]:3 order_status[text]:'PAID' amount[numeric]:null "
         "created_at[timestamp with time zone]:'2024-01-01 10:00:00+02' updated_at[timestamp with time zone]:'2024-01-02 00:00:00+00'",
         None),
        ("s", "0/B", 1, "table shop.orders_source: DELETE: order_id[bigint]:8 customer_id[bigint]:4 order_status[text]:'NEW' "
         "amount[numeric]:1.50 created_at[timestamp with time zone]:'2024-01-01 00:00:00+00' "
         "updated_at[timestamp with time zone]:'2024-01-01 00:00:00+00'", None),
    ]
    df = spark.createDataFrame(rows, "slot_name string, lsn string, xid bigint, data string, captured_at timestamp")
    typed = ch.typed_order_changes(ch.cdc.classify_changes(df, ch.ORDERS_TABLE)).orderBy("lsn").collect()
    assert typed[0]["old_order_status"] == "it's: new-tuple: x"
    assert typed[0]["new_order_status"] == "PAID" and typed[0]["new_amount"] is None
    assert str(typed[0]["new_created_at"]) == "2024-01-01 08:00:00"
    assert typed[1]["operation"] == "DELETE" and typed[1]["old_order_id"] == 8 and typed[1]["new_order_id"] is None


def test_silver_merge_is_idempotent_and_ignores_stale(spark, sf01):
    lines = ch.order_change_lines(spark, sf01)
    events = ch.order_change_events(lines)
    once = ch.merge_order_changes(None, events)
    twice = ch.merge_order_changes(once, events)
    assert sorted(once.collect()) == sorted(twice.collect())
    # Apply in two halves by capture time, the older half last: same result.
    cut = lines.agg(F.percentile_approx("captured_at", 0.5)).first()[0]
    late = ch.order_change_events(lines.filter(F.col("captured_at") > cut))
    early = ch.order_change_events(lines.filter(F.col("captured_at") <= cut))
    stepwise = ch.merge_order_changes(ch.merge_order_changes(None, late), early)
    assert sorted(stepwise.collect()) == sorted(once.collect())


def test_same_delete_read_twice_keeps_first_capture(spark):
    # Made-up change lines for this test: one order inserted, then deleted; the delete is read twice.
    rows = [
        ("s", "0/10", 1, "table shop.orders_source: INSERT: order_id[bigint]:5 customer_id[bigint]:1 "
         "order_status[text]:'NEW' amount[numeric]:1.00 created_at[timestamp with time zone]:'2024-01-01 00:00:00+00' "
         "updated_at[timestamp with time zone]:'2024-01-01 00:00:00+00'", "2024-01-01 00:00:01"),
        ("s", "0/20", 2, "table shop.orders_source: DELETE: order_id[bigint]:5 customer_id[bigint]:1 "
         "order_status[text]:'NEW' amount[numeric]:1.00 created_at[timestamp with time zone]:'2024-01-01 00:00:00+00' "
         "updated_at[timestamp with time zone]:'2024-01-01 00:00:00+00'", "2024-01-02 00:00:00"),
    ]
    cols = "slot_name string, lsn string, xid bigint, data string, captured_at string"
    log = spark.createDataFrame(rows, cols).withColumn("captured_at", F.to_timestamp("captured_at"))
    reread = log.filter("xid = 2").withColumn("captured_at", F.to_timestamp(F.lit("2024-01-02 00:10:00")))
    lines = lambda df: ch.cdc.classify_changes(df, ch.ORDERS_TABLE)
    first = ch.merge_order_changes(None, ch.order_change_events(lines(log)))
    later = ch.merge_order_changes(first, ch.order_change_events(lines(reread)))
    other_order = ch.merge_order_changes(ch.merge_order_changes(None, ch.order_change_events(lines(reread))),
                                         ch.order_change_events(lines(log)))
    for df in (later, other_order):
        row = df.collect()[0]
        assert row["is_deleted"] and str(row["deleted_at"]) == "2024-01-02 00:00:00"


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_unreadable_messages_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ch.unreadable_customer_messages(spark, folder), folder, ch.UNREADABLE_CUSTOMER_MESSAGES_SQL)


def test_status_transitions_match_python(spark, odd):
    events = ch.order_change_events(ch.order_change_lines(spark, odd)).filter("NOT is_deleted").collect()
    by_order = {}
    for e in events:
        by_order.setdefault(e["order_id"], []).append(e)
    want = {}
    for rows in by_order.values():
        rows.sort(key=lambda r: r["lsn_key"])
        for prev, cur in zip(rows, rows[1:]):
            if cur["order_status"] != prev["order_status"]:
                key = (cur["updated_at"].replace(day=1).date() if cur["updated_at"] else None,
                       prev["order_status"], cur["order_status"])
                want[key] = want.get(key, 0) + 1
    got = {(r["month"], r["from_status"], r["to_status"]): r["transitions"]
           for r in ch.order_status_transitions(spark, odd).collect()}
    assert got == want and got
