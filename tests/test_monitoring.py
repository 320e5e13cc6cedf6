import pytest

from tomeflow.plans import monitoring as mon

from .oracle import assert_same


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_run_metrics_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(mon.run_metrics(spark, folder), folder, mon.RUN_METRICS_SQL)


def test_observed_load_counts(spark, odd, tmp_path):
    from tomeflow.plans.quality_checks import flag_order_lines

    flagged = flag_order_lines(spark, odd).dropDuplicates(["order_item_id"])
    m = mon.load_with_metrics(flagged, str(tmp_path / "good"), "order_lines_to_silver")
    assert m["rows_read"] == m["rows_written"] + m["rows_failed"]
    assert m["status"] == "PARTIAL"


def test_health_report_shape(spark, odd):
    rows = {r["feed"]: r for r in mon.load_health_report(spark, odd).collect()}
    assert len(rows) == 2
    for r in rows.values():
        assert r["raw_rows"] >= r["bronze_rows"] >= r["silver_keys"] > 0
        assert r["duplicate_rows"] >= 0
