"""Streams over a landing folder, stopped and restarted, equal the batch jobs."""

import os

import pytest
from tomeflow.plans import export_reports
from tomeflow.streaming import exports as stream_exports


def _land(spark, table, arrival, root, parts=3):
    """Cut a table into arrival-ordered files; return them in order."""
    src = os.path.join(root, "slices")
    table.repartitionByRange(parts, arrival).sortWithinPartitions(arrival).write.parquet(src)
    return sorted(os.path.join(src, n) for n in os.listdir(src) if n.startswith("part-") and n.endswith(".parquet"))


def _deliver(spark, files, watched):
    for f in files:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(watched)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_export_stream_updates_old_days(spark, odd, tmp_path):
    files = _land(spark, spark.read.parquet(f"{odd}/order_exports.parquet"), "exported_at", str(tmp_path))
    watched, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _deliver(spark, files[:2], watched)
    stream_exports.stream_daily_channel_sales(spark, watched, state)
    _deliver(spark, files[2:], watched)
    got = stream_exports.stream_daily_channel_sales(spark, watched, state)
    assert _rows(got) == _rows(export_reports.export_daily_channel_sales(spark, odd))


def _fail_once(monkeypatch, module, name):
    """Make the first call of a function fail, as if the run was stopped there."""
    real, calls = getattr(module, name), []

    def function(*args, **kwargs):
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, function)


def test_export_stream_stopped_after_state(spark, odd, tmp_path, monkeypatch):
    files = _land(spark, spark.read.parquet(f"{odd}/order_exports.parquet"), "exported_at", str(tmp_path))
    watched, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _deliver(spark, files[:2], watched)
    stream_exports.stream_daily_channel_sales(spark, watched, state)
    _deliver(spark, files[2:], watched)
    _fail_once(monkeypatch, stream_exports, "daily_channel_sales")
    with pytest.raises(Exception, match="stopped for the test"):
        stream_exports.stream_daily_channel_sales(spark, watched, state)
    got = stream_exports.stream_daily_channel_sales(spark, watched, state)
    assert _rows(got) == _rows(export_reports.export_daily_channel_sales(spark, odd))
