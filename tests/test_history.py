"""Run ledger, dataset versions and check history on made-up events."""

from datetime import datetime, timedelta, timezone

from saleswright.operators import history
from saleswright.schemas import RUN_EVENT_SCHEMA, VERSION_ARRIVAL_SCHEMA

T = datetime(2011, 5, 1, 2, 0, tzinfo=timezone.utc)


def _events(spark):
    rows = [
        ("r1", 1, T, "RUNNING", "h1", "a.csv", None, None, None, None, None),
        ("r1", 1, T, "RUNNING", "h1", "a.csv", None, None, None, None, None),
        ("r1", 2, T + timedelta(minutes=3), "SUCCESS", "h1", "a.csv", 10, 8, 1, 1, None),
        ("r2", 1, T + timedelta(days=1), "RUNNING", "h2", "b.csv", None, None, None, None, None),
        ("r3", 1, T + timedelta(days=2), "RUNNING", "h2", "b.csv", None, None, None, None, None),
        ("r3", 2, T + timedelta(days=2, minutes=1), "FAILED", "h2", "b.csv", None, None, None, None, "boom\ntrace"),
    ]
    return spark.createDataFrame(rows, RUN_EVENT_SCHEMA)


def test_run_ledger(spark):
    got = {r["run_id"]: r for r in history.run_ledger(_events(spark)).collect()}
    assert got["r1"]["status"] == "SUCCESS" and got["r1"]["raw_rows"] == 10
    assert got["r1"]["completed_at"] is not None
    assert got["r2"]["status"] == "RUNNING" and got["r2"]["completed_at"] is None
    assert got["r3"]["status"] == "FAILED" and got["r3"]["error_message"] == "boom\ntrace"
    assert got["r3"]["raw_rows"] is None


def test_version_upsert(spark):
    rows = [
        ("h1", "archive/x/a.csv", 100, T + timedelta(days=3)),
        ("h1", "archive/x/a_copy.csv", 100, T + timedelta(days=1)),
        ("h1", "archive/x/a_copy.csv", 100, T + timedelta(days=1)),
        ("h1", "archive/x/b.csv", 100, T + timedelta(days=1)),
        ("h2", "archive/y/c.csv", 5, T),
    ]
    got = {r["source_hash"]: r for r in history.version_upsert(spark.createDataFrame(rows, VERSION_ARRIVAL_SCHEMA)).collect()}
    assert got["h1"]["archived_path"] == "archive/x/a_copy.csv"
    assert got["h1"]["first_seen_at"] == (T + timedelta(days=1)).replace(tzinfo=None) or got["h1"]["first_seen_at"].day == 2
    assert got["h1"]["last_processed_at"] > got["h1"]["first_seen_at"]
    assert got["h2"]["file_bytes"] == 5
