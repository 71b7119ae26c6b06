"""The upsert statements the SQL sink issues."""

import pytest

from mailpulse.sources.jdbc import upsert_statement


def test_merge_statement():
    sql = upsert_statement("metrics_daily", "stage", ["metric_date"], ["metric_date", "total_rows", "cnt"])
    assert sql == (
        "MERGE INTO metrics_daily t USING stage s ON t.metric_date = s.metric_date "
        "WHEN MATCHED THEN UPDATE SET total_rows = s.total_rows, cnt = s.cnt "
        "WHEN NOT MATCHED THEN INSERT (metric_date, total_rows, cnt) "
        "VALUES (s.metric_date, s.total_rows, s.cnt)"
    )


def test_mysql_statement():
    sql = upsert_statement("d", "s", ["metric_date", "domain"], ["metric_date", "domain", "cnt"], "mysql")
    assert sql == (
        "INSERT INTO d (metric_date, domain, cnt) SELECT metric_date, domain, cnt FROM s "
        "ON DUPLICATE KEY UPDATE cnt = VALUES(cnt)"
    )


def test_history_dates_only_widen():
    columns = ["email", "occurrences", "first_seen", "last_seen"]
    assert (
        "UPDATE SET occurrences = s.occurrences, "
        "first_seen = CASE WHEN t.first_seen IS NULL OR s.first_seen < t.first_seen "
        "THEN s.first_seen ELSE t.first_seen END, "
        "last_seen = CASE WHEN t.last_seen IS NULL OR s.last_seen > t.last_seen "
        "THEN s.last_seen ELSE t.last_seen END WHEN NOT MATCHED"
    ) in upsert_statement("history", "stage", ["email"], columns)
    assert upsert_statement("history", "stage", ["email"], ["email", "last_seen"], "mysql").endswith(
        "UPDATE last_seen = CASE WHEN history.last_seen IS NULL OR VALUES(last_seen) > history.last_seen "
        "THEN VALUES(last_seen) ELSE history.last_seen END"
    )


def test_unknown_dialect():
    with pytest.raises(ValueError):
        upsert_statement("a", "b", ["k"], ["k", "v"], "sqlite")
