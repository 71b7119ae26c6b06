"""Approximate aggregates stay within their stated bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import approx, metrics, prepare, reports
from mailpulse.operators.reports import ReportFilter
from mailpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def classified(spark, data_root):
    return prepare.classify(read_table(spark, f"{data_root}/sf0.01", "contact_rows"))


def test_daily_within_two_percent(classified, spark, data_root):
    exact = {r.metric_date: r for r in metrics.daily_from_rollup(metrics.day_key_rollup(classified)).collect()}
    got = approx.approx_metrics_daily(classified).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.metric_date]
        assert (r.total_rows, r.valid_emails) == (e.total_rows, e.valid_emails)
        assert abs(r.unique_valid_emails_approx - e.unique_valid_emails) <= 0.02 * e.unique_valid_emails


def test_totals_within_two_percent(classified):
    got = approx.approx_unique_emails_total(classified).first()
    exact = metrics.dated(classified).agg(F.count_distinct("key")).first()[0]
    assert abs(got.unique_valid_emails_approx - exact) <= 0.02 * exact
    sel = reports.selection(classified.select(*[c for c in classified.columns if c not in prepare.DERIVED]),
                            ReportFilter(agency="bdr"))
    k = approx.approx_range_kpis(sel).first()
    e = reports.range_kpis(sel).first()
    assert (k.total, k.with_email, k.valid) == (e.total, e.with_email, e.valid)
    assert abs(k.unique_sendable_approx - e.unique_sendable) <= 0.02 * e.unique_sendable


def test_heavy_addresses_bounds(classified):
    counts = {r.email: r.occurrences for r in prepare.key_occurrences(classified).collect()}
    v = sum(counts.values())
    got = {r.email: r.occurrences_est for r in approx.heavy_addresses(classified, 0.0005).collect()}
    for email, n in counts.items():
        if n > 0.001 * v:
            assert email in got
    for email, est in got.items():
        assert counts[email] >= 0.0005 * v
        assert abs(est - counts[email]) <= 0.0005 * v
