"""Laws the aggregates obey over the real tables, whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import metrics, prepare, reports
from mailpulse.operators.reports import ReportFilter
from mailpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "contact_rows")


def _sum(df, c):
    return df.agg(F.sum(c)).first()[0]


def test_daily_laws(src):
    daily = metrics.metrics_daily(src)
    bad = daily.where(
        (F.col("with_email") != F.col("valid_emails") + F.col("invalid_emails"))
        | (F.col("valid_emails") != F.col("unique_valid_emails") + F.col("duplicates_extra_rows"))
        | (F.col("sendable_emails") != F.col("valid_emails"))
    )
    assert bad.count() == 0
    valid = _sum(daily, "valid_emails")
    assert _sum(metrics.domains_daily(src), "cnt") == valid
    assert _sum(metrics.email_history(src), "occurrences") == valid


def test_results_survive_repartitioning(src):
    a = sorted(tuple(r) for r in metrics.metrics_daily(src).collect())
    b = sorted(tuple(r) for r in metrics.metrics_daily(src.repartition(13, "Email")).collect())
    c = sorted(tuple(r) for r in metrics.metrics_daily(src.coalesce(1)).collect())
    assert a == b == c


def test_reasons_sum_to_selection(src):
    sel = reports.selection(src, ReportFilter(agency="bdr"))
    total = sel.count()
    assert _sum(reports.dq_reasons(sel), "count") == total


def test_agency_totals_sum_to_rows(src):
    assert _sum(metrics.kpis_by_agency(src), "total") == src.count()


def test_flagged_rows_match_repeated_keys(src):
    c = prepare.classify(src)
    repeated = prepare.filter_repeated(prepare.key_occurrences(c))
    flagged = prepare.flag_duplicates(src).where("is_duplicate").count()
    assert flagged == _sum(repeated, "occurrences")
