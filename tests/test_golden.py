"""Operators on the golden rows, under the default and the legacy rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import merge, metrics, prepare, reports
from mailpulse.operators.reports import ReportFilter
from tests.golden import contacts, ids_of

D1, D2, D3 = dt.date(2025, 9, 1), dt.date(2025, 9, 2), dt.date(2025, 10, 1)


@pytest.fixture(scope="module")
def df(spark):
    return contacts(spark)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_metrics_daily(df):
    got = {r.metric_date: r.asDict() for r in metrics.metrics_daily(df).collect()}
    assert set(got) == {D1, D2, D3}
    want = {
        D1: (6, 4, 4, 0, 2, 2, 4, 6.0, 2.0),
        D2: (4, 3, 2, 1, 0, 2, 2, 2.5, 1.0),
        D3: (1, 1, 1, 0, 0, 1, 1, 4.0, 2.0),
    }
    names = ["total_rows", "with_email", "valid_emails", "invalid_emails", "duplicates_extra_rows",
             "unique_valid_emails", "sendable_emails", "total_opens", "total_clicks"]
    for day, values in want.items():
        assert tuple(got[day][n] for n in names) == values


def test_metrics_daily_null_as_text(df):
    got = {r.metric_date: r for r in metrics.metrics_daily(df, null_as_text=True).collect()}
    assert (got[D1].with_email, got[D1].invalid_emails) == (5, 1)
    assert (got[D2].with_email, got[D2].invalid_emails) == (3, 1)


def test_date_range_filters(df):
    assert ids_of(prepare.filter_date_range(df, D1, D2)) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    midnight = prepare.filter_date_range(df, D1, D2, midnight_bounds=True)
    assert ids_of(midnight) == [1, 2, 3, 4, 5, 6, 7, 11]
    assert ids_of(prepare.filter_date_range(df)) == list(range(1, 13))
    assert ids_of(prepare.filter_date_range(df, D2, D1)) == []


def test_dimension_filters(df):
    assert ids_of(prepare.filter_dimensions(df, destination="cancún")) == [1, 2, 3, 11, 12]
    assert ids_of(prepare.filter_dimensions(df, agency="no")) == [1, 2, 11, 12]
    assert ids_of(prepare.filter_dimensions(df, agency="no", null_as_text=True)) == [1, 2, 5, 8, 11, 12]
    assert ids_of(prepare.filter_dimensions(df, agency="  ")) == list(range(1, 13))


def test_address_filters(df):
    assert ids_of(prepare.filter_has_email(df)) == [1, 2, 3, 6, 7, 8, 10, 11, 12]
    assert ids_of(prepare.filter_valid_email(df)) == [1, 2, 3, 7, 8, 10, 11, 12]
    assert ids_of(prepare.filter_invalid_email(df)) == [6]
    assert ids_of(prepare.drop_undated(df)) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12]


def test_flag_duplicates(df):
    flagged = prepare.flag_duplicates(df).where("is_duplicate")
    assert ids_of(flagged) == [1, 2, 7, 11]


def test_domains_and_history(df):
    assert _rows(metrics.domains_daily(df), ["metric_date", "domain", "cnt"]) == [
        (D1, "example.com", 3), (D1, "mail.example.org", 1),
        (D2, "example.com", 1), (D2, "example.net", 1), (D3, "example.org", 1),
    ]
    hist = {r.email: (r.occurrences, r.first_seen, r.last_seen) for r in metrics.email_history(df).collect()}
    assert hist == {
        "ana@example.com": (4, D1, D2),
        "o'neil+x@mail.example.org": (1, D1, D1),
        "bo@example.net": (1, D2, D2),
        "di@example.org": (1, D3, D3),
    }


def test_occurrences_by_dimension(df):
    out = metrics.occurrences_by_dimension(df)
    assert out.count() == 8
    assert out.agg({"occurrences": "sum"}).first()[0] == 9
    merged = out.where("email = 'ana@example.com' AND metric_date = DATE'2025-09-01'").first()
    assert merged.occurrences == 2


def _kpis(df, compat):
    sel = reports.selection(df, ReportFilter(), compat=compat)
    return reports.range_kpis(sel).first()


def test_range_kpis(df):
    assert tuple(_kpis(df, False)) == (12, 9, 8, 8, 5)
    assert tuple(_kpis(df, True)) == (12, 10, 8, 8, 5)


def test_reasons(df):
    def reasons(compat):
        sel = reports.selection(df, ReportFilter(), compat=compat)
        return {r.reason: r["count"] for r in reports.dq_reasons(sel, compat=compat).collect()}

    assert reasons(False) == {"ok": 5, "duplicate": 3, "empty": 3, "invalid_format": 1}
    assert reasons(True) == {"ok": 8, "duplicate": -1, "empty": 2, "invalid_format": 2}


def test_funnel(df):
    def funnel(compat):
        kpis = reports.range_kpis(reports.selection(df, ReportFilter(), compat=compat))
        return {r.stage: round(r.pct, 2) for r in reports.funnel_percentages(kpis).collect()}

    assert funnel(False) == {"total": 100, "with_email": 75, "valid": 88.89, "unique": 41.67, "sendable": 66.67}
    assert funnel(True) == {"total": 100, "with_email": 83.33, "valid": 80, "unique": 41.67, "sendable": 66.67}


def test_funnel_on_empty_selection(df):
    sel = reports.selection(df, ReportFilter(start=D2, end=D1))
    kpis = reports.range_kpis(sel)
    assert tuple(kpis.first()) == (0, 0, 0, 0, 0)
    assert {r.pct for r in reports.funnel_percentages(kpis).collect()} == {0.0}


def test_history_totals_and_series(df):
    daily = metrics.metrics_daily(df)
    assert tuple(reports.history_totals(daily).first()) == (11, 8, 7, 7, 5)
    compat = metrics.metrics_daily(df, null_as_text=True)
    assert tuple(reports.history_totals(compat).first()) == (11, 9, 7, 7, 5)
    assert reports.daily_series_long(daily).count() == 27
    assert tuple(reports.date_bounds(daily).first()) == (D1, D3)


def test_top_domains(df):
    sel = reports.selection(df, ReportFilter())
    assert [tuple(r) for r in reports.top_domains_range(sel).collect()] == [
        ("example.com", 4), ("example.net", 2), ("example.org", 1), ("mail.example.org", 1)
    ]
    typed = reports.top_domains_range(reports.selection(df, ReportFilter(), compat=True), keep_case=True)
    assert [tuple(r) for r in typed.collect()] == [
        ("example.com", 3), ("example.net", 2), ("Example.com", 1), ("example.org", 1),
        ("mail.example.org", 1),
    ]
    assert [tuple(r) for r in reports.top_duplicate_emails(sel).collect()] == [("ana@example.com", 4)]


def test_history_merge(df):
    full = metrics.email_history(df)
    one_day = metrics.email_history(prepare.filter_date_range(df, D2, D2))
    merged = {r.email: r for r in merge.upsert_email_history(full, one_day).collect()}
    assert (merged["ana@example.com"].occurrences, merged["ana@example.com"].first_seen,
            merged["ana@example.com"].last_seen) == (1, D1, D2)
    assert merged["di@example.org"].occurrences == 1
    assert len(merged) == 4


def test_pages_match_the_whole_ranking(spark, data_root):
    from mailpulse.sources.tables import read_table

    history = read_table(spark, f"{data_root}/sf0.01", "stored_history")
    ranked = reports.rank_by(
        history.select("email", "occurrences", "first_seen", "last_seen"),
        [F.desc("occurrences"), F.asc("email")], 7,
    ).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, history.count() + 1))
    for page in (0, 3, 40):
        got = reports.email_history_ranked(history, page=page).orderBy("rank").collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in ranked[page * 10 : page * 10 + 10]]


def test_a_deep_page_is_not_merged_in_one_task(spark):
    history = spark.range(5000).select(
        F.concat("id", F.lit("@example.com")).alias("email"), (F.col("id") % 7).alias("occurrences"),
        F.lit(D1).alias("first_seen"), F.lit(D2).alias("last_seen"),
    )
    page = reports.email_history_ranked(history, page=499)
    assert sorted(r.rank for r in page.collect()) == list(range(4991, 5001))
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrdered" not in plan and "Limit" not in plan
