"""Every named job equals its cross-check SQL, run by DuckDB over the same tables."""

import pytest

from mailpulse import catalog
from mailpulse.operators import (
    addresses_sql, changes_sql, groups_sql, merge_sql, metrics_sql, prepare_sql, reports_sql, spellings_sql, watch_sql,
)
from mailpulse.plans import plans_sql
from mailpulse.sources import export_load_sql
from tests.frames import assert_same, duck

CASES = {
    "metrics_daily": metrics_sql.METRICS_DAILY,
    "metrics_daily_compat": metrics_sql.METRICS_DAILY_NULL_AS_TEXT,
    "daily_quality_counts": metrics_sql.DAILY_QUALITY_COUNTS,
    "daily_unique_emails": metrics_sql.DAILY_UNIQUE_EMAILS,
    "daily_duplicate_rows": metrics_sql.DAILY_DUPLICATE_ROWS,
    "daily_engagement": metrics_sql.DAILY_ENGAGEMENT,
    "domains_daily": metrics_sql.DOMAINS_DAILY,
    "email_history": metrics_sql.EMAIL_HISTORY,
    "occurrences_by_dimension": metrics_sql.OCCURRENCES_BY_DIMENSION,
    "email_history_by_agency": metrics_sql.EMAIL_HISTORY_BY_AGENCY,
    "invalid_email_reasons": metrics_sql.INVALID_EMAIL_REASONS,
    "monthly_metrics": metrics_sql.MONTHLY_METRICS,
    "kpis_by_agency": metrics_sql.KPIS_BY_AGENCY,
    "import_metrics_daily": metrics_sql.IMPORT_METRICS_DAILY,
    "clean_email": prepare_sql.CLEAN_EMAIL,
    "email_key": prepare_sql.EMAIL_KEY,
    "email_domain": prepare_sql.EMAIL_DOMAIN,
    "coerce_counters": prepare_sql.COERCE_COUNTERS,
    "parse_metric_date": prepare_sql.PARSE_METRIC_DATE,
    "project_contacts": prepare_sql.PROJECT_CONTACTS,
    "check_required_columns": prepare_sql.CHECK_REQUIRED_COLUMNS,
    "filter_date_range": prepare_sql.FILTER_DATE_RANGE,
    "filter_date_range_compat": prepare_sql.FILTER_DATE_RANGE_MIDNIGHT,
    "drop_undated": prepare_sql.DROP_UNDATED,
    "filter_has_email": prepare_sql.FILTER_HAS_EMAIL,
    "filter_valid_email": prepare_sql.FILTER_VALID_EMAIL,
    "filter_invalid_email": prepare_sql.FILTER_INVALID_EMAIL,
    "filter_dimensions": prepare_sql.FILTER_DIMENSIONS,
    "filter_dimensions_compat": prepare_sql.FILTER_DIMENSIONS_NULL_AS_TEXT,
    "filter_repeated": prepare_sql.FILTER_REPEATED,
    "flag_duplicates": prepare_sql.FLAG_DUPLICATES,
    "range_kpis": reports_sql.RANGE_KPIS,
    "range_kpis_compat": reports_sql.RANGE_KPIS_AS_TEXT,
    "range_email_counts": reports_sql.RANGE_EMAIL_COUNTS,
    "dq_reasons": reports_sql.DQ_REASONS,
    "dq_reasons_compat": reports_sql.DQ_REASONS_AS_TEXT,
    "funnel_percentages": reports_sql.FUNNEL_PERCENTAGES,
    "top_domains_range": reports_sql.TOP_DOMAINS_RANGE,
    "top_domains_range_compat": reports_sql.TOP_DOMAINS_RANGE_TYPED,
    "top_duplicate_emails": reports_sql.TOP_DUPLICATE_EMAILS,
    "load_metric_tables": reports_sql.LOADED_DAILY,
    "history_totals": reports_sql.HISTORY_TOTALS,
    "date_bounds": reports_sql.DATE_BOUNDS,
    "daily_series_long": reports_sql.DAILY_SERIES_LONG,
    "top_domains_history": reports_sql.TOP_DOMAINS_HISTORY,
    "email_history_ranked": reports_sql.EMAIL_HISTORY_PAGE_4,
    "upsert_daily": merge_sql.UPSERT_DAILY,
    "upsert_domains": merge_sql.UPSERT_DOMAINS,
    "upsert_email_history": merge_sql.UPSERT_EMAIL_HISTORY,
    "stamp_audit": merge_sql.STAMP_AUDIT,
    "full_rebuild": plans_sql.FULL_REBUILD_DAILY,
    "rebuild_after_stop": plans_sql.FULL_REBUILD_DAILY,
    "write_metric_parquet": plans_sql.WRITTEN_TABLE_ROWS,
    "export_detail": plans_sql.DETAIL_EXPORT,
    "scan_detail_partitioned": plans_sql.DETAIL_NOV15_TO_FEB10,
    "incremental_refresh": plans_sql.REFRESHED_DAILY_Q4_2025,
    "incremental_refresh_compat": plans_sql.UPSERTED_DAILY_Q4_2025_AS_TEXT,
    "refresh_replay": plans_sql.REPLAYED_DAILY,
    "range_report": plans_sql.RANGE_REPORT_BDR_H1_2025,
    "history_report": plans_sql.HISTORY_REPORT,
    "report_batch": plans_sql.SAVED_REQUEST_KPIS,
    "locator_contact_groups": groups_sql.LOCATOR_CONTACT_GROUPS,
    "refresh_stale_days": plans_sql.STALE_DAYS_REFRESHED,
    "concurrent_refreshes": plans_sql.REFRESHED_DAILY_MARCH_TO_SEPTEMBER_2025,
    "refresh_email_history": plans_sql.HISTORY_AFTER_Q3_REFRESH,
    "refresh_changed_days": plans_sql.CHANGED_DOMAIN_DAYS,
    "create_metric_tables": plans_sql.METRIC_TABLE_COLUMNS,
    "sendable_contacts": addresses_sql.SENDABLE_CONTACTS,
    "unreachable_bookings": addresses_sql.UNREACHABLE_BOOKINGS,
    "misspelt_domains": addresses_sql.MISSPELT_DOMAINS,
    "repair_malformed_emails": addresses_sql.REPAIRED_EMAILS,
    "agency_quality_drops": watch_sql.AGENCY_QUALITY_DROPS,
    "audit_stored_metrics": watch_sql.STORED_TABLE_DIFFERENCES,
    "stream_domains_daily_compacted": metrics_sql.DOMAINS_DAILY,
    "stream_metrics_daily": metrics_sql.METRICS_DAILY,
    "stream_contact_changes": changes_sql.METRICS_OF_CHANGED_CONTACTS,
    "report_cube": reports_sql.REPORT_CUBE,
    "unify_dimension_spellings": spellings_sql.DIMENSION_NAMES,
    "load_contact_export": export_load_sql.LOADED_EXPORT,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        import os

        odd = os.path.join(os.path.dirname(data_root), "odd")
        path = odd if os.path.isdir(odd) else os.path.join(data_root, "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd tables next to the scale folders")
        return path
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_cross_check_sql(spark, folder, name):
    con = duck(folder)
    assert_same(getattr(catalog, name)(spark, folder), con, CASES[name])
