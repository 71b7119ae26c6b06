"""Named jobs over a folder of contact and metric tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (``contact_rows``, ``contact_import``, ``stored_daily``,
``stored_domains``, ``stored_history``, ``report_requests``,
``refresh_runs``, ``contact_changes``) and returns the job's result as a DataFrame. Jobs that
publish tables write them under the session's shared checkpoint folder.

The parameters used here are the standard example requests of each job:
the report screen's saved "BDR agencies, first half of 2025" request, the
Christmas window for date filters, and the last quarter of 2025 for a
range refresh.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.operators import (
    addresses, approx, changes, forecast, groups, merge, metrics, prepare, propensity, reports, spellings, watch,
)
from mailpulse.functions.dates import wall_clock
from mailpulse.operators.reports import ReportFilter
from mailpulse.plans import rebuild, refresh, report
from mailpulse.sources import detail, export_load, schema, tables
from mailpulse.sources.day_parts import DayParts
from mailpulse.sources.store import TableStore, new_version
from mailpulse.sources.tables import MetricTables, read_table
from mailpulse.sources.workspace import scratch_path
from mailpulse.streaming import jobs, replay

# Standard example parameters.
CHRISTMAS_START, CHRISTMAS_END = dt.date(2024, 12, 20), dt.date(2025, 1, 5)
BDR_FIRST_HALF_2025 = ReportFilter(agency="bdr", start=dt.date(2025, 1, 1), end=dt.date(2025, 6, 30))
SECOND_HALF_2025 = (dt.date(2025, 6, 1), dt.date(2025, 12, 31))
AUDIT_RUN_TS = dt.datetime(2026, 1, 15)
HISTORY_PAGE = 3
# What the lift of engagement scores needs of a contact.
CHANGED_VALUES = ["Email", "agency", "Destination", "condactivacion", "Fecha_de_creacion", "opens"]


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_rows")


def _stored(spark: SparkSession, folder: str) -> MetricTables:
    base = folder.rstrip("/")
    return tables.load_metric_tables(
        spark,
        f"{base}/stored_daily.parquet",
        f"{base}/stored_domains.parquet",
        f"{base}/stored_history.parquet",
    )


# ------------------------------------------------------------ column jobs


def clean_email(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's address without surrounding Unicode whitespace."""
    c = prepare.classify(_contacts(spark, folder))
    return c.select("Email", "clean")


def email_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's case-insensitive address identity (NULL unless valid)."""
    return prepare.classify(_contacts(spark, folder)).select("Email", "key")


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's lower-case domain of a valid address."""
    return prepare.classify(_contacts(spark, folder)).select("Email", "domain")


def coerce_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The opens and clicks counters read as numbers, junk as zero."""
    c = prepare.classify(_contacts(spark, folder))
    return c.select("opens", "clicks", "opens_value", "clicks_value")


def parse_metric_date(spark: SparkSession, folder: str) -> DataFrame:
    """The export's text creation times read as calendar days."""
    src = read_table(spark, folder, "contact_import")
    c = prepare.classify(src, schema.IMPORT_COLUMNS)
    return c.select(F.col("Referido_en_fecha").alias("raw"), "metric_date")


def project_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The export's configured columns under their role names; clicks is not configured."""
    src = read_table(spark, folder, "contact_import")
    mapping = schema.ContactColumns(created="Referido_en_fecha", opens="opens", clicks=None)
    return schema.project_contacts(src, mapping)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each source has the configured email and date columns."""
    sources = {
        "contact_rows": _contacts(spark, folder),
        "contact_import": read_table(spark, folder, "contact_import"),
    }
    return schema.column_presence(sources, schema.DEFAULT_COLUMNS)


# ------------------------------------------------------------------ filters


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows created from 20 Dec 2024 through 5 Jan 2025, whole days."""
    return prepare.filter_date_range(_contacts(spark, folder), CHRISTMAS_START, CHRISTMAS_END)


def filter_date_range_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The same window under the legacy midnight bounds."""
    return prepare.filter_date_range(
        _contacts(spark, folder), CHRISTMAS_START, CHRISTMAS_END, midnight_bounds=True
    )


def drop_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a creation time."""
    return prepare.drop_undated(_contacts(spark, folder))


def filter_has_email(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying some address text."""
    return prepare.filter_has_email(_contacts(spark, folder))


def filter_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a valid (hence sendable) address."""
    return prepare.filter_valid_email(_contacts(spark, folder))


def filter_invalid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a malformed address."""
    return prepare.filter_invalid_email(_contacts(spark, folder))


def filter_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of BDR agencies, Bahía destinations and pre-arrival stages."""
    return prepare.filter_dimensions(
        _contacts(spark, folder), agency="bdr", destination="bahía", condition="pre"
    )


def filter_dimensions_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose agency contains 'no', a missing agency reading as 'None'."""
    return prepare.filter_dimensions(_contacts(spark, folder), agency="no", null_as_text=True)


def filter_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid addresses on more than one row, with their row counts."""
    c = prepare.classify(_contacts(spark, folder))
    return prepare.filter_repeated(prepare.key_occurrences(c))


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every row, flagged when its valid address is on more than one row."""
    return prepare.flag_duplicates(_contacts(spark, folder))


# --------------------------------------------------------------- aggregates


def metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily email-quality counts and engagement totals."""
    return metrics.metrics_daily(_contacts(spark, folder))


def metrics_daily_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics under the legacy rules (a missing address reads as 'None')."""
    return metrics.metrics_daily(_contacts(spark, folder), null_as_text=True)


def daily_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows, rows with an address, valid, invalid and sendable rows."""
    return metrics.daily_quality_counts(_contacts(spark, folder))


def daily_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct valid addresses."""
    return metrics.daily_unique_emails(_contacts(spark, folder))


def daily_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: valid rows beyond the first of each address."""
    return metrics.daily_duplicate_rows(_contacts(spark, folder))


def daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: total opens and clicks."""
    return metrics.daily_engagement(_contacts(spark, folder))


def domains_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and domain: valid rows."""
    return metrics.domains_daily(_contacts(spark, folder))


def email_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid address: rows and first and last day."""
    return metrics.email_history(_contacts(spark, folder))


def occurrences_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per lower-cased address, dimensions and day."""
    return metrics.occurrences_by_dimension(_contacts(spark, folder))


def email_history_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid address's rows and bookings per agency."""
    return metrics.email_history_by_agency(_contacts(spark, folder))


def invalid_email_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed addresses per day by why their format fails."""
    return metrics.invalid_email_reasons(_contacts(spark, folder))


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Email-quality counts per calendar month, distinct addresses over the month."""
    return metrics.monthly_metrics(_contacts(spark, folder))


def kpis_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts for every agency value."""
    return metrics.kpis_by_agency(_contacts(spark, folder))


def import_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics of the all-text export, its creation times parsed leniently."""
    src = read_table(spark, folder, "contact_import")
    return metrics.metrics_daily(src, schema.IMPORT_COLUMNS)


# ------------------------------------------------------------ range reports


def _bdr_selection(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    return reports.selection(_contacts(spark, folder), BDR_FIRST_HALF_2025, compat=compat)


def range_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the saved BDR, first-half-2025 report."""
    return reports.range_kpis(_bdr_selection(spark, folder))


def range_kpis_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The same headline counts under the legacy rules."""
    return reports.range_kpis(_bdr_selection(spark, folder, compat=True))


def range_email_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per valid address in the saved report's selection."""
    return reports.range_email_counts(_bdr_selection(spark, folder))


def dq_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quality reasons of the saved report's selection."""
    return reports.dq_reasons(_bdr_selection(spark, folder))


def dq_reasons_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Quality reasons under the legacy rules."""
    return reports.dq_reasons(_bdr_selection(spark, folder, compat=True), compat=True)


def funnel_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel percentages of the saved report's selection."""
    return reports.funnel_percentages(reports.range_kpis(_bdr_selection(spark, folder)))


def top_domains_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent domains in the saved report's selection."""
    return reports.top_domains_range(_bdr_selection(spark, folder))


def top_domains_range_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent domains, case kept as typed, under the legacy rules."""
    return reports.top_domains_range(_bdr_selection(spark, folder, compat=True), keep_case=True)


def top_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty most repeated addresses in the saved report's selection."""
    return reports.top_duplicate_emails(_bdr_selection(spark, folder))


# ------------------------------------------------------- all-time reports


def load_metric_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily table with its fixed schema (domains and history load alongside)."""
    stored = _stored(spark, folder)
    return schema.conform(stored.daily, schema.DAILY_SCHEMA)


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals of the stored daily measures."""
    return reports.history_totals(_stored(spark, folder).daily)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored day."""
    return reports.date_bounds(_stored(spark, folder).daily)


def daily_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily measures, one row per day and measure."""
    return reports.daily_series_long(_stored(spark, folder).daily)


def top_domains_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ten domains with the largest stored all-time counts."""
    return reports.top_domains_history(_stored(spark, folder).domains)


def email_history_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The fourth page of the stored address history by occurrences."""
    return reports.email_history_ranked(_stored(spark, folder).history, page=HISTORY_PAGE)


# ------------------------------------------------------------------ merges


def _second_half_2025(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.filter_date_range(_contacts(spark, folder), *SECOND_HALF_2025)


def upsert_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily table with the second half of 2025 recomputed and upserted."""
    new = metrics.metrics_daily(_second_half_2025(spark, folder))
    return merge.upsert_daily(_stored(spark, folder).daily, new)


def upsert_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The stored domain counts with the second half of 2025 upserted."""
    new = metrics.domains_daily(_second_half_2025(spark, folder))
    return merge.upsert_domains(_stored(spark, folder).domains, new)


def upsert_email_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history merged with the second half of 2025's history."""
    new = metrics.email_history(_second_half_2025(spark, folder))
    return merge.upsert_email_history(_stored(spark, folder).history, new)


def stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted daily table with creation and change stamps."""
    stored = _stored(spark, folder).daily
    new = metrics.metrics_daily(_second_half_2025(spark, folder))
    return merge.stamp_audit(stored, merge.upsert_daily(stored, new), AUDIT_RUN_TS)


# -------------------------------------------------------------------- plans

LAST_QUARTER_2025 = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
DETAIL_WINDOW = (dt.date(2024, 11, 15), dt.date(2025, 2, 10))


def _new_store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, name))


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every table from the whole source; returns the new daily table."""
    published = rebuild.full_rebuild(_contacts(spark, folder), _new_store(spark, "full_rebuild"))
    return published.daily


class _Stopped(Exception):
    pass


def rebuild_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics of a rebuild that is stopped halfway and started again.

    The run stops once the daily table is written. The restart under the same
    version keeps the finished tables, adds the others and publishes all.
    """
    store, version, contacts = _new_store(spark, "rebuild_after_stop"), new_version(), _contacts(spark, folder)

    def stop(name: str) -> None:
        if name == rebuild.DAILY:
            raise _Stopped

    with suppress(_Stopped):
        rebuild.full_rebuild(contacts, store, version=version, on_written=stop)
    return rebuild.full_rebuild(contacts, store, version=version).daily


def write_metric_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily, domain and history tables; returns their row counts."""
    names = (rebuild.DAILY, rebuild.DOMAINS, rebuild.HISTORY)
    published = rebuild.full_rebuild(
        _contacts(spark, folder), _new_store(spark, "write_metric_parquet"), tables=names
    )
    return rebuild.table_row_counts(published, list(names))


def export_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Write the year/month detail dataset and read it back."""
    path = scratch_path(spark, "export_detail")
    detail.write_detail(detail.detail_rows(_contacts(spark, folder)), path)
    return detail.scan_detail(spark, path)


def scan_detail_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows from 15 Nov 2024 through 10 Feb 2025, reading only those months."""
    path = scratch_path(spark, "detail")
    detail.write_detail(detail.detail_rows(_contacts(spark, folder)), path)
    return detail.scan_detail(spark, path, *DETAIL_WINDOW)


def _refresh(spark: SparkSession, folder: str, compat: bool) -> DataFrame:
    store = _new_store(spark, "incremental_refresh")
    refresh.adopt_tables(store, _stored(spark, folder))
    published = refresh.incremental_refresh(
        _contacts(spark, folder), store, *LAST_QUARTER_2025, compat=compat
    )
    return published.daily


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the last quarter of 2025 over the stored tables; returns the daily table."""
    return _refresh(spark, folder, compat=False)


def incremental_refresh_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The same refresh under the legacy rules (upserts, midnight bounds)."""
    return _refresh(spark, folder, compat=True)


def _adopted(spark: SparkSession, folder: str, name: str) -> TableStore:
    store = _new_store(spark, name)
    refresh.adopt_tables(store, _stored(spark, folder))
    return store


def refresh_stale_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after refreshing only the days that got rows since their last logged refresh."""
    store, runs = _adopted(spark, folder, "refresh_stale_days"), read_table(spark, folder, "refresh_runs")
    return refresh.refresh_stale_days(_contacts(spark, folder), store, runs)


def concurrent_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after two overlapping refreshes that began from the same stored tables."""
    store, contacts = _adopted(spark, folder, "concurrent_refreshes"), _contacts(spark, folder)
    spring = refresh.range_refresh(contacts, store, dt.date(2025, 3, 1), dt.date(2025, 6, 30))
    summer = refresh.range_refresh(contacts, store, dt.date(2025, 6, 1), dt.date(2025, 9, 30))
    spring.publish()
    return summer.publish().daily


def refresh_email_history(spark: SparkSession, folder: str) -> DataFrame:
    """The all-time history after a first run on 1 October 2025 and a later refresh of the third quarter."""
    store, contacts = _new_store(spark, "refresh_email_history"), _contacts(spark, folder)
    first_run = contacts.where(F.col("loaded_at") < wall_clock(dt.date(2025, 10, 1)))
    rebuild.full_rebuild(first_run, store, tables=(rebuild.DAY_KEYS, rebuild.DAILY, rebuild.DOMAINS, rebuild.HISTORY))
    run = refresh.range_refresh(contacts, store, dt.date(2025, 7, 1), dt.date(2025, 9, 30))
    return schema.conform(run.publish().table(rebuild.HISTORY), schema.HISTORY_SCHEMA)


def refresh_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """What a refresh of September to December 2025 did to each published day of the domain counts."""
    contacts, (start, end) = _contacts(spark, folder), (dt.date(2025, 9, 1), dt.date(2025, 12, 31))
    parts = DayParts(_new_store(spark, "changed_days"), "domains_daily", schema.DOMAINS_SCHEMA, ["metric_date", "domain"])
    parts.refresh(metrics.domains_daily(contacts.where(F.col("loaded_at") < wall_clock(dt.date(2025, 11, 1)))))
    status = parts.refresh(metrics.domains_daily(prepare.filter_date_range(contacts, start, end)), start, end)
    published = parts.read().groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("domains"), F.sum("cnt").alias("valid_rows")
    )
    return published.join(status, "metric_date").select("metric_date", "status", "domains", "valid_rows")


def create_metric_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and row counts of the three metric tables, of which the store held only the history."""
    store, version = _new_store(spark, "create_metric_tables"), new_version()
    store.write(version, rebuild.HISTORY, _stored(spark, folder).history)
    store.replace(version)
    return rebuild.describe_tables(rebuild.create_metric_tables(store, rebuild.METRIC_TABLES))


def refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after replaying the logged refresh runs."""
    return refresh.refresh_replay(_contacts(spark, folder), read_table(spark, folder, "refresh_runs"))


def range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the report screen shows for the saved BDR, first-half-2025 request."""
    return report.range_report(_contacts(spark, folder), BDR_FIRST_HALF_2025)


def history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the all-time screen shows, from the stored tables."""
    return report.history_report(_stored(spark, folder))


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts for every saved report request."""
    return report.report_batch(_contacts(spark, folder), read_table(spark, folder, "report_requests"))


def report_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts for every combination of agency, destination, condition and month."""
    return reports.report_cube(_contacts(spark, folder))


# ------------------------------------------------------- addresses and watching


def sendable_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The mailing list: every valid address once, with its latest booking."""
    return addresses.sendable_contacts(_contacts(spark, folder))


def unreachable_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings without any valid address, and the agencies to ask."""
    return addresses.unreachable_bookings(_contacts(spark, folder))


def misspelt_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt domains and the popular one that each most likely means."""
    return addresses.misspelt_domains(_contacts(spark, folder))


def repair_malformed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Usable addresses found in malformed address text."""
    return addresses.repair_malformed_emails(_contacts(spark, folder))


def agency_quality_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Every agency's weekly share of valid addresses, tested against its last eight weeks."""
    return watch.agency_quality_drops(_contacts(spark, folder))


def audit_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the stored tables that disagrees with the contact table."""
    return watch.audit_stored_metrics(_contacts(spark, folder), _stored(spark, folder))


def unify_dimension_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """One name for every spelling of an agency, destination or activation condition."""
    return spellings.unify_dimension_spellings(_contacts(spark, folder))


def load_contact_export(spark: SparkSession, folder: str) -> DataFrame:
    """The text export as typed contact rows, and its rows without a readable creation time."""
    return export_load.load_contact_export(read_table(spark, folder, "contact_import"), _new_store(spark, "contact_export"))


# ----------------------------------------------------------------- streams


def _streamed(spark: SparkSession, folder: str, start, after_slice=None) -> str:
    out = scratch_path(spark, "stream")
    replay.replay(_contacts(spark, folder), start, out, scratch_path(spark, "stream-progress"), after_slice=after_slice)
    return out


def stream_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics kept by a stream of the contact rows in load order."""
    return jobs.read_metrics_daily(spark, _streamed(spark, folder, jobs.start_metrics_daily))


def stream_domains_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily domain counts kept by a stream of the contact rows in load order."""
    return jobs.read_domains_daily(spark, _streamed(spark, folder, jobs.start_domains_daily))


def stream_domains_daily_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts, folded into a snapshot after every slice while the stream goes on."""

    def fold(out: str) -> None:
        jobs.compact(spark, jobs.domains_table(out))

    return jobs.read_snapshot(spark, jobs.domains_table(_streamed(spark, folder, jobs.start_domains_daily, fold)))


def stream_email_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address history kept by a stream of the contact rows in load order."""
    return jobs.read_email_history(spark, _streamed(spark, folder, jobs.start_email_history))


def stream_occurrences_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address dimension counts kept by a stream of the contact rows in load order."""
    out = _streamed(spark, folder, jobs.start_occurrences_by_dimension)
    return jobs.read_occurrences_by_dimension(spark, out)


def stream_contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics kept by a stream of the contact table's corrections and deletions."""
    out, progress = scratch_path(spark, "stream"), scratch_path(spark, "stream-progress")
    feed = read_table(spark, folder, "contact_changes")
    replay.replay(feed, jobs.start_contact_changes, out, progress, loaded_column="changed_at")
    return jobs.read_changed_metrics(spark, out).daily


def stream_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """The detail dataset appended to by a stream of the contact rows in load order."""
    return jobs.read_detail_export(spark, _streamed(spark, folder, jobs.start_detail_export))


# ------------------------------------------------------------ approximate


def approx_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with an approximate distinct-address count."""
    return approx.approx_metrics_daily(prepare.classify(_contacts(spark, folder)))


def approx_unique_emails_total(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows and approximate distinct addresses over dated rows."""
    return approx.approx_unique_emails_total(prepare.classify(_contacts(spark, folder)))


def approx_range_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the saved report with an approximate distinct count."""
    return approx.approx_range_kpis(_bdr_selection(spark, folder))


def approx_top_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses on at least 0.05 % of valid rows, with their counts."""
    return approx.heavy_addresses(prepare.classify(_contacts(spark, folder)), min_share=0.0005)


# ------------------------------------------------------------------ groups


def locator_contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Valid addresses grouped by shared booking locators."""
    return groups.locator_contact_groups(prepare.classify(_contacts(spark, folder)))


# ------------------------------------------------------------- modelling


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week forecast of daily rows, valid and distinct addresses."""
    return forecast.daily_volume_forecast(metrics.metrics_daily(_contacts(spark, folder)))


def engagement_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's estimated probability of an open."""
    return propensity.engagement_propensity(prepare.classify(_contacts(spark, folder)))


def engagement_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Openers in each tenth of the contacts since July 2025, ranked by a score learnt from earlier ones."""
    changed = changes.newest_changes(read_table(spark, folder, "contact_changes"), CHANGED_VALUES)
    contacts = prepare.classify(changes.existing_contacts(changed))
    return propensity.engagement_lift(contacts, dt.date(2025, 7, 1), tie="row_id")
