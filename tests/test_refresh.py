"""Refreshes of an adopted store: all-time counts, runs that overlap, and days left alone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mailpulse.operators import metrics
from mailpulse.plans import rebuild, refresh
from mailpulse.sources.day_parts import DayParts
from mailpulse.sources.schema import DAILY_SCHEMA, DOMAINS_SCHEMA, HISTORY_SCHEMA
from mailpulse.sources.store import TableStore
from mailpulse.sources.tables import MetricTables
from tests.golden import contacts

D1, D2, OCT = dt.date(2025, 9, 1), dt.date(2025, 9, 2), dt.date(2025, 10, 1)


def adopted(spark, scratch, history):
    store = TableStore(spark, f"{scratch}/store")
    tables = MetricTables(spark.createDataFrame([], DAILY_SCHEMA), spark.createDataFrame([], DOMAINS_SCHEMA),
                          spark.createDataFrame(history, HISTORY_SCHEMA))
    refresh.adopt_tables(store, tables)
    return store


def counts(published):
    return {r.email: (r.occurrences, r.first_seen, r.last_seen) for r in published.table(rebuild.HISTORY).collect()}


def test_adopted_counts_never_shrink(spark, scratch):
    old = dt.date(2020, 1, 1)
    store = adopted(spark, scratch, [("ana@example.com", 9, old, D1), ("gone@example.com", 2, old, old), ("di@example.org", 1, None, None)])
    for _ in range(2):  # again from the rollup that the first refresh built
        got = counts(refresh.range_refresh(contacts(spark), store, D2, D2).publish())
        assert got["ana@example.com"] == (9, old, D2) and got["gone@example.com"] == (2, old, old)
        assert got["di@example.org"] == (1, OCT, OCT) and got["bo@example.net"] == (1, D2, D2)


def test_the_later_of_two_overlapping_runs_keeps_the_earlier_ones_days(spark, scratch):
    store = adopted(spark, scratch, [])
    runs = [refresh.range_refresh(contacts(spark), store, *days) for days in ((D1, D2), (D2, OCT))]
    for run in runs:
        published = run.publish()
    assert {r.metric_date: r.total_rows for r in published.daily.collect()} == {D1: 6, D2: 4, OCT: 1}
    assert published.table(rebuild.DOMAINS).agg(F.countDistinct("metric_date")).first()[0] == 3


def test_only_stale_days_are_refreshed(spark, scratch):
    store = adopted(spark, scratch, [])
    loaded = F.when(F.to_date("Fecha_de_creacion") == D2, F.lit("2025-11-05")).otherwise(F.lit("2025-11-01")).cast("timestamp_ntz")
    df, at = contacts(spark).withColumn("loaded_at", loaded), dt.datetime(2025, 11, 2)
    log = [(1, "full_rebuild", None, None, at, at), (2, "range", D2, None, dt.datetime(2025, 11, 9), None)]  # the second was stopped
    runs = spark.createDataFrame(log, "run_id long, mode string, range_start date, range_end date, started_at timestamp_ntz, finished_at timestamp_ntz")
    got = refresh.refresh_stale_days(df, store, runs).collect()
    assert [(r.metric_date, r.total_rows, r.pending_rows) for r in got] == [(D2, 4, 4)]
    version = store.current_version()
    later = runs.withColumn("finished_at", F.coalesce("finished_at", "started_at"))
    assert refresh.refresh_stale_days(df, store, later).first().pending_rows == 0
    assert store.current_version() == version


def test_kept_days_keep_their_files(spark, scratch):
    parts = DayParts(TableStore(spark, f"{scratch}/store"), "domains", DOMAINS_SCHEMA, ["metric_date", "domain"])

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/store/parts") for f in names if f.endswith(".parquet")}

    rows = metrics.domains_daily(contacts(spark))
    assert {r.status for r in parts.refresh(rows).collect()} == {"added"}
    before = files()
    assert {r.status for r in parts.refresh(rows).collect()} == {"kept"} and files() == before
    changed = rows.withColumn("cnt", F.when(F.col("metric_date") == D2, 7).otherwise(F.col("cnt"))).where(F.col("metric_date") != OCT)
    refreshed = parts.refresh(changed.where(F.col("metric_date") >= D2), D2)
    got = {r.metric_date: r.status for r in refreshed.collect()}
    assert got == {D1: "kept", D2: "rewritten"}
    assert all(f"metric_date={D2}" in name for name in files() - before) and before <= files()
    assert {(r.metric_date, r.cnt) for r in parts.read().where(F.col("metric_date") == D2).collect()} == {(D2, 7)}


def test_missing_tables_are_added_and_others_stay(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write("v1", rebuild.HISTORY, spark.createDataFrame([("a@example.com", 1, D1, D1)], HISTORY_SCHEMA))
    store.replace("v1")
    made = rebuild.create_metric_tables(store, rebuild.METRIC_TABLES)
    assert rebuild.table_row_counts(made, list(rebuild.METRIC_TABLES)).agg(F.sum("rows")).first()[0] == 1
    assert not store.is_written(made.version, rebuild.HISTORY)
    assert rebuild.create_metric_tables(store, rebuild.METRIC_TABLES).version == made.version
    assert not store.commit("v2", "v1") and store.current_version() == made.version
