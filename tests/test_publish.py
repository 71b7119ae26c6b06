"""Publishing: atomic switch between complete versions, restart after a stop,
range refreshes and their equivalence with a rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import metrics
from mailpulse.plans import rebuild, refresh
from mailpulse.sources.detail import scan_detail
from mailpulse.sources.store import TableStore
from mailpulse.sources.tables import read_table
from tests.golden import CONTACT_SCHEMA, contacts

D1, D2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
RUN_TS = dt.datetime(2026, 1, 15)


class Stop(Exception):
    pass


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_rebuild_then_golden_range_refresh(spark, scratch):
    df = contacts(spark)
    store = TableStore(spark, f"{scratch}/store")
    first = rebuild.full_rebuild(df, store)
    assert first.daily.count() == 3
    detail = scan_detail(spark, first.store.table_path(first.version, rebuild.DETAIL))
    assert detail.count() == 11
    assert detail.select("year", "month").distinct().count() == 2

    second = refresh.incremental_refresh(df, store, D2, D2)
    hist = {r.email: r.occurrences for r in second.table(rebuild.HISTORY).collect()}
    assert hist["ana@example.com"] == 4
    day2 = second.daily.where(F.col("metric_date") == D2).first()
    assert day2.total_rows == 4

    third = refresh.incremental_refresh(df, store, D2, D2, compat=True)
    hist = {r.email: r.occurrences for r in third.table(rebuild.HISTORY).collect()}
    assert hist["ana@example.com"] == 1
    day2 = third.daily.where(F.col("metric_date") == D2).first()
    assert day2.total_rows == 2
    assert store.current_version() == third.version


def test_stopped_rebuild_is_invisible_and_resumes(spark, scratch):
    df = contacts(spark)
    store = TableStore(spark, f"{scratch}/store")
    old = rebuild.full_rebuild(df.where(F.col("Localizador") == "L1"), store)
    old_daily = _sorted(old.daily)

    written = []

    def stop_after_two(name):
        written.append(name)
        if len(written) == 2:
            raise Stop()

    with pytest.raises(Stop):
        rebuild.full_rebuild(df, store, version="run-1", on_written=stop_after_two, run_ts=RUN_TS)
    # Readers still see the previous complete set.
    assert store.current_version() == old.version
    assert _sorted(rebuild.Published(store, store.current_version()).daily) == old_daily

    resumed = []
    done = rebuild.full_rebuild(df, store, version="run-1", on_written=resumed.append, run_ts=RUN_TS)
    assert not set(resumed) & set(written)
    assert store.current_version() == "run-1"
    assert _sorted(done.daily) == _sorted(metrics.metrics_daily(df))
    fresh = rebuild.full_rebuild(df, TableStore(spark, f"{scratch}/fresh"), run_ts=RUN_TS)
    for name in rebuild.ALL_TABLES:
        assert _sorted(done.table(name)) == _sorted(fresh.table(name)), name


def test_empty_source_publishes_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], CONTACT_SCHEMA)
    out = rebuild.full_rebuild(empty, TableStore(spark, f"{scratch}/store"))
    for name in rebuild.ALL_TABLES:
        table = out.table(name)
        assert table.count() == 0
        assert table.schema.fieldNames() == rebuild.SCHEMAS[name].fieldNames()


def test_missing_column_fails_before_reading(spark, scratch):
    df = contacts(spark).drop("Fecha_de_creacion")
    with pytest.raises(ValueError, match="Fecha_de_creacion"):
        rebuild.full_rebuild(df, TableStore(spark, f"{scratch}/store"))


def test_consecutive_refreshes_equal_a_rebuild(spark, scratch, data_root):
    src = read_table(spark, f"{data_root}/sf0.001", "contact_rows")
    store = TableStore(spark, f"{scratch}/store")
    rebuild.full_rebuild(src.limit(0), store)
    bounds = [(None, dt.date(2024, 12, 31)), (dt.date(2025, 1, 1), dt.date(2025, 6, 30)),
              (dt.date(2025, 7, 1), None)]
    for start, end in bounds:
        out = refresh.incremental_refresh(src, store, start, end)
    direct = rebuild.full_rebuild(src, TableStore(spark, f"{scratch}/direct"))
    for name in (rebuild.DAILY, rebuild.DOMAINS, rebuild.HISTORY):
        got = out.daily if name == rebuild.DAILY else out.table(name)
        want = direct.daily if name == rebuild.DAILY else direct.table(name)
        assert _sorted(got) == _sorted(want), name


def test_refresh_is_idempotent(spark, scratch, data_root):
    src = read_table(spark, f"{data_root}/sf0.001", "contact_rows")
    store = TableStore(spark, f"{scratch}/store")
    rebuild.full_rebuild(src, store)
    a = refresh.incremental_refresh(src, store, dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    b = refresh.incremental_refresh(src, store, dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    for name in (rebuild.DOMAINS, rebuild.HISTORY):
        assert _sorted(a.table(name)) == _sorted(b.table(name))
    assert _sorted(a.daily) == _sorted(b.daily)


def test_published_tables_equal_cross_check_sql(spark, scratch, data_root):
    from mailpulse.operators import metrics_sql
    from mailpulse.plans import plans_sql
    from mailpulse.sources.schema import HISTORY_SCHEMA, conform
    from tests.frames import assert_same, duck

    folder = f"{data_root}/sf0.001"
    out = rebuild.full_rebuild(read_table(spark, folder, "contact_rows"), TableStore(spark, f"{scratch}/s"))
    con = duck(folder)
    assert_same(out.daily, con, metrics_sql.METRICS_DAILY)
    assert_same(out.table(rebuild.DOMAINS), con, metrics_sql.DOMAINS_DAILY)
    assert_same(conform(out.table(rebuild.HISTORY), HISTORY_SCHEMA), con, metrics_sql.EMAIL_HISTORY)
    assert_same(out.table(rebuild.OCCURRENCES), con, metrics_sql.OCCURRENCES_BY_DIMENSION)
    assert_same(out.table(rebuild.DETAIL), con, plans_sql.DETAIL_EXPORT)


def test_create_metric_tables_only_when_missing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    empty = rebuild.create_metric_tables(store)
    for name in rebuild.ALL_TABLES:
        assert empty.table(name).count() == 0
    full = rebuild.full_rebuild(contacts(spark), store)
    assert rebuild.create_metric_tables(store).version == full.version
