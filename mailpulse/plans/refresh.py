"""Range refreshes and the replay of a log of refresh runs.

A refresh recomputes the metrics of some creation days, given as an
inclusive range or found by ``refresh_stale_days``, and publishes them merged
with the stored tables of a ``TableStore`` as a new version. The new values
are the whole truth for those days: stored days (and day/domain pairs) that
no longer have rows are removed.

The per-address history is kept for all time. It is added up from the (day,
key) rollup, of which a refresh replaces only its own days. A store that
began with adopted tables has no rollup: its first refresh builds one from
the whole source, and keeps what the adopted history counts beyond it as
``carried_history``, since the source may have dropped old rows.

If another run publishes in between, a refresh merges its days onto the newer
tables, so that neither run undoes the other.

``compat=True`` applies the legacy rules: bounds compared with midnight,
NULL addresses read as the text ``None``, upserts that never delete, and
history counts replaced by the range's counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from mailpulse.functions import day_of
from mailpulse.operators import merge, metrics
from mailpulse.operators.prepare import as_date, classify, filter_date_range
from mailpulse.plans.rebuild import (
    CARRIED,
    DAILY,
    DAY_KEYS,
    DETAIL,
    DOMAINS,
    HISTORY,
    OCCURRENCES,
    SCHEMAS,
    Published,
    detail_table,
    table_writer,
)
from mailpulse.sources.detail import detail_rows
from mailpulse.sources.schema import (
    DAILY_SCHEMA,
    DEFAULT_COLUMNS,
    DOMAINS_SCHEMA,
    HISTORY_SCHEMA,
    ContactColumns,
    conform,
    require_contact_columns,
)
from mailpulse.sources.store import TableStore, new_version
from mailpulse.sources.tables import MetricTables
from mailpulse.sources.workspace import cut_lineage


def adopt_tables(store: TableStore, tables: MetricTables, version: str | None = None) -> Published:
    """Publish existing daily, domain and history tables as a store version.

    Lets a store start from aggregates kept by an earlier system.
    """
    version = version or new_version()
    write = table_writer(store, version, None, (DAILY, DOMAINS, HISTORY))
    write(DAILY, lambda: tables.daily)
    write(DOMAINS, lambda: tables.domains)
    write(HISTORY, lambda: tables.history)
    store.replace(version)
    return Published(store, version)


def _not_in_source(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """What the stored history holds beyond the counted one: surplus rows and earlier or later days."""
    now = counted.select("email", *(F.col(c).alias(f"_{c}") for c in ("occurrences", "first_seen", "last_seen")))
    surplus = F.col("occurrences") - F.coalesce("_occurrences", F.lit(0))
    joined = stored.select("email", "occurrences", "first_seen", "last_seen").join(now, "email", "left")
    wider = (F.col("first_seen") < F.col("_first_seen")) | (F.col("last_seen") > F.col("_last_seen"))
    return joined.where((surplus > 0) | F.coalesce(wider, F.lit(False)) | F.col("_occurrences").isNull()).select(
        "email", F.greatest(surplus, F.lit(0)).alias("occurrences"), "first_seen", "last_seen"
    )


class Refresh:
    """A refresh of some days, computed and merged but not yet published.

    ``rows`` are the source rows of the days; ``outside`` keeps the rows of a
    table with a metric_date column that are not of these days.
    """

    def __init__(
        self,
        df: DataFrame,
        store: TableStore,
        rows: DataFrame,
        outside: Callable[[DataFrame], DataFrame],
        cols: ContactColumns = DEFAULT_COLUMNS,
        run_ts: dt.datetime | None = None,
        version: str | None = None,
    ):
        require_contact_columns(df, cols)
        self.df, self.store, self.outside, self.cols = df, store, outside, cols
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.version = version or new_version()
        self.base = self._current()
        self.fresh = cut_lineage(metrics.day_key_rollup(classify(rows, cols)))
        self._merge()

    def _current(self) -> str:
        current = self.store.current_version()
        if current is None:
            raise FileNotFoundError("the store has no published tables to refresh")
        return current

    def _put(self, table: str, rows: DataFrame) -> DataFrame:
        self.store.write(self.version, table, conform(rows, SCHEMAS[table]))
        return self.store.read(table, SCHEMAS[table], version=self.version)

    def _merge(self) -> None:
        """Write the stored tables with the refreshed days in place of their earlier ones."""
        old = Published(self.store, self.base)

        def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
            return self.outside(stored).select(new.columns).unionByName(new)

        if self.store.has_table(DAY_KEYS, self.base):
            earlier = old.table(DAY_KEYS)
        else:
            earlier = metrics.day_key_rollup(classify(self.df, self.cols))
        day_keys = self._put(DAY_KEYS, merged(earlier, self.fresh))
        history = conform(metrics.history_from_rollup(day_keys), HISTORY_SCHEMA)
        if self.store.has_table(CARRIED, self.base):
            carried = self._put(CARRIED, old.table(CARRIED))
        elif self.store.has_table(DAY_KEYS, self.base):
            carried = None
        else:
            carried = self._put(CARRIED, _not_in_source(old.table(HISTORY), history))
        if carried is not None:
            history = history.unionByName(carried).groupBy("email").agg(
                F.sum("occurrences").alias("occurrences"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        daily, stored = conform(metrics.daily_from_rollup(self.fresh), DAILY_SCHEMA), old.table(DAILY)
        self._put(DAILY, merge.stamp_audit(stored, merged(stored, daily), self.run_ts))
        self._put(DOMAINS, merged(old.table(DOMAINS), conform(metrics.domains_from_rollup(self.fresh), DOMAINS_SCHEMA)))
        self._put(HISTORY, history)

    def publish(self) -> Published:
        """Switch readers to the refreshed tables, merging again if another run has published since."""
        while not self.store.commit(self.version, self.base):
            self.base = self._current()
            self._merge()
        return Published(self.store, self.version)


def range_refresh(
    df: DataFrame,
    store: TableStore,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    cols: ContactColumns = DEFAULT_COLUMNS,
    run_ts: dt.datetime | None = None,
    version: str | None = None,
) -> Refresh:
    """Compute a refresh of the days in [start, end] without publishing it yet."""
    start, end = as_date(start), as_date(end)

    def outside(table: DataFrame) -> DataFrame:
        return table.where(~merge.in_day_range(F.col("metric_date"), start, end))

    return Refresh(df, store, filter_date_range(df, start, end, cols), outside, cols, run_ts, version)


def incremental_refresh(
    df: DataFrame,
    store: TableStore,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    cols: ContactColumns = DEFAULT_COLUMNS,
    compat: bool = False,
    run_ts: dt.datetime | None = None,
    version: str | None = None,
) -> Published:
    """Recompute [start, end] and publish the merged tables as a new version.

    The per-address dimension counts and the detail export are rewritten
    from the whole source, whatever the range. Running the same refresh
    twice publishes the same tables.
    """
    require_contact_columns(df, cols)
    version = version or new_version()
    write = table_writer(store, version, None, (OCCURRENCES, DETAIL))
    if not compat:
        run = range_refresh(df, store, start, end, cols, run_ts, version)
    write(DETAIL, lambda: detail_rows(df, cols))
    write(OCCURRENCES, lambda: metrics.occurrences_from_detail(detail_table(store, version, cols, df)))
    if not compat:
        return run.publish()
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    in_range = filter_date_range(df, as_date(start), as_date(end), cols, midnight_bounds=True)
    fresh = cut_lineage(metrics.day_key_rollup(classify(in_range, cols, null_as_text=True)))
    while True:
        base = store.current_version()
        if base is None:
            raise FileNotFoundError("the store has no published tables to refresh")
        old = Published(store, base)
        daily = merge.upsert_daily(old.table(DAILY), metrics.daily_from_rollup(fresh))
        tables = {
            DAILY: merge.stamp_audit(old.table(DAILY), daily, run_ts),
            DOMAINS: merge.upsert_domains(old.table(DOMAINS), metrics.domains_from_rollup(fresh)),
            HISTORY: merge.upsert_email_history(old.table(HISTORY), metrics.history_from_rollup(fresh)),
        }
        for name, rows in tables.items():
            store.write(version, name, conform(rows, SCHEMAS[name]))
        if store.commit(version, base):
            return Published(store, version)


def pending_rows(
    df: DataFrame, runs: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS, loaded_column: str = "loaded_at"
) -> DataFrame:
    """Per creation day, the rows that landed after the last finished run covering the day had started.

    Days without such rows are left out. Columns: metric_date, pending_rows.
    """
    require_contact_columns(df, cols)
    day = day_of(F.col(f"`{cols.created}`"), df.schema[cols.created].dataType)
    rows = df.select(day.alias("metric_date"), F.col(loaded_column).alias("loaded")).where("metric_date IS NOT NULL")
    bounds = rows.agg(F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi")).first()
    if bounds.lo is None:
        return rows.groupBy("metric_date").agg(F.count(F.lit(1)).alias("pending_rows"))
    # One row per calendar day at most.
    writers = F.broadcast(last_writer_by_day(runs, bounds.lo, bounds.hi))
    late = rows.join(writers, "metric_date", "left").where("started_at IS NULL OR loaded > started_at")
    return late.groupBy("metric_date").agg(F.count(F.lit(1)).alias("pending_rows"))


def refresh_stale_days(
    df: DataFrame,
    store: TableStore,
    runs: DataFrame,
    cols: ContactColumns = DEFAULT_COLUMNS,
    loaded_column: str = "loaded_at",
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Refresh only the days that received rows after their last refresh, and publish all tables together.

    ``runs`` is the log of earlier runs (run_id, mode, range_start, range_end,
    started_at, finished_at). Returns the published daily table with the
    pending_rows of each day, 0 for a day left alone. With no stale day,
    nothing is published.
    """
    pending = cut_lineage(pending_rows(df, runs, cols, loaded_column))
    stale = F.broadcast(pending.select("metric_date"))  # one row per calendar day at most
    if pending.isEmpty():
        published = Published(store, store.current_version())
    else:
        day = day_of(F.col(f"`{cols.created}`"), df.schema[cols.created].dataType)
        rows = df.withColumn("_day", day).join(stale.withColumnRenamed("metric_date", "_day"), "_day", "left_semi").drop("_day")
        run = Refresh(df, store, rows, lambda table: table.join(stale, "metric_date", "left_anti"), cols, run_ts)
        published = run.publish()
    counted = published.daily.join(F.broadcast(pending), "metric_date", "left")
    return counted.fillna(0, ["pending_rows"])


def last_writer_by_day(runs: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """For each day in [first_day, last_day], the last finished run covering it.

    Runs are ordered by started_at, then run_id. A stopped run (NULL
    finished_at) changes nothing. A ``full_rebuild`` covers every day; a
    ``range`` run covers its inclusive bounds, NULL meaning open, and
    nothing when its start is after its end. Output: metric_date, run_id,
    started_at. Each run is expanded to the days it covers, so the table
    has at most (runs x days) rows before the aggregation.
    """
    lo, hi = F.lit(first_day).cast(DateType()), F.lit(last_day).cast(DateType())
    is_full = F.col("mode") == F.lit("full_rebuild")
    start = F.when(is_full, lo).otherwise(F.greatest(F.coalesce("range_start", lo), lo))
    end = F.when(is_full, hi).otherwise(F.least(F.coalesce("range_end", hi), hi))
    covered = (
        runs.where(F.col("finished_at").isNotNull())
        .where(is_full | (F.col("mode") == F.lit("range")))
        .select("run_id", "started_at", start.alias("_from"), end.alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
        .select(
            "run_id",
            "started_at",
            F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias("metric_date"),
        )
    )
    order = F.struct("started_at", "run_id")
    last = covered.groupBy("metric_date").agg(F.max_by(F.struct("run_id", "started_at"), order).alias("w"))
    return last.select("metric_date", F.col("w.run_id").alias("run_id"), F.col("w.started_at").alias("started_at"))


def refresh_replay(
    df: DataFrame,
    runs: DataFrame,
    cols: ContactColumns = DEFAULT_COLUMNS,
    loaded_column: str = "loaded_at",
) -> DataFrame:
    """The daily table after replaying a log of refresh runs in order.

    Starting from an empty table, each finished run sees only the rows
    loaded by its start; a full rebuild replaces the whole table, a range
    run replaces (or removes) the days of its range. Every run replaces a
    day entirely, so a day's final value is its last covering run's
    recomputation: the replay needs one pass over the source, joining
    each row to its day's last writer and keeping it if it was loaded by
    that run's start. Output: the nine measures and the ``run_id`` that
    last wrote each day.
    """
    require_contact_columns(df, cols)
    c = metrics.dated(classify(df, cols))
    bounds = c.agg(F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi")).first()
    empty = metrics.daily_from_rollup(metrics.day_key_rollup(c.limit(0)))
    if bounds is None or bounds.lo is None:
        return empty.withColumn("run_id", F.lit(None).cast("long"))
    # One row per calendar day at most, and dates end in the year 9999: under four million small rows.
    writers = F.broadcast(last_writer_by_day(runs, bounds.lo, bounds.hi))
    visible = c.join(writers, "metric_date").where(F.col(loaded_column) <= F.col("started_at"))
    rollup = visible.groupBy("metric_date", "key", "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("present")).cast("long").alias("present_rows"),
        F.sum("opens_value").alias("opens"),
        F.sum("clicks_value").alias("clicks"),
    )
    daily = metrics.daily_from_rollup(rollup.drop("run_id"))
    return daily.join(writers.select("metric_date", "run_id"), "metric_date")
