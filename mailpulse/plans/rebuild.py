"""Full rebuild: recompute and publish every email-quality table.

The source is read and classified once. Its (day, key) rollup is written
first, as the ``day_keys`` table; the daily metrics, daily domain counts
and per-address history are then aggregated from that written table, so
no later step re-reads or re-classifies the source and a lost executor
only costs the rollup partitions it held, not the whole lineage. The
detail export needs the raw rows and reads the source a second time; the
per-address dimension counts are then aggregated from the written detail
table, which holds exactly the columns they need.

Every table goes into a new version of a ``TableStore`` and the version
is committed only when all of them are written, so readers switch from
the previous complete set to the new one at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from mailpulse.functions.dates import wall_clock
from mailpulse.operators import metrics
from mailpulse.operators.prepare import classify
from mailpulse.sources.detail import DETAIL_SCHEMA, detail_rows
from mailpulse.sources.schema import (
    AUDIT_COLUMNS,
    DAILY_MEASURES,
    DAILY_SCHEMA,
    DEFAULT_COLUMNS,
    DOMAINS_SCHEMA,
    HISTORY_SCHEMA,
    ContactColumns,
    conform,
    require_contact_columns,
)
from mailpulse.sources.store import TableStore, new_version
from mailpulse.sources.tables import DAILY_STORED_SCHEMA, HISTORY_STORED_SCHEMA
from mailpulse.sources.workspace import cut_lineage

DAILY = "metrics_daily"
DOMAINS = "metrics_top_domains_daily"
HISTORY = "metrics_repeated_emails"
OCCURRENCES = "metrics_repeated_emails_daily"
DETAIL = "data_full"
DAY_KEYS = "day_keys"
CARRIED = "carried_history"

DAY_KEYS_SCHEMA = StructType(
    [
        StructField("metric_date", DateType()),
        StructField("key", StringType()),
        StructField("rows", LongType()),
        StructField("present_rows", LongType()),
        StructField("opens", DoubleType()),
        StructField("clicks", DoubleType()),
    ]
)

OCCURRENCES_SCHEMA = StructType(
    [
        StructField("email", StringType()),
        StructField("agency", StringType()),
        StructField("Destination", StringType()),
        StructField("condactivacion", StringType()),
        StructField("Localizador", StringType()),
        StructField("metric_date", DateType()),
        StructField("occurrences", LongType()),
    ]
)

SCHEMAS = {
    DAILY: DAILY_STORED_SCHEMA,
    DOMAINS: DOMAINS_SCHEMA,
    HISTORY: HISTORY_SCHEMA,
    OCCURRENCES: OCCURRENCES_SCHEMA,
    DETAIL: DETAIL_SCHEMA,
    DAY_KEYS: DAY_KEYS_SCHEMA,
    CARRIED: HISTORY_SCHEMA,
}

PARTITIONS = {DETAIL: ["year", "month"]}

ALL_TABLES = (DAY_KEYS, DAILY, DOMAINS, HISTORY, DETAIL, OCCURRENCES)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class Published:
    """The tables of one committed version, read back from the store."""

    store: TableStore
    version: str

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, SCHEMAS.get(name), version=self.version)

    @property
    def daily(self) -> DataFrame:
        """The daily metrics without their audit stamps."""
        return conform(self.table(DAILY), DAILY_SCHEMA)


def table_writer(
    store: TableStore,
    version: str,
    on_written: Callable[[str], None] | None,
    tables: tuple[str, ...],
) -> Callable[[str, Callable[[], DataFrame]], None]:
    """A function writing one named table of ``version`` with its fixed schema.

    Tables outside ``tables`` and tables already complete in ``version``
    (a restarted run) are skipped without building their plans.
    """

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        if name not in tables or store.is_written(version, name):
            return
        store.write(version, name, conform(build(), SCHEMAS[name]), PARTITIONS.get(name))
        if on_written is not None:
            on_written(name)

    return write


def full_rebuild(
    df: DataFrame,
    store: TableStore,
    cols: ContactColumns = DEFAULT_COLUMNS,
    version: str | None = None,
    on_written: Callable[[str], None] | None = None,
    tables: tuple[str, ...] | None = None,
    run_ts: dt.datetime | None = None,
) -> Published:
    """Recompute all published tables from the whole source and switch to them.

    Checks the email and date columns before reading any row. Restarting
    with the same ``version`` after a stop resumes: finished tables are
    kept and the rest are rewritten in place. ``on_written`` is called
    after each table is written. Nothing of an earlier version survives in
    the new one, and an empty source publishes empty tables. ``tables``
    limits the run to some of the published tables.
    """
    require_contact_columns(df, cols)
    tables = tables or ALL_TABLES
    version = version or new_version()
    write = table_writer(store, version, on_written, tables)

    def rollup() -> DataFrame:
        return metrics.day_key_rollup(classify(df, cols))

    if DAY_KEYS in tables:
        write(DAY_KEYS, rollup)
        day_keys = store.read(DAY_KEYS, DAY_KEYS_SCHEMA, version=version)
    else:
        day_keys = cut_lineage(rollup())
    stamp = wall_clock(run_ts or _utc_now())
    write(
        DAILY,
        lambda: metrics.daily_from_rollup(day_keys)
        .withColumn("created_at", stamp)
        .withColumn("updated_at", stamp),
    )
    write(DOMAINS, lambda: metrics.domains_from_rollup(day_keys))
    write(HISTORY, lambda: metrics.history_from_rollup(day_keys))
    # The dimension counts read the written detail table (narrower than the
    # source and already cut to dated rows) instead of scanning the source again.
    write(DETAIL, lambda: detail_rows(df, cols))
    write(OCCURRENCES, lambda: metrics.occurrences_from_detail(detail_table(store, version, cols, df)))
    store.replace(version)
    return Published(store, version)


def detail_table(store: TableStore, version: str, cols: ContactColumns, df: DataFrame) -> DataFrame:
    """The version's written detail table, or the source's detail rows if it
    is not part of this run."""
    if store.is_written(version, DETAIL):
        return store.read(DETAIL, DETAIL_SCHEMA, version=version)
    return detail_rows(df, cols)


METRIC_TABLE_KEYS = {DAILY: ("metric_date",), DOMAINS: ("metric_date", "domain"), HISTORY: ("email",)}

# The three metric tables as they are first created: all daily measures are whole numbers.
METRIC_TABLES = {
    DAILY: StructType([StructField("metric_date", DateType()), *(StructField(m, LongType()) for m in DAILY_MEASURES), *AUDIT_COLUMNS]),
    DOMAINS: DOMAINS_SCHEMA,
    HISTORY: HISTORY_STORED_SCHEMA,
}


def create_metric_tables(store: TableStore, tables: dict[str, StructType] | None = None) -> Published:
    """Add those of ``tables`` (all published ones by default) that the store lacks, empty and with the given schemas.

    Every table already there, of these or others, stays as it is, without a
    copy. Changes nothing if none is missing.
    """
    tables = tables or {name: SCHEMAS[name] for name in ALL_TABLES}
    while True:
        current = store.current_version()
        there = [name for name in SCHEMAS if store.has_table(name, current)]
        missing = [name for name in tables if name not in there]
        if not missing:
            return Published(store, current)
        version = new_version()
        for name in there:
            store.link(version, name, current)
        for name in missing:
            store.write(version, name, store.spark.createDataFrame([], tables[name]), PARTITIONS.get(name))
        if store.commit(version, current):
            return Published(store, version)


def describe_tables(published: Published, keys: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Columns of published tables: table_name, column_name, position, data_type, in_key and table_rows."""
    keys = keys or METRIC_TABLE_KEYS
    rows = [
        (name, field.name, i, field.dataType.simpleString().removesuffix("_ntz"), field.name in key)
        for name, key in keys.items()
        for i, field in enumerate(published.store.read(name, version=published.version).schema, 1)
    ]
    columns = published.store.spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, in_key boolean"
    )
    # One row per table.
    counts = F.broadcast(table_row_counts(published, list(keys)).withColumnRenamed("rows", "table_rows"))
    return columns.join(counts, "table_name")


def table_row_counts(published: Published, names: list[str]) -> DataFrame:
    """(table_name, rows) of published tables, counted by reading them back."""
    parts = [
        published.table(n).groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").alias("rows"))
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
