"""Streaming maintenance of the email-quality aggregates.

Contact rows land as Parquet files in a folder. Each job reads them with
Structured Streaming and keeps an aggregate exactly current, late rows
included: a row created weeks before it lands simply updates the state
of its (old) day.

How it works:

- Every value kept is a sum, a minimum or a maximum, so a micro-batch is
  aggregated on its own and its groups are written by ``foreachBatch`` to a
  folder named after the batch id. No state store is needed, however old
  the table. A batch replayed after a failure rewrites the same folder with
  the same rows; a restarted query resumes with the files not yet read.
- Readers combine the increments of every group (``current_values``).
  ``compact`` folds the batches into a committed snapshot, so reads stay
  proportional to the table, not to the stream's age; the sinks run it
  themselves every ``COMPACT_EVERY`` batches.

Distinct addresses per day do not add up, so the daily stream keeps the
(day, address) rollup and the daily table is aggregated from it.

The detail export needs no state: it appends to the year/month folders
through Spark's file sink, whose commit log writes every row exactly once
across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailpulse.operators import metrics
from mailpulse.operators.changes import existing_contacts, newest_changes
from mailpulse.operators.prepare import classify
from mailpulse.sources.detail import DETAIL_SCHEMA, detail_rows
from mailpulse.sources.schema import DAILY_SCHEMA, DEFAULT_COLUMNS, ContactColumns
from mailpulse.sources.tables import MetricTables


def contact_stream(
    spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the contact rows landing as Parquet files under ``landing``.

    ``landing`` may be a glob. Files are taken oldest first, all new ones at
    once unless ``max_files_per_trigger`` says how many.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


@dataclass(frozen=True)
class StreamTable:
    """An aggregate kept by a stream: its folder, group keys and schema.

    ``combine`` names how increments of a value are combined: min or max; others are summed.
    """

    path: str
    keys: tuple[str, ...]
    schema: StructType
    combine: dict[str, str] = field(default_factory=dict)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/updates/batch_id={batch_id:012d}"

    def combined(self, rows: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(
            *(getattr(F, self.combine.get(v, "sum"))(v).alias(v) for v in values)
        ).select([f.name for f in self.schema.fields])


# Every this many micro-batches a sink folds its batch folders into a
# committed snapshot, so reads never list more than this many folders.
COMPACT_EVERY = 100


def _write_batch(table: StreamTable, aggregate: Callable[[DataFrame], DataFrame]):
    def write(rows: DataFrame, batch_id: int) -> None:
        aggregate(rows).write.mode("overwrite").parquet(table.batch_path(batch_id))
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(rows.sparkSession, table)

    return write


def _committed_snapshot(spark: SparkSession, table: StreamTable) -> int | None:
    try:
        log = spark.read.schema("through long").json(f"{table.path}/snapshots/_committed")
    except AnalysisException:
        return None
    return log.agg(F.max("through")).first()[0]


def _updates(spark: SparkSession, table: StreamTable) -> DataFrame:
    return (
        spark.read.schema(StructType(list(table.schema.fields)).add("batch_id", "long"))
        .option("basePath", f"{table.path}/updates")
        .parquet(f"{table.path}/updates")
    )


def read_snapshot(spark: SparkSession, table: StreamTable) -> DataFrame:
    """The rows of the latest committed snapshot, without the batches after it."""
    return spark.read.schema(table.schema).parquet(f"{table.path}/snapshots/through={_committed_snapshot(spark, table)}")


def current_values(spark: SparkSession, table: StreamTable, upto: int | None = None) -> DataFrame:
    """The current value of every group, after batch ``upto`` if given.

    Reads the latest committed snapshot, if any, and only the batches after it.
    """
    updates = _updates(spark, table)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    base = _committed_snapshot(spark, table)
    if base is not None:
        snapshot = spark.read.schema(table.schema).parquet(f"{table.path}/snapshots/through={base}")
        updates = updates.where(F.col("batch_id") > base).drop("batch_id").unionByName(snapshot)
    return table.combined(updates)


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal tables in any order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def compact(spark: SparkSession, table: StreamTable) -> int | None:
    """Fold every batch written so far into one snapshot; return its batch id.

    The snapshot is read back and compared with the batches, and committed
    only if both give the same values; readers switch to it then and keep
    reading the batch folders until that moment.
    Batch folders covered by a committed snapshot are no longer read and
    may be removed by whoever manages the storage. Safe to run while the
    stream writes newer batches.
    """
    last = _updates(spark, table).agg(F.max("batch_id")).first()[0]
    current = _committed_snapshot(spark, table)
    if last is None or (current is not None and current >= last):
        return current
    folded = current_values(spark, table, upto=last)
    folded.write.mode("overwrite").parquet(f"{table.path}/snapshots/through={last}")
    if _digest(spark.read.schema(table.schema).parquet(f"{table.path}/snapshots/through={last}")) != _digest(folded):
        raise RuntimeError(f"the snapshot through batch {last} differs from the batches that it folds")
    spark.createDataFrame([(last,)], "through long").coalesce(1).write.mode("append").json(
        f"{table.path}/snapshots/_committed"
    )
    return last


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_updates(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: StreamTable, checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(_write_batch(table, aggregate)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------------- jobs

def day_key_table(path: str) -> StreamTable:
    schema = StructType().add("metric_date", "date").add("key", "string").add("rows", "long")
    schema = schema.add("present_rows", "long").add("opens", "double").add("clicks", "double")
    return StreamTable(path, ("metric_date", "key"), schema)


def start_metrics_daily(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the (day, address) rollup current, from which the daily metrics are read."""
    return _start_updates(
        stream, lambda rows: metrics.day_key_rollup(classify(rows, cols)), day_key_table(out), checkpoint, available_now
    )


def read_metrics_daily(spark: SparkSession, out: str) -> DataFrame:
    """The current daily metrics kept by ``start_metrics_daily``."""
    daily = metrics.daily_from_rollup(current_values(spark, day_key_table(out)))
    return daily.select([f.name for f in DAILY_SCHEMA.fields])


def domains_table(path: str) -> StreamTable:
    return StreamTable(
        path,
        ("metric_date", "domain"),
        StructType().add("metric_date", "date").add("domain", "string").add("cnt", "long"),
    )


def start_domains_daily(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the valid rows per day and domain current."""
    return _start_updates(
        stream, lambda rows: metrics.domains_daily(rows, cols), domains_table(out), checkpoint, available_now
    )


def read_domains_daily(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, domains_table(out))


def history_table(path: str) -> StreamTable:
    return StreamTable(
        path,
        ("email",),
        StructType()
        .add("email", "string")
        .add("occurrences", "long")
        .add("first_seen", "date")
        .add("last_seen", "date"),
        {"first_seen": "min", "last_seen": "max"},
    )


def start_email_history(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every valid address's count and first and last day current."""
    return _start_updates(
        stream, lambda rows: metrics.email_history(rows, cols), history_table(out), checkpoint, available_now
    )


def read_email_history(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, history_table(out))


_DIMENSION_KEYS = ("email", "agency", "Destination", "condactivacion", "Localizador", "metric_date")


def occurrences_table(path: str) -> StreamTable:
    schema = StructType()
    for k in _DIMENSION_KEYS[:-1]:
        schema = schema.add(k, "string")
    schema = schema.add("metric_date", "date").add("occurrences", "long")
    return StreamTable(path, _DIMENSION_KEYS, schema)


def start_occurrences_by_dimension(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep rows per lower-cased address, four dimensions and day current."""
    return _start_updates(
        stream, lambda rows: metrics.occurrences_by_dimension(rows, cols), occurrences_table(out), checkpoint,
        available_now,
    )


def read_occurrences_by_dimension(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, occurrences_table(out))


def changed_contacts_table(path: str) -> StreamTable:
    latest = StructType().add("change_id", "long").add("deleted", "boolean").add("metric_date", "date").add("key", "string")
    latest = latest.add("present", "boolean").add("opens_value", "double").add("clicks_value", "double")
    return StreamTable(path, ("row_id",), StructType().add("row_id", "long").add("latest", latest), {"latest": "max"})


def start_contact_changes(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep what the metric tables need of every contact current, from the contact table's change feed.

    A correction, a moved creation day or a deletion replaces what the
    contact had before, so nothing needs to be subtracted.
    """
    values = ["metric_date", "key", "present", "opens_value", "clicks_value"]
    return _start_updates(
        stream, lambda rows: newest_changes(classify(rows, cols), values), changed_contacts_table(out), checkpoint,
        available_now,
    )


def read_changed_metrics(spark: SparkSession, out: str) -> MetricTables:
    """The daily metrics, daily domain counts and address history over the contacts that exist now."""
    rollup = metrics.day_key_rollup(existing_contacts(current_values(spark, changed_contacts_table(out))))
    return MetricTables(
        metrics.daily_from_rollup(rollup), metrics.domains_from_rollup(rollup), metrics.history_from_rollup(rollup)
    )


def start_detail_export(
    stream: DataFrame, out: str, checkpoint: str, cols: ContactColumns = DEFAULT_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every landing dated row to the year/month detail folders."""
    writer = (
        detail_rows(stream, cols)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def read_detail_export(spark: SparkSession, out: str) -> DataFrame:
    """The detail rows committed by the file sink (its commit log is honoured)."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(out).select(
        [f.name for f in DETAIL_SCHEMA.fields]
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    _run(query)
