"""Reading contacts from a SQL database and upserting metrics into one.

The scan is a partitioned JDBC read: ``numPartitions`` connections each
read one stride of the creation column, and the day bounds are compared on
the column itself so that the database applies them (Spark pushes them
into each stride's WHERE clause). The strides only split the work; the
day predicate is what selects rows.

The sink replaces a staging table with the run's rows through Spark's JDBC
writer (batched inserts from every task), then issues one set-based upsert
statement from the driver and drops the staging table. Spark's writer has
no upsert mode, so that one statement goes through a plain JDBC
connection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.operators.prepare import day_range_predicate
from mailpulse.sources.schema import DAILY_MEASURES, DEFAULT_COLUMNS, ContactColumns, require_contact_columns

# Columns whose stored value an upsert only widens: the new value must compare so to replace it.
_WIDENED = {"first_seen": "<", "last_seen": ">"}


def scan_contacts(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    cols: ContactColumns = DEFAULT_COLUMNS,
    num_partitions: int = 64,
    stride_bounds: tuple[dt.date, dt.date] | None = None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The address, creation and counter columns of a SQL contact table.

    Rows are kept whose creation day lies in [start, end] (NULL = open);
    with any bound, undated rows are out. ``stride_bounds`` sets the
    partition strides of the creation column and defaults to the day bounds.
    With an open bound, give it: without strides one connection reads the
    table. The table's own span would not do, as one placeholder date far
    in the past would leave nearly all rows in the last stride.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", True)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    lo, hi = stride_bounds or (start, end)
    if lo is not None and hi is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", cols.created)
            .option("lowerBound", lo.isoformat())
            .option("upperBound", (hi + dt.timedelta(days=1)).isoformat())
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    require_contact_columns(df, cols)
    wanted = [c for c in (cols.email, cols.created, cols.opens, cols.clicks) if c and c in df.columns]
    out = df.select([F.col(f"`{c}`") for c in wanted])
    pred = day_range_predicate(out, cols.created, start, end)
    return out if pred is None else out.where(pred)


def _new_value(column: str, stored: str, given: str) -> str:
    """What an upsert stores in ``column``; a missing date on one side never replaces the other's."""
    if column not in _WIDENED:
        return given
    replaces = f"{stored} IS NULL OR {given} {_WIDENED[column]} {stored}"
    return f"CASE WHEN {replaces} THEN {given} ELSE {stored} END"


def upsert_statement(
    target: str, staging: str, keys: list[str], columns: list[str], dialect: str = "merge"
) -> str:
    """One set-based statement that upserts ``staging`` into ``target``.

    ``merge`` is standard SQL MERGE; ``mysql`` uses INSERT ... ON DUPLICATE
    KEY UPDATE, which needs a primary key on ``keys`` in the target. The
    new values replace the stored ones, except that first_seen keeps the
    earlier and last_seen the later of both.
    """
    values = [c for c in columns if c not in keys]
    col_list = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = {_new_value(c, f'{target}.{c}', f'VALUES({c})')}" for c in values)
        return (
            f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {updates}"
        )
    if dialect != "merge":
        raise ValueError(f"unknown dialect {dialect!r}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = {_new_value(c, f't.{c}', f's.{c}')}" for c in values)
    inserted = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({inserted})"
    )


def _execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def daily_for_sql(daily: DataFrame) -> DataFrame:
    """The daily table as SQL stores it: engagement totals as whole numbers."""
    return daily.select(
        "metric_date",
        *[F.col(m).cast("long") for m in DAILY_MEASURES[:7]],
        *[F.round(F.col(m)).cast("long").alias(m) for m in DAILY_MEASURES[7:]],
    )


def sink_upsert(
    df: DataFrame,
    url: str,
    target: str,
    keys: list[str],
    staging: str | None = None,
    dialect: str = "merge",
    properties: dict[str, str] | None = None,
) -> None:
    """Upsert ``df`` into ``target`` by ``keys`` through a staging table.

    An empty ``df`` changes nothing. The staging table is replaced, merged
    and dropped; the merge and the drop run in one transaction.
    """
    if df.isEmpty():
        return
    staging = staging or f"{target}_staging"
    props = dict(properties or {})
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    statement = upsert_statement(target, staging, keys, df.columns, dialect)
    _execute(df.sparkSession, url, [statement, f"DROP TABLE {staging}"], props)
