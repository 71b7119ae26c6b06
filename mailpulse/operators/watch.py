"""Watching quality: agencies whose share of valid addresses drops, and stored tables that went wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.operators import metrics
from mailpulse.operators.prepare import classify
from mailpulse.sources.schema import DAILY_MEASURES, DEFAULT_COLUMNS, ContactColumns
from mailpulse.sources.tables import MetricTables
from mailpulse.sources.workspace import cut_lineage


def agency_quality_drops(
    df: DataFrame, weeks: int = 8, limit: float = -3.0, cols: ContactColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per agency and week, the share of valid addresses, tested against the agency's weeks just before.

    The base share is taken over the ``weeks`` calendar weeks before, weeks
    without rows included, with one valid and one invalid row added so that
    it is never 0 or 1. ``z`` is the distance from it in standard errors of a
    proportion; a week dropped if z is ``limit`` or less. Weeks without rows
    before them have neither.
    """
    c = metrics.dated(classify(df, cols)).withColumn("week", F.trunc("metric_date", "week"))
    weekly = c.groupBy(F.col(f"`{cols.agency}`").alias("agency"), "week").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("valid").alias("valid_rows")
    )
    number = F.floor(F.datediff("week", F.lit("1900-01-01").cast("date")) / 7)
    before = Window.partitionBy("agency").orderBy("_week").rangeBetween(-weeks, -1)
    n, v = F.sum("total_rows").over(before), F.sum("valid_rows").over(before)
    shares = weekly.withColumn("_week", number).withColumns(
        {"valid_share": F.col("valid_rows") / F.col("total_rows"), "base_share": (v + 1) / (n + 2)}
    )
    base = F.col("base_share")
    z = (F.col("valid_share") - base) / F.sqrt(base * (1 - base) / F.col("total_rows"))
    return shares.withColumn("z", z).select(
        "agency", "week", "total_rows", "valid_rows", "valid_share", "base_share", "z",
        F.coalesce(F.col("z") <= limit, F.lit(False)).alias("dropped"),
    )


def _same(a: Column, b: Column, tolerance: float | None = None) -> Column:
    if tolerance is None:
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def table_differences(
    stored: DataFrame, source: DataFrame, keys: list[str], values: dict[str, float | None]
) -> DataFrame:
    """Keys on which two tables disagree, with status missing, extra or changed and both rows.

    ``values`` names the compared columns and the relative tolerance of each,
    if any; NULL equals only NULL. Keys are unique and not NULL on each side.
    Columns: the keys, status, stored and source (structs of the values, NULL
    on the side that lacks the key).
    """
    sides = {"stored": stored, "source": source}
    a, b = (df.select(*keys, F.struct(*values).alias(side)) for side, df in sides.items())
    same = F.lit(True)
    for name, tolerance in values.items():
        same = same & _same(F.col(f"stored.{name}"), F.col(f"source.{name}"), tolerance)
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("source").isNull(), "extra").when(~same, "changed")
    return a.join(b, keys, "full").withColumn("status", status).where("status IS NOT NULL")


def audit_stored_metrics(df: DataFrame, stored: MetricTables, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every key of the three stored tables that is missing, left over or different from a recount of ``df``.

    Totals of opens and clicks are equal within a relative 1e-9. Columns:
    table_name, metric_date (NULL for the history), name (domain or address,
    NULL for the daily table), status, stored_rows and source_rows.
    """
    rollup = cut_lineage(metrics.day_key_rollup(classify(df, cols)))
    exact = dict.fromkeys(DAILY_MEASURES)
    checks = [
        ("stored_daily", stored.daily, metrics.daily_from_rollup(rollup), ["metric_date"],
         exact | {"total_opens": 1e-9, "total_clicks": 1e-9}, "total_rows"),
        ("stored_domains", stored.domains, metrics.domains_from_rollup(rollup), ["metric_date", "domain"], {"cnt": None}, "cnt"),
        ("stored_history", stored.history, metrics.history_from_rollup(rollup), ["email"],
         dict.fromkeys(["occurrences", "first_seen", "last_seen"]), "occurrences"),
    ]
    found = []
    for name, table, source, keys, values, rows in checks:
        day = F.col("metric_date") if "metric_date" in keys else F.lit(None).cast("date")
        text = F.col(keys[-1]) if keys[-1] != "metric_date" else F.lit(None).cast("string")
        found.append(
            table_differences(table, source, keys, values).select(
                F.lit(name).alias("table_name"), day.alias("metric_date"), text.alias("name"), "status",
                F.col(f"stored.{rows}").alias("stored_rows"), F.col(f"source.{rows}").alias("source_rows"),
            )
        )
    return found[0].unionByName(found[1]).unionByName(found[2])
