"""Merging a run's aggregates into the stored ones.

Two policies exist. ``upsert_*`` keep every stored row and replace or
insert the run's keys (nothing is ever deleted), the legacy way of
maintaining the tables. ``replace_range`` instead treats a run over a date range
as the complete truth for that range: stored days inside the range that
the run no longer has are removed.

All merges are joins on the table keys. The daily tables hold one row per
day, so Spark broadcasts them by size on its own; the history can hold
hundreds of millions of addresses and is merged with a shuffle join on
the address, one row per address on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.dates import wall_clock
from mailpulse.sources.schema import DAILY_MEASURES, DAILY_SCHEMA, DOMAINS_SCHEMA, conform


def _upsert(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    columns = new.columns
    a, b = (
        df.select(*keys, F.struct(*(c for c in columns if c not in keys)).alias(side))
        for side, df in (("_stored", stored), ("_new", new))
    )
    return a.join(b, keys, "full").select(*keys, F.coalesce("_new", "_stored").alias("_row")).select(
        *(F.col(c) if c in keys else F.col(f"_row.{c}") for c in columns)
    )


def upsert_daily(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Days of ``new`` replace all nine measures or are inserted; the rest stay."""
    return _upsert(conform(stored, DAILY_SCHEMA), conform(new, DAILY_SCHEMA), ["metric_date"])


def upsert_domains(stored: DataFrame, new: DataFrame) -> DataFrame:
    """(day, domain) counts of ``new`` replace or are inserted; none are deleted."""
    return _upsert(
        conform(stored, DOMAINS_SCHEMA), conform(new, DOMAINS_SCHEMA), ["metric_date", "domain"]
    )


def upsert_email_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge per-address history by address.

    occurrences is replaced by the new count (not added); first_seen takes
    the earlier and last_seen the later of both sides, a NULL on one side
    taking the other side's date. Addresses only stored stay unchanged.
    """
    s = stored.select(
        "email",
        F.col("occurrences").alias("_s_occ"),
        F.col("first_seen").alias("_s_first"),
        F.col("last_seen").alias("_s_last"),
    )
    n = new.select(
        "email",
        F.col("occurrences").alias("_n_occ"),
        F.col("first_seen").alias("_n_first"),
        F.col("last_seen").alias("_n_last"),
    )
    merged = s.join(n, "email", "full")
    return merged.select(
        "email",
        F.coalesce("_n_occ", "_s_occ").cast("long").alias("occurrences"),
        F.least("_s_first", "_n_first").alias("first_seen"),
        F.greatest("_s_last", "_n_last").alias("last_seen"),
    )


def in_day_range(day: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Whether ``day`` lies in [start, end]; NULL bounds are open."""
    pred = F.lit(True)
    if start is not None:
        pred = pred & (day >= F.lit(start))
    if end is not None:
        pred = pred & (day <= F.lit(end))
    return pred


def replace_range(
    stored: DataFrame,
    new: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    day_column: str = "metric_date",
) -> DataFrame:
    """Stored rows outside [start, end] plus all rows of ``new``.

    ``new`` must hold only in-range days; stored in-range days it lacks are
    removed. Running it twice with the same ``new`` gives the same table.
    """
    columns = new.columns
    outside = stored.where(~in_day_range(F.col(day_column), start, end))
    return outside.select(columns).unionByName(new.select(columns))


def stamp_audit(stored: DataFrame, merged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Set created_at and updated_at on a merged daily table.

    Inserted days get both stamps set to ``run_ts``. Stored days keep their
    created_at; their updated_at becomes ``run_ts`` only when one of the
    nine measures changed (NULL equals only NULL).
    """
    ts = wall_clock(run_ts)
    s = stored.select(
        "metric_date",
        F.lit(True).alias("_stored"),
        *[F.col(m).alias(f"_s_{m}") for m in DAILY_MEASURES],
        F.col("created_at").alias("_s_created"),
        F.col("updated_at").alias("_s_updated"),
    )
    m = conform(merged, DAILY_SCHEMA)
    j = m.join(s, "metric_date", "left")
    changed = F.lit(False)
    for name in DAILY_MEASURES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"_s_{name}"))
    is_new = F.col("_stored").isNull()
    return j.select(
        *m.columns,
        F.when(is_new, ts).otherwise(F.col("_s_created")).cast("timestamp_ntz").alias("created_at"),
        F.when(is_new | changed, ts)
        .otherwise(F.col("_s_updated"))
        .cast("timestamp_ntz")
        .alias("updated_at"),
    )
