"""Classifying contact rows and filtering them.

``classify`` adds the derived columns every metric is built from:

- ``clean``: the address without surrounding Unicode whitespace
- ``present``: ``clean`` is not empty (a NULL address is empty)
- ``valid``: ``clean`` has a valid format (valid rows are also sendable)
- ``key``: lower-case ``clean`` of a valid row, NULL otherwise
- ``domain``: the text after the ``@`` of ``key``
- ``metric_date``: the calendar day of the creation column
- ``opens_value``, ``clicks_value``: the counters read as numbers

The filters return the source rows unchanged; derived columns are only
used inside their predicates, so Catalyst keeps them out of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from mailpulse.functions import (
    clean_email,
    counter_value,
    day_of,
    email_domain,
    email_key,
    has_email,
    is_valid_email,
)
from mailpulse.functions.dates import wall_clock
from mailpulse.functions.email import NULL_AS_TEXT
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns, require_contact_columns
from mailpulse.sources.workspace import cut_lineage

DERIVED = ["clean", "present", "valid", "key", "domain", "metric_date", "opens_value", "clicks_value"]


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _counter(df: DataFrame, name: str | None) -> Column:
    if name and name in df.columns:
        return counter_value(_col(name))
    return F.lit(0.0)


def classify(
    df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS, null_as_text: bool = False
) -> DataFrame:
    """Add the derived columns listed in the module docstring.

    ``null_as_text`` reads a NULL address as the text ``None`` (present and
    invalid), as the legacy rules do.
    """
    require_contact_columns(df, cols)
    created_type = df.schema[cols.created].dataType
    clean = clean_email(_col(cols.email), null_as_text=null_as_text)
    return (
        df.withColumn("clean", clean)
        .withColumn("present", has_email(F.col("clean")))
        .withColumn("valid", is_valid_email(F.col("clean")))
        .withColumn("key", email_key(F.col("clean")))
        .withColumn("domain", email_domain(F.col("key")))
        .withColumn("metric_date", day_of(_col(cols.created), created_type))
        .withColumn("opens_value", _counter(df, cols.opens))
        .withColumn("clicks_value", _counter(df, cols.clicks))
    )


def as_date(value: dt.date | str | None) -> dt.date | None:
    """A date from a date or an ISO ``YYYY-MM-DD`` text; None stays None."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range_predicate(
    df: DataFrame,
    column: str,
    start: dt.date | str | None,
    end: dt.date | str | None,
) -> Column | None:
    """Predicate keeping rows whose creation day lies in [start, end].

    Both bounds are inclusive whole days; a NULL bound is open; with any
    bound a NULL creation time fails. Returns None when both are open.
    For timestamp columns the predicate compares the column itself with
    typed literals (``ts >= start`` and ``ts < end + 1 day``) so the bounds
    reach the Parquet or JDBC scan as pushed filters.
    """
    start, end = as_date(start), as_date(end)
    if start is None and end is None:
        return None
    data_type = df.schema[column].dataType
    c = _col(column)
    conds = []
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        ts_type = "timestamp_ntz" if isinstance(data_type, TimestampNTZType) else "timestamp"
        if start is not None:
            conds.append(c >= wall_clock(start, ts_type))
        if end is not None:
            conds.append(c < wall_clock(end + dt.timedelta(days=1), ts_type))
    else:
        day = c if isinstance(data_type, DateType) else day_of(c, data_type)
        if start is not None:
            conds.append(day >= F.lit(start))
        if end is not None:
            conds.append(day <= F.lit(end))
    pred = conds[0]
    for extra in conds[1:]:
        pred = pred & extra
    return pred


def midnight_range_predicate(
    df: DataFrame, column: str, start: dt.date | str | None, end: dt.date | str | None
) -> Column | None:
    """Bounds under the legacy rules: timestamps compared with midnight.

    ``start 00:00 <= ts <= end 00:00``, so of the end day only rows created
    exactly at midnight are kept.
    """
    start, end = as_date(start), as_date(end)
    if start is None and end is None:
        return None
    data_type = df.schema[column].dataType
    c = _col(column)
    if isinstance(data_type, StringType):
        c = F.try_to_timestamp(F.btrim(c))
    ts_type = "timestamp" if isinstance(data_type, TimestampType) else "timestamp_ntz"
    conds = []
    if start is not None:
        conds.append(c >= wall_clock(start, ts_type))
    if end is not None:
        conds.append(c <= wall_clock(end, ts_type))
    pred = conds[0]
    for extra in conds[1:]:
        pred = pred & extra
    return pred


def filter_date_range(
    df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    cols: ContactColumns = DEFAULT_COLUMNS,
    midnight_bounds: bool = False,
) -> DataFrame:
    """Rows whose creation day lies within inclusive bounds (NULL = open).

    ``midnight_bounds`` compares timestamps against midnight of each bound,
    as the legacy rules do.
    """
    make = midnight_range_predicate if midnight_bounds else day_range_predicate
    pred = make(df, cols.created, start, end)
    return df if pred is None else df.where(pred)


def drop_undated(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows whose creation time is not NULL (placeholder dates stay)."""
    data_type = df.schema[cols.created].dataType
    if isinstance(data_type, StringType):
        return df.where(day_of(_col(cols.created), data_type).isNotNull())
    return df.where(_col(cols.created).isNotNull())


def _keep_where(df: DataFrame, cols: ContactColumns, pred: Column) -> DataFrame:
    return classify(df, cols).where(pred).select([_col(c) for c in df.columns])


def filter_has_email(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows that carry some address text after trimming whitespace."""
    return _keep_where(df, cols, F.col("present"))


def filter_valid_email(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows whose trimmed address has a valid format (hence sendable)."""
    return _keep_where(df, cols, F.col("valid"))


def filter_invalid_email(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows with address text of a malformed format; empty is not invalid."""
    return _keep_where(df, cols, F.col("present") & ~F.col("valid"))


def is_blank(pattern: str | None) -> bool:
    return pattern is None or pattern.strip() == ""


def pattern_predicate(field: Column, pattern: str | None, null_as_text: bool = False) -> Column | None:
    """Case-insensitive, unanchored regular-expression search in a field.

    Case folding is Unicode-aware (``bahía`` finds ``BAHÍA``); accents and
    Unicode normal forms are not folded. A NULL field never matches, unless
    ``null_as_text`` reads it as the text ``None``. A blank pattern gives None
    (no filter).
    """
    if is_blank(pattern):
        return None
    text = field.cast("string")
    if null_as_text:
        text = F.coalesce(text, F.lit(NULL_AS_TEXT))
    return F.coalesce(text.rlike("(?iu)" + pattern), F.lit(False))


def dimension_predicate(
    patterns: dict[str, str | None], null_as_text: bool = False
) -> Column | None:
    """AND of the non-blank patterns, keyed by column name."""
    pred = None
    for column, pattern in patterns.items():
        p = pattern_predicate(_col(column), pattern, null_as_text)
        if p is not None:
            pred = p if pred is None else pred & p
    return pred


def filter_dimensions(
    df: DataFrame,
    agency: str | None = None,
    destination: str | None = None,
    condition: str | None = None,
    locator: str | None = None,
    cols: ContactColumns = DEFAULT_COLUMNS,
    null_as_text: bool = False,
) -> DataFrame:
    """Rows whose dimensions contain every given case-insensitive pattern."""
    pred = dimension_predicate(
        {
            cols.agency: agency,
            cols.destination: destination,
            cols.condition: condition,
            cols.locator: locator,
        },
        null_as_text,
    )
    return df if pred is None else df.where(pred)


def key_occurrences(classified: DataFrame) -> DataFrame:
    """Rows per valid key over the given rows: ``email``, ``occurrences``."""
    return (
        classified.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("email"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def filter_repeated(counts: DataFrame) -> DataFrame:
    """Keep the addresses seen on more than one row."""
    return counts.where(F.col("occurrences") > 1)


def flag_duplicates(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every row plus ``is_duplicate``: its valid key is on more than one row.

    The first occurrence is flagged too. Repeated keys are found with an
    aggregation (only keys are shuffled) and joined back on the key. Rows
    without a valid key never take part in the join: in a shuffle join they
    would all share the NULL key and land in one task, so they are flagged
    false directly and unioned back. The repeated keys are checkpointed
    before the join: adaptive execution splits a hot key's rows only where
    both sides come straight from a shuffle, not from an aggregation.
    """
    c = classify(df, cols)
    source_cols = [_col(x) for x in df.columns]
    repeated = cut_lineage(filter_repeated(key_occurrences(c)).select(F.col("email").alias("_repeated_key")))
    repeated = repeated.withColumn("_repeated", F.lit(True))
    keyed = c.where(F.col("key").isNotNull())
    joined = keyed.join(repeated, keyed["key"] == repeated["_repeated_key"], "left").select(
        *source_cols, F.coalesce(F.col("_repeated"), F.lit(False)).alias("is_duplicate")
    )
    unkeyed = c.where(F.col("key").isNull()).select(*source_cols, F.lit(False).alias("is_duplicate"))
    return joined.unionByName(unkeyed)
