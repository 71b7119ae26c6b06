"""Daily, monthly and per-agency email-quality aggregates.

The daily metrics need an exact count of distinct valid keys per day. They
are computed in two aggregation steps: a rollup per (day, key), then a
rollup per day. Spark aggregates each step partially before its shuffle,
so rows of one address on one day collapse map-side, and every row without
a valid key shares one NULL-key group per day and task. A hot address (an
agency mailbox typed in place of guests' addresses) is split by day in the
first step and never lands whole in one task. The (day, key) rollup is
also the source of the daily domain counts and the per-address history, so
a rebuild scans and classifies the source once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.functions import WHITESPACE
from mailpulse.operators.prepare import classify
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _long_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def dated(classified: DataFrame) -> DataFrame:
    """Rows with a creation day."""
    return classified.where(F.col("metric_date").isNotNull())


def day_key_rollup(classified: DataFrame) -> DataFrame:
    """Counts per (metric_date, key) over dated rows.

    Columns: metric_date, key (NULL for all rows without a valid address),
    rows, present_rows, opens, clicks.
    """
    return (
        dated(classified)
        .groupBy("metric_date", "key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("present")).alias("present_rows"),
            F.sum("opens_value").alias("opens"),
            F.sum("clicks_value").alias("clicks"),
        )
    )


def daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """The nine daily measures from a (metric_date, key) rollup."""
    valid_rows = F.when(F.col("key").isNotNull(), F.col("rows"))
    agg = rollup.groupBy("metric_date").agg(
        _long_sum(F.col("rows")).alias("total_rows"),
        _long_sum(F.col("present_rows")).alias("with_email"),
        _long_sum(valid_rows).alias("valid_emails"),
        F.count("key").cast("long").alias("unique_valid_emails"),
        F.coalesce(F.sum("opens"), F.lit(0.0)).alias("total_opens"),
        F.coalesce(F.sum("clicks"), F.lit(0.0)).alias("total_clicks"),
    )
    return agg.select(
        "metric_date",
        "total_rows",
        "with_email",
        "valid_emails",
        (F.col("with_email") - F.col("valid_emails")).alias("invalid_emails"),
        (F.col("valid_emails") - F.col("unique_valid_emails")).alias("duplicates_extra_rows"),
        "unique_valid_emails",
        F.col("valid_emails").alias("sendable_emails"),
        "total_opens",
        "total_clicks",
    )


def domains_from_rollup(rollup: DataFrame) -> DataFrame:
    """Valid rows per (metric_date, lower-case domain) from the rollup."""
    return (
        rollup.where(F.col("key").isNotNull())
        .groupBy("metric_date", F.substring_index("key", "@", -1).alias("domain"))
        .agg(_long_sum(F.col("rows")).alias("cnt"))
    )


def history_from_rollup(rollup: DataFrame) -> DataFrame:
    """Rows and first and last day per valid key from the rollup."""
    return (
        rollup.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("email"))
        .agg(
            _long_sum(F.col("rows")).alias("occurrences"),
            F.min("metric_date").alias("first_seen"),
            F.max("metric_date").alias("last_seen"),
        )
    )


def metrics_daily(
    df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS, null_as_text: bool = False
) -> DataFrame:
    """Daily email-quality counts and engagement totals, one row per day.

    ``null_as_text`` counts a NULL address as the text ``None``: present
    and invalid, as the legacy figures count it.
    """
    return daily_from_rollup(day_key_rollup(classify(df, cols, null_as_text)))


def daily_quality_counts(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per day: rows, rows with an address, valid, invalid and sendable rows."""
    c = dated(classify(df, cols))
    return (
        c.groupBy("metric_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            _count_if(F.col("present")).alias("with_email"),
            _count_if(F.col("valid")).alias("valid_emails"),
            _count_if(F.col("present") & ~F.col("valid")).alias("invalid_emails"),
        )
        .withColumn("sendable_emails", F.col("valid_emails"))
    )


def daily_unique_emails(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per day: distinct valid keys (0 on a day without valid rows)."""
    return daily_from_rollup(day_key_rollup(classify(df, cols))).select(
        "metric_date", "unique_valid_emails"
    )


def daily_duplicate_rows(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per day: valid rows beyond the first of each address that day."""
    return daily_from_rollup(day_key_rollup(classify(df, cols))).select(
        "metric_date", "duplicates_extra_rows"
    )


def daily_engagement(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per day: total opens and clicks over all dated rows."""
    c = dated(classify(df, cols))
    return c.groupBy("metric_date").agg(
        F.sum("opens_value").alias("total_opens"),
        F.sum("clicks_value").alias("total_clicks"),
    )


def domains_daily(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Valid rows per day and lower-case domain (every domain, not a top-k)."""
    c = dated(classify(df, cols)).where(F.col("valid"))
    return c.groupBy("metric_date", "domain").agg(F.count(F.lit(1)).alias("cnt"))


def email_history(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per valid key: dated rows carrying it and its first and last day."""
    c = dated(classify(df, cols)).where(F.col("valid"))
    return c.groupBy(F.col("key").alias("email")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("metric_date").alias("first_seen"),
        F.max("metric_date").alias("last_seen"),
    )


def email_history_by_agency(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per valid key and agency value: dated rows, distinct bookings, first and last day.

    An address that many bookings of one agency carry is most likely the
    agency's own, typed in place of the guests'. Agencies are compared as
    written; NULL is one agency. Bookings without a locator are not counted.
    """
    locator = F.col(f"`{cols.locator}`")
    c = dated(classify(df, cols)).where(F.col("valid")).select(
        F.col("key").alias("email"), F.col(f"`{cols.agency}`").alias("agency"), "metric_date",
        F.when(locator != "", locator).alias("booking"),
    )
    # Rows of one booking collapse first, which spreads an address with very many bookings over the tasks.
    bookings = c.groupBy("email", "agency", "booking").agg(
        F.count(F.lit(1)).alias("rows"), F.min("metric_date").alias("first"), F.max("metric_date").alias("last")
    )
    return bookings.groupBy("email", "agency").agg(
        F.sum("rows").alias("occurrences"),
        F.count("booking").alias("bookings"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


# Texts typed where there is no address, in lower case.
PLACEHOLDERS = ["n/a", "sin correo", "no tiene", "null", "none", "0", "-", "."]


def invalid_email_reasons(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per day, the malformed addresses by the first reason that fits.

    Reasons in order: placeholder, no_at, several_at, inner_space,
    non_ascii, no_top_level_domain, other. They add up to the day's invalid
    addresses.
    """
    clean = F.col("clean")
    ats = F.length(clean) - F.length(F.translate(clean, "@", ""))
    reason = (
        F.when(F.translate(clean, _UPPER, _UPPER.lower()).isin(PLACEHOLDERS), "placeholder")
        .when(ats == 0, "no_at")
        .when(ats > 1, "several_at")
        .when(F.translate(clean, WHITESPACE, "") != clean, "inner_space")
        .when(clean.rlike("[^\\x00-\\x7F]"), "non_ascii")
        .when(~clean.rlike("\\.[A-Za-z]{2,}\\z"), "no_top_level_domain")
        .otherwise("other")
    )
    c = dated(classify(df, cols)).where(F.col("present") & ~F.col("valid"))
    return c.groupBy("metric_date", reason.alias("reason")).agg(F.count(F.lit(1)).alias("invalid_rows"))


def _lower_each(text: Column) -> Column:
    """Lower case character by character: a capital sigma becomes the same letter anywhere in a word."""
    return F.lower(F.translate(text, "\u03a3", "\u03c3"))


DIMENSION_KEYS = ["email", "agency", "Destination", "condactivacion", "Localizador", "metric_date"]


def occurrences_by_dimension(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows per lower-cased raw address, four dimensions and creation day.

    The address is neither trimmed nor validated. Rows where the address or
    a dimension is NULL are left out; empty text is a value.
    """
    c = classify(df, cols)
    keys = [
        _lower_each(F.col(f"`{cols.email}`")).alias("email"),
        F.col(f"`{cols.agency}`").alias("agency"),
        F.col(f"`{cols.destination}`").alias("Destination"),
        F.col(f"`{cols.condition}`").alias("condactivacion"),
        F.col(f"`{cols.locator}`").alias("Localizador"),
        F.col("metric_date"),
    ]
    return _count_dimensions(c.select(keys))


def occurrences_from_detail(detail: DataFrame) -> DataFrame:
    """The same counts from the detail dataset, which holds these columns."""
    return _count_dimensions(
        detail.select(
            _lower_each(F.col("Email")).alias("email"),
            "agency",
            "Destination",
            "condactivacion",
            "Localizador",
            F.col("Fecha_de_creacion").alias("metric_date"),
        )
    )


def _count_dimensions(keys: DataFrame) -> DataFrame:
    return keys.dropna().groupBy(*DIMENSION_KEYS).agg(F.count(F.lit(1)).alias("occurrences"))


def monthly_metrics(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Email-quality counts per calendar month, distinct keys over the month."""
    c = dated(classify(df, cols)).withColumn("year", F.year("metric_date")).withColumn(
        "month", F.month("metric_date")
    )
    rollup = c.groupBy("year", "month", "key").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("present")).alias("present_rows")
    )
    valid_rows = F.when(F.col("key").isNotNull(), F.col("rows"))
    agg = rollup.groupBy("year", "month").agg(
        _long_sum(F.col("rows")).alias("total_rows"),
        _long_sum(F.col("present_rows")).alias("with_email"),
        _long_sum(valid_rows).alias("valid_emails"),
        F.count("key").cast("long").alias("unique_valid_emails"),
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "total_rows",
        "with_email",
        "valid_emails",
        (F.col("with_email") - F.col("valid_emails")).alias("invalid_emails"),
        "unique_valid_emails",
        (F.col("valid_emails") - F.col("unique_valid_emails")).alias("duplicates_extra_rows"),
    )


def kpis_by_agency(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Headline counts for every agency value at once, over all rows.

    Agencies compare exactly; NULL is one group. The distinct count goes
    through an (agency, key) rollup, so the largest agency's keys spread
    over all tasks by key instead of meeting in one.
    """
    c = classify(df, cols).withColumn("agency", F.col(f"`{cols.agency}`"))
    rollup = c.groupBy("agency", "key").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("present")).alias("present_rows")
    )
    return rollup.groupBy("agency").agg(
        _long_sum(F.col("rows")).alias("total"),
        _long_sum(F.col("present_rows")).alias("with_email"),
        _long_sum(F.when(F.col("key").isNotNull(), F.col("rows"))).alias("valid"),
        F.count("key").cast("long").alias("unique_sendable"),
    )
