"""Report jobs: a filtered selection's screen, the all-time screen, and a
batch of saved requests answered in one pass.

Range reports aggregate the selection once into per-key counts, cut the
lineage there (a reliable checkpoint in the shared folder), and derive all
five parts from that table: its size is the number of distinct valid
addresses selected, and every part is a small aggregate or top-k of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.operators import reports
from mailpulse.operators.prepare import classify, day_range_predicate, dimension_predicate
from mailpulse.operators.reports import ReportFilter
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns
from mailpulse.sources.tables import MetricTables
from mailpulse.sources.workspace import cut_lineage

_LONG = ["section", "item", "value"]


def _long(section: str, df: DataFrame, item: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("double").alias("value")
    )


def range_report(
    df: DataFrame,
    request: ReportFilter,
    cols: ContactColumns = DEFAULT_COLUMNS,
    top_domains: int = 10,
    top_duplicates: int = 20,
) -> DataFrame:
    """Everything the report screen shows for one request, in long form.

    Rows (section, item, value): ``kpi`` (total, with_email, valid,
    sendable, unique_sendable), ``funnel`` (five percentages), ``reason``
    (four quality reasons), ``top_domain`` (domain, count) and
    ``top_duplicate`` (address, occurrences).
    """
    counts = cut_lineage(reports.key_counts(reports.selection(df, request, cols)))
    kpis = reports.kpis_from_counts(counts)
    kpi_names = ["total", "with_email", "valid", "sendable", "unique_sendable"]
    kpi_rows = kpis.unpivot([], kpi_names, "item", "value")
    funnel = reports.funnel_percentages(kpis)
    reasons = reports.reasons_from_counts(counts)
    keyed = counts.where(F.col("key").isNotNull())
    domains = (
        keyed.groupBy(F.substring_index("key", "@", -1).alias("domain"))
        .agg(F.sum("rows").alias("count"))
        .orderBy(F.desc("count"), F.asc("domain"))
        .limit(top_domains)
    )
    dups = (
        keyed.where(F.col("rows") > 1)
        .orderBy(F.desc("rows"), F.asc("key"))
        .limit(top_duplicates)
    )
    parts = [
        _long("kpi", kpi_rows, F.col("item"), F.col("value")),
        _long("funnel", funnel, F.col("stage"), F.col("pct")),
        _long("reason", reasons, F.col("reason"), F.col("count")),
        _long("top_domain", domains, F.col("domain"), F.col("count")),
        _long("top_duplicate", dups, F.col("key"), F.col("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_report(stored: MetricTables, page_size: int = 10) -> DataFrame:
    """The all-time screen from the stored aggregates only, in long form.

    Rows (section, item, value, day_from, day_to): ``total`` per summed
    measure, one ``bounds`` row named ``range``, ``series`` per day and
    measure, ``top_domain`` per domain and ``history`` for the first page
    of addresses by occurrences. Columns a section does not use are NULL.
    """
    no_day = F.lit(None).cast("date")
    totals = reports.history_totals(stored.daily)
    names = totals.columns
    total_rows = totals.unpivot([], names, "item", "value").select(
        F.lit("total").alias("section"), "item", F.col("value").cast("double"), no_day.alias("day_from"), no_day.alias("day_to")
    )
    bounds = reports.date_bounds(stored.daily).select(
        F.lit("bounds").alias("section"),
        F.lit("range").alias("item"),
        F.lit(None).cast("double").alias("value"),
        F.col("date_min").alias("day_from"),
        F.col("date_max").alias("day_to"),
    )
    series = reports.daily_series_long(stored.daily).select(
        F.lit("series").alias("section"),
        F.col("variable").alias("item"),
        "value",
        F.col("metric_date").alias("day_from"),
        no_day.alias("day_to"),
    )
    top = reports.top_domains_history(stored.domains).select(
        F.lit("top_domain").alias("section"),
        F.col("domain").alias("item"),
        F.col("cnt").cast("double").alias("value"),
        no_day.alias("day_from"),
        no_day.alias("day_to"),
    )
    page = reports.email_history_ranked(stored.history, page=0, size=page_size).select(
        F.lit("history").alias("section"),
        F.col("email").alias("item"),
        F.col("occurrences").cast("double").alias("value"),
        F.col("first_seen").alias("day_from"),
        F.col("last_seen").alias("day_to"),
    )
    out = total_rows
    for p in (bounds, series, top, page):
        out = out.unionByName(p)
    return out


# Saved requests evaluated per pass over the contacts. Each request is one
# predicate column; a larger batch widens the projection, not the shuffle.
REQUESTS_PER_PASS = 64


def _request_predicate(df: DataFrame, r, cols: ContactColumns) -> Column:
    pred = F.lit(True)
    date_pred = day_range_predicate(df, cols.created, r.start_date, r.end_date)
    if date_pred is not None:
        pred = pred & date_pred
    dim_pred = dimension_predicate(
        {
            cols.agency: r.agency_pattern,
            cols.destination: r.destination_pattern,
            cols.condition: r.condition_pattern,
            cols.locator: r.locator_pattern,
        }
    )
    if dim_pred is not None:
        pred = pred & dim_pred
    return F.coalesce(pred, F.lit(False))


def report_batch(
    df: DataFrame, requests: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Headline counts for every saved report request.

    The requests are parameters, not data: they are read on the driver in
    batches of ``REQUESTS_PER_PASS`` and turned into one predicate column
    each. One pass over the contacts then tags every row with the ids of
    the requests it satisfies and explodes only those matches; counts per
    (request, key) are aggregated map-side before the shuffle. No row is
    paired with a request it does not satisfy. Requests with an empty
    selection get zeros.
    """
    fields = [
        "request_id",
        "agency_pattern",
        "destination_pattern",
        "condition_pattern",
        "locator_pattern",
        "start_date",
        "end_date",
    ]
    ids = requests.select("request_id")
    tagged_parts = []
    batch = []
    for r in requests.select(fields).toLocalIterator():
        batch.append(r)
        if len(batch) == REQUESTS_PER_PASS:
            tagged_parts.append(_tag(df, batch, cols))
            batch = []
    if batch:
        tagged_parts.append(_tag(df, batch, cols))
    zero = F.lit(0).cast("long")
    if not tagged_parts:
        return ids.select("request_id", *[zero.alias(n) for n in ["total", "with_email", "valid", "sendable", "unique_sendable"]])
    tagged = tagged_parts[0]
    for p in tagged_parts[1:]:
        tagged = tagged.unionByName(p)
    per_key = tagged.groupBy("request_id", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("present")).cast("long").alias("present_rows")
    )
    valid_rows = F.when(F.col("key").isNotNull(), F.col("rows"))
    counts = per_key.groupBy("request_id").agg(
        F.sum("rows").cast("long").alias("total"),
        F.sum("present_rows").cast("long").alias("with_email"),
        F.coalesce(F.sum(valid_rows), F.lit(0)).cast("long").alias("valid"),
        F.count("key").cast("long").alias("unique_sendable"),
    )
    out = ids.join(counts, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce("total", zero).alias("total"),
        F.coalesce("with_email", zero).alias("with_email"),
        F.coalesce("valid", zero).alias("valid"),
        F.coalesce("valid", zero).alias("sendable"),
        F.coalesce("unique_sendable", zero).alias("unique_sendable"),
    )


def _tag(df: DataFrame, batch: list, cols: ContactColumns) -> DataFrame:
    # A one-element array per satisfied request, concatenated: built-in array
    # functions keep the predicates inside generated code (a lambda-based
    # array filter would evaluate them row by row through the interpreter).
    none = F.array().cast("array<bigint>")
    matches = F.concat(
        *[
            F.when(_request_predicate(df, r, cols), F.array(F.lit(r.request_id).cast("bigint"))).otherwise(none)
            for r in batch
        ]
    )
    c = classify(df, cols)
    return c.select(F.explode(matches).alias("request_id"), "key", "present")
