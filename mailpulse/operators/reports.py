"""Filtered-selection reports and all-time reports from stored aggregates.

A filtered selection is the set of contact rows matching a report request:
a creation-day range and up to four dimension patterns. Every range
report is computed from the selection's per-key counts (``key_counts``):
one aggregation whose NULL-key group absorbs all rows without a valid
address. Headline counts, quality reasons, top domains and top repeated
addresses are all small aggregates of that one table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mailpulse.operators.prepare import (
    classify,
    day_range_predicate,
    dimension_predicate,
    midnight_range_predicate,
)
from mailpulse.sources.schema import DAILY_MEASURES, DEFAULT_COLUMNS, ContactColumns
from mailpulse.sources.workspace import cut_lineage


@dataclass(frozen=True)
class ReportFilter:
    """A report request: four dimension patterns and a creation-day range.

    Blank patterns filter nothing; NULL dates are open bounds.
    """

    agency: str | None = None
    destination: str | None = None
    condition: str | None = None
    locator: str | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None


def selection(
    df: DataFrame,
    request: ReportFilter,
    cols: ContactColumns = DEFAULT_COLUMNS,
    compat: bool = False,
) -> DataFrame:
    """The classified rows a report request selects.

    Days lie in [start, end] as whole days; with both bounds open undated
    rows count too, otherwise they are out; start after end selects
    nothing. Each non-blank pattern must be found in its field ignoring
    case; a NULL field never matches.

    ``compat`` applies the legacy rules: timestamps compared with
    midnight of each bound, and NULL fields and addresses read as the text
    ``None``.
    """
    make_range = midnight_range_predicate if compat else day_range_predicate
    date_pred = make_range(df, cols.created, request.start, request.end)
    dim_pred = dimension_predicate(
        {
            cols.agency: request.agency,
            cols.destination: request.destination,
            cols.condition: request.condition,
            cols.locator: request.locator,
        },
        null_as_text=compat,
    )
    out = df
    for pred in (date_pred, dim_pred):
        if pred is not None:
            out = out.where(pred)
    return classify(out, cols, null_as_text=compat)


def key_counts(selected: DataFrame) -> DataFrame:
    """Per key of a selection: ``rows`` and ``present_rows``.

    All rows without a valid address share the NULL key.
    """
    return selected.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("present")).cast("long").alias("present_rows"),
    )


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def kpis_from_counts(counts: DataFrame) -> DataFrame:
    """The five headline counts from per-key counts; all 0 on no rows."""
    valid_rows = F.when(F.col("key").isNotNull(), F.col("rows"))
    return counts.agg(
        _sum0(F.col("rows")).alias("total"),
        _sum0(F.col("present_rows")).alias("with_email"),
        _sum0(valid_rows).alias("valid"),
        _sum0(valid_rows).alias("sendable"),
        F.count("key").cast("long").alias("unique_sendable"),
    )


def range_kpis(selected: DataFrame) -> DataFrame:
    """Rows, rows with an address, valid, sendable and distinct sendable keys."""
    return kpis_from_counts(key_counts(selected))


def range_email_counts(selected: DataFrame) -> DataFrame:
    """Rows per valid key in the selection: ``email``, ``occurrences``."""
    return (
        selected.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("email"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _reasons(values: dict[str, Column], frame: DataFrame) -> DataFrame:
    row = frame.select([v.cast("long").alias(k) for k, v in values.items()])
    return row.unpivot([], list(values), "reason", "count")


def reasons_from_counts(counts: DataFrame, compat: bool = False) -> DataFrame:
    """The four quality reasons of a selection from its per-key counts.

    Default: ok = distinct keys, duplicate = valid rows beyond each key's
    first, empty = rows without an address, invalid_format = malformed rows;
    they sum to the selected rows. ``compat`` applies the legacy
    rules: ok = valid rows and duplicate = rows whose key repeats minus
    the number of distinct keys, which can be negative.
    """
    is_key = F.col("key").isNotNull()
    totals = counts.agg(
        _sum0(F.col("rows")).alias("total"),
        _sum0(F.col("present_rows")).alias("with_email"),
        _sum0(F.when(is_key, F.col("rows"))).alias("valid"),
        F.count("key").cast("long").alias("unique"),
        _sum0(F.when(is_key & (F.col("rows") > 1), F.col("rows"))).alias("repeated_rows"),
    )
    t = {c: F.col(c) for c in totals.columns}
    if compat:
        ok, dup = t["valid"], t["repeated_rows"] - t["unique"]
    else:
        ok, dup = t["unique"], t["valid"] - t["unique"]
    values = {
        "ok": ok,
        "duplicate": dup,
        "empty": t["total"] - t["with_email"],
        "invalid_format": t["with_email"] - t["valid"],
    }
    return _reasons(values, totals)


def dq_reasons(selected: DataFrame, compat: bool = False) -> DataFrame:
    """Quality reasons (reason, count) of a selection."""
    return reasons_from_counts(key_counts(selected), compat)


FUNNEL_STAGES = ["total", "with_email", "valid", "unique", "sendable"]


def funnel_percentages(kpis: DataFrame) -> DataFrame:
    """Five funnel percentages (stage, pct) from a headline-count row.

    total = 100, with_email / total, valid / with_email, unique_sendable /
    total, sendable / total, all times 100 and unrounded. A zero
    denominator gives 0, for the total stage too.
    """

    def pct(num: Column, den: Column) -> Column:
        return F.when(den != 0, num.cast("double") / den * 100.0).otherwise(F.lit(0.0))

    total = F.col("total")
    row = kpis.select(
        pct(total, total).alias("total"),
        pct(F.col("with_email"), total).alias("with_email"),
        pct(F.col("valid"), F.col("with_email")).alias("valid"),
        pct(F.col("unique_sendable"), total).alias("unique"),
        pct(F.col("sendable"), total).alias("sendable"),
    )
    return row.unpivot([], FUNNEL_STAGES, "stage", "pct")


def top_domains_range(selected: DataFrame, k: int = 10, keep_case: bool = False) -> DataFrame:
    """The ``k`` most frequent domains among the selection's valid rows.

    Domains are lower-case unless ``keep_case`` keeps them as typed (the
    text after the last ``@``). Ties go to the smaller domain.
    """
    valid = selected.where(F.col("valid"))
    domain = F.substring_index("clean", "@", -1) if keep_case else F.col("domain")
    return (
        valid.groupBy(domain.alias("domain"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("domain"))
        .limit(k)
    )


def top_duplicate_emails(selected: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` valid keys repeated most often in the selection."""
    return (
        range_email_counts(selected)
        .where(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), F.asc("email"))
        .limit(k)
    )


# ---------------------------------------------------------------- all-time


def history_totals(daily: DataFrame) -> DataFrame:
    """Sums of five stored daily measures; 0 on an empty table.

    ``unique_valid_emails`` is a sum of daily distinct counts, not an
    all-time distinct count.
    """
    names = ["total_rows", "with_email", "valid_emails", "sendable_emails", "unique_valid_emails"]
    return daily.agg(*[_sum0(F.col(n)).alias(n) for n in names])


def date_bounds(daily: DataFrame) -> DataFrame:
    """First and last stored day: the default report range."""
    return daily.agg(
        F.min("metric_date").alias("date_min"), F.max("metric_date").alias("date_max")
    )


def daily_series_long(daily: DataFrame) -> DataFrame:
    """One row per stored day and measure: metric_date, variable, value."""
    wide = daily.select(
        "metric_date", *[F.col(m).cast("double").alias(m) for m in DAILY_MEASURES]
    )
    return wide.unpivot("metric_date", DAILY_MEASURES, "variable", "value")


def top_domains_history(domains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with the largest all-time count of stored rows."""
    return (
        domains.groupBy("domain")
        .agg(_sum0(F.col("cnt")).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc("domain"))
        .limit(k)
    )


# Orders of four fields whose beginnings are all 16 subsets of them.
_FIELD_ORDERS = [(0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2), (1, 3)]
# Rows that one task may hold in all these orders, about 2 KB each.
_ORDERED_AT_ONCE = 200_000


def _with_first_of_key(rows: DataFrame, names: list[str], partitions: int) -> DataFrame:
    """``rows`` with ``first``: bit g is set in one row per key and combination of the fields in subset g.

    Subsets have the numbers that ``grouping_id`` gives them. ``rows`` has one
    row per key and combination of all four fields; rows without a key have no
    bit. All windows work on one exchange by key, into ``partitions`` parts.
    """
    # Rows without a key need no company, so they are spread over the tasks.
    spread = F.when(F.col("key").isNull(), F.hash(*names))
    rows = rows.withColumns({"spread": spread, "first": F.lit(0)}).repartition(partitions, "key", "spread")
    seen = set()
    for order in ([names[i] for i in order] for order in _FIELD_ORDERS):
        before = F.lag(F.struct(*order)).over(Window.partitionBy("key", "spread").orderBy(*order))
        first, same = F.col("first"), F.col("before").isNotNull()
        for size in range(len(order) + 1):
            if size:
                same = same & F.col(f"before.{order[size - 1]}").eqNullSafe(F.col(order[size - 1]))
            subset = sum(1 << (len(names) - 1 - i) for i, name in enumerate(names) if name not in order[:size])
            if subset not in seen:
                seen.add(subset)
                first = first.bitwiseOR(F.when(same | F.col("key").isNull(), 0).otherwise(1 << subset))
        rows = rows.withColumn("before", before).withColumn("first", first).drop("before")
    return rows


def report_cube(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Headline counts for every combination of agency, destination, condition and month.

    One row per combination of values in each of the 16 subsets of the four
    fields; ``grouped_by`` names the subset's fields. Fields outside it are
    NULL; inside it NULL is a value of its own, undated rows have the month
    NULL. Distinct addresses are counted in each group as a whole.

    An address counts in a group through the first of its rows there. Those
    rows are marked for all subsets at once and summed per combination of the
    four fields, so only these sums are multiplied by the subsets, never the
    addresses.
    """
    c = classify(df, cols).withColumn("month", F.trunc("metric_date", "month"))
    names = {"agency": cols.agency, "Destination": cols.destination, "condactivacion": cols.condition, "month": "month"}
    rollup = c.groupBy(*(F.col(f"`{source}`").alias(name) for name, source in names.items()), "key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("present").alias("present_rows"), F.count_if("valid").alias("valid_rows")
    )
    measures = ["rows", "present_rows", "valid_rows"]
    subsets = range(1 << len(names))
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // _ORDERED_AT_ONCE + 1)
    sums = _with_first_of_key(rollup, list(names), partitions).groupBy(*names).agg(
        *(F.sum(m).alias(m) for m in measures), *(F.count_if(F.col("first").bitwiseAND(1 << g) != 0).alias(f"keys_{g}") for g in subsets)
    )
    inside = [F.when(F.grouping(name) == 0, F.lit(name)) for name in names]
    keys = F.array(*(F.sum(f"keys_{g}") for g in subsets))
    return sums.cube(*names).agg(
        F.concat_ws(",", *inside).alias("grouped_by"),
        F.sum("rows").alias("total"),
        F.sum("present_rows").alias("with_email"),
        F.sum("valid_rows").alias("valid"),
        F.get(keys, F.grouping_id().cast("int")).alias("unique_sendable"),
    ).select("grouped_by", *names, "total", "with_email", "valid", "unique_sendable")


def rank_by(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank`` (1, 2, ...) in the given total order, computed distributedly.

    Rows are range-partitioned by the order, so every partition holds a
    contiguous slice of ranks; the table of per-partition row counts (one
    row per partition) gives each slice its offset, and rows are numbered
    within their own partition only. The order must be total (include a
    unique tie-breaker). The partitioned copy is checkpointed so counting
    and numbering see the same partitions.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = cut_lineage(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    # One row per partition.
    ranked = parted.join(F.broadcast(offsets), "_part").withColumn(
        "rank", (F.coalesce("_offset", F.lit(0)) + F.row_number().over(within)).cast("long")
    )
    return ranked.drop("_part", "_offset")


# Rows that one task may sort to cut out a page.
_SORTED_AT_ONCE = 10_000


def _before_page(buckets: DataFrame, first: int, size: int) -> Row:
    """The buckets that hold the ranks first + 1 to first + size: their range, rows, and the rows before them.

    ``buckets`` has one row per bucket, so the running total is over a small table.
    """
    order = Window.orderBy("bucket")
    placed = buckets.withColumn("until", F.sum("n").over(order)).withColumn("before", F.col("until") - F.col("n"))
    return placed.where((F.col("until") > first) & (F.col("before") < first + size)).agg(
        F.min("bucket").alias("low"), F.max("bucket").alias("high"), F.min("before").alias("before"), F.sum("n").alias("n")
    ).first()


def email_history_ranked(history: DataFrame, page: int = 0, size: int = 10) -> DataFrame:
    """One page of the stored history, by occurrences descending.

    Ties go to the smaller address; ``rank`` counts from 1. Counting the
    addresses per number of occurrences tells where the page lies. While too
    many addresses share that place, they are counted by ever longer
    beginnings. So any page takes a few counts and a sort of its surroundings,
    never a sort of the history.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    first = page * size
    rows = history.select("email", "occurrences", "first_seen", "last_seen")
    near, before = rows, 0
    for length in count(0, 2):
        bucket = F.struct((-F.col("occurrences")).alias("occurrences"), F.substring("email", 1, length).alias("start"))
        found = _before_page(near.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")), first - before, size)
        if found.n is None:
            return rows.limit(0).withColumn("rank", F.lit(0).cast("long"))
        low, high = (F.struct(F.lit(b.occurrences).alias("occurrences"), F.lit(b.start).alias("start")) for b in (found.low, found.high))
        # The plain bounds on occurrences reach the scan.
        near = near.where(F.col("occurrences").between(-found.high.occurrences, -found.low.occurrences))
        near = near.where((bucket >= low) & (bucket <= high))
        before += found.before
        whole = found.low == found.high and len(found.low.start or "") < length  # equal addresses only
        if found.n <= max(_SORTED_AT_ONCE, size) or whole:
            break
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("email"))) + before
    return near.withColumn("rank", rank.cast("long")).where(F.col("rank").between(first + 1, first + size))
