"""Approximate aggregates for very large contact tables.

Distinct counts use mergeable DataSketches HLL sketches: each task folds
its rows into a fixed-size sketch per group, so the shuffle carries
sketches instead of every distinct address. With 2^16 buckets the standard
error is near 0.4 %, and small groups are counted almost exactly.

Heavy hitters use two passes. The first finds candidates with mergeable
frequent-items sketches, merged in two levels; the second counts the
candidates exactly, joined to the rows as a broadcast table whose size is
bounded by the sketches' tracked-item limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.metrics import dated
from mailpulse.sources.workspace import cut_lineage

# Groups of scan tasks whose sketches are merged together before the final
# merge of one sketch per group.
CANDIDATE_GROUPS = 1024

# Base-2 logarithm of a sketch's buckets.
HLL_LG_K = 16


def _rows_if(condition: Column) -> Column:
    return F.count_if(condition).cast("long")


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def _totals(rows: DataFrame) -> DataFrame:
    """One row: rows, present rows, valid rows and the estimated distinct keys.

    Counts and sketches are combined first within ``CANDIDATE_GROUPS`` groups
    of tasks and then once, so no task merges the sketches of all others.
    """
    per_group = rows.groupBy((F.spark_partition_id() % CANDIDATE_GROUPS).alias("_g")).agg(
        F.count(F.lit(1)).alias("total"),
        _rows_if(F.col("present")).alias("present"),
        _rows_if(F.col("valid")).alias("valid"),
        F.hll_sketch_agg("key", HLL_LG_K).alias("sketch"),
    )
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(f"_{c}") for c in ("total", "present", "valid")]
    return per_group.agg(*counts, _estimate(F.hll_union_agg("sketch")).alias("_distinct"))


def approx_metrics_daily(classified: DataFrame) -> DataFrame:
    """Per day: exact rows and valid rows, approximate distinct valid keys."""
    return dated(classified).groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _rows_if(F.col("valid")).alias("valid_emails"),
        _estimate(F.hll_sketch_agg("key", HLL_LG_K)).alias("unique_valid_emails_approx"),
    )


def approx_unique_emails_total(classified: DataFrame) -> DataFrame:
    """Over dated rows: exact valid rows and approximate distinct valid keys."""
    return _totals(dated(classified)).select(
        F.col("_valid").alias("valid_emails"), F.col("_distinct").alias("unique_valid_emails_approx")
    )


def approx_range_kpis(selected: DataFrame) -> DataFrame:
    """Exact headline counts with an approximate distinct sendable count."""
    return _totals(selected).select(
        F.col("_total").alias("total"),
        F.col("_present").alias("with_email"),
        F.col("_valid").alias("valid"),
        F.col("_distinct").alias("unique_sendable_approx"),
    )


def heavy_addresses(classified: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Valid keys carried by at least ``min_share`` of all valid rows.

    Output (email, occurrences_est). Candidates come from frequent-items
    sketches (``approx_top_k_accumulate``) tracking ``7 / min_share`` items,
    enough to keep every key at or above the share (the sketch's count error
    is under 3.5 / tracked items of the rows). Each scan task folds its rows
    into one sketch; the sketches are merged in two levels, first within
    ``CANDIDATE_GROUPS`` groups of tasks and then once, so no single task
    merges the sketches of every other task. All tracked items are then
    counted exactly in a second pass, so every estimate equals the true
    count and no key below the share is reported.
    """
    if not 0.0001 <= min_share < 1:
        raise ValueError("min_share must lie in [0.0001, 1)")
    tracked = math.ceil(7 / min_share)
    valid = classified.where(F.col("key").isNotNull()).select("key")
    per_group = valid.groupBy((F.spark_partition_id() % CANDIDATE_GROUPS).alias("_g")).agg(
        F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("_s")
    )
    merged = per_group.agg(F.expr(f"approx_top_k_combine(_s, {tracked})").alias("_s"))
    candidates = merged.select(
        F.explode(F.expr(f"approx_top_k_estimate(_s, {tracked})")).alias("_c")
    ).select(F.col("_c.item").alias("key"), F.lit(True).alias("_candidate"))
    # At most ``tracked`` candidate keys (70,000 at the smallest share).
    tagged = valid.join(F.broadcast(candidates), "key", "left")
    # One row per candidate plus one for all other valid rows: the table is
    # as small as the candidate list, and its total is the valid-row count.
    counts = cut_lineage(
        tagged.groupBy(F.when(F.col("_candidate"), F.col("key")).alias("email")).agg(
            F.count(F.lit(1)).alias("n")
        )
    )
    valid_rows = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(
        F.col("email").isNotNull() & (F.col("n") >= F.lit(valid_rows * min_share))
    ).select("email", F.col("n").cast("long").alias("occurrences_est"))
