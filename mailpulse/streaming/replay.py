"""Feeding a stored contact table to a stream in load order, as if its rows landed again.

This is how the tables that a stream keeps get their history: the table is
cut into consecutive slices of load time, and each slice lands and is taken
in before the next one does. Late rows so arrive in the same order as they
once did, and the stream goes on from the same progress folder afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.sources.workspace import scratch_path
from mailpulse.streaming import jobs

SLICES = 4


def replay(
    contacts: DataFrame,
    start: Callable[[DataFrame, str, str], StreamingQuery],
    out: str,
    checkpoint: str,
    slices: int = SLICES,
    loaded_column: str = "loaded_at",
    after_slice: Callable[[str], None] | None = None,
) -> None:
    """Run the job ``start`` (one of ``jobs.start_*``) over ``contacts``, one batch or more per slice.

    ``after_slice`` is called with ``out`` when a slice has been taken in.
    Rows without a load time come first. An empty table gives one empty slice.
    """
    spark, landing = contacts.sparkSession, scratch_path(contacts.sparkSession, "landing")
    loaded = F.col(loaded_column)
    bounds = contacts.agg(F.min(loaded).alias("low"), F.max(loaded).alias("high")).first()
    span = (bounds.high - bounds.low) / slices if bounds.low is not None else None
    ends = [bounds.low + span * i for i in range(1, slices)] if span else []
    lower = None
    for i, upper in enumerate([*ends, None]):
        rows = contacts
        if lower is not None:
            rows = rows.where(loaded >= F.lit(lower.isoformat(sep=" ")).cast(contacts.schema[loaded_column].dataType))
        if upper is not None:
            before = loaded < F.lit(upper.isoformat(sep=" ")).cast(contacts.schema[loaded_column].dataType)
            rows = rows.where(before | loaded.isNull() if lower is None else before)
        rows.write.parquet(f"{landing}/slice={i:04d}")
        jobs.run_to_end(start(jobs.contact_stream(spark, f"{landing}/*", contacts.schema), out, checkpoint))
        if after_slice is not None:
            after_slice(out)
        lower = upper
