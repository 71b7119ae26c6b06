"""The contact table as its change feed describes it.

A change carries all values of one contact (``row_id``) or deletes it. The
change with the greatest ``change_id`` counts, whenever it arrives: a late
older change never undoes a newer one, and a change that arrives twice
counts once. The newest change per contact is a maximum, so it can be taken
per task, per batch and over batches in any order. Deleted contacts keep
their row, marked as deleted, for the older changes that may still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_changes(changes: DataFrame, values: list[str]) -> DataFrame:
    """Per row_id, the struct ``latest``: change_id, deleted and ``values`` of its newest change.

    Only the op ``delete``, spelt exactly so, deletes; any other sets the contact.
    """
    deleted = F.coalesce(F.col("op") == "delete", F.lit(False)).alias("deleted")
    return changes.groupBy("row_id").agg(F.max(F.struct("change_id", deleted, *values)).alias("latest"))


def existing_contacts(newest: DataFrame) -> DataFrame:
    """row_id and values of the contacts whose newest change does not delete them."""
    return newest.where("not latest.deleted").select("row_id", "latest.*").drop("change_id", "deleted")
