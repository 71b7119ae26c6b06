"""A daily table kept in one folder per day, of which a refresh writes only the days that changed.

Layout under the store's root::

    parts/<table>/version=<version>/metric_date=<day>/   the rows of one day
    versions/<version>/<table>_parts/                     which version's folder holds each day

The list of parts is a table of the ``TableStore``, so a commit switches all
days at once, and kept days are neither written nor copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailpulse.operators.merge import in_day_range
from mailpulse.sources.schema import conform
from mailpulse.sources.store import TableStore, new_version

_PARTS = "metric_date date, part string"


class DayParts:
    """The table ``name`` of ``store``, with one folder per metric_date; ``keys`` tell the rows of a day apart."""

    def __init__(self, store: TableStore, name: str, schema: StructType, keys: list[str]):
        self.store, self.name, self.schema, self.keys = store, name, schema, keys
        self.root = f"{store.root}/parts/{name}"

    def parts(self) -> dict[dt.date, str]:
        """The version that holds each published day; one entry per calendar day."""
        if not self.store.has_table(f"{self.name}_parts"):
            return {}
        return {row.metric_date: row.part for row in self.store.read(f"{self.name}_parts", _PARTS).collect()}

    def read(self, parts: dict[dt.date, str] | None = None) -> DataFrame:
        """All rows as published, or of the given parts; only their folders are listed."""
        parts = self.parts() if parts is None else parts
        paths = [f"{self.root}/version={part}/metric_date={day}" for day, part in parts.items()]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        rows = self.store.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
        return conform(rows, self.schema)

    def refresh(self, rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Publish ``rows`` as the whole truth for the days in [start, end].

        Returns (metric_date, status) of every day published afterwards:
        added, rewritten or kept. In-range days without rows are no longer
        published. Merges again if another run has published meanwhile.
        """
        spark, rows = self.store.spark, conform(rows, self.schema)
        while True:
            base, before = self.store.current_version(), self.parts()
            inside = {day: part for day, part in before.items() if (not start or day >= start) and (not end or day <= end)}
            values = [c for c in self.schema.names if c not in self.keys]
            old = self.read(inside).select(*self.keys, F.struct(*values).alias("_old"))
            pairs = rows.select(*self.keys, F.struct(*values).alias("_new")).join(old, self.keys, "full")
            differs = ~F.col("_new").eqNullSafe(F.col("_old"))
            days = pairs.groupBy("metric_date").agg(F.max(differs).alias("differs"), F.count("_new").alias("rows")).collect()
            changed = [row.metric_date for row in days if row.differs and row.rows]
            version = new_version()
            if changed:  # one row per calendar day at most
                wanted = F.broadcast(spark.createDataFrame([(day,) for day in changed], "metric_date date"))
                rows.where(in_day_range(F.col("metric_date"), start, end)).join(wanted, "metric_date", "left_semi").hint(
                    "rebalance", "metric_date"
                ).write.partitionBy("metric_date").parquet(f"{self.root}/version={version}")
            gone = {row.metric_date for row in days if not row.rows}
            after = {day: part for day, part in before.items() if day not in gone} | dict.fromkeys(changed, version)
            if after != before or base is None:
                self.store.write(version, f"{self.name}_parts", spark.createDataFrame(list(after.items()), _PARTS))
                if not self.store.commit(version, base):
                    continue
            status = [(day, "kept" if day not in changed else "rewritten" if day in before else "added") for day in after]
            return spark.createDataFrame(status, "metric_date date, status string")
