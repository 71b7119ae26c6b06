"""The detail dataset: every dated contact row, partitioned by year and month.

Report screens read it within a date range. The partition predicate on
``year * 100 + month`` is derived from the range, so Spark lists and reads
only the folders that can hold matching rows; the row-level date bounds
are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from mailpulse.functions import day_of
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns

DETAIL_SCHEMA = StructType(
    [
        StructField("Email", StringType()),
        StructField("agency", StringType()),
        StructField("Destination", StringType()),
        StructField("condactivacion", StringType()),
        StructField("Localizador", StringType()),
        StructField("Fecha_de_creacion", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)


def detail_rows(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Dated rows: raw address, four dimensions, creation date, year, month.

    Values are not trimmed or validated; repeats are kept.
    """
    created = df.schema[cols.created]
    day = day_of(F.col(f"`{cols.created}`"), created.dataType)
    out = df.select(
        F.col(f"`{cols.email}`").cast("string").alias("Email"),
        F.col(f"`{cols.agency}`").cast("string").alias("agency"),
        F.col(f"`{cols.destination}`").cast("string").alias("Destination"),
        F.col(f"`{cols.condition}`").cast("string").alias("condactivacion"),
        F.col(f"`{cols.locator}`").cast("string").alias("Localizador"),
        day.alias("Fecha_de_creacion"),
    ).where(F.col("Fecha_de_creacion").isNotNull())
    return out.withColumn("year", F.year("Fecha_de_creacion").cast("int")).withColumn(
        "month", F.month("Fecha_de_creacion").cast("int")
    )


# Rows per output file; keeps files of a month bounded whatever the input split.
MAX_RECORDS_PER_FILE = 5_000_000


def write_detail(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write detail rows partitioned by year and month.

    By default an existing ``path`` is an error rather than replaced; pass
    ``mode="overwrite"`` to replace it, or use a ``TableStore`` version.

    Rows are rebalanced by month first, which gives each month few files and
    splits large months over several tasks.
    """
    (
        rows.hint("rebalance", "year", "month").write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("year", "month")
        .parquet(path)
    )


def scan_detail(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Detail rows whose creation date lies in [start, end] (NULL = open).

    Folders whose year and month lie wholly outside the range are skipped.
    """
    df = spark.read.schema(DETAIL_SCHEMA).option("basePath", path).parquet(path)
    ym = F.col("year") * 100 + F.col("month")
    if start is not None:
        df = df.where((ym >= start.year * 100 + start.month) & (F.col("Fecha_de_creacion") >= F.lit(start)))
    if end is not None:
        df = df.where((ym <= end.year * 100 + end.month) & (F.col("Fecha_de_creacion") <= F.lit(end)))
    return df.select([f.name for f in DETAIL_SCHEMA.fields])
