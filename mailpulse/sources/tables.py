"""Loading the contact table and the stored aggregate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.sources.schema import (
    AUDIT_COLUMNS,
    DAILY_SCHEMA,
    DOMAINS_SCHEMA,
    HISTORY_SCHEMA,
    StructField,
    StructType,
    TimestampNTZType,
    conform,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class MetricTables:
    """The three published aggregates: daily metrics, daily domains, history."""

    daily: DataFrame
    domains: DataFrame
    history: DataFrame


DAILY_STORED_SCHEMA = StructType(DAILY_SCHEMA.fields + AUDIT_COLUMNS)
HISTORY_STORED_SCHEMA = StructType(
    HISTORY_SCHEMA.fields + [StructField("updated_at", TimestampNTZType(), True)]
)


def coerce_daily(df: DataFrame) -> DataFrame:
    """The daily table with its fixed types; the date column becomes a date.

    Audit stamps are kept when the source has them.
    """
    out = df.withColumn("metric_date", F.to_date("metric_date"))
    schema = DAILY_STORED_SCHEMA if "created_at" in df.columns else DAILY_SCHEMA
    return conform(out, schema)


def load_metric_tables(
    spark: SparkSession, daily_path: str, domains_path: str, history_path: str
) -> MetricTables:
    """Load the three stored aggregates with their fixed schemas."""
    daily = coerce_daily(spark.read.parquet(daily_path))
    domains = conform(spark.read.parquet(domains_path), DOMAINS_SCHEMA)
    hist_src = spark.read.parquet(history_path)
    hist_schema = HISTORY_STORED_SCHEMA if "updated_at" in hist_src.columns else HISTORY_SCHEMA
    history = conform(hist_src, hist_schema)
    return MetricTables(daily, domains, history)
