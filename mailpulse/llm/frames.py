"""Intermediate tables in the cluster's shared folder, and joins that split hot keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.sources.workspace import scratch_path


def kept_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read the copy.

    The copy outlives the executors that made it, holds nothing in memory
    and lets a later join start from a plain scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


OWN_ID = "_own_id"


def with_unique_ids(docs: DataFrame, number_nulls: bool = False) -> DataFrame:
    """``docs`` with a doc_id that no two rows share, and the row's own one as ``_own_id``.

    Ids that are unique already stay. Otherwise rows are numbered in the
    order of their ids, rows of one id by text, so that the earliest stays
    the earliest. Rows without an id keep none, or with ``number_nulls`` come
    after all others.
    """
    own = docs.withColumn(OWN_ID, F.col("doc_id"))
    counted = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    odd = F.col("doc_id").isNull() if number_nulls else F.lit(False)
    if counted.where(odd | (F.col("doc_id").isNotNull() & (F.col("n") > 1))).isEmpty():
        return own
    number = F.monotonically_increasing_id()
    ordered = own.orderBy(F.col("doc_id").asc_nulls_last(), "text")
    numbered = number if number_nulls else F.when(F.col("doc_id").isNotNull(), number)
    return kept_copy(ordered.withColumn("doc_id", numbered), "numbered")


def dealt_copy(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` to the shared folder in buckets of ``key`` and read the copy.

    The rows cross the network once; joins of the copy on ``key`` then
    shuffle only their other side. The table's name leaves the catalog at
    once: its files, not the name, are what the returned frame reads.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.option("path", scratch_path(spark, name)).saveAsTable(table)
    copy = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return copy


def by_key(rows: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Left join of ``rows`` with a written ``table`` that has one row per key.

    Both sides reach the join straight from their own exchange, the shape in
    which adaptive execution splits a hot key's rows over several tasks.
    """
    return rows.join(table, key, "left")
