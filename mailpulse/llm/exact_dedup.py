"""Exact duplicates of a growing document folder, found by a stream with durable state.

The stream keeps one entry per distinct text, for ever, in a disk-backed
state store: the digest, how many rows carry it, and the identifier and
place (file and row number) of the row that stays. Rows are combined within
each task before they reach the state, so a text with a million copies
costs the state one update per task. Where a digest occurs again, the full
texts are compared, read again from the kept row's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm.frames import by_key, kept_copy
from mailpulse.sources.workspace import scratch_path

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# State on disk, without the megabytes that every partition of it would reserve ahead.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def _rows(docs: DataFrame) -> DataFrame:
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = normalised(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), place.alias("place"), text.alias("content"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
    )


def update_groups(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Feed the files of ``source`` that are new since the last call into the state under ``folder``.

    Returns the groups of equal texts over all files so far: text_sha256,
    keep (doc_id and place of the row with the largest doc_id) and
    group_size. After a stop, the next call goes on with the files that were
    not finished.
    """
    schema = spark.read.parquet(source).schema
    # As a pattern the path may name one file; a stream takes a plain path for a folder.
    pattern = f"{source[:-1]}[{source[-1]}]"
    groups = _rows(spark.readStream.schema(schema).parquet(pattern)).groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        stream = groups.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
        stream.option("checkpointLocation", f"{folder}/state").start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Every batch holds the new totals of the groups it touched; the largest is the latest.
    saved = spark.read.schema(
        "text_sha256 string, keep struct<doc_id: long, place: struct<file: string, row: long>>, group_size long"
    ).parquet(f"{folder}/groups")
    return saved.groupBy("text_sha256").agg(
        F.max_by("keep", "group_size").alias("keep"), F.max("group_size").alias("group_size")
    )


def _compare_bytes(rows: DataFrame, repeated: DataFrame) -> None:
    """Stop if two texts share a digest but not their bytes."""
    hits = kept_copy(rows.join(repeated, "text_sha256").select("text_sha256", "place", "keep", "content"), "hits")
    kept = hits.where(F.col("place") == F.col("keep.place")).select("text_sha256", F.col("content").alias("kept_content"))
    different = hits.join(kept_copy(kept, "kept-texts"), "text_sha256").where("content <> kept_content")
    if clash := different.select("text_sha256").head(1):
        raise ValueError(f"different texts share the digest {clash[0][0]}")


def exact_duplicates(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Group of every row of the Parquet documents at ``source``, dropped rows included.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Output: doc_id, keep_id (the largest doc_id of the group),
    group_size, kept (whether the row is the one that stays; of rows that
    repeat the doc_id one stays) and text_sha256. Null ids rank lowest.
    ``folder`` holds the state between calls; without it, the state is new.
    Files that land during a call may count in its groups; their rows are in
    the output of the next one.
    """
    # Lists the files before the stream does, so that every row's group is known.
    documents = _rows(spark.read.parquet(source))
    groups = kept_copy(update_groups(spark, source, folder or scratch_path(spark, "exact-dedup")), "groups")
    # The row that stays may be in a file that landed since.
    _compare_bytes(_rows(spark.read.parquet(source)), groups.where("group_size > 1").drop("group_size"))
    return by_key(documents.drop("content"), groups, "text_sha256").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
        "text_sha256",
    )
