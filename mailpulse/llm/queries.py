"""The training-data operators applied to whole tables of a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm import (
    alignment,
    bpe,
    exact_dedup,
    line_dedup,
    minhash,
    mixing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    toxicity,
    warc,
)
from mailpulse.llm.labelled import fold_of
from mailpulse.sources.workspace import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes of every document."""
    return mixing.words_taken(mixing.plan(table(spark, folder, "documents")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one up to one changed word."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document covered by a 200-byte string that occurs elsewhere too, removed."""
    return suffix_dedup.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from compressed web archives of all pages."""
    archives = warc.write_archives(table(spark, folder, "pages"), scratch_path(spark, "warc"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    words = vocabulary()
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), words).drop("text")
    return bpe.decode_ids(encoded, words).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document and the document that stays."""
    return exact_dedup.exact_duplicates(spark, f"{folder}/documents.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; every fifth document is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.train(documents, table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it passes the rules of its language and source."""
    return quality_rules.apply_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, at a similarity of 0.85 of five-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; every fourth document is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = quality_classifier.train(documents, table(spark, folder, "labels"), ~held_out)
    return quality_classifier.score_quality(documents, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level BPE and of the piece model line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    documents = table(spark, folder, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.align_documents(documents, vocabulary(), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
