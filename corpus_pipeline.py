"""From raw documents to encoded training blocks, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again as the docs of the next. All but the last
return the columns of the documents table.

A null text counts as empty. Rows that share a doc_id, or have none, are
documents of their own: the earliest of equal ones stays, rows without an id
come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm import bpe, line_dedup, minhash, mixing, quality_classifier
from mailpulse.llm.frames import OWN_ID, kept_copy, with_unique_ids
from mailpulse.llm.queries import table, vocabulary
from mailpulse.llm.text import IS_SPACE, column_bytes, runs, slices

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for every row, and its own one as given_id."""
    return with_unique_ids(docs.select(COLUMNS), number_nulls=True).withColumnRenamed(OWN_ID, "given_id")


def _own_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.col("given_id")).select(COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below 0.7."""
    model = quality_classifier.train(docs, table(spark, folder, "labels"), F.lit(True))
    return quality_classifier.score_quality(docs, model, COLUMNS).where("score >= 0.7").select(COLUMNS)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which no line is left."""
    cleaned = line_dedup.remove_repeated_lines(_numbered(docs))
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return _own_ids(left.withColumn("n_chars", F.length("text").cast("long")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates (similarity 0.8 or more), that with the smallest doc_id."""
    rows = _numbered(docs)
    copies = minhash.near_duplicates(rows, percent=80).where("not kept").select("doc_id")
    return _own_ids(rows.join(copies, "doc_id", "left_anti"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of 128 words in which the sources have their target weights; doc_id is where a block begins."""
    return mixing.mixed_blocks(mixing.plan(docs)).select(COLUMNS)


def encoded_blocks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every block."""
    encoded = bpe.encode_texts(docs.select(COLUMNS), vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicates", one_of_each),
    ("source mixing", mixed_sources),
    ("encoding", encoded_blocks),
]


def _steps(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """The folder's documents table and what every stage leaves of it, each with its name."""
    docs = table(spark, folder, "documents")
    yield "documents", docs
    for name, stage in STAGES:
        docs = kept_copy(stage(spark, docs, folder), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    *_, (_, encoded) = _steps(spark, folder)
    return encoded


def _text_id() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_id")


def _with_words(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of ``words`` in place of the text, which comes last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, first = runs(*column_bytes(batch.column("text")), IS_SPACE)
            names = [*batch.schema.names[:-1], "words"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(first))], names=names)

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(count, ", ".join([*fields, "words long"]))


def _text_sizes(docs: DataFrame) -> DataFrame:
    """Words and tokens of every different text: text_id, words, tokens."""
    rows = bpe.encode_texts(docs.select(_text_id(), "text"), vocabulary())
    sized = _with_words(rows.select("text_id", F.size("ids").cast("long").alias("tokens"), "text"))
    return kept_copy(sized.groupBy("text_id").agg(F.max("words").alias("words"), F.max("tokens").alias("tokens")), "sizes")


def _document_counts(steps: list[DataFrame]) -> Iterator[DataFrame]:
    """Documents, words and tokens of every source after each step; a text that several steps hold is encoded once."""
    sizes = None
    for docs in steps:
        held = kept_copy(docs.groupBy("source", _text_id()).agg(F.count(F.lit(1)).alias("n")), "held-texts")
        if sizes is None:
            sizes = _text_sizes(docs)
        else:
            new = kept_copy(held.join(sizes, "text_id", "left_anti").select("text_id").distinct(), "new-texts")
            if not new.isEmpty():
                changed = docs.select("text", _text_id()).join(new, "text_id", "left_semi")
                sizes = sizes.unionByName(_text_sizes(changed))
        yield held.join(sizes, "text_id").groupBy("source").agg(
            F.sum("n").alias("n_documents"), F.sum(F.col("n") * F.col("words")).alias("n_words"),
            F.sum(F.col("n") * F.col("tokens")).alias("n_tokens"),
        )


def _block_counts(blocks: DataFrame, encoded: DataFrame) -> Iterator[DataFrame]:
    """The same of the mix's blocks and of their encoded rows, whose words are those that the ids decode to."""
    decoded = bpe.decode_ids(encoded.select("source", "n_tokens", "ids"), vocabulary())
    # Every block has one encoded row, which holds its tokens.
    tokens = encoded.select("source", F.lit(0).alias("documents"), F.col("n_tokens").alias("tokens"), F.lit(0).alias("words"))
    texts = _with_words(blocks.select("source", F.lit(1).alias("documents"), F.lit(0).alias("tokens"), "text"))
    ids = _with_words(decoded.select("source", F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"), F.col("decoded").alias("text")))
    for rows in (texts.unionByName(tokens), ids):
        yield rows.groupBy("source").agg(*(F.sum(c).alias(f"n_{c}") for c in ("documents", "words", "tokens")))


def report(spark: SparkSession, folder: str) -> DataFrame:
    """What every stage keeps of every source: step, stage, source, n_documents, n_words, n_tokens.

    Step 0 is the documents table itself. A source of which nothing is left
    has zeros. From source mixing on, a document is a block of the mix, and
    words that the mix repeats count each time. Null texts have no words or
    tokens; documents without a source are reported under a null one.
    """
    names, tables = zip(*_steps(spark, folder), strict=True)
    counted = []
    for step, found in enumerate([*_document_counts(tables[:-2]), *_block_counts(*tables[-2:])]):
        found = kept_copy(found, "counts")
        all_sources = found if step == 0 else counted[0]
        none = all_sources.select("source", *(F.lit(0).cast("long").alias(c) for c in found.columns[1:]))
        counted.append(found.unionByName(none).select(F.lit(step).alias("step"), F.lit(names[step]).alias("stage"), "*"))
    rows = reduce(DataFrame.unionByName, counted)
    sums = [F.sum(c).alias(c) for c in ("n_documents", "n_words", "n_tokens")]
    return rows.groupBy("step", "stage", "source").agg(*sums).orderBy("step", "source")
