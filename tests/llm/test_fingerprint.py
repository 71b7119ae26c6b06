"""Fingerprints add up paragraph by paragraph, whatever the order."""

from pyspark.sql import functions as F

from mailpulse.llm import fingerprint
from tests.llm.rows import nothing, odd_documents, prose


def prints(spark, texts):
    rows = fingerprint.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    return [row.fingerprint for row in rows.orderBy("i").collect()]


def test_equal_for_equal_paragraphs_in_any_order(spark):
    a, b, c, other = prints(spark, ["one.\ntwo two.\nthree", "three\n\none.\ntwo two.", "one.\ntwo two.\nthree\nthree", "one. two two.\nthree"])
    assert a == b
    assert len({tuple(x) for x in (a, c, other)}) == 3


def test_insertion_and_deletion(spark):
    whole, part, rest, empty, null = prints(spark, ["a b.\nc d.\na b.\ne", "c d.\ne", "a b.\na b.", "", None])
    df = spark.createDataFrame([(whole, part, rest)], "whole array<long>, part array<long>, rest array<long>")
    added, left = df.select(fingerprint.inserted(F.col("part"), F.col("rest")), fingerprint.deleted(F.col("whole"), F.col("rest"))).first()
    assert added == whole and left == part
    assert empty == null and set(empty) == {0}


def test_likeness_follows_shared_sentences(spark):
    lines = [f"{prose(i, 6).replace(chr(10), ' ')}." for i in range(120)]
    texts = ["\n".join(lines[:80]), "\n".join(lines[20:100]), "\n".join(lines[80:]), "\n".join(reversed(lines[:80]))]
    found = prints(spark, texts)
    pairs = spark.createDataFrame([(found[0], x) for x in found], "a array<long>, b array<long>")
    same, shifted, apart, reordered = (r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect())
    assert same == reordered == 1.0
    assert abs(shifted - 0.75) < 0.2 and apart < 0.3


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark).withColumn("fingerprint", F.lit("old"))
    rows = fingerprint.with_fingerprint(docs)
    assert rows.count() == docs.count() and rows.columns == [*docs.columns]
    assert rows.select(fingerprint.as_text(F.col("fingerprint"))).distinct().count() > 5
    assert fingerprint.with_fingerprint(nothing(spark)).count() == 0
