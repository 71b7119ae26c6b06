"""The corpus pipeline, stage by stage, over a small made-up corpus."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import prose, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "this footer ends every page here"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 good documents of two sources and one without, 150 shouting ones of a source of their own."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(450):
        text = prose(i, 60)
        if i % 3 == 0:
            text, source = text.upper().replace(" ", "!! "), "junk"
        else:
            text, source = f"{text}\n{FOOTER}" if i % 30 == 1 else text, ("a", "b", None)[i // 3 % 3]
        rows.append((i, text, "en", source, len(text)))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{path}/labels.parquet"
    )
    return path


@pytest.fixture(scope="module")
def tokens():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_good_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(450) if i % 3}


def test_repeated_lines_go_and_empty_documents_with_them(spark, folder):
    rows = [(1, f"A first line of this page\n{FOOTER}", "en", "a", 0), (2, f"Other words open this one\n{FOOTER}", "en", "a", 0),
            (3, FOOTER, "en", "a", 0), (4, None, "en", "a", None)]
    got = corpus_pipeline.fresh_lines(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert {r.doc_id: (r.text or "").strip() for r in got} == {1: rows[0][1], 2: "Other words open this one", 4: ""}
    assert all(r.n_chars == len(r.text) for r in got if r.text)


def test_mixed_blocks_hold_the_words_of_their_source(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known, total = defaultdict(set), 0
    for r in docs.collect():
        known[r.source].update(words(r.text))
        total += len(words(r.text))
    blocks = corpus_pipeline.mixed_sources(spark, docs, folder).collect()
    assert all(set(words(r.text)) <= known[r.source] and len(words(r.text)) <= 128 for r in blocks)
    assert abs(sum(len(words(r.text)) for r in blocks) - total) <= 0.05 * total


def test_encoded_blocks_equal_the_library(spark, folder, tokens):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 40")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = corpus_pipeline.encoded_blocks(spark, docs, folder).collect()
    assert {r.doc_id: r.ids for r in got} == {i: tokens.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert all(r.n_tokens == len(r.ids) for r in got)


def test_report_counts_what_every_stage_keeps(spark, folder, tokens):
    report = {(r.step, r.source): (r.n_documents, r.n_words, r.n_tokens) for r in corpus_pipeline.report(spark, folder).collect()}
    assert set(report) == {(step, source) for step in range(6) for source in ("a", "b", "junk", None)}

    texts = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        texts[r.source].append(r.text)
    for source, own in texts.items():
        n_tokens = sum(len(tokens.encode(t, add_special_tokens=False).ids) for t in own)
        assert report[0, source] == (len(own), sum(len(words(t)) for t in own), n_tokens)
    assert all(report[step, "junk"] == (0, 0, 0) for step in range(1, 6))
    for source in ("a", "b", None):
        assert report[1, source] == report[0, source]
    # Ten documents end in the footer, and only the first keeps it.
    n_footers = sum(t.endswith(FOOTER) for own in texts.values() for t in own)
    lost = sum(report[1, s][1] - report[2, s][1] for s in ("a", "b", None))
    assert lost == (n_footers - 1) * len(words(FOOTER))
    assert all(report[3, s] == report[2, s] and report[5, s] == report[4, s] for s in ("a", "b", None))

    encoded = corpus_pipeline.run(spark, folder).groupBy("source").agg(F.count("*"), F.sum("n_tokens")).collect()
    assert {s: (n, t) for s, n, t in encoded} == {s: report[5, s][::2] for s in ("a", "b", None)}


def test_report_encodes_each_text_once(spark, folder, monkeypatch):
    encode, n_texts = corpus_pipeline.bpe.encode_texts, []
    monkeypatch.setattr(corpus_pipeline.bpe, "encode_texts", lambda docs, *rest: n_texts.append(docs.count()) or encode(docs, *rest))
    report = corpus_pipeline.report(spark, folder).collect()
    # The blocks, the documents, and the 14 texts that lose their footer.
    assert n_texts == [sum(r.n_documents for r in report if r.step == 5), 450, 14]
