"""Digests, folds and thresholds of the whole-table queries over a folder of made-up tables."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailpulse.llm import alignment, queries
from tests.llm.rows import odd_documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark)
    docs.write.parquet(f"{path}/documents.parquet")
    label = (F.col("doc_id") % 2).cast("int")
    docs.select("doc_id", label.alias("quality"), label.alias("toxic")).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in odd_documents(spark).collect()}


def test_encoded_documents(spark, folder, texts):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {}
    for key, text in texts.items():
        ids = tokens.encode(text, add_special_tokens=False).ids
        decoded = tokens.decode(ids, skip_special_tokens=False)
        expected[key] = (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
    got = queries.encoded_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == expected


def test_repeated_strings(spark, folder, texts):
    raw = {key: text.encode() for key, text in texts.items()}
    seen = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    expected = {}
    for key, text in raw.items():
        covered = bytearray(len(text) + 1)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(text, covered, strict=False) if not c)
        spans = sum(c and not before for before, c in zip(b"\0" + covered, covered, strict=False))
        expected[key] = (len(text), len(text) - len(kept), spans, sha256(kept).hexdigest())
    got = queries.repeated_strings(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


@pytest.mark.parametrize("query, folds, fold, least", [
    (queries.toxic_documents, 5, 0, 0.5), (queries.quality_scores, 4, 2, 0.7)])
def test_held_out_folds_and_thresholds(spark, folder, texts, query, folds, fold, least):
    got = {r.doc_id: r for r in query(spark, folder).collect()}
    assert {key: r.held_out for key, r in got.items()} == {key: crc32(str(key).encode()) % folds == fold for key in texts}
    assert all(r.predicted == (r.score >= least) for r in got.values())


def test_aligned_tokens(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligned = alignment.align_documents(queries.table(spark, folder, "documents"), queries.vocabulary(), file.read())
    expected = {r.doc_id: sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in aligned.collect()}
    assert {r.doc_id: r.groups_sha256 for r in queries.aligned_tokens(spark, folder).collect()} == expected
    assert "" in expected.values() and len(set(expected.values())) > 5
