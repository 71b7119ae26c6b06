"""The two learnt scores against their formulas, written as plain loops."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mailpulse.llm import quality_classifier, toxicity
from tests.llm.rows import prose


def test_a_document_is_toxic_if_any_of_its_sentences_is(spark):
    rng = np.random.default_rng(3)
    model = {"bias": np.array([-2.0], dtype=np.float32), "weights": rng.normal(0, 0.5, toxicity.BUCKETS).astype(np.float32)}
    texts = [prose(i, 40) for i in range(12)]
    sentences = [(i, s.strip()) for i, text in enumerate(texts) for s in text.replace("\n", "").split(".") if s.strip()]
    alone = spark.createDataFrame([(k, s) for k, (_, s) in enumerate(sentences)], "doc_id long, text string")
    clean = {i: 1.0 for i in range(len(texts))}
    for r in toxicity.score_toxicity(alone, model).collect():
        clean[sentences[r.doc_id][0]] *= 1 - r.score
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(sentences) > 2 * len(texts)
    assert got == {i: pytest.approx(1 - product, abs=1e-5) for i, product in clean.items()}


def test_quality_weighs_every_pair_of_features(spark):
    rng = np.random.default_rng(4)
    n = quality_classifier.N_FEATURES
    model = {"bias": np.array([0.1], dtype=np.float32), "weights": rng.normal(0, 0.1, n).astype(np.float32),
             "pairs": rng.normal(0, 0.1, (quality_classifier.RANK, n)).astype(np.float32)}
    texts = [prose(i, 15 + i) for i in range(6)] + ["", None]
    index, value, bounds = quality_classifier.features(pa.array(texts, pa.string()), pa.array([0] * len(texts)))
    expected = {}
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        raw = 0.1 + sum(model["weights"][index[k]] * value[k] for k in range(a, b))
        for i, j in combinations(range(a, b), 2):
            raw += model["pairs"][:, index[i]] @ model["pairs"][:, index[j]] * value[i] * value[j]
        expected[row] = pytest.approx(1 / (1 + math.exp(-raw)), abs=1e-4)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model, ["doc_id"]).collect()} == expected
