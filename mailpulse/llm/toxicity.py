"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels exist for documents, not for sentences. A sentence scores by a
logistic model of its hashed words and word beginnings, and a document is toxic if any of its
sentences is: ``1 - prod(1 - p)`` over its sentences (noisy-or). Training on
document labels through that rule teaches the sentence model which words
offend, so that it can point at the sentences afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from mailpulse.llm.labelled import Adam, row_sums, training_sample
from mailpulse.llm.text import LOWER_ASCII, byte_class, column_bytes, hash_spans, runs, slices

BUCKETS = 1 << 18
# Beside the whole word its first bytes count, so that an offensive stem is known in every inflection.
STEMS = (3, 4, 5)
_SENTENCE_END = byte_class(b".!?\n")
_BETWEEN_WORDS = byte_class(bytes(i for i in range(128) if not chr(i).isalnum() and i != 39))


def sentence_words(text: pa.Array):
    """Hashed words and stems by sentence.

    Returns their buckets, each sentence's first bucket, each row's first
    sentence (n + 1 values each), and the sentences' byte spans.
    """
    data, offsets = column_bytes(text)
    data = LOWER_ASCII[data]
    starts, ends, first = runs(data, offsets, _SENTENCE_END)
    word_starts, word_ends, _ = runs(data, offsets, _BETWEEN_WORDS)
    hashes = [hash_spans(data, word_starts, word_ends)]
    hashes += [hash_spans(data, word_starts, np.minimum(word_ends, word_starts + k)) + np.uint64(k) for k in STEMS]
    buckets = (np.stack(hashes, axis=1).reshape(-1) % np.uint64(BUCKETS)).astype(np.int32)
    words = np.concatenate([np.searchsorted(word_starts, starts), [len(word_starts)]]) * len(hashes)
    return buckets, words, first, starts - np.repeat(offsets[:-1], np.diff(first)), ends - np.repeat(
        offsets[:-1], np.diff(first)
    )


def _sentence_logits(model: dict[str, np.ndarray], buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.clip(model["bias"][0] + row_sums(model["weights"][buckets], words), -30, 30)


def _any(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Noisy-or of the sentence probabilities of each row; no sentence gives 0."""
    return -np.expm1(-row_sums(np.logaddexp(0, logits), first))


def fit(buckets, words, first, target, steps: int = 150, min_rows: int = 4) -> dict[str, np.ndarray]:
    """Fit the sentence model to document labels by full-batch Adam.

    Evidence against a sentence is learnt from words seen in at least
    ``min_rows`` toxic documents and three times as often there as in clean
    ones; all others keep weight 0.
    """
    row_of_word = np.repeat(np.repeat(np.arange(len(target)), np.diff(first)), np.diff(words))
    pairs = np.unique(row_of_word.astype(np.int64) * BUCKETS + buckets)
    toxic = target[pairs // BUCKETS] == 1
    bad = np.bincount(pairs[toxic] % BUCKETS, minlength=BUCKETS)
    good = np.bincount(pairs[~toxic] % BUCKETS, minlength=BUCKETS)
    n_bad = np.count_nonzero(target == 1)
    known = (bad >= min_rows) & (bad * (len(target) - n_bad + 1) >= 3 * (good + 0.5) * (n_bad + 1))
    use = known[buckets]
    kept_words = np.concatenate([[0], np.cumsum(use)])[words]
    buckets = buckets[use]
    sentences = np.repeat(np.arange(len(words) - 1), np.diff(kept_words))
    rows = np.repeat(np.arange(len(target)), np.diff(first))
    model = {"bias": np.array([-6.0]), "weights": np.zeros(BUCKETS)}
    optimiser = Adam(model, 0.1)
    for _ in range(steps):
        logits = _sentence_logits(model, buckets, kept_words)
        p = 1 / (1 + np.exp(-logits))
        whole = np.clip(_any(logits, first), 1e-9, 1 - 1e-9)
        # d loss / d logit of a sentence: p for a clean document, -p (1 - P) / P for a toxic one.
        pull = np.where(target[rows] == 1, -p * (1 - whole[rows]) / whole[rows], p) / len(target)
        optimiser.apply(
            {
                "bias": np.array([pull.sum()]),
                "weights": np.bincount(buckets, pull[sentences], BUCKETS) + 2e-6 * model["weights"],
            }
        )
    return {name: array.astype(np.float32) for name, array in model.items()}


def _bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        buckets, words, first, _, _ = sentence_words(batch.column("text"))
        by_sentence = pa.ListArray.from_arrays(pa.array(words.astype(np.int32)), pa.array(buckets))
        by_row = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), by_sentence)
        yield pa.RecordBatch.from_arrays([by_row, batch.column("target")], names=["sentences", "target"])


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 4000) -> dict[str, np.ndarray]:
    """Sentence model of ``labels.toxic``, from at most ``sample_rows`` labelled documents.

    Without labels no word offends and every score is near 0.
    """
    sample = training_sample(docs, labels, "toxic", usable, sample_rows)
    table = sample.mapInArrow(_bagged, "sentences array<array<int>>, target int").toArrow().combine_chunks()
    if table.num_rows == 0:
        return {"bias": np.array([-12.0], dtype=np.float32), "weights": np.zeros(BUCKETS, dtype=np.float32)}
    by_row = table.column("sentences").combine_chunks()
    by_sentence = by_row.flatten()
    first = np.concatenate([[0], np.cumsum(by_row.value_lengths().to_numpy())])
    words = np.concatenate([[0], np.cumsum(by_sentence.value_lengths().to_numpy())])
    return fit(by_sentence.flatten().to_numpy(), words, first, table.column("target").to_numpy())


def _scorer(model: dict[str, np.ndarray]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, words, first, starts, ends = sentence_words(batch.column("text"))
            logits = _sentence_logits(model, buckets, words)
            total = _any(logits, first)
            found = np.flatnonzero(logits >= 0)
            cut = np.searchsorted(found, first).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(starts[found]), pa.array(ends[found]), pa.array(1 / (1 + np.exp(-logits[found])))],
                names=["start", "end", "score"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total), pa.ListArray.from_arrays(pa.array(cut), spans)],
                names=["doc_id", "score", "offending"],
            )

    return score


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Per row: doc_id, ``score`` between 0 and 1, and the ``offending`` sentences.

    ``offending`` lists the sentences more likely toxic than not, as byte
    spans of the UTF-8 text with their own scores. Reads doc_id and text; a
    null, empty or blank text scores 0 and has no sentence.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scorer(model), "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    )
