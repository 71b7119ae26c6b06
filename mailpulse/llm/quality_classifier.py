"""Document quality scored by a factorisation machine.

Features are the hashed words of the whole text, binned statistics of its
structure and its length as metadata. Beside one weight per feature the
model has a short vector per feature whose products weigh every pair of
features. The pair sum is computed in linear time from the identity
``2 * sum_(i<j) <v_i, v_j> x_i x_j = |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.labelled import Adam, row_sums, sigmoid, training_sample
from mailpulse.llm.text import IS_SPACE, byte_class, column_bytes, hash_spans, runs, slices

WORD_BUCKETS = 1 << 15
BINS = 16
RANK = 4

_UPPER = byte_class(bytes(range(65, 91)))
_DIGIT = byte_class(b"0123456789")
_LETTER = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_STOP = byte_class(b".?")
_MARK = byte_class(b"!#*$%&|<>{}=\\/@_~^[]")
_LINE = byte_class(b"\n")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bin 0 for a share of 0, then finer bins for small shares, up to the last for 1."""
    share = part / np.maximum(whole, 1)
    return np.ceil((BINS - 1) * np.minimum(share, 1) ** 0.5).astype(np.int64)


def _size(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(count + 1.0), BINS - 1).astype(np.int64)


def features(text: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes and values of every row, and each row's first feature (n + 1 values)."""
    data, offsets = column_bytes(text)
    starts, ends, first = runs(data, offsets, IS_SPACE)
    hashes = hash_spans(data, starts, ends)
    n_words, n_bytes = np.diff(first), np.diff(offsets)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

    line_starts, line_ends, first_line = runs(data, offsets, _LINE)
    lines = hash_spans(data, line_starts, line_ends)
    words = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    distinct = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    distinct_lines = np.array(
        [len(np.unique(lines[a:b])) for a, b in zip(first_line[:-1], first_line[1:], strict=True)], dtype=np.int64
    )
    n_lines = np.diff(first_line)
    given = n_chars.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    stats = [
        _size(n_bytes),
        _size(np.maximum(given, 0)),
        _size(n_words),
        _share(count(_UPPER), n_bytes),
        _share(count(_DIGIT), n_bytes),
        _share(count(_MARK), n_bytes),
        _share(count(_STOP), n_words),
        _share(n_bytes - count(_LETTER) - count(IS_SPACE), n_bytes),
        _share(n_words - distinct, n_words),
        _share(n_lines - distinct_lines, n_lines),
        _share(n_lines, n_words),
        np.minimum(n_bytes // np.maximum(n_words, 1), BINS - 1),
    ]
    bounds = np.concatenate([[0], np.cumsum(distinct + len(stats))])
    index = np.empty(bounds[-1], dtype=np.int32)
    value = np.ones(bounds[-1], dtype=np.float32)
    for k, bins in enumerate(stats):
        index[bounds[:-1] + k] = WORD_BUCKETS + k * BINS + bins
    at = np.ones(len(index), dtype=bool)
    for k in range(len(stats)):
        at[bounds[:-1] + k] = False
    if distinct.sum():
        index[at] = (np.concatenate(words) % np.uint64(WORD_BUCKETS)).astype(np.int32)
        value[at] = np.repeat(1 / np.sqrt(np.maximum(distinct, 1)), distinct)
    return index, value, bounds


N_FEATURES = WORD_BUCKETS + 12 * BINS


def _raw_scores(model: dict[str, np.ndarray], index: np.ndarray, value: np.ndarray, bounds: np.ndarray):
    """Scores before the logistic function, and per factor the scaled vectors and their sums by row."""
    raw = model["bias"][0] + row_sums(model["weights"][index] * value, bounds)
    parts = []
    for factor in model["pairs"]:
        scaled = factor[index] * value
        sums = row_sums(scaled, bounds)
        raw += 0.5 * (sums * sums - row_sums(scaled * scaled, bounds))
        parts.append((scaled, sums))
    return raw, parts


def fit(index: np.ndarray, value: np.ndarray, bounds: np.ndarray, target: np.ndarray, steps: int = 80, min_rows: int = 5):
    """Fit the machine by full-batch Adam on the log loss with a small L2 penalty.

    Features of fewer than ``min_rows`` training documents keep weight 0.
    """
    rng = np.random.default_rng(7)
    known = np.bincount(index, minlength=N_FEATURES) >= min_rows
    use = known[index]
    bounds = np.concatenate([[0], np.cumsum(use)])[bounds]
    index, value = index[use], value[use]
    model = {
        "bias": np.zeros(1),
        "weights": np.zeros(N_FEATURES),
        "pairs": rng.normal(0, 0.02, (RANK, N_FEATURES)) * known,
    }
    optimiser = Adam(model, 0.05)
    rows = np.repeat(np.arange(len(target)), np.diff(bounds))
    for _ in range(steps):
        raw, parts = _raw_scores(model, index, value, bounds)
        error = (sigmoid(raw) - target) / len(target)
        pull = error[rows] * value
        pairs = np.stack([np.bincount(index, pull * (sums[rows] - scaled), N_FEATURES) for scaled, sums in parts])
        optimiser.apply(
            {
                "bias": np.array([error.sum()]),
                "weights": np.bincount(index, pull, N_FEATURES) + 1e-5 * model["weights"],
                "pairs": pairs + 1e-5 * model["pairs"],
            }
        )
    return {name: array.astype(np.float32) for name, array in model.items()}


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        index, value, bounds = features(batch.column("text"), batch.column("n_chars"))
        cut = pa.array(bounds.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(cut, pa.array(index)),
                pa.ListArray.from_arrays(cut, pa.array(value)),
                batch.column("target"),
            ],
            names=["index", "value", "target"],
        )


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 2500) -> dict[str, np.ndarray] | None:
    """Model of ``labels.quality``, from at most ``sample_rows`` labelled documents; None without any."""
    sample = training_sample(docs, labels, "quality", usable, sample_rows)
    table = sample.mapInArrow(_featured, "index array<int>, value array<float>, target int").toArrow()
    if table.num_rows == 0:
        return None
    table = table.combine_chunks()
    lists = table.column("index").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    values = table.column("value").combine_chunks().flatten().to_numpy()
    return fit(lists.flatten().to_numpy(), values, bounds, table.column("target").to_numpy())


def _scorer(model: dict[str, np.ndarray]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, _ = _raw_scores(model, *features(batch.column("text"), batch.column("n_chars")))
            columns = [*batch.columns, pa.array(sigmoid(raw))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score"])

    return score


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and its quality ``score`` between 0 and 1.

    Needs columns text and n_chars. A null text scores as an empty one and
    a missing n_chars as 0. Without a model nothing speaks against a text,
    and every score is 1.
    """
    if model is None:
        return docs.select(*keep, F.lit(1.0).alias("score"))
    needed = docs.select(*dict.fromkeys([*keep, "text", "n_chars"]))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in needed.schema), "score double"])
    return needed.mapInArrow(_scorer(model), schema).select(*keep, "score")
