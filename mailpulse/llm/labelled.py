"""Labelled rows for training, and the optimiser that the text models share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as (text, n_chars, target), chosen by a hash of their id.

    ``usable`` says which labels may be learnt from. Labels that are null or
    not 0 or 1 are skipped; of contradictory labels the larger counts.
    """
    chosen = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # At most ``rows`` ids, whatever the tables hold.
    return docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").drop("doc_id")


class Adam:
    """Adam steps over named arrays, changed in place."""

    def __init__(self, arrays: dict[str, np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in arrays.items()}
        self.square = {k: np.zeros_like(v) for k, v in arrays.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, g in gradients.items():
            m, s = self.mean[name], self.square[name]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            self.arrays[name] -= rate * m / (np.sqrt(s) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; ``bounds`` has n + 1 offsets and empty runs give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
