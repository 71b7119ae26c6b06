"""Near-duplicate documents by min-max hashing of five-word shingles.

Every permutation keeps both the smallest and the largest value it gives to
a document's shingles: two signature values for one hash evaluation, each
equal between two documents with probability equal to their Jaccard
similarity. Bands of signature values propose pairs, and every link is
confirmed on the full shingle sets.

With 32 bands of 6 values a pair at similarity 0.85 misses every band with
probability 3e-7, one at 0.8 with 6e-5, and a pair at 0.3 meets in one with
probability 0.02.

Groups of copies never become pairs. Documents with equal shingle sets
collapse into one class first. Within a band bucket each class is compared
with one representative; only classes of one bucket that are still in
different components afterwards, and that share enough shingles with the
rest of the bucket, are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import OWN_ID, by_key, kept_copy, with_unique_ids
from mailpulse.llm.text import mix, slices, word_hashes
from mailpulse.operators.groups import connected_components

SHINGLE = 5
BANDS = 32
ROWS = 6
_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every five-word window; a shorter text counts as one shingle.

    Returns the hashes, repeats included, and each row's first index (n + 1 values).
    """
    count = np.diff(first)
    per_row = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(per_row)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    if len(words) >= SHINGLE:
        h = words[: len(words) - SHINGLE + 1].copy()
        for k in range(1, SHINGLE):
            h = h * _STEP + words[k : len(words) - SHINGLE + 1 + k]
        whole = np.repeat(count >= SHINGLE, per_row)
        rows = np.repeat(np.arange(len(count)), per_row)
        at = np.arange(len(out)) - bounds[rows] + first[rows]
        out[whole] = mix(h[at[whole]])
    for row in np.flatnonzero((count > 0) & (count < SHINGLE)):
        h = np.array([count[row]], dtype=np.uint64)
        for word in words[first[row] : first[row + 1]]:
            h = mix(h ^ word) + _STEP
        out[bounds[row]] = h[0]
    return out, bounds


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row and each row's first index (n + 1 values)."""
    hashes, bounds = shingle_hashes(*word_hashes(column))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    return flat, np.concatenate([[0], np.cumsum(sizes)])


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for the non-empty sets that begin at ``starts``."""
    rng = np.random.default_rng(20240229)
    folded = (hashes ^ (hashes >> _U64(32))).astype(np.uint32)
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for _ in range(ROWS // 2):
            a, b = rng.integers(0, 1 << 32, 2, dtype=np.uint32)
            values = folded * (a | np.uint32(1)) + b
            for end in (np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)):
                key = mix(key ^ end.astype(np.uint64)) + _STEP
        keys[:, band] = key
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        keys = np.zeros((0, BANDS), dtype=np.uint64)
        total = np.zeros(len(sizes), dtype=np.uint64)
        other = np.zeros(len(sizes), dtype=np.uint64)
        if len(full):
            keys = band_keys(hashes, bounds[full])
            total[full] = np.add.reduceat(mix(hashes), bounds[full])
            other[full] = np.bitwise_xor.reduceat(mix(hashes + _STEP), bounds[full])
        lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(total.view(np.int64)),
                pa.array(other.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.reshape(-1).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, bounds = shingle_sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "hashes"])


def _similar(shared: Column, one: Column, two: Column, percent: int) -> Column:
    return 100 * shared >= percent * (one + two - shared)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("src"), F.col("hashes").alias("one"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("hashes").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    both = pairs.join(left, "src").join(right, "dst")
    return both.where(_similar(shared, F.size("one"), F.size("two"), percent)).select("src", "dst")


def _remaining_pairs(placed: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a bucket, lie in different components and may yet be similar.

    ``placed`` holds (band, nth, doc_id, dst, label) for every class of a
    shared bucket. Shingles that no other open document has can't be shared,
    which bounds the similarity of a pair from above; pairs below the
    threshold by that bound are never made. A pair that shares several
    buckets is made in the first of them.
    """
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    rows = kept_copy(placed.join(kept_copy(mixed.where("low < high").select("band"), "mixed"), "band"), "open")
    hashes = sets.join(rows.select("doc_id").distinct(), "doc_id").select("doc_id", F.explode("hashes").alias("hash"))
    alone = hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = kept_copy(alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")), "own-shingles")
    rows = by_key(rows, own, "doc_id").join(classes.select("doc_id", "n_shingles", "bands"), "doc_id")
    rows = rows.withColumn("shareable", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    # No partner can share more than this many shingles, nor be smaller than what they share.
    rows = kept_copy(rows.where(100 * F.col("shareable") >= percent * F.col("n_shingles")), "shareable")
    one, two = rows.alias("one"), rows.alias("two")
    most = F.least("one.shareable", "two.shareable")
    earlier = F.arrays_overlap(
        F.slice("one.bands", F.lit(1), F.col("one.nth")), F.slice("two.bands", F.lit(1), F.col("two.nth"))
    )
    wanted = (
        (F.col("one.band") == F.col("two.band"))
        & (F.col("one.doc_id") > F.col("two.doc_id"))
        & (F.col("one.label") != F.col("two.label"))
        & (F.col("one.dst") != F.col("two.doc_id"))
        & _similar(most, F.col("one.n_shingles"), F.col("two.n_shingles"), percent)
        & ~earlier
    )
    return one.join(two, wanted).select(F.col("one.doc_id").alias("src"), F.col("two.doc_id").alias("dst"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of near-duplicate documents of every row.

    Two documents are linked when ``100 * shared >= percent * union`` over
    their sets of distinct five-word shingles (words of non-whitespace,
    A-Z lower-cased). A text of one to four words is one shingle; a null,
    empty or blank text has none and links with nothing.

    Reads doc_id and text; other columns are ignored. Output: doc_id,
    n_shingles, component_id (the smallest doc_id reachable through links)
    and kept (whether the row is that document). Rows that share a doc_id are
    documents of their own, of which at most one of a component is kept. A
    row without a doc_id is reported alone with a null component and kept.
    """
    numbered = with_unique_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = _components(numbered, percent)
    if numbered.select(F.max(F.coalesce(F.col("doc_id") != F.col(OWN_ID), F.lit(False)))).first()[0]:
        ids = kept_copy(numbered.where("doc_id IS NOT NULL").select("doc_id", OWN_ID), "own-ids")
        firsts = ids.select(F.col("doc_id").alias("component_id"), F.col(OWN_ID).alias("_first"))
        found = found.join(ids, "doc_id", "left").join(firsts, "component_id", "left").select(
            F.col(OWN_ID).alias("doc_id"), "n_shingles", F.col("_first").alias("component_id"), "kept"
        )
    return found


def _components(docs: DataFrame, percent: int) -> DataFrame:
    """The result of ``near_duplicates`` for rows with unique ids or none."""
    rows = kept_copy(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "signatures",
    )
    named = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    set_key = ["set_a", "set_b", "n_shingles"]
    classes = kept_copy(
        named.groupBy(*set_key).agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(
            *set_key, "first.*"
        ),
        "classes",
    )
    exploded = classes.select("doc_id", F.posexplode("bands").alias("nth", "band"))
    buckets = exploded.groupBy("band").agg(F.min("doc_id").alias("dst"), F.count(F.lit(1)).alias("n"))
    shared = kept_copy(buckets.where("n > 1").drop("n"), "buckets")
    members = kept_copy(exploded.join(shared, "band"), "members")

    # Sets of the documents that share a bucket with another; all pairs are among these.
    involved = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = kept_copy(
        texts.join(involved, "doc_id").mapInArrow(_sets, "doc_id long, hashes array<long>").dropDuplicates(["doc_id"]),
        "sets",
    )
    stars = members.where("doc_id <> dst").select(F.col("doc_id").alias("src"), "dst").distinct()
    links = kept_copy(_links(stars, sets, percent), "links")
    labels = kept_copy(connected_components(links), "labels")

    # Classes of one bucket that the representative has not brought together.
    label = F.coalesce("label", "doc_id").alias("label")
    placed = by_key(members, labels.withColumnRenamed("node", "doc_id"), "doc_id").select(*members.columns, label)
    rest = _remaining_pairs(kept_copy(placed, "placed"), classes, sets, percent)
    more = kept_copy(_links(rest, sets, percent), "more-links")
    if not more.isEmpty():
        labels = kept_copy(connected_components(links.unionByName(more)), "all-labels")

    named_classes = by_key(
        classes.select(*set_key, "doc_id"), labels.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select(*set_key, label)
    placed_rows = by_key(rows.drop("bands"), kept_copy(named_classes, "class-labels"), set_key)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return placed_rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
