"""Remove strings of 200 bytes that occur more than once, wherever they start.

Equal strings are found as neighbours in the sorted suffixes of a collection
of texts. The order is built column by column from the right: each round
puts one more symbol before every text and inserts the suffix this makes.
Its place follows from the order so far, since suffixes with equal first
symbols are ordered as what remains of them; so a round reads and rewrites
the order once from front to end, like a merge of sequential files. A symbol
has 40 bytes, so a text takes part once for each of 40 alignments, a 200-byte
string is five symbols, and a few rounds complete the order. Symbols may stand
in any fixed order; theirs is that of their hashes.

Only text that may repeat enters a collection, and texts that may share a
string enter the same one. Every 200-byte string is filed under the smallest
hash of the 24-byte strings in it. Stretches of text filed together are the
texts of a collection; those whose hash occurs once in the corpus are left out.
So are those whose hash occurs in copies of one stretch only: they repeat as a
whole, and no other text can share a string with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import by_key, kept_copy
from mailpulse.llm.text import column_bytes, mix, slices

LENGTH = 200
SYMBOL = 40
SYMBOLS = LENGTH // SYMBOL
ANCHOR = 24
# Bytes of text whose suffixes are ordered together; groups that may share a string stay whole.
COLLECTION_BYTES = 1 << 17
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = _U64(28)


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position."""
    n = len(data) - width + 1
    out = np.zeros(n, dtype=np.uint64)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    for k in range(0, width, 8):
        out ^= words[k : k + n]
        out *= _U64(_BASE)
        out ^= out >> _U64(31)
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from every position."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def stretches(data: np.ndarray, offsets: np.ndarray):
    """Stretches of string starts filed under one anchor: row, first and last start, anchor and text hash.

    Starts are relative to their row. The last hash covers the stretch's
    text and where the anchor stands in it.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashes = _rolling(data, ANCHOR)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = _least(((hashes >> _PLACE_BITS) << _PLACE_BITS) | places, LENGTH - ANCHOR + 1)
    anchor = (least & ((_U64(1) << _PLACE_BITS) - _U64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(row[: len(anchor)] == row[LENGTH - 1 :])
    if len(starts) == 0:
        return none, none, none, none, none
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (np.diff(starts) != 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    rows = row[first]
    # Prefix sums give the hash of any stretch of text at once.
    power = np.multiply.accumulate(np.concatenate([[_U64(1)], np.full(len(data), _BASE, dtype=np.uint64)]))
    back = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    back[0] = 1
    sums = np.concatenate([[_U64(0)], np.cumsum(mix(data.astype(np.uint64) + _U64(1)) * power[:-1])])
    whole = (sums[last + LENGTH] - sums[first]) * np.multiply.accumulate(back)[first]
    text = mix(mix(whole + (last - first).astype(np.uint64)) + (anchor[first] - first).astype(np.uint64))
    return rows, first - offsets[rows], last - offsets[rows], hashes[anchor[first]].view(np.int64), text.view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        rows, first, last, anchor, content = stretches(*column_bytes(batch.column("text")))
        keys = [batch.column(name).take(pa.array(rows)) for name in ("row_id", "row_text")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(first), pa.array(last), pa.array(anchor), pa.array(content)],
            names=["row_id", "row_text", "first", "last", "anchor", "content"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every listed stretch."""
    for batch in slices(batches, "text", 1 << 20):
        data, offsets = column_bytes(batch.column("text"))
        raw = data.tobytes()
        wanted = batch.column("wanted")
        start = np.repeat(offsets[:-1], wanted.value_lengths().to_numpy())
        first, last, anchor, content, copies = wanted.flatten().flatten()
        begin, end = start + first.to_numpy(), start + last.to_numpy() + LENGTH
        for a in range(0, len(begin), 10_000):
            part = slice(a, a + 10_000)
            texts = [raw[i:j] for i, j in zip(begin[part], end[part], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [anchor[part], content[part], copies[part], pa.array(texts, pa.binary())],
                names=["anchor", "content", "copies", "stretch"],
            )


def repeated_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Truth of every position: a 200-byte string starts there that another position of the collection starts too.

    ``data`` holds the texts one after the other, ``bounds`` their n + 1 offsets.
    """
    found = np.zeros(len(data), dtype=bool)
    _, rank = np.unique(_rolling(data, SYMBOL), return_inverse=True)
    # A suffix sorts by its first symbol's rank, then by where the rest of it stands.
    first_key = rank.astype(np.int64) << np.int64(32)
    # One text for each alignment; ``at`` is where its latest suffix starts, ``place`` where that stands in the order.
    begin = np.repeat(bounds[:-1], SYMBOL)
    at = np.repeat(bounds[1:], SYMBOL) - np.tile(np.arange(SYMBOL), len(bounds) - 1)
    place = np.zeros(len(at), dtype=np.int64)
    suffixes, keys = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    # Place 0 stands for the empty rest; the suffix at index i of the order has place i + 1.
    moved = np.zeros(1, dtype=np.int64)
    for column in range(1, len(data) + 1):
        at = at - SYMBOL
        live = at >= begin
        if not live.all():
            at, begin, place = at[live], begin[live], place[live]
        if len(at) == 0:
            break
        added = first_key[at] + place
        order = np.argsort(added)
        added = added[order]
        spots = np.searchsorted(keys, added, side="right")
        inserted = spots + np.arange(len(spots))
        old = np.ones(len(keys) + len(spots), dtype=bool)
        old[inserted] = False
        moved = np.concatenate([moved[:1], np.flatnonzero(old) + 1])
        merged, merged_keys = np.empty(len(old), dtype=np.int32), np.empty(len(old), dtype=np.int64)
        merged[old], merged[inserted] = suffixes, at[order]
        merged_keys[old], merged_keys[inserted] = keys, added
        # Every rest has moved with the order.
        rest = merged_keys & 0xFFFFFFFF
        merged_keys += moved[rest] - rest
        suffixes, keys = merged, merged_keys
        place = np.empty(len(order), dtype=np.int64)
        place[order] = inserted + 1
        if column >= SYMBOLS:
            for one, two in ((inserted - 1, inserted), (inserted, inserted + 1)):
                inside = (one >= 0) & (two < len(suffixes))
                left, right = suffixes[one[inside]], suffixes[two[inside]]
                equal = _common(rank, left, right, bounds)
                found[left[equal]] = True
                found[right[equal]] = True
    return found


def _common(rank: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether two suffixes have a string's symbols in common, all inside their own texts."""
    active = np.flatnonzero(rank[left] == rank[right])
    both = np.stack([left[active], right[active]])
    room = bounds[np.searchsorted(bounds, both, side="right")] - both
    active = active[(room >= LENGTH).all(axis=0)]
    for k in range(SYMBOL, LENGTH, SYMBOL):
        active = active[rank[left[active] + k] == rank[right[active] + k]]
    equal = np.zeros(len(left), dtype=bool)
    equal[active] = True
    return equal


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by the strings from ascending ``starts``."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = np.diff(starts) > LENGTH
    first = np.flatnonzero(new)
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + LENGTH if len(starts) else starts


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of every stretch; rows come ordered by anchor."""

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[3]) for r in rows])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        found = repeated_starts(np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8), bounds)
        spans = []
        for (_, _, copies, text), a, b in zip(rows, bounds[:-1], bounds[1:], strict=True):
            starts = np.arange(len(text) - LENGTH + 1) if copies > 1 else np.flatnonzero(found[a:b])
            spans.append([{"start": int(i), "end": int(j)} for i, j in zip(*_spans(starts), strict=True)])
        anchor, content, _, _ = zip(*rows, strict=True)
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(spans, kind)],
            names=["anchor", "content", "spans"],
        )

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held > COLLECTION_BYTES and row[0] != rows[-1][0]:
                yield judge(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[3])
    if rows:
        yield judge(rows)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = column_bytes(batch.column("text"))
        raw, sizes, removed, kept = data.tobytes(), np.diff(offsets), [], []
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            text, rest, at = raw[offsets[row] : offsets[row + 1]], [], 0
            for a, b in merged:
                rest.append(text[at:a])
                at = b
            kept.append(b"".join([*rest, text[at:]]))
            removed.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept])),
                pa.array(removed, kind), pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row's text without the bytes of 200-byte strings that start anywhere else too.

    Another start in the same text counts, also an overlapping one; strings
    never cross texts and are judged on the input. Output: doc_id, n_bytes,
    n_removed, ``removed`` (maximal spans of bytes) and ``kept`` (the other
    bytes). Reads doc_id and text; a null text is empty, and rows may repeat.
    """
    # Rows alike in both keys are copies and have the same spans.
    row = ["row_id", "row_text"]
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("row_id"), F.xxhash64("text").alias("row_text"),
    )
    filed = kept_copy(
        texts.select("text", *row).mapInArrow(
            _anchored, "row_id long, row_text long, first long, last long, anchor long, content long"
        ),
        "stretches",
    )
    one_content = (F.min("content") == F.max("content")).alias("one_content")
    shared = filed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), one_content).where("n > 1").drop("n")
    places = kept_copy(filed.join(kept_copy(shared, "shared-anchors"), "anchor"), "shared-stretches")
    whole = places.where("one_content").select(
        *row, F.array(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))).alias("spans")
    )
    places = places.where("not one_content")
    distinct = places.groupBy("anchor", "content").agg(
        F.min(F.struct(*row, "first", "last")).alias("one"), F.count(F.lit(1)).alias("copies")
    )
    wanted = distinct.groupBy("one.row_id", "one.row_text").agg(
        F.collect_list(F.struct("one.first", "one.last", "anchor", "content", "copies")).alias("wanted")
    )
    collected = (
        texts.select("text", *row).join(kept_copy(wanted, "wanted"), row).select("text", "wanted")
        .mapInArrow(_texts, "anchor long, content long, copies long, stretch binary")
        .dropDuplicates(["anchor", "content"])
        .repartition("anchor").sortWithinPartitions("anchor")
    )
    judged = collected.mapInArrow(
        _judged, "anchor long, content long, spans array<struct<start: long, end: long>>"
    )
    judged = kept_copy(judged.where(F.size("spans") > 0), "judged")
    found = places.join(judged, ["anchor", "content"]).select(
        *row, F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end"))).alias("spans")
    )
    spans = kept_copy(found.unionByName(whole).groupBy(*row).agg(F.flatten(F.collect_set("spans")).alias("spans")), "spans")
    return by_key(texts, spans, row).select("doc_id", "text", "spans").mapInArrow(
        _without,
        "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary",
    )
