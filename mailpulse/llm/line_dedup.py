"""Remove lines that repeat an earlier line of any document, up to one changed word.

The deletion neighbourhood of a line is the line itself and every line left
by deleting one of its words. Two lines within one word edit of each other
(a word replaced, inserted or deleted) have a member in common, so a join on
hashed neighbours finds all of them without comparing lines pairwise:

* lines that agree after deleting the word at the same place differ in that
  word at most;
* a line that equals another after a deletion is one word shorter.

Emitting all neighbours of all lines would multiply the table by the length
of a line. A first join on the hashes of half lines keeps only those that
can have a partner: one edit leaves the first or the second half unchanged.
Which half that is, and whether the partner is as long, tells which of a
line's neighbours can meet another line's, and only those are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import OWN_ID, by_key, dealt_copy, kept_copy, with_unique_ids
from mailpulse.llm.text import IS_SPACE, LOWER_ASCII, byte_class, column_bytes, hash_spans, mix, runs, slices

# Lines of fewer words always stay; one changed word in ten or more counts as a repeat.
LEAST_WORDS = 5
LEAST_WORDS_EDITED = 10
# Neighbours a line needs, as bits: without a word of its second or first half to meet lines of its length,
# itself to meet longer lines, and without a word of its second or first half to meet shorter ones.
CHANGED_LATE, CHANGED_EARLY, WHOLE, DROPPED_LATE, DROPPED_EARLY = 1, 2, 4, 8, 16
ALL_USES = 32
_LINE_END = byte_class(b"\n")
_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Parts:
    """Hashes of any part of a sequence of word hashes, in constant time each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._shift = _powers(_INVERSE, len(words) + 1)
        self._sums = np.concatenate([[_U64(0)], np.cumsum(words * _powers(_BASE, len(words) + 1)[:-1])])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words ``start`` to ``end``, before mixing; the same wherever they stand."""
        return (self._sums[end] - self._sums[start]) * self._shift[start]


def _lines(texts: pa.Array):
    """Word hashes, and of every line with a word its row, number, first word and length."""
    data, offsets = column_bytes(texts)
    data = LOWER_ASCII[data]
    starts, ends, _ = runs(data, offsets, IS_SPACE)
    breaks = np.flatnonzero(_LINE_END[data])
    row = np.searchsorted(offsets, starts, side="right") - 1
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(number) != 0)
    first = np.flatnonzero(new)
    return mix(hash_spans(data, starts, ends)), row[first], number[first], first, np.diff(np.append(first, len(starts)))


def _half_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, row, number, first, length = _lines(batch.column("text"))
        parts = Parts(words)
        use = length >= LEAST_WORDS
        row, number, first, length = row[use], number[use], first[use], length[use]
        end = first + length
        whole = mix(parts.hash(first, end) + length.astype(np.uint64))
        keys = []
        # As the shorter line of a pair, or one of two equally long ones, and as the longer line.
        for shorter in (length, length - 1):
            half, salt = shorter // 2, shorter.astype(np.uint64) * _U64(2)
            keys.append(mix(mix(parts.hash(first, first + half)) + salt))
            keys.append(mix(mix(parts.hash(end - (shorter - half), end)) + salt + _U64(1)))
        long = length >= LEAST_WORDS_EDITED
        bounds = np.concatenate([[0], np.cumsum(np.where(long, len(keys), 0))]).astype(np.int32)
        halves = np.stack(keys, axis=1)[long].reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(number),
                pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(halves.view(np.int64))),
            ],
            names=["doc_id", "line", "whole", "halves"],
        )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes and uses of the lines in the column lines, there ``ALL_USES`` times the number plus the uses."""
    for batch in slices(batches, "text"):
        words, row, number, first, length = _lines(batch.column("text"))
        rows = np.repeat(np.arange(batch.num_rows), batch.column("lines").value_lengths().to_numpy())
        wanted, bits = np.divmod(batch.column("lines").flatten().to_numpy(), ALL_USES)
        width = int(max(number.max(initial=0), wanted.max(initial=0))) + 1
        places, wanted = row * width + number, rows * width + wanted
        # Rows that repeat a doc_id with another text may lack the line.
        found = np.isin(wanted, places)
        uses = np.zeros(len(places), dtype=np.int32)
        np.bitwise_or.at(uses, np.searchsorted(places, wanted[found]), bits[found].astype(np.int32))
        use = uses > 0
        bounds = np.concatenate([[0], np.cumsum(length[use])]).astype(np.int32)
        chosen = words[np.repeat(use, length)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row[use])),
                pa.array(number[use]),
                pa.array(uses[use]),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(chosen.view(np.int64))),
            ],
            names=["doc_id", "line", "uses", "words"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbours every line needs: hash, place of the deleted word (-1: any), and whether the line is longer."""
    for whole_batch in batches:
        for a in range(0, whole_batch.num_rows, 1000):
            batch = whole_batch.slice(a, 1000)
            lists = batch.column("words")
            length = lists.value_lengths().to_numpy().astype(np.int64)
            parts = Parts(lists.flatten().to_numpy().view(np.uint64))
            end = np.cumsum(length)
            first = end - length
            owner = np.repeat(np.arange(len(length)), length)
            cut = np.arange(len(owner))
            at = cut - first[owner]
            shift = _powers(_BASE, int(length.max(initial=0)) + 1)
            without = parts.hash(first[owner], cut) + parts.hash(cut + 1, end[owner]) * shift[at]
            without = mix(without + (length[owner] - 1).astype(np.uint64))
            # Equal neighbouring words leave the same line, so only the first of them counts.
            new = (at == 0) | (parts.words[cut] != parts.words[np.maximum(cut - 1, 0)])
            uses = batch.column("uses").to_numpy()
            late = at >= length[owner] // 2
            changed = uses[owner] & np.where(late, CHANGED_LATE, CHANGED_EARLY) > 0
            late = at >= (length[owner] - 1) // 2
            dropped = new & (uses[owner] & np.where(late, DROPPED_LATE, DROPPED_EARLY) > 0)
            itself = np.flatnonzero(uses & WHOLE)
            own = mix(parts.hash(first, end) + length.astype(np.uint64))
            who = np.concatenate([owner[changed], owner[dropped], itself])
            place = np.concatenate([at[changed], np.full(len(who) - int(changed.sum()), -1)])
            longer = np.repeat([False, True, False], [int(changed.sum()), int(dropped.sum()), len(itself)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([without[changed], without[dropped], own[itself]]).view(np.int64)),
                    pa.array(place.astype(np.int32)),
                    pa.array(longer),
                    batch.column("doc_id").take(pa.array(who)),
                    batch.column("line").take(pa.array(who)),
                ],
                names=["key", "place", "longer", "doc_id", "line"],
            )


def _one_edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose columns words and other are at most one word edit apart."""
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("words").to_pylist(), batch.column("other").to_pylist(), strict=True):
            longest, shortest = max(len(one), len(two)), min(len(one), len(two))
            head = 0
            while head < shortest and one[head] == two[head]:
                head += 1
            tail = 0
            while tail < shortest - head and one[-1 - tail] == two[-1 - tail]:
                tail += 1
            keep.append(head + tail >= longest - 1)
        yield batch.select(["doc_id", "line"]).filter(pa.array(keep, pa.bool_()))


def _first(condition: Column) -> Column:
    return F.min(F.when(condition, F.struct("doc_id", "line")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Place (doc_id, line) of every line that repeats an earlier one.

    Lines are in order of doc_id, then position (from 0). Words are runs of
    non-whitespace, A-Z lower-cased. A line repeats an earlier one if their
    words are equal, or from ``LEAST_WORDS_EDITED`` words on if one word was
    replaced, inserted or deleted; that the earlier line itself repeats
    another makes no difference. Shorter lines than ``LEAST_WORDS`` never
    repeat, nor do lines of rows without a doc_id.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = kept_copy(
        named.mapInArrow(_half_keys, "doc_id long, line long, whole long, halves array<long>"), "lines"
    )
    order = F.struct("doc_id", "line")
    distinct = kept_copy(
        lines.groupBy("whole").agg(
            F.min(F.struct("doc_id", "line", "halves")).alias("first"), F.count(F.lit(1)).alias("n")
        ),
        "distinct-lines",
    )
    copies = distinct.where("n > 1").select("whole", F.struct("first.doc_id", "first.line").alias("first"))
    equal = by_key(lines.select("whole", "doc_id", "line"), kept_copy(copies, "copied-lines"), "whole")
    equal = equal.where(order > F.col("first")).select("doc_id", "line")

    # Distinct lines that share a half with another one, of the same length or one word longer.
    halves = distinct.select("whole", "first.doc_id", "first.line", F.posexplode("first.halves").alias("part", "half"))
    part, same, near = F.col("part"), F.col("same"), F.col("near")
    short = F.when(part < 2, F.col("whole"))
    shared = halves.groupBy("half").agg(F.min(short).alias("a"), F.max(short).alias("b"), F.max(part > 1).alias("long"))
    shared = shared.select("half", F.expr("coalesce(a <> b, false)").alias("same"), F.expr("a is not null and long").alias("near"))
    partnered = halves.join(kept_copy(shared.where(same | near), "shared-halves"), "half")
    changed = F.when(same & (part == 0), CHANGED_LATE).when(same & (part == 1), CHANGED_EARLY).otherwise(0)
    moved = F.when(part < 2, WHOLE).when(part == 2, DROPPED_LATE).otherwise(DROPPED_EARLY)
    uses = changed + F.when(near, moved).otherwise(0)
    partnered = partnered.select("doc_id", "line", uses.alias("uses")).where("uses > 0")
    lists = partnered.groupBy("doc_id").agg(F.collect_set(F.col("line") * ALL_USES + F.col("uses")).alias("lines"))
    lists = kept_copy(lists, "partnered-lines")
    listed = named.join(lists, "doc_id").select("doc_id", "text", "lines")
    listed = listed.mapInArrow(_listed, "doc_id long, line long, uses int, words array<long>")
    words = kept_copy(listed.dropDuplicates(["doc_id", "line"]), "line-words")
    around = kept_copy(
        words.mapInArrow(_neighbours, "key long, place int, longer boolean, doc_id long, line long"), "neighbours"
    )
    groups = around.groupBy("key", "place").agg(
        _first(F.col("longer")).alias("long"), _first(~F.col("longer")).alias("short"), F.count(F.lit(1)).alias("n")
    )
    # With a place, both lines lack the same word. Without, a line equals another that lost a word.
    met = groups.where("if(place >= 0, n > 1, long is not null and short is not null)").drop("n")
    groups = kept_copy(met, "equal-neighbours")
    earliest = F.when((F.col("place") >= 0) | F.col("longer"), F.col("short")).otherwise(F.col("long"))
    linked = around.join(groups, ["key", "place"]).select("doc_id", "line", earliest.alias("earlier"))
    linked = linked.where(order > F.col("earlier")).groupBy("doc_id", "line").agg(F.min("earlier").alias("earlier"))
    words = words.drop("uses")
    pairs = linked.join(words, ["doc_id", "line"]).join(
        words.select(order.alias("earlier"), F.col("words").alias("other")), "earlier"
    )
    edited = pairs.select("doc_id", "line", "words", "other").mapInArrow(_one_edit, "doc_id long, line long")
    return equal.unionByName(edited).distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, see ``repeated_lines``.

    Adds n_lines (lines with a word) and n_removed. Texts without such a
    line, null ones too, stay as they are; a text may end up empty. Rows that
    share a doc_id are documents of their own, in the order of their texts.
    """
    given = docs.drop("n_lines", "n_removed", "_gone", OWN_ID)
    docs = with_unique_ids(given)
    # Texts meet their lines twice, both times by doc_id. Rows without one have no part in it.
    named = dealt_copy(docs.where(F.col("doc_id").isNotNull()), "doc_id", "documents")
    places = repeated_lines(named).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    joined = named.join(kept_copy(places, "repeated-lines"), "doc_id", "left")
    joined = joined.unionByName(docs.where(F.col("doc_id").isNull()), allowMissingColumns=True)
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), F.col("_gone"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines, i.cast("int"))), "\n")
    with_word = F.filter(lines, lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    changed = {"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest), "doc_id": F.col(OWN_ID)}
    return joined.select(
        *(changed.get(c, F.col(f"`{c}`")).alias(c) for c in given.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(with_word)).cast("long").alias("n_lines"),
        F.greatest(F.coalesce(F.size("_gone"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"),
    )
