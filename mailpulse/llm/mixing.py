"""Mix sources to target weights, block by block.

The words of each source are laid end to end and cut into blocks of a fixed
number of words. Every output shard draws how many of its slots each source
fills. A source's slots run through its blocks in a pseudorandom order that
is computed, not stored: an index permutation per source and pass. A join on
(source, block) then brings the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.llm.frames import by_key, kept_copy
from mailpulse.llm.text import mix

_WORD = "[^\\x20\\x09-\\x0D]+"
# A word with the white space before it, and at the end of a text also the white space after it.
_WORD_IN_PLACE = "[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+(?:[\\x20\\x09-\\x0D]+$)?"
# Parts of a source that are laid out side by side, so that a large source is never sorted by one task.
_PARTS = 1024


@dataclass(frozen=True)
class Source:
    """What the mix takes from one source."""

    name: str | None
    size: int
    target: float


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> list[Source]:
    """Share the total size among the sources, in code-point order with null last.

    The weights repeat along that order. No source gets more than ``most``
    times its size; what it cannot take goes to the others by their weights.
    """
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left = {}, float(sum(sizes.values()))
    open_names = list(names)
    while open_names:
        share = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if share * weight[n] >= most * sizes[n]]
        for name in full or open_names:
            target[name] = most * sizes[name] if full else share * weight[name]
        if not full:
            break
        left -= sum(target[n] for n in full)
        open_names = [n for n in open_names if n not in target]
    return [Source(name, sizes[name], target[name]) for name in names]


def permuted(index: np.ndarray, size: int, key: int, back: bool = False) -> np.ndarray:
    """Places of ``index`` in a keyed pseudorandom order of 0 .. size - 1; ``back`` inverts it.

    A four-round Feistel network over the next power of four, walked until
    the value falls inside the range.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    rounds = range(4) if not back else range(3, -1, -1)
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in rounds:
            salt = np.uint64((key * 4 + k) & 0xFFFFFFFFFFFFFFFF)
            if back:
                left, right = right ^ (mix(left ^ mix(np.array([salt]))) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ mix(np.array([salt]))) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slots_of(source: Source, number: int, block: int) -> tuple[int, int]:
    """Slots that a source fills, and the words its last slot takes of its block."""
    wanted = round(source.target)
    if source.size == 0 or wanted == 0:
        return 0, 0
    passes, rest = divmod(wanted, source.size)
    n_blocks = -(-source.size // block)
    if rest == 0:
        return passes * n_blocks, block
    used = -(-rest // block)
    short = source.size - (n_blocks - 1) * block
    at = permuted(np.array([n_blocks - 1]), n_blocks, _key(number, passes), back=True)[0]
    words = used * block - (block - short) * (at < used)
    if words < rest:
        used += 1
        words += short if at == used - 1 else block
    last = short if at == used - 1 else block
    return passes * n_blocks + used, last - (words - rest)


def _key(source: int, turn: int) -> int:
    return source * 1009 + turn + 17


def draw(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of every source in every shard: multinomial draws from what each source has left.

    Shards are equally long, up to one slot, and together use each source's slots exactly.
    """
    rng = np.random.default_rng(seed)
    left = np.array(slots, dtype=np.int64)
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need:
            got = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += got
            left -= got
            need -= int(got.sum())
    return counts


def _slot_rows(sources: list[Source], counts: np.ndarray, slots: list[tuple[int, int]], block: int):
    ends = np.cumsum(counts.reshape(-1))
    before = np.cumsum(counts, axis=0) - counts
    names = pa.array([_kind_text(s.name) for s in sources])
    blocks = [-(-s.size // block) for s in sources]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            cell = np.searchsorted(ends, slot, side="right")
            shard, source = np.divmod(cell, len(sources))
            turn = slot - (ends[cell] - counts.reshape(-1)[cell]) + before[shard, source]
            at, words = np.zeros(len(slot), dtype=np.int64), np.full(len(slot), block, dtype=np.int64)
            for number in np.unique(source):
                mine = np.flatnonzero(source == number)
                passes, index = np.divmod(turn[mine], blocks[number])
                for one in np.unique(passes):
                    some = passes == one
                    at[mine[some]] = permuted(index[some], blocks[number], _key(int(number), int(one)))
                total, last = slots[number]
                words[mine[turn[mine] == total - 1]] = last
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(slot), names.take(pa.array(source)), pa.array(at), pa.array(words)],
                names=["shard", "slot", "kind", "block", "words"],
            )

    return run


def _kind_text(name: str | None) -> str:
    """A join key in which null differs from every name."""
    return "" if name is None else "=" + name


@dataclass(frozen=True)
class Mix:
    """A planned mix: the sources with their targets, every row's place, and the filled slots."""

    sources: list[Source]
    rows: DataFrame
    slots: DataFrame
    block_words: int


def plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, block_words: int = 128,
         shards: int = 64, seed: int = 1) -> Mix:
    """Plan a mix of ``docs`` (doc_id, text, lang, source) as large as all of them together.

    Sizes count words of non-whitespace; a null text has none. The table of
    sources comes to the driver: its size is the number of distinct names.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("kind"),
        F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int").alias("part"),
        F.xxhash64("text").alias("tie"),
    )
    parts = kept_copy(rows.groupBy("source", "kind", "part").agg(F.sum("size").alias("words")), "parts")
    sizes = {r[0]: r[1] for r in parts.groupBy("source").agg(F.sum("words")).collect()}
    sources = targets(sizes, weights, most)
    up_to = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("kind", "part", F.coalesce(F.sum("words").over(up_to), F.lit(0)).alias("offset"))
    # One part of one source at a time; rows that tie are alike in all that matters here.
    inside = Window.partitionBy("kind", "part").orderBy("doc_id", "size", "tie")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(kept_copy(offsets, "offsets"), ["kind", "part"]).withColumn("start", F.col("offset") + F.col("before"))

    slots = [_slots_of(s, i, block_words) for i, s in enumerate(sources)]
    counts = draw([n for n, _ in slots], shards, seed)
    filled = docs.sparkSession.range(int(counts.sum())).mapInArrow(
        _slot_rows(sources, counts, slots, block_words), "shard long, slot long, kind string, block long, words long"
    )
    return Mix(sources, placed.drop("part", "offset", "before", "tie"), filled, block_words)


def _cut(rows: DataFrame, block_words: int, *more) -> DataFrame:
    """Rows cut where blocks end: block, and ``at`` (first word in the block) and ``n`` of each piece."""
    size = F.lit(block_words)
    first = F.floor(F.col("start") / size)
    last = F.floor((F.col("start") + F.col("size") - 1) / size)
    pieces = F.transform(
        F.sequence(first, last),
        lambda b: F.struct(
            b.alias("block"),
            F.greatest(F.col("start") - b * size, F.lit(0)).alias("at"),
            (F.least(F.col("start") + F.col("size"), (b + 1) * size) - F.greatest(F.col("start"), b * size)).alias("n"),
            *(column(b) for column in more),
        ),
    )
    return rows.where("size > 0").select("doc_id", "lang", "source", "kind", "start", F.explode(pieces).alias("piece")).select(
        "doc_id", "lang", "source", "kind", "start", "piece.*"
    )


def words_taken(mixed: Mix) -> DataFrame:
    """Every document row with its size, its source's size and target, and the words the mix takes of it.

    Words count once for every slot that holds them. Output: doc_id, size,
    source_size, target, taken.
    """
    pieces = _cut(mixed.rows, mixed.block_words)
    used = F.greatest(F.least(F.col("at") + F.col("n"), F.col("words")) - F.col("at"), F.lit(0))
    taken = pieces.join(mixed.slots, ["kind", "block"]).groupBy("kind", "start").agg(F.sum(used).alias("taken"))
    rows = mixed.rows.select("doc_id", "size", "kind", F.when(F.col("size") > 0, F.col("start")).alias("start"))
    spark = mixed.rows.sparkSession
    table = [(_kind_text(s.name), s.size, float(s.target)) for s in mixed.sources]
    sources = spark.createDataFrame(table, "kind string, source_size long, target double")
    # One row per source name, as planned on the driver.
    return by_key(rows, taken, ["kind", "start"]).join(F.broadcast(sources), "kind").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_blocks(mixed: Mix) -> DataFrame:
    """The mix itself: one row per filled slot with its words.

    Output: shard, slot, doc_id and lang (of the document that the block
    begins in), source, text and n_chars. Texts keep their white space;
    where a document ends inside a block, a line break follows.
    """
    size = F.lit(mixed.block_words)

    def passage(b):
        begin = F.greatest(b * size - F.col("start"), F.lit(0))
        end = F.least((b + 1) * size - F.col("start"), F.col("size"))
        return F.array_join(F.slice("tokens", (begin + 1).cast("int"), (end - begin).cast("int")), "").alias("passage")

    rows = mixed.rows.withColumn("tokens", F.regexp_extract_all("text", F.lit(_WORD_IN_PLACE), F.lit(0)))
    pieces = _cut(rows, mixed.block_words, passage)
    ordered = F.array_sort(F.collect_list(F.struct("at", "doc_id", "lang", "source", "passage")))
    blocks = pieces.groupBy("kind", "block").agg(ordered.alias("pieces"))
    whole = blocks.select(
        "kind", "block", F.get("pieces", F.lit(0)).alias("head"),
        F.array_join(F.transform("pieces", lambda p: p["passage"]), "\n").alias("text"),
    )
    joined = whole.join(mixed.slots, ["kind", "block"])
    part = F.concat(F.lit("^(?:[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+){1,"), F.col("words").cast("string"), F.lit("}"))
    text = F.when(F.col("words") < size, F.regexp_substr("text", part)).otherwise(F.col("text"))
    return joined.select("shard", "slot", "head.doc_id", "head.lang", "head.source", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
