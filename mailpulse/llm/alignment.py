"""How the tokens of two tokenizers line up, in each document and over the whole corpus.

Both tokenizers cut the same bytes: a byte-level BPE encodes a space and the
text, a piece model encodes the text and adds the space itself. An A token
and a B token are linked where their bytes overlap. Every pair of ids gets
the number of its links in the corpus:

1. A first pass aligns all documents and writes the links of each pair, summed
   per task.
2. The distinct pairs get a minimal perfect hash function, so that counts fit
   in a dense vector without keys. Every task adds its sums to a vector, and
   the vectors are added up in a tree.
3. A second pass aligns the documents again and looks the counts up.

Looked-up pairs are compared with the key kept at their number. The lookup
tables of at most ``PAIRS_AT_ONCE`` pairs are sent to the workers together;
with more distinct pairs, the second pass runs once for each part of them.

Both tokenizers always cut before a single space between two characters that
are not white space, so the words between such spaces align on their own. A
worker aligns each distinct word once and adds up what it knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.bpe import Codec
from mailpulse.llm.frames import kept_copy
from mailpulse.llm.hashing import PerfectHash, build
from mailpulse.llm.text import slices

PAIRS_AT_ONCE = 4_000_000
_KEYS_PER_TASK = 100_000
_VECTOR_PIECE = 1 << 16
_BRANCHES = 16
_WORD_END = re.compile(r"(?<=\S) (?=\S)")
_WORDS_AT_ONCE = 2000
_REMEMBERED = 200_000_000

MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the names that ``groups`` spells."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.a = Codec(vocabulary, 0)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.n_b = self.b.vocab_size()
        a_bytes = self.a.token_bytes
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.n_b)))
        ]
        self.a_length = np.array([len(x) for x in a_bytes])
        self.b_length = np.array([len(x) for x in self.b_bytes])
        # Each id's name with the separator that follows it: inside a run of ids, or at its end.
        self.names = [f"{i}{end}" for i in range(len(a_bytes)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(self.n_b) for end in ",;"]

    def align(self, words: list[str]) -> Alignment:
        """Tokens of every word with a space before it; none for a word that the piece model changes."""
        # White space at a word's edge would merge with the space before the next word, so such a word is encoded alone.
        alone = [i for i, word in enumerate(words) if word.strip() != word]
        cuts = sorted({*range(0, len(words), _WORDS_AT_ONCE), len(words), *alone, *(i + 1 for i in alone)})
        groups = [words[i:j] for i, j in pairwise(cuts)]
        lengths, a_ids, b_ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group in groups:
            size = np.fromiter(map(len, map(str.encode, group)), np.int64, len(group)) + 1
            b = self.b.encode(" ".join(group), num_threads=1)
            if not self._spells(b, group):
                kept = [self._spells(b, [word]) for word, b in zip(group, self.b.encode(group, num_threads=1), strict=True)]
                size, group = size * kept, [word for word, ok in zip(group, kept, strict=True) if ok]
                b = self.b.encode(" ".join(group), num_threads=1) if group else []
            if group:
                a_ids.append(self.a.encoding.encode_to_numpy(" " + " ".join(group), disallowed_special=()))
            b_ids.append(np.array(b, dtype=np.int64))
            lengths.append(size)
        a, b = (np.concatenate(x).astype(np.int64) for x in (a_ids, b_ids))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        a_first = np.searchsorted(np.cumsum(self.a_length[a]), ends, side="right")
        b_first = np.searchsorted(np.cumsum(self.b_length[b]), ends, side="right")
        return Alignment(self, a, b, a_first, b_first)

    def _spells(self, ids: list[int], words: list[str]) -> bool:
        return b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + " ".join(words)).encode()


@dataclass
class Alignment:
    """Tokens of a list of words; ``a_first`` and ``b_first`` are where each word's begin (n + 1 values)."""

    of: Tokenizers
    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray

    def __post_init__(self):
        # Both sides cover the same bytes, so positions in the whole batch can be compared.
        a_ends, b_ends = np.cumsum(self.of.a_length[self.a]), np.cumsum(self.of.b_length[self.b])
        size = int(a_ends[-1]) + 1 if len(a_ends) else 1
        a_at, b_at = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
        a_at[a_ends] = b_at[b_ends] = True
        both = a_at & b_at
        groups_before = np.cumsum(both) - both
        self.a_group, self.b_group = groups_before[a_ends], groups_before[b_ends]
        # Between two neighbouring ends lies one overlap of one A and one B token.
        ends = np.flatnonzero(a_at | b_at)
        a_link, b_link = (np.cumsum(x)[ends] - x[ends] for x in (a_at, b_at))
        self.link_b = self.b[b_link]
        self.links = self.a[a_link] * self.of.n_b + self.link_b
        self.link_first = np.searchsorted(a_link, self.a_first)

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """Number of groups of every word, and their ids in text form."""
        n_groups = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        a_until = np.cumsum(np.bincount(self.a_group, minlength=n_groups))
        b_until = np.cumsum(np.bincount(self.b_group, minlength=n_groups))
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[a_until - 1] = b_last[b_until - 1] = 1
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        b_before = np.concatenate([[0], b_until])
        order[np.arange(len(self.a)) + b_before[self.a_group]] = 2 * self.a + a_last
        order[np.arange(len(self.b)) + a_until[self.b_group]] = 2 * (self.b + len(self.of.a_length)) + b_last
        first = self.a_first + self.b_first
        name = self.of.names.__getitem__
        texts = ["".join(map(name, order[i:j].tolist()))[:-1] for i, j in zip(first, first[1:], strict=False)]
        return np.diff(np.concatenate([self.a_group, [n_groups]])[self.a_first]), texts


class Words:
    """The distinct words that a worker has met, with numbers in the order of their arrival."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.odd: set[str] = set()
        self.size = 0

    @property
    def full(self) -> bool:
        """Whether the words take so much memory that a new table should begin."""
        return self.size > _REMEMBERED

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Numbers of the texts' words, each text's first (n + 1 values), and the words that are new."""
        cut = [text.split(" ") if text else [] for text in texts]
        fresh = set(chain.from_iterable(cut)) - self.known.keys()
        self.odd |= {word for word in fresh if not word or word.strip() != word}
        if self.odd:  # pieces beside more white space: the spaces around them are no word ends
            cut = [words if self.odd.isdisjoint(words) else _WORD_END.split(text) for words, text in zip(cut, texts, strict=True)]
            fresh = set(chain.from_iterable(cut)) - self.known.keys()
        flat, fresh = list(chain.from_iterable(cut)), list(fresh)
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
        self.size += sum(map(len, fresh)) + 400 * len(fresh)
        first = np.concatenate([[0], np.cumsum([len(words) for words in cut], dtype=np.int64)])
        return np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat)), first, fresh


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; ``first`` has n + 1 offsets."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[first], axis=0)


@dataclass
class PairCounts:
    """Links per pair of ids, found by the pair's perfect hash number."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of ``pairs``; 0 for a pair that is not among the keys."""
        if not len(self.keys):
            return np.zeros(len(pairs), dtype=np.int64)
        at = self.number(pairs)
        return np.where((at >= 0) & (self.keys[at] == pairs), self.counts[at], 0)


_loaded: dict[int, Tokenizers] = {}


def _tokenizers(shared: Broadcast) -> Tokenizers:
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizers(*shared.value)
    return _loaded[key]


def _summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(pairs, return_inverse=True)
    sums = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(sums, at, links)
    return distinct, sums


def _pair_links(shared: Broadcast):
    """Distinct pairs of a task's documents and their links, in several lots where there are very many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(shared)

        def table() -> tuple[Words, list[np.ndarray], np.ndarray, np.ndarray]:
            return Words(), [np.zeros(0, np.int64)], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def summed() -> pa.RecordBatch:
            columns = _summed(np.concatenate(links), np.repeat(seen, n_links))
            return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["pair", "links"])

        words, links, n_links, seen = table()
        for batch in slices(batches, "text"):
            numbers, first, fresh = words.numbers(batch.column("text").to_pylist())
            found = tokenizers.align(fresh)
            links.append(found.links)
            n_links = np.concatenate([n_links, np.diff(found.link_first)])
            # A text with a word that a tokenizer changes has no tokens at all.
            whole = _sums((n_links[numbers] == 0).astype(np.int64), first) == 0
            numbers = numbers[np.repeat(whole, np.diff(first))]
            seen = np.bincount(numbers, minlength=len(n_links)) + np.pad(seen, (0, len(fresh)))
            if words.full:
                yield summed()
                words, links, n_links, seen = table()
        yield summed()

    return run


def _hash_part(rows: pa.Table) -> pa.Table:
    keys = rows.column("pair").to_numpy()
    levels = pa.array([[x.tobytes() for x in build(keys)]], pa.list_(pa.binary()))
    return pa.table({"part": rows.column("part")[:1], "levels": levels, "keys": [keys.tobytes()]})


def _vectors(number: Broadcast):
    """A dense vector of a task's links by hash number, cut into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(number.value), dtype=np.int64)
        for batch in batches:
            np.add.at(links, number.value(batch.column("pair").to_numpy()), batch.column("links").to_numpy())
        for piece, start in enumerate(range(0, len(links) if links.any() else 0, _VECTOR_PIECE)):
            cut = links[start : start + _VECTOR_PIECE].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([cut])], names=["piece", "links"])

    return run


def _add_vectors(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(row.as_buffer(), dtype=np.int64) for row in rows.column("links"))
    return pa.table({"piece": rows.column("piece")[:1], "links": [total.tobytes()]})


def _count_pairs(sums: DataFrame, n_pairs: int) -> PairCounts:
    """Counts of the pairs of ``sums`` (pair, links), of which about ``n_pairs`` are distinct."""
    n_parts = n_pairs // _KEYS_PER_TASK + 1
    keyed = sums.select("pair").distinct().withColumn("part", F.col("pair") % n_parts)
    built = keyed.groupBy("part").applyInArrow(_hash_part, "part long, levels array<binary>, keys binary").collect()
    parts: list[list[np.ndarray]] = [[] for _ in range(n_parts)]
    for row in built:
        parts[row.part] = [np.frombuffer(level, dtype="<u8") for level in row.levels]
    number = PerfectHash(parts)
    keys = np.empty(len(number), dtype=np.int64)
    for row in built:
        part = np.frombuffer(row["keys"], dtype=np.int64)
        keys[number(part)] = part
    schema = "piece long, links binary"
    vectors = sums.mapInArrow(_vectors(sums.sparkSession.sparkContext.broadcast(number)), schema)
    branches = vectors.withColumn("branch", F.spark_partition_id() % _BRANCHES).groupBy("piece", "branch")
    merged = branches.applyInArrow(_add_vectors, schema).groupBy("piece").applyInArrow(_add_vectors, schema)
    links = b"".join(bytes(row.links) for row in sorted(merged.collect(), key=lambda row: row.piece))
    return PairCounts(number, keys, np.frombuffer(links, dtype=np.int64))


def _measures(shared: Broadcast, counts: Broadcast, best: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, words = _tokenizers(shared), Words()
        measured, groups = np.zeros((0, 6), dtype=np.int64), []
        for batch in slices(batches, "text"):
            if words.full:
                words, measured, groups = Words(), measured[:0], []
            numbers, first, fresh = words.numbers(batch.column("text").to_pylist())
            found = tokenizers.align(fresh)
            links = counts.value(found.links)
            n_groups, texts = found.groups()
            groups += texts
            n_best, total = _sums(np.column_stack([links == best.value[found.link_b], links]), found.link_first).T
            new = [np.diff(found.a_first), np.diff(found.b_first), n_groups, np.diff(found.link_first), n_best, total]
            measured = np.concatenate([measured, np.column_stack(new)])
            whole = _sums((measured[numbers, 0] == 0).astype(np.int64), first) == 0
            sums = _sums(measured[numbers], first) * whole[:, None]
            sums[:, 4] += batch.column("n_best").to_numpy()
            sums[:, 5] += batch.column("count_sum").to_numpy()
            spelt = [";".join(map(groups.__getitem__, numbers[i:j])) if ok else ""
                     for i, j, ok in zip(first, first[1:], whole, strict=False)]
            names = [x.split()[0] for x in MEASURES.split(", ")]
            kept = [c for c in batch.schema.names if c not in names]
            columns = [*map(batch.column, kept), *map(pa.array, sums.T), pa.array(spelt)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    return run


def align_documents(docs: DataFrame, vocabulary: str, pieces: bytes, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``docs`` and, for every text, its tokens' alignment and how usual its links are in the corpus.

    ``vocabulary`` is the content of a byte-level BPE file (tokenizer A),
    ``pieces`` that of a piece model (tokenizer B). Added columns: n_a, n_b
    (tokens), n_groups (runs between positions where both tokenizers end a
    token), n_links, n_best (links whose pair is the most frequent of its B
    id, ties included), count_sum (corpus-wide counts of the links' pairs,
    summed) and groups (the ids of each run, as in "1,2|3;4|5").

    A text that is null or empty, or that the piece model changes while it
    encodes, has no tokens: zeros and an empty ``groups``. Existing columns of
    these names are replaced; repeated rows count each time.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, pieces))
    n_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()
    sums = kept_copy(docs.select("text").mapInArrow(_pair_links(shared), "pair long, links long"), "pair-links")
    n_pairs = sums.select("pair").distinct().count()
    lots = n_pairs // pairs_at_once + 1
    best, shared_counts = np.zeros(n_b, dtype=np.int64), []
    for lot in range(lots):
        counts = _count_pairs(sums.where(F.floor(F.col("pair") / n_b) % lots == lot), n_pairs // lots)
        np.maximum.at(best, counts.keys % n_b, counts.counts)
        shared_counts.append(context.broadcast(counts))
    names = [x.split()[0] for x in MEASURES.split(", ")]
    plain = docs.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema), MEASURES])
    shared_best, zero = context.broadcast(best), F.lit(0).cast("long")
    rows = plain.withColumns({"n_best": zero, "count_sum": zero})
    for done, counts in enumerate(shared_counts, 1):
        rows = rows.mapInArrow(_measures(shared, counts, shared_best), schema)
        if done < lots:  # one lookup table at a time in a worker's memory
            rows = kept_copy(rows.select(*plain.columns, "n_best", "count_sum"), "aligned")
    return rows
