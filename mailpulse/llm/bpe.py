"""Byte-level BPE encoding that shares work between documents, and its decoding.

Texts are cut into chunks where a rolling hash of their bytes meets a
pattern, so a passage that many documents share falls into the same chunks
wherever it stands. A worker encodes each distinct chunk once and keeps the
ids. A cut may split what the tokenizer would encode together, so each join
is repaired: the text around it is encoded again between the nearest
positions at which the pre-tokenizer always splits, whatever stands around.
Such a position lies between a character that is not white space and a
single space before another such character.

The token ids equal those of the tokenizers library for the same file with
``add_special_tokens=False``; special tokens written in a text are encoded
as such there, and so here.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from mailpulse.llm.text import column_bytes, slices

# How a byte-level BPE vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(r"(?<=\S) (?=\S)")
_WINDOW = 32


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes are
    numbered in order from U+0100.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, file_text: str, remembered_tokens: int = 8_000_000):
        spec = json.loads(file_text)
        special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        letters = _byte_of_character()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.token_bytes[i] = token
        self.token_names = [str(i) for i in range(len(self.token_bytes))]
        self.special = [text for text in special if _SAFE.search(text)]
        self.room, self.left = remembered_tokens, remembered_tokens
        self.chunks: dict[str, tuple[str, array | None, str]] = {}

    def _plain(self, text: str) -> array:
        return array("i", self.encoding.encode(text, allowed_special="all"))

    def chunk(self, text: str) -> tuple[str, array | None, str]:
        """Text before the first safe position, ids between first and last, text after the last.

        Without a safe position the ids are None and the first text is all.
        """
        if (known := self.chunks.get(text)) is not None:
            return known
        first = _SAFE.search(text)
        if first is None:
            return text, None, ""
        last = len(text)
        while True:
            last = text.rindex(" ", 0, last)
            if _SAFE.match(text, last):
                break
        out = text[: first.start()], self._plain(text[first.start() : last]), text[last:]
        self.left -= len(out[1]) + len(text) // 8 + 16
        if self.left < 0:  # forget all and start again: memory stays bounded
            self.chunks.clear()
            self.left = self.room
        self.chunks[text] = out
        return out

    def encode(self, pieces: list[str]) -> array:
        """Ids of the text that ``pieces`` make up together."""
        if self.special:  # a special token may hold a safe position
            return self._plain("".join(pieces))
        ids = array("i")
        join: list[str] = []
        for piece in pieces:
            head, middle, tail = self.chunk(piece)
            join.append(head)
            if middle is not None:
                ids += self._plain("".join(join))
                ids += middle
                join = [tail]
        return ids + self._plain("".join(join))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ends of every row's chunks, and each row's first chunk (n + 1 values).

    A chunk ends before a space where the hash of the 32 bytes before it
    meets the pattern (one space in 128), and where its row ends.
    """
    cuts = np.zeros(0, dtype=np.int64)
    if len(data) > _WINDOW:
        spaces = np.flatnonzero(data == 32)
        spaces = spaces[spaces >= _WINDOW]
        words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
        h = np.zeros(len(spaces), dtype=np.uint64)
        for back in range(_WINDOW, 0, -8):
            h = (h ^ words[spaces - back]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        cuts = spaces[(h >> np.uint64(20)) & np.uint64(0x7F) == 0]
    ends = np.unique(np.concatenate([cuts, offsets[1:][np.diff(offsets) > 0]]))
    return ends, np.searchsorted(ends, offsets, side="right")


_codecs: dict[int, Codec] = {}


def _codec(shared: Broadcast) -> Codec:
    """The worker's codec of a file; the chunks it remembers serve all tasks of the worker."""
    key = hash(shared.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(shared.value)
    return _codecs[key]


def _encoder(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in slices(batches, "text"):
            data, offsets = column_bytes(batch.column("text"))
            ends, first = chunk_ends(data, offsets)
            raw, ids, bounds = data.tobytes(), array("i"), [0]
            for row in range(batch.num_rows):
                cuts = [offsets[row], *ends[first[row] : first[row + 1]]]
                ids += codec.encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)])
                bounds.append(len(ids))
            flat = pa.array(np.frombuffer(ids, dtype=np.int32) if ids else [], pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "ids"])

    return run


def _decoder(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            texts = [codec.decode([] if ids is None else ids.tolist()) for ids in _lists(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts)], names=[*batch.schema.names, "decoded"])

    return run


def _lists(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    flat = column.values.to_numpy(zero_copy_only=False)
    bounds = column.offsets.to_numpy()
    for row, valid in enumerate(column.is_valid()):
        yield flat[bounds[row] : bounds[row + 1]] if valid.as_py() else None


def _with(df: DataFrame, run, added: str) -> DataFrame:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return df.mapInArrow(run, ", ".join([*fields, added]))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` and the token ``ids`` of its column text (array of int).

    ``vocabulary`` is the content of a byte-level BPE file of the tokenizers
    library, a few megabytes at most. A null or empty text has no ids. An
    existing column ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _with(docs.drop("ids"), _encoder(shared), "ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` and the text its column ids spells, as ``decoded``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return _with(encoded.drop("decoded"), _decoder(shared), "decoded string")


def read_vocabulary(path: str) -> str:
    """Content of a tokenizer file, read where the query is planned and shipped to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
