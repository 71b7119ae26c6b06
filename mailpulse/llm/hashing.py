"""Minimal perfect hashing of 64-bit keys: n keys map to the numbers 0 to n - 1, without collision."""

from __future__ import annotations

import numpy as np

from mailpulse.llm.text import mix

_U64 = np.uint64
_SPARE = 2.0


def _place(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    salt = _U64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys.astype(_U64) + salt) % np.asarray(size, dtype=_U64)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit sets, one per level, for distinct ``keys``.

    A level has a bit for every place that exactly one key meets. Keys that
    share a place try the next level, which is as much smaller.
    """
    levels = []
    while len(keys):
        size = 64 * int(np.ceil(_SPARE * len(keys) / 64))
        place = _place(keys, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[place]]
    return levels


class PerfectHash:
    """The hash function over all parts; key k belongs to part k modulo the number of parts.

    A key's number is the count of bits set before its own, so the parts need
    no offsets. Takes about four bits a key.
    """

    def __init__(self, parts: list[list[np.ndarray]]):
        depth = max(map(len, parts), default=0)
        self.sizes = np.array([[64 * len(x) for x in p] + [0] * (depth - len(p)) for p in parts], dtype=np.int64).T
        lengths = [len(x) for p in parts for x in p] or [0]
        starts = iter(np.concatenate([[0], np.cumsum(lengths)]) * 64)
        self.starts = np.array([[next(starts) for _ in p] + [0] * (depth - len(p)) for p in parts], dtype=np.int64).T
        self.words = np.concatenate([x for p in parts for x in p] or [np.zeros(0, _U64)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; any number, or -1, for a key that was not built in."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        part = keys % max(self.sizes.shape[-1], 1)
        for level, (starts, sizes) in enumerate(zip(self.starts, self.sizes, strict=True)):
            left = left[sizes[part[left]] > 0]
            at = starts[part[left]] + _place(keys[left], level, sizes[part[left]])
            word, bit = self.words[at >> 6], (at & 63).astype(_U64)
            hit = (word >> bit) & _U64(1) == 1
            below = np.bitwise_count(word & ((_U64(1) << bit) - _U64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        return out
