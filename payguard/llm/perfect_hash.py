"""A minimal perfect hash: n known keys map one to one onto 0..n-1 in a few bits a key."""

from __future__ import annotations

import numpy as np

_A, _B, _STEP = 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15
_FULL = (1 << 64) - 1


def mixed(keys: np.ndarray, turn: int) -> np.ndarray:
    """64-bit keys scattered in a way that differs by ``turn``; distinct keys stay distinct."""
    x = keys ^ np.uint64((turn + 1) * _STEP & _FULL)
    for factor in (_A, _B):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _mixed(key: int, turn: int) -> int:
    x = key ^ ((turn + 1) * _STEP & _FULL)
    x = (x ^ (x >> 33)) * _A & _FULL
    x = (x ^ (x >> 33)) * _B & _FULL
    return x ^ (x >> 33)


class PerfectHash:
    """Levels of bits: a key owns the bit of the first level where no other key fell on it.

    The number of bits set before a key's own is its place. A key that was not in the build
    gets some place or -1, so callers compare a stored fingerprint or the key itself.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
        self._scalar: tuple | None = None

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct unsigned 64-bit keys; none give an empty hash."""
        left, levels = np.asarray(keys, np.uint64), []
        while left.size:
            size = -(-2 * left.size // 64) * 64
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        packed = [np.packbits(x, bitorder="little").view("<u8") for x in levels]
        return cls(np.concatenate(packed) if packed else np.zeros(0, "<u8"), np.array([x.size for x in levels], np.int64))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where no level has its bit."""
        keys = np.asarray(keys, np.uint64)
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for turn, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
            at = (mixed(keys[open_], turn) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            mine = (word >> bit & np.uint64(1)).astype(bool)
            low = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[mine]] = (self.before[at >> 6] + low)[mine]
            open_ = open_[~mine]
        return out

    def place(self, key: int) -> int:
        """As ``places`` for one key, without arrays."""
        if self._scalar is None:
            self._scalar = (self.bits.tolist(), self.before.tolist(), list(zip(self.starts.tolist(), self.sizes.tolist())))
        bits, before, levels = self._scalar
        for turn, (start, size) in enumerate(levels):
            at = _mixed(key, turn) % size + start
            word = bits[at >> 6]
            if word >> (at & 63) & 1:
                return before[at >> 6] + (word & ((1 << (at & 63)) - 1)).bit_count()
        return -1
