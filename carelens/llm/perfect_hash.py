"""A minimal perfect hash over 256-bit digests: n digests get the slots 0 to n - 1, without storing a table of keys."""

from __future__ import annotations

import numpy as np

from carelens.llm.text_arrays import mixed

# Bits for each digest that a level still has to place.
BITS_EACH = 2


def as_words(digests: bytes) -> np.ndarray:
    """Digests one after another, as rows of four 64-bit numbers."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


class PerfectHash:
    """Levels of hashed bits; the rank of a digest's bit among all set bits is its slot.

    A level sets the bits that only one of its digests falls on. The others go
    on to the next, smaller level. All sizes follow from the number of digests
    left, so the bits and the sizes are all there is to keep.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).view(bool)
        self._rank = np.cumsum(self._set) - 1

    @staticmethod
    def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = mixed(np.array([level + 1], np.uint64))
        return (mixed(words[:, 0] ^ mixed(words[:, 1] + salt)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        """Hash of the given distinct digests."""
        sizes, levels = [], [np.zeros(0, bool)]
        while len(words):
            size = BITS_EACH * len(words) + 1
            at = cls._places(words, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            words = words[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes())

    def slots(self, words: np.ndarray) -> np.ndarray:
        """Slot of each digest. One that was not built in gets any slot, or -1."""
        found, open_, before = np.full(len(words), -1), np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            at = before + self._places(words[open_], level, size)
            hit = self._set[at]
            found[open_[hit]] = self._rank[at[hit]]
            open_, before = open_[~hit], before + size
        return found
