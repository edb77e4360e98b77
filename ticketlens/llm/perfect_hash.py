"""Minimal perfect hashing: n distinct 64-bit keys get the numbers 0 to n - 1 without being stored.

At each level every key left points at one of twice as many bits.  A bit that
one key alone points at is set, and the key's number is the count of set bits
before it; the others go on to the next level (Limasset et al., 2017).  That
takes about five bits a key.
"""

from __future__ import annotations

import numpy as np

from ticketlens.llm.text import MULTIPLIER, mix


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct unsigned 64-bit numbers."""
        #: For each level: its bits in 64-bit words, and the number of set bits before each word.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            words = len(keys) // 32 + 1
            slots = self.slots(keys, words)
            alone = np.bincount(slots, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, placed + np.cumsum(ones) - ones))
            placed += int(ones.sum())
            keys = keys[~alone[slots]]

    def slots(self, keys: np.ndarray, words: int, level: int | None = None) -> np.ndarray:
        """The bit that each key points at; the level is the next one to build if none is given."""
        salt = (len(self.levels) if level is None else level) + 1
        return (mix(keys + np.uint64(salt * MULTIPLIER % 2**64)) % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  A key that wasn't there at building gets any number, or -1."""
        found, rows = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slots = self.slots(keys[rows], len(bits), level)
            word, bit = slots >> 6, (slots & 63).astype(np.uint64)
            here = (bits[word] >> bit) & np.uint64(1) == 1
            word, bit = word[here], bit[here]
            found[rows[here]] = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            rows = rows[~here]
        return found
