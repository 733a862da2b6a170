"""Hash tables that take and look up many keys at a time."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Open addressing from 64-bit hashes other than 0 to whole numbers."""

    def __init__(self, room: int = 1 << 12):
        self.hashes = np.zeros(room, np.uint64)
        self.values = np.zeros(room, np.int32)
        self.used = 0

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, -1 for those that are not in the table."""
        found = np.full(len(hashes), -1, np.int32)
        left, wanted, step = np.arange(len(hashes)), hashes, 0
        while len(left):
            at = (wanted + np.uint64(step)) & np.uint64(len(self.hashes) - 1)
            held = self.hashes[at]
            hit = held == wanted
            found[left[hit]] = self.values[at[hit]]
            on = ~hit & (held != 0)
            left, wanted, step = left[on], wanted[on], step + 1
        return found

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Put in hashes that are distinct and not in the table yet; it is never more than half full."""
        self.used += len(hashes)
        if 2 * self.used > len(self.hashes):
            old = self.hashes != 0
            hashes, values = np.append(self.hashes[old], hashes), np.append(self.values[old], values)
            room = 1 << int(2 * self.used).bit_length()
            self.hashes, self.values = np.zeros(room, np.uint64), np.zeros(room, np.int32)
        step = 0
        while len(hashes):
            at = (hashes + np.uint64(step)) & np.uint64(len(self.hashes) - 1)
            free = self.hashes[at] == 0
            self.hashes[at[free]] = hashes[free]
            placed = self.hashes[at] == hashes
            self.values[at[placed]] = values[placed]
            hashes, values, step = hashes[~placed], values[~placed], step + 1
