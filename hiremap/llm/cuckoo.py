"""A cuckoo filter over NumPy arrays: tells whether a key may have been added, and forgets keys again.

Each key leaves a print of 16 bits in one of two buckets. A key that was added is always found; another
one is found by chance in about one of 65536 / (2 * slots) cases.
"""

from __future__ import annotations

import numpy as np

from hiremap.llm.hashing import mix

SLOTS = 4
_TURNS = 200  # of moving prints between their buckets before these get more slots


class CuckooFilter:
    """``table`` has one row for each bucket, a power of two of them; 0 is a free slot."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter that ``keys`` keys fill by 80 percent at most."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        at = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, at, self._other(prints, at)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, at, other = self._places(hashes)
        return ((self.table[at] == prints[:, None]) | (self.table[other] == prints[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Add keys, each given once. Buckets get more slots when too many prints find no place."""
        prints, at, _ = self._places(hashes)
        turn = 0
        while len(prints):
            turn += 1
            if turn % _TURNS == 0:
                self.table = np.pad(self.table, ((0, 0), (0, SLOTS)))
            one = np.unique(at, return_index=True)[1]  # a bucket takes one print in a turn
            free = self.table[at[one]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (at[one] + turn) % self.table.shape[1])
            out = self.table[at[one], slot]
            self.table[at[one], slot] = prints[one]
            waits = np.ones(len(prints), bool)
            waits[one] = False
            moved = out > 0
            gone, was = out[moved], at[one][moved]
            prints, at = np.concatenate([prints[waits], gone]), np.concatenate([at[waits], self._other(gone, was)])

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one print of each key. Others that share it may be lost too, and have to be added again."""
        for print_, *buckets in zip(*self._places(hashes), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == print_)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
