"""A cuckoo filter on arrays: set membership in two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_TURNS = 500


class CuckooFilter:
    """Holds 16-bit fingerprints in buckets of four. A key's fingerprint lies in one of two buckets,
    each of which follows from the other and the fingerprint alone. All operations take arrays of
    distinct unsigned 64-bit hashes. A key that was inserted is always found; another is found
    once in about 8,000 cases."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = np.uint64(len(table) - 1)

    @classmethod
    def of(cls, keys: np.ndarray, room: int = 0) -> "CuckooFilter":
        """A filter of the keys, at most 80 % full with ``room`` more."""
        buckets = 1 << max(1, int(np.ceil((len(keys) + room) / SLOTS / 0.8)) - 1).bit_length()
        while True:
            own = cls(np.zeros((buckets, SLOTS), "uint16"))
            if own.insert(keys):
                return own
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype("uint16")
        return (keys & self.mask).astype("int64"), prints

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        step = (prints.astype("uint64") * np.uint64(0x5BD1E995)) & self.mask
        return bucket ^ step.astype("int64")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, prints = self._places(keys)
        return ((self.table[bucket] == prints[:, None]) | (self.table[self._other(bucket, prints)] == prints[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys that are not in the filter; False if it is too full, after which it must be
        built anew."""
        bucket, prints = self._places(keys)
        for turn in range(MAX_TURNS):
            for slot in range(SLOTS):
                free = np.flatnonzero(self.table[bucket, slot] == 0)
                free = free[np.unique(bucket[free], return_index=True)[1]]
                self.table[bucket[free], slot] = prints[free]
                bucket, prints = np.delete(bucket, free), np.delete(prints, free)
            if not len(bucket):
                return True
            if turn % 2:  # both buckets are full: take the place of another, which has to move
                first = np.unique(bucket, return_index=True)[1]
                slot = (turn // 2 + first) % SLOTS
                moved = self.table[bucket[first], slot]
                self.table[bucket[first], slot] = prints[first]
                prints[first] = moved
            bucket = self._other(bucket, prints)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys that were inserted."""
        bucket, prints = self._places(keys)
        for turn in range(2 * len(keys) + 2):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.table[bucket, slot] == prints)
                hit = hit[np.unique(bucket[hit], return_index=True)[1]]
                self.table[bucket[hit], slot] = 0
                bucket, prints = np.delete(bucket, hit), np.delete(prints, hit)
            if not len(bucket):
                return
            bucket = self._other(bucket, prints)
