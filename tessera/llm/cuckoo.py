"""A cuckoo filter: approximate set membership with deletion.

Each 64-bit key leaves a 16-bit fingerprint in one of two buckets of four slots.  The second bucket is the
first one XOR a hash of the fingerprint, so an entry can be moved without knowing its key.  Answers have no
false negatives; about one foreign key in 8,000 is taken for a member.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500
_MIX = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class CuckooFilter:
    def __init__(self, buckets: int):
        self.buckets = 1 << max(1, (buckets - 1).bit_length())
        self.table = [0] * (self.buckets * SLOTS)
        self.spilled: list[int] = []

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """A filter that stays at most 80 % full with ``keys`` entries."""
        return cls(int(keys / (SLOTS * 0.8)) + 1)

    def _home(self, key: int) -> tuple[int, int]:
        mixed = (key * _MIX) & _MASK
        return (mixed >> 48) or 1, (mixed >> 8) & (self.buckets - 1)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & (self.buckets - 1))

    def contains(self, key: int) -> bool:
        mark, first = self._home(key)
        second = self._other(first, mark)
        table = self.table
        return (mark in table[first * SLOTS:first * SLOTS + SLOTS]
                or mark in table[second * SLOTS:second * SLOTS + SLOTS]
                or (mark << 32 | min(first, second)) in self.spilled)

    def insert(self, key: int) -> None:
        """Add one entry.  An entry that finds no slot is kept in a short overflow list."""
        mark, bucket = self._home(key)
        table = self.table
        for candidate in (bucket, self._other(bucket, mark)):
            base = candidate * SLOTS
            for slot in range(base, base + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + (mark + move) % SLOTS
            mark, table[slot] = table[slot], mark
            bucket = self._other(bucket, mark)
            base = bucket * SLOTS
            for free in range(base, base + SLOTS):
                if not table[free]:
                    table[free] = mark
                    return
        self.spilled.append(mark << 32 | min(bucket, self._other(bucket, mark)))

    def delete(self, key: int) -> bool:
        """Remove one entry of a key that was inserted before; False if there is none."""
        mark, first = self._home(key)
        second = self._other(first, mark)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.table[slot] == mark:
                    self.table[slot] = 0
                    return True
        entry = mark << 32 | min(first, second)
        if entry in self.spilled:
            self.spilled.remove(entry)
            return True
        return False

    def used(self) -> int:
        return sum(1 for mark in self.table if mark) + len(self.spilled)

    def room(self) -> int:
        """How many more entries fill the filter to 90 %."""
        return int(0.9 * self.buckets * SLOTS) - self.used()

    def to_bytes(self) -> bytes:
        head = np.array([self.buckets, len(self.spilled), *self.spilled], dtype="<u8").tobytes()
        return head + np.array(self.table, dtype="<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets, spilled = (int(x) for x in np.frombuffer(data, "<u8", 2))
        out = cls(buckets)
        out.spilled = [int(x) for x in np.frombuffer(data, "<u8", spilled, 16)]
        out.table = np.frombuffer(data, "<u2", buckets * SLOTS, 16 + 8 * spilled).tolist()
        return out
