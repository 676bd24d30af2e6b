"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Stores n fixed keys in exactly n slots. A lookup takes up to two hashes and one comparison.

    The first hash selects a bucket. Each bucket stores the seed of a second hash that maps its keys
    to slots without collisions. A single-key bucket stores the bitwise complement of its slot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        if not keys or len(set(keys)) != len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        size = len(keys)
        self.keys = keys
        self._seeds = [0] * size
        self._positions = [0] * size

        buckets = defaultdict(list)
        for position, key in enumerate(keys):
            buckets[xxh3_64_intdigest(key) % size].append(position)
        free_slots = set(range(size))
        for bucket, key_positions in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self._seeds[bucket], slots = self._place(key_positions, free_slots)
            for slot, position in zip(slots, key_positions):
                self._positions[slot] = position

    def find(self, key: bytes) -> int | None:
        """Return the position of `key` in `keys`, or None if it is not present."""
        size = len(self.keys)
        seed = self._seeds[xxh3_64_intdigest(key) % size]
        position = self._positions[
            ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % size
        ]
        return position if self.keys[position] == key else None

    def _place(
        self, key_positions: list[int], free_slots: set[int]
    ) -> tuple[int, list[int]]:
        """Allocate free slots for a bucket's keys and return its `_seeds` entry and those slots."""
        if len(key_positions) == 1:
            slot = free_slots.pop()
            return ~slot, [slot]
        for seed in count(1):
            slots = [
                xxh3_64_intdigest(self.keys[i], seed) % len(self.keys)
                for i in key_positions
            ]
            if len(free_slots.intersection(slots)) == len(key_positions):
                free_slots.difference_update(slots)
                return seed, slots
