"""A minimal perfect hash over 64-bit keys, looked up for whole arrays at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from driftwood.llm.textscan import mix

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _mix_int(x: int) -> int:
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _MASK
    return x ^ (x >> 31)


@dataclass(frozen=True)
class PerfectHash:
    """``n`` keys in ``n`` slots: a key's bucket tells the displacement that leads to its slot."""

    displacements: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> PerfectHash:
        """Place the buckets, the fullest first, at the first displacement that meets only free slots."""
        n = len(keys)
        if len(np.unique(keys)) != n:
            raise ValueError("the keys of a perfect hash must differ")
        buckets: dict[int, list[int]] = {}
        count = max(1, n // 2)
        for i, key in enumerate(keys.tolist()):
            buckets.setdefault(key % count, []).append(i)
        displacements = np.zeros(count, np.int64)
        slots = np.full(n, -1, np.int64)
        taken = bytearray(n)
        plain = keys.tolist()
        order = sorted(buckets.items(), key=lambda item: (-len(item[1]), item[0]))
        free = None
        for bucket, members in order:
            if len(members) == 1:  # a single key goes straight to a free slot
                free = free if free is not None else (i for i in range(n) if not taken[i])
                slot = next(free)
                displacements[bucket] = -slot - 1
                slots[slot] = members[0]
                continue
            step = 0
            while True:
                places = [_mix_int((plain[i] + step * _STEP) & _MASK) % n for i in members]
                if len(set(places)) == len(places) and not any(taken[p] for p in places):
                    break
                step += 1
            displacements[bucket] = step
            for place, member in zip(places, members, strict=True):
                taken[place] = 1
                slots[place] = member
        return cls(displacements, keys[slots], values[slots])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for keys that are not in the table."""
        steps = self.displacements[(keys % np.uint64(len(self.displacements))).astype(np.int64)]
        moved = mix(keys + np.maximum(steps, 0).astype(np.uint64) * np.uint64(_STEP))
        slots = np.where(steps < 0, -steps - 1, (moved % np.uint64(len(self.keys))).astype(np.int64))
        return np.where(self.keys[slots] == keys, self.values[slots], -1)
