"""A minimal perfect hash over a fixed set of keys, in one small file."""

from __future__ import annotations

import io

import numpy as np

from saleswright.llm.words import mixed

_MOST_LEVELS = 64


def key_hashes(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """64-bit hashes of document keys; ``copy`` tells repeated ids apart."""
    return mixed(mixed(doc_id.astype(np.uint64)) + mixed(copy.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class KeyIndex:
    """Numbers ``n`` keys from 0 to ``n - 1`` without storing them.

    Keys that fall alone into a slot of the first level keep it; the others
    try the next level. A key's number is the count of taken slots before its
    own. Each number carries a 32-bit fingerprint of its key and a value, so
    that unknown keys are recognised but for one in four billion.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: dict[str, np.ndarray]):
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        taken = np.concatenate([[0], np.cumsum(np.concatenate(levels))]) if levels else np.zeros(1, np.int64)
        self.before = taken
        self.first = np.cumsum([0] + [len(level) for level in levels])

    @classmethod
    def build(cls, hashes: np.ndarray, values: dict[str, np.ndarray]) -> KeyIndex:
        """Index distinct ``hashes``; ``values`` has one entry per hash."""
        levels, left = [], hashes
        while len(left):
            if len(levels) == _MOST_LEVELS:
                raise ValueError("two keys have the same hash")
            slots = _slots(left, len(levels), 2 * len(left))
            level = np.bincount(slots, minlength=2 * len(left)) == 1
            levels.append(level)
            left = left[~level[slots]]
        index = cls(levels, np.zeros(len(hashes), np.uint32), {})
        number = index.number(hashes)
        index.fingerprints[number] = (hashes >> np.uint64(32)).astype(np.uint32)
        for name, column in values.items():
            index.values[name] = np.zeros_like(column)
            index.values[name][number] = column
        return index

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each key's number; -1 where no level has a slot for it."""
        found = np.full(len(hashes), -1, np.int64)
        todo = np.arange(len(hashes))
        for depth, level in enumerate(self.levels):
            slots = _slots(hashes[todo], depth, len(level))
            hit = level[slots]
            found[todo[hit]] = self.before[self.first[depth] + slots[hit]]
            todo = todo[~hit]
        return found

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys are known, and the values of those."""
        number = self.number(hashes)
        known = number >= 0
        known[known] = self.fingerprints[number[known]] == (hashes[known] >> np.uint64(32)).astype(np.uint32)
        return known, {name: column[number[known]] for name, column in self.values.items()}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i}": np.packbits(level) for i, level in enumerate(self.levels)}
        sizes = np.array([len(level) for level in self.levels], np.int64)
        np.savez(out, sizes=sizes, fingerprints=self.fingerprints, **levels, **{f"value_{k}": v for k, v in self.values.items()})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        file = np.load(io.BytesIO(data))
        levels = [np.unpackbits(file[f"level{i}"], count=int(n)).astype(bool) for i, n in enumerate(file["sizes"])]
        return cls(levels, file["fingerprints"], {k[6:]: file[k] for k in file.files if k.startswith("value_")})
