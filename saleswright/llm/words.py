"""Hashes of words and word runs, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = lengths[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(lengths, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, per text, where its words begin and end.

    A word is a run of characters other than ASCII white space; A to Z count
    as lower case. Null texts have no words. Text ``i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    first = np.cumsum([0] + [len(e) + 1 for e in encoded])
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    bits = max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[data]] * _powers(int(_BASE), bits)[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(int(_BASE_INVERSE), bits)[starts])
    return hashes, np.searchsorted(starts, first)


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words of one text, sorted.

    A shorter text is one run of all its words; a text without words has none.
    """
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    runs = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        runs = mixed(runs * _BASE + hashes[k : len(hashes) - words + k + 1] + np.uint64(words))
    return np.unique(runs)
