"""Hashes of character n-grams, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from saleswright.llm.words import mixed

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 32


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    letters = (chr(c) for c in range(0x110000))
    return np.fromiter((ord(x.lower()[0]) if x.isalpha() else _SPACE for x in letters), np.uint32, 0x110000)


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as code points, each with a space before and after it.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``; null counts as empty.
    """
    padded = [f" {t or ''} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum([0] + [len(p) for p in padded])


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`code_points`, with letters in lower case and one space for
    every run of other characters."""
    codes, bounds = code_points(texts)
    codes = _folded()[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    keep[bounds[:-1]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` characters, by first character."""
    runs = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        runs *= _BASE
        runs += codes[k : k + len(runs)]
    return mixed(runs + np.uint64(size))


def per_text(bounds: np.ndarray, size: int) -> list[slice]:
    """Where each text's own runs of ``size`` characters lie in :func:`grams`."""
    runs = max(0, int(bounds[-1]) - size + 1)
    return [slice(min(a, runs), min(max(a, b - size + 1), runs)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
