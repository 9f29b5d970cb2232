"""Small NumPy helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np


def fold(text: str) -> str:
    """Normalize text by lowercasing it and collapsing and trimming whitespace."""
    return " ".join(text.lower().split())


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
