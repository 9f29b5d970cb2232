"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step
emits the current character, and a random bit determined by the step and the character decides whether
to advance. Two walks misaligned by an edit tend to realign, so a small edit distance
maps to a small Hamming distance. The output is then hashed by sampling positions.

The probability of staying aligned drops with every edit. A window is therefore embedded as a series of
short walks, one starting at each word, and is a candidate match for an item if any of them collides with
one of the item's walks. Overlapping windows share their walks, which makes the cost independent of the
number and length of the items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tilth.llm.arrays import to_code_points

WALK_CHARS = 18

# A walk averages two steps per character; the extra steps let slow walks consume most of their input.
_WALK_STEPS = 40
_SAMPLED_STEPS = 27
# Many scripts from the Thai Unicode block onwards have no word spacing, so a walk starts at every character.
_UNSPACED_SCRIPTS_START = 0x0E00
_WALK_BATCH_SIZE = 16_384


class PassageBatch:
    """Concatenated normalized texts and the start offsets of their walks."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = to_code_points("\n".join(texts) + "\n" * WALK_CHARS)
        is_word_start = code_points >= _UNSPACED_SCRIPTS_START
        is_word_start[1:] |= code_points[:-1] <= ord(" ")
        is_word_start[0] = True
        self._bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for end in (*self._bounds[1:], len(code_points)):
            is_word_start[max(0, end - WALK_CHARS) : end] = False
        self.starts = np.flatnonzero(is_word_start)
        self._stretches = sliding_window_view(code_points.astype(np.uint8), WALK_CHARS)

    def symbols(self, starts: np.ndarray) -> np.ndarray:
        """Return the input symbols for the walks at ``starts``: one row per character, one column per walk."""
        return np.ascontiguousarray(self._stretches[starts].T)

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each start to a text index and an offset within that text."""
        text_indices = np.searchsorted(self._bounds, starts, "right") - 1
        return text_indices, starts - self._bounds[text_indices]

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and their symbols in batches that fit in the CPU cache."""
        for batch_start in range(0, len(self.starts), _WALK_BATCH_SIZE):
            starts = self.starts[batch_start : batch_start + _WALK_BATCH_SIZE]
            yield starts, self.symbols(starts)


class SampledWalk:
    """A random CGK embedding that hashes the symbols emitted at a random sample of steps."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.moves_on = rng.integers(0, 2, (_WALK_STEPS, 256), bool)
        self.sampled = rng.permutation(_WALK_STEPS) < _SAMPLED_STEPS
        step_hashes = (
            rng.integers(0, 1 << 47, (_WALK_STEPS, 256)) << 16
        ) * self.sampled[:, None]
        # Each transition covers all steps spent on one symbol: the low 16 bits hold the row offset of the
        # step after the walk advances, and the high bits hash the output at sampled steps up to that point.
        transitions = np.full((_WALK_STEPS + 1, 256), _WALK_STEPS << 8)
        for step in reversed(range(_WALK_STEPS)):
            transitions[step] = step_hashes[step] ^ np.where(
                self.moves_on[step], (step + 1) << 8, transitions[step + 1]
            )
        self._stays = transitions.ravel()

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        keys, entries = np.zeros((2, symbols.shape[1]), np.int64)
        for row in symbols:
            entries &= 0xFFFF
            entries += row
            entries = self._stays.take(entries)
            keys ^= entries
        return keys >> 16


class WalkHashTable:
    """A single LSH table that indexes the items' walks by their hash key under one `SampledWalk`."""

    def __init__(self, items: PassageBatch, rng: np.random.Generator) -> None:
        self._walk = SampledWalk(rng)
        keys = self._walk.keys(items.symbols(items.starts))
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._items, self._offsets = np.array(
            items.locate(items.starts[order]), np.int32
        )
        self._occupied = np.zeros(16 << len(keys).bit_length(), bool)
        self._occupied[keys & (len(self._occupied) - 1)] = True

    def collisions(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``symbols`` column, item index and offset within the item for each hash collision."""
        keys = self._walk.keys(symbols)
        columns = np.flatnonzero(self._occupied.take(keys & (len(self._occupied) - 1)))
        start, end = (
            np.searchsorted(self._keys, keys[columns], side)
            for side in ("left", "right")
        )
        counts = end - start
        entries = np.arange(counts.sum()) + np.repeat(end - counts.cumsum(), counts)
        return np.repeat(columns, counts), self._items[entries], self._offsets[entries]


def find_candidate_windows(
    passages: PassageBatch, tables: Sequence[WalkHashTable]
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, item index and the item's implied start offset for each hash collision."""
    for starts, symbols in passages.chunks():
        windows: set[tuple[int, int, int]] = set()
        for table in tables:
            columns, item_indices, item_offsets = table.collisions(symbols)
            text_indices, text_offsets = passages.locate(starts[columns])
            windows.update(
                zip(
                    text_indices.tolist(),
                    item_indices.tolist(),
                    (text_offsets - item_offsets).tolist(),
                )
            )
        yield from windows
