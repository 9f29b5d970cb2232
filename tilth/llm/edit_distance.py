"""Exact edit distance between a pattern and its best-matching substring in a text."""

from __future__ import annotations

from collections import defaultdict


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999). ``vp``/``vn`` and ``hp``/``hn`` encode the positive and
    negative vertical and horizontal deltas in the current column of the distance matrix, and ``d0``
    marks the zero diagonal deltas.
    """
    if pattern in text:
        return 0
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks[character] | vn
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask
        hp, hn = vn | (full_mask & ~(d0 | vp)), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        hp, hn = hp << 1, hn << 1
        vp = full_mask & (hn | ~(d0 | hp))
        vn = full_mask & hp & d0
    return min_distance


def split_pattern(pattern: str, num_segments: int) -> list[tuple[int, str]]:
    """Split ``pattern`` into ``num_segments`` (offset, segment) pairs. An edit affects at most one segment."""
    boundaries = [len(pattern) * idx // num_segments for idx in range(num_segments + 1)]
    return [
        (start, pattern[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
