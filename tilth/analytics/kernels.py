"""NumPy kernels that process bounded chunks of time series on Spark executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tilth.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TIE_TOLERANCE = 1e-9


def select_douglas_peucker_points(
    times: np.ndarray,
    values: np.ndarray,
    tolerance: float | np.ndarray,
    group_starts: Sequence[int] | np.ndarray = (0,),
    stop_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Return the indices to keep so that linear interpolation is within ``tolerance`` of every value.

    Applies Douglas-Peucker with vertical distances to the series beginning at ``group_starts``. A span
    that exceeds the tolerance is split at its farthest point, the earliest on ties. Each iteration splits
    all pending spans. If ``stop_mask`` is true at a split point, neither half is processed further.
    """
    tolerance = np.broadcast_to(tolerance, values.shape)
    keep_mask = np.isin(np.arange(len(times)), group_starts)
    keep_mask |= np.roll(keep_mask, -1)
    pending, left, right = _find_dropped_points(np.flatnonzero(keep_mask), len(times))
    while pending.size:
        distances = np.nan_to_num(
            _compute_vertical_distances(times, values, pending, left, right), nan=np.inf
        )
        is_span_start = np.diff(left, prepend=-1) > 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_distances = np.maximum.reduceat(distances, span_starts)[span_ids]
        split = np.minimum.reduceat(
            np.where(distances == max_distances, pending, len(times)), span_starts
        )[span_ids]
        exceeds_tolerance = max_distances > tolerance[pending]
        keep_mask[split[exceeds_tolerance]] = True
        left = np.where(pending > split, split, left)
        right = np.where(pending < split, split, right)
        still_pending = (
            exceeds_tolerance
            & (pending != split)
            & (True if stop_mask is None else ~stop_mask[split])
        )
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return np.flatnonzero(keep_mask)


def _find_dropped_points(
    retained_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dropped indices and the nearest retained index to the left and right of each."""
    dropped_indices = np.delete(np.arange(size), retained_indices)
    insertion_points = np.searchsorted(retained_indices, dropped_indices)
    return (
        dropped_indices,
        retained_indices[insertion_points - 1],
        retained_indices[insertion_points],
    )


def _compute_vertical_distances(
    times: np.ndarray,
    values: np.ndarray,
    indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    fraction = (times[indices] - times[left]) / (times[right] - times[left])
    return np.abs(
        values[indices] - (values[left] + (values[right] - values[left]) * fraction)
    )


def compute_pairwise_moments(
    x: np.ndarray, ys: np.ndarray, group_starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the moments of ``x`` paired with each row of ``ys``, skipping pairs that contain NaN.

    Groups begin at the offsets in ``group_starts``. The result holds the count and both variables' means,
    minima, maxima and centred sums of products, each with shape ``(len(ys), len(group_starts))``.
    """
    valid_mask = ~np.isnan(ys + x)
    group_sizes = np.diff(group_starts, append=len(x))
    moments = {"n": np.add.reduceat(valid_mask, group_starts, axis=1, dtype=np.int64)}
    centred = {}
    for axis, values in (("x", x), ("y", ys)):
        mean = np.add.reduceat(
            np.where(valid_mask, values, 0), group_starts, axis=1
        ) / np.maximum(moments["n"], 1)
        centred[axis] = np.where(
            valid_mask, values - np.repeat(mean, group_sizes, axis=1), 0
        )
        moments[axis] = mean
        moments[f"least_{axis}"] = np.minimum.reduceat(
            np.where(valid_mask, values, np.inf), group_starts, axis=1
        )
        moments[f"most_{axis}"] = np.maximum.reduceat(
            np.where(valid_mask, values, -np.inf), group_starts, axis=1
        )
    for left, right in ("xx", "xy", "yy"):
        moments[f"s{left}{right}"] = np.add.reduceat(
            centred[left] * centred[right], group_starts, axis=1
        )
    return moments


def find_segment_starts(
    values: np.ndarray, min_shift: float, min_length: int
) -> np.ndarray:
    """Detect level shifts by binary segmentation and return each segment's start index.

    The best split minimises the squared deviation from the means of its two sides, each at least
    ``min_length`` long. It is accepted if those means differ by more than ``min_shift``.
    """
    segment_starts = [0]
    pending_segments = [(0, len(values))]
    while pending_segments:
        start, end = pending_segments.pop()
        left_sizes = np.arange(min_length, end - start - min_length + 1)
        if not left_sizes.size:
            continue
        right_sizes = end - start - left_sizes
        centred = values[start:end] - values[start:end].mean()
        sums = np.cumsum(centred)
        left_means = sums[left_sizes - 1] / left_sizes
        right_means = (sums[-1] - sums[left_sizes - 1]) / right_sizes
        cost = np.maximum(
            centred @ centred
            - left_sizes * left_means**2
            - right_sizes * right_means**2,
            0,
        )
        best = np.argmax(cost <= cost.min() * (1 + _TIE_TOLERANCE))
        if abs(left_means[best] - right_means[best]) > min_shift:
            change_point = start + int(left_sizes[best])
            segment_starts.append(change_point)
            pending_segments += [(start, change_point), (change_point, end)]
    return np.sort(segment_starts)
