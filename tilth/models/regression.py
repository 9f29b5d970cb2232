"""Fit many small robust regressions over one table using shared passes over the data.

Spark ML fits one label per pass. Here, tasks aggregate the cross-product matrices of all
regressions at once, and only the resulting normal equations are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maps a record batch to chunks. Each chunk has one matrix per regression: one example per row, label in the last column.
ExampleGenerator = Callable[[pa.RecordBatch], Iterable[Iterable[np.ndarray]]]

# L2 penalty on each weight, as a fraction of its feature's sum of squares.
_RIDGE_PENALTY = 0.01
_IRLS_ITERATIONS = 3


def fit_robust_regressions(
    df: DataFrame,
    example_fn: ExampleGenerator,
    num_features: int,
    noise_scales: Sequence[float],
) -> np.ndarray:
    """Fit the regressions without an intercept and return one row of ``num_features`` weights for each.

    Uses iteratively reweighted least squares: each pass downweights examples whose previous residual exceeds
    the regression's noise scale. This approximates Huber loss, so rare large jumps don't dominate the fit.
    """
    weights = np.zeros((len(noise_scales), num_features))
    for _ in range(_IRLS_ITERATIONS):
        weights = np.array(
            [
                _solve_ridge(cross_products)
                for cross_products in _compute_cross_products(
                    df, example_fn, weights, noise_scales
                )
            ]
        )
    return weights


def compute_absolute_errors(
    df: DataFrame, example_fn: ExampleGenerator, weights: np.ndarray
) -> np.ndarray:
    """Return the total absolute error per regression in two rows: with ``weights``, and for a zero baseline."""

    def sum_absolute_errors(regression_idx: int, design: np.ndarray) -> np.ndarray:
        return np.abs(
            [design[:, :-1] @ weights[regression_idx] - design[:, -1], design[:, -1]]
        ).sum(axis=1)

    return _sum_over_batches(df, example_fn, sum_absolute_errors, (len(weights), 2)).T


def means(df: DataFrame, sample_fn: ExampleGenerator, num_variables: int) -> np.ndarray:
    """Return each variable's mean, given one vector per variable per chunk. Ignores NaN; an empty variable gives 0."""

    def sum_and_count(_: int, values: np.ndarray) -> np.ndarray:
        return np.array([np.nansum(values), np.count_nonzero(~np.isnan(values))])

    totals, counts = _sum_over_batches(
        df, sample_fn, sum_and_count, (num_variables, 2)
    ).T
    return totals / np.maximum(counts, 1)


def _compute_cross_products(
    df: DataFrame,
    example_fn: ExampleGenerator,
    weights: np.ndarray,
    noise_scales: Sequence[float],
) -> np.ndarray:
    def compute_weighted_products(
        regression_idx: int, design: np.ndarray
    ) -> np.ndarray:
        abs_residuals = np.abs(design[:, :-1] @ weights[regression_idx] - design[:, -1])
        return (
            design.T / np.maximum(abs_residuals, noise_scales[regression_idx]) @ design
        )

    num_regressions, num_features = weights.shape
    return _sum_over_batches(
        df,
        example_fn,
        compute_weighted_products,
        (num_regressions, num_features + 1, num_features + 1),
    )


def _sum_over_batches(
    df: DataFrame,
    example_fn: ExampleGenerator,
    statistic_fn: Callable[[int, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic_fn`` to each regression's examples and sum the results over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for chunk in chain.from_iterable(map(example_fn, batches)):
            for regression_idx, design in enumerate(chunk):
                totals[regression_idx] += statistic_fn(regression_idx, design)
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    sums = np.zeros(shape)
    partial_sums_df = df.mapInArrow(sum_partition, "entry bigint, total double")
    for flat_idx, total in partial_sums_df.groupBy("entry").sum("total").collect():
        sums.flat[flat_idx] = total
    return sums


def _solve_ridge(cross_products: np.ndarray) -> np.ndarray:
    gram = cross_products[:-1, :-1]
    moments = cross_products[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    regularised_gram = gram / np.outer(scale, scale) + _RIDGE_PENALTY * np.eye(
        len(scale)
    )
    return np.nan_to_num(np.linalg.solve(regularised_gram, moments / scale) / scale)
