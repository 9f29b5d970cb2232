"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a shuffle.
A side that is aggregated by the join key reuses its partitioning instead, leaving the skewed key in one
task. The library therefore materializes such inputs first. This also gives the planner accurate size
statistics, so it broadcasts them exactly when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from tilth.scratch import materialize


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``join_keys`` so that AQE can split skewed keys regardless of downstream operations.

    By default, Spark won't split a skewed key if the next step groups by it, to avoid a shuffle. Joining
    on a one-to-one transform of the first key hides the existing partitioning from the planner.
    """
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    first_pair, *other_pairs = key_aliases.items()
    key_transform = (
        "~{}"
        if isinstance(right_df.schema[join_keys[0]].dataType, IntegralType)
        else "binary(string({}))"
    )
    condition = " AND ".join(
        " = ".join(pair)
        for pair in [map(key_transform.format, first_pair), *other_pairs]
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``keys_df``."""
    return skew_join(
        df, materialize(keys_df.select(*join_keys).distinct()), join_keys, "left_semi"
    )
