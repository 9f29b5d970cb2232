"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilth.functions.numbers import sql_double
from tilth.operators.timeline import Timeline, sum_after, sum_before
from tilth.scratch import materialize_with_metrics


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's size ``n`` and named quantiles, interpolating linearly between adjacent values.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This instead counts
    occurrences of each value, then ranks the values with a scan that splits large groups into blocks.
    """
    value_counts_df = df.groupBy(*group_keys, value_col).agg(expr("count(*) AS copies"))
    value_counts_df, metrics = materialize_with_metrics(
        value_counts_df, row_count="count(*)"
    )
    ranked_df = (
        Timeline.fit(value_counts_df, group_keys, value_col, **metrics)
        .scan(
            value_counts_df,
            {"below": sum_before("copies"), "above": sum_after("copies")},
        )
        .selectExpr("*", "below + copies + above AS n")
    )
    bound_exprs, quantile_exprs = [], []
    for name, probability in probabilities.items():
        position = f"({sql_double(probability)} * (n - 1))"
        for rounding in ("floor", "ceil"):
            rank_condition = f"below <= {rounding}({position})"
            bound_exprs.append(
                expr(
                    f"max({value_col}) FILTER (WHERE {rank_condition}) AS {name}_{rounding}"
                )
            )
        interpolation_offset = (
            f"({name}_ceil - {name}_floor) * ({position} - floor({position}))"
        )
        quantile_exprs.append(f"{name}_floor + {interpolation_offset} AS {name}")
    return (
        ranked_df.groupBy(*group_keys, "n")
        .agg(*bound_exprs)
        .selectExpr(*group_keys, "n", *quantile_exprs)
    )
