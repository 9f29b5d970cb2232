"""Identify typical soil states by k-means clustering of device-hours."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tilth.config import SOIL_SENSORS
from tilth.functions.numbers import sql_double
from tilth.models.features import get_valid_soil_readings
from tilth.operators.timeline import Timeline, sum_before
from tilth.operators.wide import DEVICE_HOUR_KEY, HOUR, WideFrame
from tilth.scratch import new_scratch_path
from tilth.sinks.tables import write_table
from tilth.sources.tables import Telemetry

Centres = dict[int, tuple[float, ...]]

_PH_INDEX = SOIL_SENSORS.index("Soil - PH")
# Once every centre moves less than this, a row's distances to its assigned and nearest centres differ by less than twice this.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 500


def standardise(hourly: WideFrame) -> WideFrame:
    """Add z-scores as ``{s}_z``, using the population standard deviation. A constant sensor scores 0."""
    stats_template = "struct(avg({s}), IF(min({s}) < max({s}), stddev_pop({s}), 0))"
    z_score_exprs = [
        (
            f"({s} - {sql_double(mean)}) / {sql_double(stddev)} AS {s}_z"
            if stddev
            else f"0D AS {s}_z"
        )
        for s, (mean, stddev) in zip(
            hourly.sensors, hourly.rows.selectExpr(*hourly.each(stats_template)).first()
        )
    ]
    return WideFrame(
        hourly.rows.selectExpr("*", *z_score_exprs), hourly.sensors, hourly.row_count
    )


def cluster_hours(points: WideFrame, k: int) -> WideFrame:
    """Add each row's ``cluster`` and its ``distance`` from the cluster centre.

    k-means only finds a local optimum, so its result is compared with a baseline that buckets rows
    by pH quantile. The lower-cost clustering is then refined until the centres converge.
    """
    if not points.row_count:
        return points.with_rows(
            points.rows.selectExpr("*", "0 AS cluster", "0D AS distance")
        )
    centres, cost = _compute_centres_and_cost(_cluster_by_ph_quantile(points, k))
    if cost > 0:
        k_means_centres, k_means_cost = _compute_centres_and_cost(
            _assign_nearest_centre(points, _fit_k_means(points, k))
        )
        centres = k_means_centres if k_means_cost < cost else centres
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_nearest_centre(points, centres)
        previous_centres, (centres, _) = centres, _compute_centres_and_cost(assigned)
        if all(
            math.dist(centre, previous_centres[cluster_id]) < _CONVERGENCE_TOLERANCE
            for cluster_id, centre in centres.items()
        ):
            distance_cases = "".join(
                f"WHEN {cluster_id} THEN {_distance_sql(points, c)} "
                for cluster_id, c in centres.items()
            )
            return assigned.with_rows(
                assigned.rows.selectExpr(
                    "*", f"CASE cluster {distance_cases} END AS distance"
                )
            )
    raise ArithmeticError(f"the clusters did not settle within {_MAX_ITERATIONS} steps")


def _fit_k_means(points: WideFrame, k: int) -> Centres:
    features_df = points.rows.select(
        array_to_vector(array(*points.each("{s}_z"))).alias("features")
    )
    model = KMeans(
        k=k, tol=_CONVERGENCE_TOLERANCE / 2, maxIter=_MAX_ITERATIONS, seed=0
    ).fit(features_df)
    return dict(enumerate(map(tuple, model.clusterCenters())))


def _cluster_by_ph_quantile(points: WideFrame, k: int) -> WideFrame:
    series_cols = (str(points.sensors[_PH_INDEX]), "deviceid")
    timeline = Timeline.fit(
        points.rows, series_cols, HOUR, chained=True, row_count=points.row_count
    )
    ranked_df = timeline.scan(points.rows, {"rank": sum_before("1")})
    cluster_expr = f"int(rank * {k:d} DIV {points.row_count:d}) AS cluster"
    return points.with_rows(ranked_df.selectExpr("*", cluster_expr))


def _distance_sql(points: WideFrame, centre: tuple[float, ...]) -> str:
    diffs = [
        f"({s}_z - {sql_double(coordinate)})"
        for s, coordinate in zip(points.sensors, centre)
    ]
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def _assign_nearest_centre(points: WideFrame, centres: Centres) -> WideFrame:
    candidate_exprs = [
        f"struct({_distance_sql(points, c)} AS gap, {cluster_id} AS name)"
        for cluster_id, c in centres.items()
    ]
    nearest_expr = f"array_min(array({', '.join(candidate_exprs)})).name"
    return points.with_rows(points.rows.selectExpr("*", f"{nearest_expr} AS cluster"))


def _compute_centres_and_cost(assigned: WideFrame) -> tuple[Centres, float]:
    """Return the cluster centres and the total within-cluster sum of squares."""
    cost_expr = f"count(*) * ({' + '.join(assigned.each('var_pop({s}_z)'))}) AS cost"
    cluster_stats = assigned.aggregate(
        ["cluster"], "avg({s}_z)", also=cost_expr
    ).rows.collect()
    return {cluster_id: tuple(centre) for cluster_id, _, *centre in cluster_stats}, sum(
        row.cost for row in cluster_stats
    )


def soil_state_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, states: int = 4
) -> DataFrame:
    """Cluster device-hours into typical soil states and write each state's means in sensor units."""
    hourly = (
        get_valid_soil_readings(Telemetry.from_parquet(spark, data_dir))
        .hourly_means()
        .complete()
    )
    clustered = cluster_hours(standardise(hourly.settled()), states)
    cluster_means = clustered.aggregate(
        ["cluster"], "avg({s}) AS {s.slug}", also="count(*) AS device_hours"
    )
    write_table(cluster_means.rows, output or new_scratch_path(spark, "soil-states"))
    return clustered.rows.select(*DEVICE_HOUR_KEY, "cluster", "distance")
