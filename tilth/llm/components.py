"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tilth.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame, tasks: int) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the minimum reachable node id.

    Edges are rewritten until every component is a star, which takes a logarithmic number of iterations
    even for a path graph. Neighbours are aggregated and joined, never collected, so node degree is
    unbounded. ``edge_list`` is read twice and should be materialized. Self-loops are ignored. Each step
    writes at most ``tasks`` partitions.
    """
    edges = edge_list.toDF("node", "other").filter("node != other")
    while True:
        symmetric = edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        neighbour_bounds, metrics = materialize_with_metrics(
            symmetric.groupBy("node")
            .agg(F.min("other").alias("least"), F.max("other").alias("most"))
            .coalesce(tasks),
            unsettled="count_if(least < node AND least != most)",
        )
        labels = neighbour_bounds.selectExpr("node", "least(node, least) AS component")
        if not metrics["unsettled"]:
            return labels
        larger_neighbours = symmetric.filter("other > node").join(labels, "node")
        large_star = materialize(
            larger_neighbours.selectExpr("other AS node", "component AS other")
            .distinct()
            .coalesce(tasks)
        )
        parents = materialize(
            large_star.groupBy("node")
            .agg(F.min("other").alias("parent"))
            .coalesce(tasks)
        )
        smaller_neighbours = large_star.join(parents, "node").coalesce(tasks)
        edges = materialize(
            smaller_neighbours.selectExpr(
                "if(other = parent, node, other) AS node", "parent AS other"
            )
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def merge_components(components: DataFrame, edges: DataFrame, tasks: int) -> DataFrame:
    """Merge ``components`` using ``edges`` between their labels, which form a much smaller graph."""
    merged = connected_components(edges, tasks)
    relabelled = with_component(
        components.toDF("member", "node").filter("member != node"), merged
    )
    unmerged_roots = components.filter("node = component").join(
        merged, "node", "left_anti"
    )
    return materialize(
        merged.union(unmerged_roots)
        .union(relabelled.select("member", "component"))
        .coalesce(tasks)
    )
