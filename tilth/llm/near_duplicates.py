"""Near-duplicate document detection with locality-sensitive hashing (LSH).

1. Compute a fast similarity sketch (`tilth.llm.sketch`) for each document and split it into bands.
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
3. Compare the members of each LSH bucket with its smallest member, using their full shingle sets.
4. A bucket is resolved if its other members now share a connected component. Members of unresolved
   buckets go through an exact prefix filter, which avoids both capping the bucket size and comparing
   all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    min_by,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tilth.llm.components import connected_components, merge_components, with_component
from tilth.llm.corpus import map_batches, read_table, select_texts, unique_column_name
from tilth.llm.sketch import compute_band_keys, hash_shingles, shingles
from tilth.scratch import materialize, materialize_with_metrics

# Spark applies the per-bucket window group limit before the shuffle as long as it is at most 1,000.
_FIRST_PIVOTS, _MOST_PIVOTS = 8, 512
_SHINGLES_PER_TASK = 8_000_000
_LONGEST_BAND = 16
_MULTIPLE_COMPONENTS_EXPR = "min(component) != max(component) AS divided"


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.

    With the default bands, the false negative rate for a pair at exactly 75% is about five in a million.
    For another threshold, use `at` to choose bands with a comparable rate.
    """

    percent: int = 75
    width: int = 5
    bands: int = 32
    band_size: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and min(self.width, self.bands, self.band_size) > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and width, bands and band_size positive"
            )

    @classmethod
    def at(
        cls, percent: int, miss_rate: float = 6e-6, max_bands: int = 40
    ) -> Similarity:
        """Choose the largest band size that meets ``miss_rate`` at ``percent`` with at most ``max_bands`` bands.

        If no size qualifies, fall back to as many single-bin bands as needed.
        """
        config = cls(percent)
        for band_size in range(_LONGEST_BAND, 0, -1):
            collision_prob = (percent / 100) ** band_size
            bands = (
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if bands <= max_bands:
                break
        return replace(config, bands=bands, band_size=band_size)

    def reached(
        self, intersection_size: Column | int, union_size: Column | int
    ) -> Column | bool:
        return 100 * intersection_size >= self.percent * union_size


def group_near_duplicates(
    documents: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    A null, empty or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing: it is kept, with a null component. Rows that share an id count as one document, which can
    match on any of their texts, and each row is reported. Empty input returns an empty result.
    """
    corpus = select_texts(documents).withColumn("text", col("text").cast("binary"))
    sketches, metrics = materialize_with_metrics(
        _compute_sketches(corpus, config), shingles="coalesce(sum(size), 0)"
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    edge_builder = _EdgeBuilder(
        config, max(parallelism, metrics["shingles"] // _SHINGLES_PER_TASK)
    )

    is_eligible = expr("doc_id IS NOT NULL AND size > 0")
    by_digest = sketches.filter(is_eligible).groupBy("digest", "size")
    nodes = edge_builder.keep(
        by_digest.agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
    )
    doc_nodes = sketches.join(nodes, ["digest", "size"], "left")
    doc_nodes = edge_builder.keep(
        doc_nodes.select("doc_id", "size", when(is_eligible, col("node")).alias("node"))
    )
    node_ranges = doc_nodes.groupBy("doc_id").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    same_id_edges = doc_nodes.join(
        edge_builder.keep(node_ranges.filter("first != last")), "doc_id"
    ).select("node", "first")

    component = coalesce("component", "doc_id")
    return with_component(
        doc_nodes, edge_builder.components(nodes, corpus, same_id_edges)
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return one unchanged row per group: the one with the smallest id, breaking ties by ascending text."""
    decisions = (
        group_near_duplicates(documents, config)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = materialize(decisions.filter("NOT kept OR count > 1"))
    duplicate_ids = materialize(affected.filter("kept").select("doc_id"))
    rank_col = unique_column_name(documents, "rank")
    first_rows = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .withColumn(
            rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return documents.join(affected.select("doc_id"), "doc_id", "left_anti").union(
        first_rows
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def _compute_sketches(corpus: DataFrame, config: Similarity) -> DataFrame:
    def sketch_batch(ids: list[int], texts: list[bytes]) -> tuple[list, ...]:
        shingle_sets = [hash_shingles(text, config.width) for text in texts]
        bands = [
            compute_band_keys(hashes, config.bands, config.band_size)
            for hashes in shingle_sets
        ]
        return (
            ids,
            [len(hashes) for hashes in shingle_sets],
            [xxh3_128_digest(hashes) for hashes in shingle_sets],
            bands,
        )

    return map_batches(
        corpus, sketch_batch, "doc_id long, size long, digest binary, bands array<long>"
    )


@dataclass(frozen=True)
class _EdgeBuilder:
    """Finds edges between similar nodes. Its many intermediate tables are narrow and coalesced to ``tasks`` partitions."""

    similarity: Similarity
    tasks: int

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.tasks))

    def keep_any(self, df: DataFrame) -> DataFrame | None:
        """Materialize ``df`` like `keep`, but return None if it is empty."""
        df, metrics = materialize_with_metrics(df.coalesce(self.tasks), rows="count(*)")
        return df if metrics["rows"] else None

    def components(
        self, nodes: DataFrame, corpus: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        """Return ``node`` and ``component`` for nodes that are similar to another or appear in ``known_edges``."""
        members = nodes.select("node", "size", explode("bands").alias("bucket"))
        pivots = members.groupBy("bucket").agg(
            count("*").alias("members"),
            min_by("node", "size").alias("pivot"),
            F.min("size").alias("least"),
        )
        non_pivots = self.keep(
            members.join(self.keep(pivots.filter("members > 1")), "bucket").filter(
                "node != pivot"
            )
        )
        candidate_nodes = self.keep(
            non_pivots.select(explode(array("node", "pivot")).alias("node")).distinct()
        )
        node_texts = self.keep(
            corpus.withColumnRenamed("doc_id", "node").join(
                candidate_nodes, "node", "left_semi"
            )
        )

        candidate_pairs = non_pivots.filter(
            self.similarity.reached(col("least"), col("size"))
        )
        edges = self.keep(
            self._confirmed(
                candidate_pairs.withColumn("link", array("node", "pivot")), node_texts
            )
        )
        components = connected_components(edges.union(known_edges), self.tasks)
        large_bucket_members = non_pivots.filter("members > 2").selectExpr(
            "bucket", "node", "size", "0L AS skipped"
        )
        if (unresolved := self._open_buckets(large_bucket_members, components)) is None:
            return components
        node_texts = self.keep(
            node_texts.join(unresolved.select("node", "component").distinct(), "node")
        )
        return self._link_exactly(node_texts, components)

    def _link_exactly(self, node_texts: DataFrame, components: DataFrame) -> DataFrame:
        """Merge all components that are connected by a similar pair in ``node_texts``.

        If a prefix shingle is the first that two sets share, their skipped shingles are disjoint, which bounds
        the overlap. Each round compares a bucket's members with a few pivots, prunes pairs by that bound, and
        then removes the pivots. The first pivots have the fewest skipped shingles and are the most likely to match.
        Later ones come from outside the bucket's leading component, so it is resolved once those are processed.
        """
        postings = self._prefixes(node_texts)
        num_pivots = _FIRST_PIVOTS
        rank = row_number().over(Window.partitionBy("bucket").orderBy("turn"))
        is_after_pivot = "turn > lead.turn"
        max_overlap = expr("least(size - skipped, lead.size - lead.skipped)")
        can_match = self.similarity.reached(
            max_overlap, expr("size + lead.size") - max_overlap
        )
        while (members := self._open_buckets(postings, components)) is not None:
            is_deferred = (col("leading") & lit(num_pivots > _FIRST_PIVOTS)).alias(
                "waits"
            )
            members = members.withColumn("turn", struct(is_deferred, "skipped", "node"))
            ranked = members.withColumn("place", rank).filter(
                col("place") <= num_pivots
            )
            pivots = self.keep(ranked.select("bucket", struct("*").alias("lead")))
            pairs = (
                members.join(pivots, "bucket")
                .filter(f"{is_after_pivot} AND component != lead.component")
                .filter(can_match)
            )
            pairs = pairs.selectExpr(
                "node", "lead.node AS pivot", "array(component, lead.component) AS link"
            )
            if (edges := self.keep_any(self._confirmed(pairs, node_texts))) is not None:
                components = merge_components(components, edges, self.tasks)
            remaining = members.join(
                pivots.filter(col("lead.place") == num_pivots), "bucket"
            ).filter(is_after_pivot)
            postings = remaining.select(*postings.columns)
            num_pivots = min(8 * num_pivots, _MOST_PIVOTS)
        return components

    def _prefixes(self, node_texts: DataFrame) -> DataFrame:
        """Return each node's prefix shingles as ``bucket``: those that could be the first shared with a similar node.

        Shingles are ordered by ascending frequency, so passages that many documents share come last. Shingles
        found in only one component cannot connect components, and count as ``skipped`` from the start.
        """
        width = self.similarity.width

        def hash_batch(
            nodes: list[int], components: list[int], texts: list[bytes]
        ) -> tuple[list, ...]:
            shingle_sets = [hash_shingles(text, width).view(np.int64) for text in texts]
            return (
                nodes,
                components,
                [len(hashes) for hashes in shingle_sets],
                shingle_sets,
            )

        schema = "node long, component long, size long, elements array<long>"
        shingle_sets = self.keep(
            map_batches(
                node_texts.select("node", "component", "text"), hash_batch, schema
            )
        )
        postings = shingle_sets.select(
            "node", "component", "size", explode("elements").alias("bucket")
        )
        shingle_stats = postings.groupBy("bucket").agg(
            count("*").alias("uses"), expr(_MULTIPLE_COMPONENTS_EXPR)
        )
        frequency_desc_window = Window.partitionBy("node", "size").orderBy(
            desc("uses"), desc("bucket")
        )
        return (
            postings.join(self.keep(shingle_stats.filter("divided")), "bucket")
            .withColumn("rest", row_number().over(frequency_desc_window))
            .filter(self.similarity.reached(col("rest").cast("long"), col("size")))
            .selectExpr("bucket", "node", "size", "size - rest AS skipped")
        )

    def _open_buckets(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame | None:
        """Return the members of buckets that span multiple components, or None if there are no such buckets.

        A member is pruned if it cannot reach the threshold even with the bucket's minimum ``size`` and ``skipped``.
        The component with the smallest id, which is likely to be a large one, is marked as ``leading``.
        """
        members = self.keep(with_component(members, components))
        min_aggs = [
            F.min(name).alias(f"least_{name}")
            for name in ("size", "skipped", "component")
        ]
        if (
            buckets := self.keep_any(
                members.groupBy("bucket")
                .agg(expr(_MULTIPLE_COMPONENTS_EXPR), *min_aggs)
                .filter("divided")
            )
        ) is None:
            return None
        min_union_size = expr("greatest(size + least_skipped, least_size + skipped)")
        can_match = self.similarity.reached(expr("size - skipped"), min_union_size)
        is_leading = expr("component = least_component AS leading")
        return (
            members.join(buckets, "bucket")
            .filter(can_match)
            .select(*members.columns, is_leading)
        )

    def _confirmed(self, pairs: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Verify candidate pairs (node, pivot) on their full shingle sets and return each match's ``link`` endpoints."""
        config = self.similarity

        def verify_batch(
            edges: list[list[int]], texts: list[bytes], pivot_texts: list[bytes]
        ) -> tuple[list, list]:
            cached_shingles = lru_cache(maxsize=4)(
                partial(shingles, width=config.width)
            )
            is_match = []
            for node_set, pivot_set in zip(
                map(cached_shingles, texts), map(cached_shingles, pivot_texts)
            ):
                overlap = len(node_set & pivot_set)
                is_match.append(
                    overlap > 0
                    and config.reached(
                        overlap, len(node_set) + len(pivot_set) - overlap
                    )
                )
            return edges, is_match

        text_pairs = (
            pairs.select("node", "pivot", "link")
            .distinct()
            .join(node_texts.select("node", "text"), "node")
            .join(node_texts.selectExpr("node AS pivot", "text AS leading"), "pivot")
            .select("link", "text", "leading")
        )
        comparisons = map_batches(
            text_pairs.coalesce(self.tasks),
            verify_batch,
            "link array<long>, linked boolean",
        )
        return comparisons.filter("linked").selectExpr(
            "link[0] AS one", "link[1] AS other"
        )
