"""Mixing sources to target weights, measured in words.

Each source is repeated for as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
variate divided by its quality, and documents are selected in key order until the word budget is exhausted.

The sampling plan stores one cutoff key per source, so applying it does not require sorting the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tilth.llm.corpus import (
    WHITESPACE_CHARS,
    document_key,
    read_table,
    text_or_empty,
    unique_column_name,
)
from tilth.operators.timeline import Timeline, sum_before
from tilth.scratch import materialize

_MIN_QUALITY = 0.01
# Word counts are aggregated in bins of log(key). Regardless of the quality scores, a bin is expected to hold
# at most 1 / (e * 1024) of its source's documents, and only the bin containing the cutoff is sorted.
_BINS_PER_UNIT = 1024


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get zero weight. A sequence is assigned to the
    sources round-robin, in code point order with nulls last. The target size is ``share`` times the corpus
    word count. Each source is capped at ``max_epochs`` epochs, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def weighted(self, sources: DataFrame) -> DataFrame:
        """Add ``weight`` to a DataFrame with one row per ``source``. Supports any number of sources."""
        if isinstance(self.weights, Mapping):
            weight_cases = [
                when(col("source").eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            ]
            return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        sortable = sources.selectExpr("*", "coalesce('a' || source, 'b') AS name")
        ranked = Timeline.fit(sortable, [], "name", chained=True).scan(
            sortable, {"turn": sum_before("1")}
        )
        weight = lit([float(weight) for weight in self.weights])[
            (col("turn") % len(self.weights)).cast("int")
        ]
        return materialize(ranked.select(*sources.columns, weight.alias("weight")))

    def key(self, quality: Column) -> Column:
        """Return a deterministic sampling key. Null, NaN or very low quality is clamped to the minimum."""
        uniform = (
            shiftrightunsigned(xxhash64(document_key(), lit(self.seed)), 12) + 0.5
        ) / 2.0**52
        clamped_quality = least(
            greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY)), lit(1e12)
        )
        return -log(uniform) / clamped_quality


def prose_quality() -> Column:
    """Return a quality score: 1 for plain prose, 0.5 when one character in twenty is a digit or a symbol."""
    text = text_or_empty()
    noise_bytes = octet_length(text) - octet_length(
        regexp_replace(text, r"[!#-&*+/-9<->@\[-`{-~]+", "")
    )
    return 1 / (1 + 20 * noise_bytes / greatest(octet_length(text), lit(1)))


def allocate_samples(
    documents: DataFrame, config: Recipe = Recipe(), quality: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``source`` and ``copies`` per row.

    Documents are sampled whole, so a source misses its target by at most half a document. Null is
    treated as its own source, and a text that is null or has no words is never sampled. Duplicate rows
    get the same key and are sampled together, as are rows with a null id and the same text. Empty
    input returns an empty result.
    """
    doc_stats = _compute_document_stats(
        documents, config, prose_quality() if quality is None else quality
    )
    stats_with_plan = doc_stats.join(
        _build_sampling_plan(doc_stats, config), expr("source <=> plan.source")
    )
    copies = _copy_count(col("plan"), col("key"), col("size") > 0)
    sampled_words = (copies * col("size")).alias("taken")
    return stats_with_plan.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix(
    documents: DataFrame, config: Recipe = Recipe(), quality: Column | None = None
) -> DataFrame:
    """Return each row unchanged, repeated as many times as `allocate_samples` specifies."""
    quality = prose_quality() if quality is None else quality
    plan_col = unique_column_name(documents, "plan")
    copy_col = unique_column_name(documents, "copy")
    plan = _build_sampling_plan(
        _compute_document_stats(documents, config, quality), config
    ).toDF(plan_col)
    copies = _copy_count(
        col(plan_col),
        config.key(quality),
        text_or_empty().rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    return (
        documents.join(
            plan, col("source").cast("string").eqNullSafe(col(plan_col)["source"])
        )
        .withColumn(copy_col, copies)
        .withColumn(copy_col, explode(array_repeat(lit(0), col(copy_col))))
        .drop(plan_col, copy_col)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default configuration."""
    return allocate_samples(read_table(spark, data_dir, "documents"))


def _copy_count(plan: Column, key: Column, has_words: Column) -> Column:
    return when(
        has_words, plan["epochs"] + (key <= plan["cutoff"]).cast("int")
    ).otherwise(0)


def _compute_document_stats(
    documents: DataFrame, config: Recipe, quality: Column
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    source = col("source").cast("string")
    return materialize(
        documents.select(
            "doc_id", source, word_count.alias("size"), config.key(quality).alias("key")
        )
    )


def _compute_source_targets(sources: DataFrame, config: Recipe) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = config.weighted(materialize(sources))
    weight = col("weight")
    cap = config.max_epochs * col("source_size")
    rate = 0.0
    while True:
        is_capped = rate * weight >= cap
        remaining_words = config.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (new_rate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if new_rate is None or new_rate <= rate:
            break
        rate = new_rate
    targets = sources.select(
        "source", "source_size", least(cap, rate * weight).alias("target")
    )
    return targets.selectExpr("*", "int(target / greatest(source_size, 1)) AS epochs")


def _build_sampling_plan(doc_stats: DataFrame, config: Recipe) -> DataFrame:
    """Return one ``plan`` struct per source with its size, target, full epochs and inclusive cutoff key."""
    binned = doc_stats.filter("size > 0").withColumn(
        "bin", floor(log("key") * _BINS_PER_UNIT)
    )
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        _compute_source_targets(sources, config).select(struct("*").alias("goal"))
    )
    remainder_expr = "goal.target - goal.epochs * goal.source_size"
    cutoff_bins = (
        binned.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"))
        .selectExpr(
            "*", "sum(words) OVER (PARTITION BY source ORDER BY bin) - words AS spent"
        )
        .join(targets, expr("source <=> goal.source"))
        .selectExpr(
            "source AS owner", "bin", "words", f"{remainder_expr} - spent AS budget"
        )
        .filter("budget > 0 AND budget <= words")
    )
    # Select a document if at least half of it fits the budget. If none in the bin does, cut off just before the bin.
    cutoffs = (
        binned.join(materialize(cutoff_bins), "bin")
        .filter("source <=> owner")
        .groupBy("source", "budget", "key")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY source ORDER BY key) - size / 2 <= budget AS fits",
        )
        .groupBy("source")
        .agg(
            expr(
                "coalesce(max(key) FILTER (WHERE fits), min(key) * (1 - 1e-15)) AS cutoff"
            )
        )
    )
    plan = targets.join(cutoffs, expr("source <=> goal.source"), "left")
    return materialize(
        plan.selectExpr("struct(goal.*, coalesce(cutoff, 0) AS cutoff) AS plan")
    )
