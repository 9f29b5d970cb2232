"""Toxicity scoring based on character n-grams.

The classifier is a logistic regression on binary n-gram features, each scaled by its naive Bayes
log-count ratio (Wang and Manning, 2012). The scaling lets discriminative n-grams have large
coefficients at a small regularization cost. Scoring is one pass over the corpus, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    log,
    xxhash64,
)

from tilth.llm.arrays import to_code_points, fold, sigmoid, sorted_distinct
from tilth.llm.corpus import read_table, text_or_empty, select_texts
from tilth.llm.optimize import minimize
from tilth.scratch import materialize, materialize_with_metrics, scratch_scope

TOXICITY_THRESHOLD = 0.5

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
_HASH_BITS = 22
# Critical value of the likelihood-ratio test (G-test) for independence of n-gram and label at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.14
_SMOOTHING = 10.0
_TYPICAL_LENGTH = 1000
# Scale up the intercept feature so that regularization barely affects it.
_INTERCEPT_INPUT = 10.0


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram in the text, after normalizing case and whitespace."""
    hashes = code_points = to_code_points(f" {fold(text)} ")
    ngram_hashes = []
    for size in range(2, _LONGEST_GRAM + 1):
        hashes = hashes[:-1] * 0x9E3779B1 + code_points[size - 1 :]
        if size >= _SHORTEST_GRAM:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) * 0x85EBCA6B >> (32 - _HASH_BITS)


class _Vocabulary:
    """Maps a text to the indices of the model n-grams it contains."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self._grams = ngrams
        self._known = np.zeros(1 << _HASH_BITS, bool)
        self._known[ngrams] = True

    def positions(self, text: str) -> np.ndarray:
        ngrams = hash_ngrams(text)
        return np.searchsorted(
            self._grams, sorted_distinct(ngrams[self._known.take(ngrams)])
        )


def _build_baseline_features(lengths: np.ndarray) -> np.ndarray:
    """Build the intercept and log-length features. Length controls for chance n-gram matches in longer texts."""
    return np.column_stack(
        [np.full(len(lengths), _INTERCEPT_INPUT), np.log1p(lengths / _TYPICAL_LENGTH)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hash buckets, their log-odds coefficients, and the baseline feature weights."""

    grams: np.ndarray
    effects: np.ndarray
    baseline: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. ``text`` must not be null."""

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _Vocabulary(self.grams)
            for batch in batches:
                ngram_logits, lengths = np.zeros((2, len(batch)))
                for i, value in enumerate(map(str, batch)):
                    ngram_logits[i], lengths[i] = self.effects[
                        vocabulary.positions(value)
                    ].sum(), len(value)
                yield pa.array(
                    sigmoid(
                        ngram_logits + _build_baseline_features(lengths) @ self.baseline
                    )
                )

        return arrow_udf(predict_proba, "double")(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_ngrams: int = 4_096,
    l2_penalty: float = 1.0,
    toxic_weight: float = 2.0,
) -> ToxicityModel:
    """Train a toxicity classifier on the documents listed in ``labels`` (doc_id, toxic).

    Samples at most ``max_examples`` labels by a hash of the id, and selects the ``max_ngrams`` n-grams
    most strongly associated with the label. These limits bound the data that is broadcast and collected
    for the regression; n-grams are counted on the executors. Toxic examples are rare, so they get a
    class weight of ``toxic_weight``.

    Null ids and null labels are ignored. Ids are deduplicated by keeping the lexicographically smallest
    text, and an id is toxic if any of its labels is. One empty, non-toxic example is always added, so
    that a model trained without labels rejects nothing.
    """
    labels_df = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") != 0).alias("toxic")
    )
    corpus_df = select_texts(documents)
    sample_df = (
        labels_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(corpus_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope():
        labelled_df = corpus_df.join(broadcast(materialize(sample_df)), "doc_id")
        examples_df = materialize(
            labelled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        ngrams, log_ratios = _compute_log_count_ratios(examples_df, max_ngrams)
        encoded = _encode_examples(examples_df, ngrams).toArrow().sort_by("doc_id")
    return _fit_logistic_regression(
        encoded, ngrams, log_ratios, l2_penalty, toxic_weight
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicate and null ids. Null text scores as empty."""
    return select_texts(documents).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score(text_or_empty()) < threshold)


def held_out() -> Column:
    """Return a predicate selecting the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _compute_log_count_ratios(
    examples_df: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most discriminative n-grams by G-test and return them with their log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for text, is_toxic in zip(
                map(str, batch["text"]), batch["toxic"].to_pylist()
            ):
                counts[int(is_toxic)][hash_ngrams(text)] += 1
        buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"gram": buckets, "clean": counts[0][buckets], "toxic": counts[1][buckets]}
        )

    counts_df, totals = materialize_with_metrics(
        examples_df.mapInArrow(count_ngrams, "gram long, clean int, toxic int")
        .groupBy("gram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        clean="sum(clean)",
        toxic="sum(toxic)",
    )
    if not all(totals.values()):
        return np.zeros(0, np.uint32), np.zeros(0)
    priors = {label: total / sum(totals.values()) for label, total in totals.items()}
    doc_freq = col("clean") + col("toxic")
    g_stat = 2 * sum(
        col(label) * log(greatest(label, lit(1)) / (doc_freq * priors[label]))
        for label in priors
    )
    rates = {label: col(label) / priors[label] + _SMOOTHING for label in priors}
    top_ngrams = (
        counts_df.filter(g_stat >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(g_stat.desc(), "gram")
        .limit(max_ngrams)
        .select("gram", log(rates["toxic"] / rates["clean"]).alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return (
        top_ngrams["gram"].to_numpy().astype(np.uint32),
        top_ngrams["ratio"].to_numpy(),
    )


def _encode_examples(examples_df: DataFrame, ngrams: np.ndarray) -> DataFrame:
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _Vocabulary(ngrams)
        for batch in batches:
            indices = [
                vocabulary.positions(text).astype(np.int32) for text in map(str, batch)
            ]
            yield pa.array(indices, pa.list_(pa.int32()))

    ngram_ids = arrow_udf(encode_texts, "array<int>")("text")
    return examples_df.select(
        "doc_id", "toxic", length("text").alias("length"), ngram_ids.alias("present")
    )


def _fit_logistic_regression(
    encoded: pa.Table,
    ngrams: np.ndarray,
    log_ratios: np.ndarray,
    l2_penalty: float,
    toxic_weight: float,
) -> ToxicityModel:
    ngram_ids = encoded["present"].combine_chunks()
    rows = ngram_ids.value_parent_indices().to_numpy()
    columns = ngram_ids.flatten().to_numpy().astype(np.intp)
    labels = np.append(encoded["toxic"].to_numpy(), False)
    baseline = _build_baseline_features(np.append(encoded["length"].to_numpy(), 0))
    sample_weights = np.where(labels, toxic_weight, 1)
    split = len(ngrams)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(rows, (weights[:split] * log_ratios)[columns], len(labels))
            + baseline @ weights[split:]
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )
        gradient = np.append(
            np.bincount(columns, errors[rows], split) * log_ratios, errors @ baseline
        )
        return loss, gradient + l2_penalty * weights

    weights = minimize(compute_loss_and_gradient, split + baseline.shape[1])
    return ToxicityModel(ngrams, weights[:split] * log_ratios, weights[split:])
