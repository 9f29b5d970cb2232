"""Sentence-level deduplication of repeated passages across a corpus.

Every span of consecutive sentences is hashed, and one global aggregation finds the first occurrence of
each hash. The result is joined back to the documents, and the sentences of all other occurrences are removed.
Occurrences are aggregated before the shuffle and never paired, so a passage may repeat any number of times.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tilth.llm.corpus import (
    document_key,
    map_batches,
    read_table,
    rewrite_texts,
    text_or_empty,
    unique_column_name,
)
from tilth.scratch import materialize

# A sentence ends at a line break or terminal punctuation, and includes its trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?\n。！？](?:(?<=[\n。！？])|["')\]”’]*\s)\s*"""
)
_WORD_PATTERN = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class Spans:
    """Configures which spans are compared (after whitespace normalization) and which duplicates are removed.

    A span is ``sentences`` consecutive sentences. To catch duplicates made of long sentences, fewer
    also form a span once they reach ``long_words`` words. Short sentences can match by chance, so
    consecutive duplicate sentences are only removed if they total at least ``min_words`` words.

    A duplicate may begin and end mid-sentence, and transcripts have no sentence boundaries at all. Any
    sentence longer than `piece_words` words is therefore split into chunks, each counting as a sentence in
    a span. A duplicate longer than ``max_words`` words is then removed, except for at most one chunk at each end.
    """

    sentences: int = 3
    long_words: int = 30
    min_words: int = 20
    max_words: int = 50

    @property
    def piece_words(self) -> int:
        """Maximum words per chunk: a duplicate minus its two end chunks must still contain a span and ``min_words``."""
        return max(
            1,
            min(
                self.max_words // (self.sentences + 1),
                (self.max_words - self.min_words) // 2,
            ),
        )

    def split(self, text: str) -> tuple[list[str], list[list[str]]]:
        """Return the sentences and chunks that concatenate to ``text``, and the words of each."""
        sentences = split_sentences(text)
        bounds = find_chunk_boundaries(
            [sentence.split() for sentence in sentences], self.piece_words
        )
        offsets = [0, *accumulate(map(len, sentences))]
        word_ends = [
            word.end()
            for start, end in pairwise(offsets)
            for word in _WORD_PATTERN.finditer(text, start, end)
        ]
        chunks = _split_at_offsets(
            text, sorted(offsets + [word_ends[bound - 1] for bound in bounds if bound])
        )
        return chunks, [chunk.split() for chunk in chunks]

    def runs(self, word_counts: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the start and end index of each span, given the word count of each sentence."""
        for start in range(len(word_counts)):
            total_words = 0
            for end, word_count in enumerate(
                word_counts[start : start + self.sentences - 1], start + 1
            ):
                total_words += word_count
                if total_words >= self.long_words:
                    yield start, end
                    break
            if start + self.sentences <= len(word_counts):
                yield start, start + self.sentences

    def hashes(self, text: str) -> np.ndarray:
        """Return the 128-bit hash of each span as two int64 columns."""
        sentences = [sentence.split() for sentence in split_sentences(text)]
        words = list(chain.from_iterable(sentences))
        bounds = find_chunk_boundaries(sentences, self.piece_words)
        chunks = [
            " ".join(words[start:end]).encode() for start, end in pairwise(bounds)
        ]
        spans = self.runs([end - start for start, end in pairwise(bounds)])
        digests = b"".join(
            [xxh3_128_digest(b" ".join(chunks[start:end])) for start, end in spans]
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)

    def without_repeats(
        self, text: str, first_occurrences: Sequence[int] | None
    ) -> tuple[str, int, int]:
        """Remove spans not in ``first_occurrences``; return the text and the original and affected sentence counts."""
        sentences = [sentence.split() for sentence in split_sentences(text)]
        bounds = find_chunk_boundaries(sentences, self.piece_words)
        word_counts = [end - start for start, end in pairwise(bounds)]
        first_indices = set(first_occurrences or ())
        duplicate_mask = [False] * len(word_counts)
        for span_index, (start, end) in enumerate(self.runs(word_counts)):
            if span_index not in first_indices:
                duplicate_mask[start:end] = [True] * (end - start)
        removed: set[int] = set()
        for is_duplicate, group in groupby(
            range(len(word_counts)), duplicate_mask.__getitem__
        ):
            chunk_indices = list(group)
            if (
                is_duplicate
                and sum(word_counts[i] for i in chunk_indices) >= self.min_words
            ):
                removed.update(chunk_indices)
        if not removed:
            return text, len(sentences), 0
        retained_chunks = [
            chunk for i, chunk in enumerate(self.split(text)[0]) if i not in removed
        ]
        sentence_ends = list(accumulate(map(len, sentences)))
        return (
            "".join(retained_chunks),
            len(sentences),
            len({bisect_left(sentence_ends, bounds[i + 1]) for i in removed}),
        )


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences that concatenate back to the exact input."""
    return _split_at_offsets(
        text, [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
    )


def find_chunk_boundaries(
    sentences: Sequence[Sequence[str]], max_chunk_words: int
) -> list[int]:
    """Return the chunk boundaries of tokenized sentences as word offsets, starting with 0.

    A sentence longer than ``max_chunk_words`` is split after the word with the minimum hash in each
    sliding window of that size (winnowing; Schleimer et al., 2003). Boundaries depend only on nearby
    words, so a passage is split the same way wherever it occurs.
    """
    word_counts = np.fromiter(map(len, sentences), np.int64)
    sentence_ends = word_counts.cumsum()
    if word_counts.max(initial=0) <= max_chunk_words:
        return [0, *sentence_ends.tolist()]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, chain.from_iterable(sentences))),
        np.uint64,
    )
    min_offsets = sliding_window_view(hashes, max_chunk_words).argmin(axis=1)
    window_starts = np.arange(len(min_offsets))
    in_long_sentence = (
        window_starts + max_chunk_words
        <= np.where(word_counts > max_chunk_words, sentence_ends, 0).repeat(
            word_counts
        )[: len(min_offsets)]
    )
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[sentence_ends] = is_boundary[
        (window_starts + min_offsets + 1)[in_long_sentence]
    ] = True
    return [0, *np.flatnonzero(is_boundary).tolist()]


def remove_repeated_spans(documents: DataFrame, config: Spans = Spans()) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_sentences`` and ``n_removed`` (fully or partly) per row.

    The first occurrence is the earliest one in the document with the smallest id, with null ids sorting
    first. Different texts with the same id are ordered by hash. Identical rows count as one document and
    get the same result. Null text is treated as empty, text without duplicates is returned unchanged, and
    empty input returns an empty result.
    """

    def deduplicate_batch(
        ids: list[int], texts: list[str], first_occurrences: list[list[int] | None]
    ) -> tuple[Sequence, ...]:
        return ids, *zip(*map(config.without_repeats, texts, first_occurrences))

    corpus = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    joined = corpus.join(
        _find_first_occurrences(documents, config), "document", "left"
    ).select("document.doc_id", "text", "firsts")
    return map_batches(
        joined,
        deduplicate_batch,
        "doc_id long, text string, n_sentences long, n_removed long",
    )


def strip_repeated_spans(documents: DataFrame, config: Spans = Spans()) -> DataFrame:
    """Deduplicate ``text`` like `remove_repeated_spans`, preserving all other columns."""
    key_col = unique_column_name(documents, "document")
    firsts_col = unique_column_name(documents, "firsts")
    joined = documents.join(
        _find_first_occurrences(documents, config).toDF(key_col, firsts_col),
        document_key() == col(key_col),
        "left",
    )
    return rewrite_texts(
        joined,
        lambda text, first_occurrences: config.without_repeats(text, first_occurrences)[
            0
        ],
        col(firsts_col),
    ).drop(key_col, firsts_col)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without passages that occur in an earlier document or earlier in its own text."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("changed", col("n_removed") > 0)


def _split_at_offsets(text: str, offsets: Sequence[int]) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise([0, *offsets, len(text)])
        if start < end
    ]


def _find_first_occurrences(documents: DataFrame, config: Spans) -> DataFrame:
    """Return ``firsts``, the span indices of corpus-wide first occurrences, for each ``document`` that has any."""

    def hash_spans(
        ids: list[int], variants: list[int], texts: list[str]
    ) -> tuple[list, ...]:
        hashes = [config.hashes(text).T.copy() for text in texts]
        return ids, variants, [high for high, _ in hashes], [low for _, low in hashes]

    corpus = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    schema = "doc_id long, variant long, highs array<long>, lows array<long>"
    return materialize(
        map_batches(corpus.select("document.*", "text"), hash_spans, schema)
        .select("doc_id", "variant", "lows", posexplode("highs").alias("run", "high"))
        .groupBy("high", col("lows")[col("run")])
        .agg(F.min(struct("doc_id", "variant", "run")).alias("first"))
        .groupBy("first.doc_id", "first.variant")
        .agg(collect_list("first.run").alias("firsts"))
        .select(struct("doc_id", "variant").alias("document"), "firsts")
    )
