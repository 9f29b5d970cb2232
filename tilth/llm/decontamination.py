"""Detect exact and fuzzy matches of benchmark items in a corpus.

Hashes of the CGK embedding (`tilth.llm.cgk`) generate item-sized candidate windows, which are verified
by exact edit distance. The corpus is scanned once per benchmark block and is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tilth.llm.arrays import fold
from tilth.llm.cgk import (
    WALK_CHARS,
    PassageBatch,
    WalkHashTable,
    find_candidate_windows,
)
from tilth.llm.corpus import (
    document_key,
    map_batches,
    read_table,
    text_or_empty,
    unique_column_name,
)
from tilth.llm.edit_distance import infix_distance, split_pattern
from tilth.scratch import materialize

_MIN_WALKS = 6
_MAX_REPETITIONS = 16
_RECALL_TRIALS = 1_000


@dataclass(frozen=True)
class Matching:
    """Match thresholds and target recall for contamination detection.

    A text contains an item if, ignoring case and whitespace, one of its substrings is within an edit
    distance of ``edit_rate`` times the item's length. Items shorter than ``min_chars`` produce fuzzy
    matches by chance, so these short items must match exactly and are reported separately.
    Hash tables are added until ``recall`` is reached on worst-case trials: copies of the shortest hashed
    items with the maximum allowed number of random edits. Exact matches are always found.
    """

    edit_rate: float = 0.1
    min_chars: int = 20
    recall: float = 0.98
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 0.5 and self.min_chars > 0):
            raise ValueError(
                "edit_rate must be from 0 to below 0.5, and min_chars positive"
            )


class _BenchmarkItem:
    def __init__(self, item_id: int | None, text: str, edit_rate: float) -> None:
        self.item_id, self.text = item_id, text
        self.allowance = int(edit_rate * len(text))
        self._pieces = [
            segment for _, segment in split_pattern(text, 2 * self.allowance + 1)
        ]

    def edits_at(self, text: str, start: int) -> int | None:
        """Return the edit distance to the window at ``start`` (padded for shifts), or None if over the limit."""
        margin = self.allowance + WALK_CHARS
        window = text[max(0, start - margin) : start + len(self.text) + margin]
        if sum(map(window.__contains__, self._pieces)) <= self.allowance:
            return None
        distance = infix_distance(self.text, window)
        return distance if distance <= self.allowance else None

    def edited(self, rng: np.random.Generator) -> str:
        """Return the text with the maximum allowed number of random insertions, deletions and substitutions."""
        chars = list(self.text)
        positions = rng.choice(len(chars), self.allowance, replace=False)
        for position, (source_idx, edit_type) in zip(
            positions, rng.integers((len(chars), 3), size=(len(positions), 2))
        ):
            chars[position] = (
                self.text[source_idx] + chars[position],
                "",
                self.text[source_idx],
            )[edit_type]
        return "".join(chars)


class BenchmarkIndex:
    """A search index over one block of benchmark items.

    Items with too few words for hashing to reach the target recall use a pigeonhole filter instead: after
    at most k edits, one of k + 1 segments is unchanged, so each exact segment match yields a candidate
    window. Short items are matched as whole strings.
    """

    def __init__(
        self, rows: Sequence[tuple[int | None, str]], config: Matching
    ) -> None:
        normalised = sorted(
            ((item_id, fold(text)) for item_id, text in rows), key=lambda row: row[1]
        )
        items = [
            _BenchmarkItem(*row, config.edit_rate)
            for row in normalised
            if len(row[1]) >= config.min_chars
        ]
        passages = PassageBatch([item.text for item in items])
        walk_counts = np.bincount(
            passages.locate(passages.starts)[0], minlength=len(items)
        )
        min_walks = _MIN_WALKS
        while True:
            self._hashed = [
                item for item, count in zip(items, walk_counts) if count >= min_walks
            ]
            self.tables, self.recall = _build_hash_tables(self._hashed, config)
            if self.recall >= config.recall or not self._hashed:
                break
            min_walks *= 2
        items_by_segment = defaultdict(list)
        for item in (
            item for item, count in zip(items, walk_counts) if count < min_walks
        ):
            for offset, segment in split_pattern(item.text, item.allowance + 1):
                items_by_segment[segment].append((item, offset))
        self._owners = list(items_by_segment.values())
        self._pieces = _build_automaton(items_by_segment)
        short_ids_by_text = defaultdict(list)
        for item_id, text in normalised:
            if 0 < len(text) < config.min_chars:
                short_ids_by_text[text].append(item_id)
        self._short_ids = list(short_ids_by_text.values())
        self._short = _build_automaton(short_ids_by_text)

    def matches(self, texts: Sequence[str]) -> dict[tuple[int, int | None], int]:
        """Return the minimum edit distance per matching (text index, item id), excluding short items."""
        texts = [fold(text) for text in texts]
        distances: dict[tuple[int, int | None], int] = {}
        for row, item, start in self._windows(texts):
            min_distance = distances.get((row, item.item_id), item.allowance + 1)
            if (
                min_distance
                and (distance := item.edits_at(texts[row], start)) is not None
            ):
                distances[row, item.item_id] = min(min_distance, distance)
        return distances

    def short_matches(self, texts: Sequence[str]) -> set[tuple[int, int | None]]:
        """Return the (text index, item id) pairs for exact matches of short items."""
        return {
            (row, item_id)
            for row, text in enumerate(texts if self._short_ids else ())
            for _, pattern_idx in self._short.iter(fold(text))
            for item_id in self._short_ids[pattern_idx]
        }

    def _windows(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, _BenchmarkItem, int]]:
        for row, item, start in find_candidate_windows(
            PassageBatch(texts), self.tables
        ):
            yield row, self._hashed[item], start
        for row, text in enumerate(texts if self._owners else ()):
            for end, segment_idx in self._pieces.iter(text):
                for item, offset in self._owners[segment_idx]:
                    yield row, item, end - len(item.text) // (
                        item.allowance + 1
                    ) - offset


def _build_automaton(patterns: Iterable[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that reports matches by pattern index."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for idx, pattern in enumerate(patterns):
        automaton.add_word(pattern, idx)
    automaton.make_automaton()
    return automaton


def _build_hash_tables(
    items: Sequence[_BenchmarkItem], config: Matching
) -> tuple[list[WalkHashTable], float]:
    """Build independent hash tables up to the target recall or table limit. Return them with the measured recall."""
    if not items:
        return [], 1.0
    rng = np.random.default_rng(config.seed)
    by_length = np.argsort([len(item.text) for item in items], kind="stable")
    originals = rng.choice(by_length[: len(items) // 5 + 1], _RECALL_TRIALS)
    trials = PassageBatch([items[idx].edited(rng) for idx in originals])
    passages = PassageBatch([item.text for item in items])
    tables: list[WalkHashTable] = []
    hits: set[int] = set()
    while not tables or (
        len(hits) < config.recall * _RECALL_TRIALS and len(tables) < _MAX_REPETITIONS
    ):
        tables.append(WalkHashTable(passages, rng))
        hits.update(
            trial
            for trial, item, _ in find_candidate_windows(trials, tables[-1:])
            if item == originals[trial]
        )
    return tables, len(hits) / _RECALL_TRIALS


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: Matching = Matching(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document and matching benchmark item (item_id, text).

    The output columns are ``document`` (the document key), ``item_id``, ``edits`` and ``short``.
    The benchmark is sent to executors in blocks of at most ``block_chars`` characters plus one item.
    Null text, empty text or an empty table on either side produces no matches. Null ids are preserved.
    Duplicate documents are each reported, while duplicate items are reported once.
    """
    corpus = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    matches = (
        _search_corpus(corpus, BenchmarkIndex(block.collect(), config))
        for block in _split_benchmark(items, block_chars)
    )
    return reduce(DataFrame.union, map(materialize, matches))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: Matching = Matching(),
    report_short: bool = False,
) -> DataFrame:
    """Return each document row's contamination flag, item count and closest item (lowest id on ties).

    Short items are counted like any other, but may be false positives, so they are reported as the closest
    only if no longer item matches. ``report_short`` adds ``n_short_items``, the number of short items
    included in ``n_items``.
    """
    closest = F.min(struct("short", "edits", "item_id")).alias("closest")
    item_count = count_distinct(struct("item_id")).alias("n_items")
    short_count = count_distinct(when(col("short"), struct("item_id"))).alias(
        "n_short_items"
    )
    match_stats = (
        find_contamination(documents, benchmark, config)
        .groupBy("document")
        .agg(item_count, short_count, closest)
    )
    return (
        documents.select(document_key().alias("document"))
        .join(materialize(match_stats), "document", "left")
        .selectExpr(
            "document.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "closest.edits",
            *(["coalesce(n_short_items, 0) AS n_short_items"] if report_short else []),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop documents containing any benchmark item, even a short one: the item "yes" drops every text containing it."""
    key_col = unique_column_name(documents, "contaminated")
    contaminated_keys = find_contamination(documents, benchmark, config).select(
        col("document").alias(key_col)
    )
    return documents.join(
        materialize(contaminated_keys.distinct()),
        document_key() == col(key_col),
        "left_anti",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against every benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(documents, benchmark, report_short=True)


def _split_benchmark(items: DataFrame, block_chars: int) -> list[DataFrame]:
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            expr("sum(length(text) + 1) - max(length(text) + 1) AS chars")
        )
        if block_sizes.filter(col("chars") > block_chars).isEmpty():
            return [items.filter(block_id == idx) for idx in range(num_blocks)]
        num_blocks *= 2


def _search_corpus(corpus: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search_batch(keys: list[dict], texts: list[str]) -> tuple[list, ...]:
        long_matches = index.matches(texts)
        matches = dict.fromkeys(index.short_matches(texts), 0) | long_matches
        is_short = [hit not in long_matches for hit in matches]
        return (
            [keys[row] for row, _ in matches],
            [item_id for _, item_id in matches],
            list(matches.values()),
            is_short,
        )

    schema = f"document {dict(corpus.dtypes)['document']}, item_id long, edits int, short boolean"
    return map_batches(corpus, search_batch, schema)
