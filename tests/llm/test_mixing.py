from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from tests.llm.support import assert_no_python_udfs, create_corpus_df, prose
from tests.support import collect_sorted_tuples
from tilth.llm.mixing import (
    Recipe,
    allocate_samples,
    mix,
    prose_quality,
    source_mixture,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_allocation_matches_sort_based_reference(spark):
    doc_counts = {"B": 3, "a": 400, "b": 100, "c": 150, "é": 20, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, prose(doc_id, 1 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]
    documents_df = create_corpus_df(spark, rows, DOCUMENTS_SCHEMA)
    sort_keys = dict(
        documents_df.select("doc_id", Recipe().key(prose_quality())).collect()
    )
    sizes = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in doc_counts
    }
    targets = reference_source_targets(sizes, dict(zip(doc_counts, cycle((5, 2, 1)))))

    expected_words, cumulative_words = {}, Counter()
    for doc_id, text, source in sorted(rows, key=lambda row: sort_keys[row[0]]):
        size, (epochs, remainder) = len(text.split()), divmod(
            targets[source], sizes[source]
        )
        expected_words[doc_id] = size * (
            epochs + (cumulative_words[source] + size / 2 <= remainder)
        )
        cumulative_words[source] += size
    allocations = allocate_samples(documents_df.repartition(3)).collect()
    assert {row.doc_id: row.taken for row in allocations} == expected_words
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    assert targets["B"] == 3 * sizes["B"]


def test_higher_quality_documents_are_sampled_more_often(spark):
    documents_df = create_corpus_df(
        spark,
        [(doc_id, "one word", "ab"[doc_id >= 4_000]) for doc_id in range(4_100)],
        DOCUMENTS_SCHEMA,
    )
    quality = expr(
        "CASE doc_id % 4 WHEN 0 THEN 4D WHEN 1 THEN 1D WHEN 2 THEN double('nan') END"
    )
    sampled_rows = mix(documents_df, Recipe({"a": 1}, share=0.1), quality).collect()
    group_counts = Counter(row.doc_id % 4 for row in sampled_rows)
    assert len(sampled_rows) == 410 and {row.source for row in sampled_rows} == {"a"}
    assert (
        2.5 < group_counts[0] / group_counts[1] < 4.5
        and group_counts[2] + group_counts[3] < 10
    )


def test_edge_case_rows_are_repeated_as_allocated(spark):
    edge_case_rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z", "a"),
        (2, None, "a"),
        (3, " ", "blank"),
        (4, "", None),
    ]
    rows = [
        *edge_case_rows,
        (5, prose(1, 30_000), "c"),
        *((doc_id, prose(doc_id, 900), None) for doc_id in range(10, 60)),
    ]
    documents_df = create_corpus_df(spark, rows, DOCUMENTS_SCHEMA)
    copies_by_id = {
        row.doc_id: row.copies for row in allocate_samples(documents_df).collect()
    }
    assert [copies_by_id[doc_id] for doc_id, *_ in edge_case_rows] == [3, 3, 3, 0, 0, 0]
    expected_rows = [row for row in rows for _ in range(copies_by_id[row[0]])]
    assert collect_sorted_tuples(mix(documents_df)) == collect_sorted_tuples(
        create_corpus_df(spark, expected_rows, DOCUMENTS_SCHEMA)
    )


def test_handles_empty_input(spark):
    assert allocate_samples(create_corpus_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_query_allocates_within_half_a_document_of_each_target(spark, medium_dir):
    mixture_df = source_mixture(spark, medium_dir)
    assert_no_python_udfs(mixture_df)
    for _, source_pdf in mixture_df.toPandas().groupby("source"):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )
