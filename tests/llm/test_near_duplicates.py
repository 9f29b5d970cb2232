from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import create_corpus_df, prose, run_sql
from tests.support import collect_sorted_tuples, assert_same_rows, create_df
from tilth.llm.components import connected_components
from tilth.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from tilth.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tilth.llm.sketch import EMPTY_BIN, compute_similarity_sketch


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingles, component_by_id = {}, {doc_id: doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    for left, right in combinations(shingles, 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_by_id[left], component_by_id[right]))
            component_by_id = {
                doc_id: low if label == high else label
                for doc_id, label in component_by_id.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component_by_id.items()
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketch_estimates_jaccard_similarity_at_any_set_size(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(60):
        elements = rng.integers(0, 2**63, size).astype(np.uint64)
        estimates.append(
            np.mean(
                compute_similarity_sketch(elements, 128)
                == compute_similarity_sketch(elements[: 3 * size // 4], 128)
            )
        )
    assert abs(np.mean(estimates) - 0.75) < 0.02
    assert np.std(estimates) < 1.2 * np.sqrt(0.75 * 0.25 / 128)


def test_single_element_fills_every_sketch_bin():
    assert (compute_similarity_sketch(np.array([7], np.uint64), 128) < EMPTY_BIN).all()


def test_groups_match_brute_force_with_skewed_lsh_buckets(spark):
    base_text = prose(1, 120)
    shared_passage = prose(2, 60)
    sliding_window_words = prose(3, 400).split()
    texts = [
        *(replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(70)),
        *(f"{shared_passage} {prose(100 + seed, 4 + seed % 25)}" for seed in range(70)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 12)
        ),
        *[prose(4, 30)] * 80,
        *(prose(200 + seed, 50) for seed in range(10)),
        *(
            None,
            "",
            " \n",
            "",
            "Two words",
            "two\tWORDS ",
            "É a",
            "é a",
            "a\u00a0b",
            "a b",
        ),
        *(
            "a b c d e f g",
            "a b c d e f g h",
            prose(5, 40_000),
            replace_random_words(prose(5, 40_000), 50, 1),
        ),
    ]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert collect_sorted_tuples(
        group_near_duplicates(create_corpus_df(spark, rows))
    ) == brute_force_duplicate_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1, 100)
    unrelated_row = (5, prose(2, 30))
    expected_rows = [
        (1, text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        unrelated_row,
    ]
    duplicate_rows = [(1, text), (2, replace_random_words(text, 1, 1)), unrelated_row]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, expected_rows + duplicate_rows)
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        create_corpus_df(spark, expected_rows)
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(create_corpus_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, medium_dir),
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (150, 100),
        (999, 999),
    ]
    components_df = connected_components(
        create_df(spark, edges, "one bigint, other bigint"), tasks=2
    )
    assert collect_sorted_tuples(components_df) == [
        *((node, 0) for node in range(40)),
        *((node, 100) for node in range(100, 151)),
    ]


def test_lsh_bands_bound_false_negative_rate_at_any_threshold():
    assert Similarity.at(75) == Similarity()
    for config in map(Similarity.at, range(1, 101)):
        assert (1 - (config.percent / 100) ** config.band_size) ** config.bands <= 6e-6
    with pytest.raises(ValueError, match="percent"):
        Similarity.at(0)
