from __future__ import annotations

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df, prose
from tests.support import collect_sorted_tuples, create_df
from tilth.llm.cgk import WALK_CHARS, SampledWalk
from tilth.llm.decontamination import (
    BenchmarkIndex,
    Matching,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tilth.llm.edit_distance import infix_distance

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [(item_id, prose(item_id, 12 + item_id)) for item_id in range(30)]


def reference_infix_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def add_typos(text: str, num_edits: int, seed: int) -> str:
    """Corrupt ``text`` with random character deletions, substitutions and insertions."""
    rng, characters = Random(seed), list(text)
    for position in rng.sample(range(len(text)), num_edits):
        characters[position] = rng.choice(["", "x", f"y{text[position]}"])
    return "".join(characters)


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=20))
@settings(deadline=None)
def test_bit_vector_distance_matches_dp_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_infix_distance(pattern, text)


def test_keys_are_equal_iff_sampled_embeddings_are_equal():
    rng = np.random.default_rng(1)
    walk = SampledWalk(rng)
    symbols = (rng.random((WALK_CHARS, 600)) < 0.08).astype(np.uint8)

    def compute_sampled_embedding(text: np.ndarray) -> tuple:
        embedding, position = [], 0
        for advance_by_symbol in walk.moves_on:
            embedding.append(text[position] if position < len(text) else None)
            position += position < len(text) and advance_by_symbol[text[position]]
        return tuple(
            symbol for symbol, is_sampled in zip(embedding, walk.sampled) if is_sampled
        )

    keys = walk.keys(symbols).tolist()
    embeddings = [compute_sampled_embedding(text) for text in symbols.T]
    assert (
        len(set(keys))
        == len(set(embeddings))
        == len(set(zip(keys, embeddings)))
        < len(keys)
    )


def test_meets_target_recall_at_max_edit_distance():
    index = BenchmarkIndex(BENCHMARK_ITEMS, Matching())
    injected_items = [BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)] for i in range(300)]
    texts = [
        f"{prose(100 + row, 15)} {add_typos(item, len(item) // 10, row)} {prose(500 + row, 15)}"
        for row, (_, item) in enumerate(injected_items)
    ]
    matches = index.matches(texts)
    assert len(index.tables) > 1 and index.recall >= Matching.recall
    assert len(matches) >= Matching.recall * len(texts)
    assert all(item_id == injected_items[row][0] for row, item_id in matches)
    for (row, _), distance in sorted(matches.items())[:20]:
        assert distance == reference_infix_distance(
            injected_items[row][1], " ".join(texts[row].split())
        )


def test_ignores_partial_and_heavily_edited_items():
    item = BENCHMARK_ITEMS[20][1]
    texts = [
        item[: len(item) // 2],
        add_typos(item, len(item) // 4, 1),
        prose(99, 2_000),
    ]
    assert BenchmarkIndex(BENCHMARK_ITEMS, Matching()).matches(texts) == {}


def test_matches_items_with_few_words_or_no_spaces():
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    items = [(1, "onlyonelongwordwithoutanyspace"), (2, cjk_text), (3, "too short")]
    texts = [
        "an onlyonelongXordwithoutnyspace, too short",
        f"口口{cjk_text[:30]}口{cjk_text[31:]}口",
    ]
    assert BenchmarkIndex(items, Matching()).matches(texts) == {(0, 1): 2, (1, 2): 1}


def test_short_items_match_exactly_and_are_counted_separately(spark):
    # The questions and their edited variants are synthetic test data.
    question = "世界上最高的山峰叫做什么名字？"
    items = [
        *BENCHMARK_ITEMS,
        (50, question),
        (51, "What is 17 + 4?"),
        (None, "what is 17 + 4?"),
        (52, " \n"),
    ]
    rows = [
        (1, f"口口{question}口{question}"),
        (2, "So WHAT is\n17  + 4? Think."),
        (3, f"What is 17 + 5? {question.replace('高', '大')}"),
        (4, f"{question} {BENCHMARK_ITEMS[5][1][1:]}"),
    ]
    documents_df = create_corpus_df(spark, rows)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df).select("doc_id")
    ) == [(3,)]
    assert collect_sorted_tuples(
        flag_contaminated(documents_df, benchmark_df, report_short=True)
    ) == [
        (1, True, 1, 50, 0, 1),
        (2, True, 2, None, 0, 2),
        (3, False, 0, None, None, 0),
        (4, True, 2, 5, 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    item = BENCHMARK_ITEMS[5][1]
    unnormalized_item = item.upper().replace(" ", " \n")
    rows = [
        (1, item),
        (1, item),
        (1, "other"),
        (2, None),
        (3, ""),
        (None, unnormalized_item),
        (None, "clean"),
    ]
    documents_df = create_corpus_df(
        spark, [*rows, (4, f"{prose(77, 200_000)} {item[1:]}")]
    )
    benchmark_df = create_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[5],
            (None, BENCHMARK_ITEMS[6][1]),
            (40, None),
            (41, ""),
        ],
        BENCHMARK_SCHEMA,
    )
    assert collect_sorted_tuples(flag_contaminated(documents_df, benchmark_df)) == [
        (None, False, 0, None, None),
        (None, True, 1, 5, 0),
        (1, False, 0, None, None),
        (1, True, 1, 5, 0),
        (1, True, 1, 5, 0),
        (2, False, 0, None, None),
        (3, False, 0, None, None),
        (4, True, 1, 5, 1),
    ]
    expected_df = create_corpus_df(
        spark, [(1, "other"), (2, None), (3, ""), (None, "clean")]
    )
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df)
    ) == collect_sorted_tuples(expected_df)


def test_finds_all_items_when_benchmark_spans_multiple_blocks(spark):
    matches_df = find_contamination(
        create_corpus_df(spark, BENCHMARK_ITEMS),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        block_chars=3_500,
    )
    assert collect_sorted_tuples(matches_df.select("document.doc_id", "item_id")) == [
        (item_id, item_id) for item_id, _ in BENCHMARK_ITEMS
    ]


def test_handles_empty_input(spark):
    assert (
        flag_contaminated(
            create_corpus_df(spark, []),
            create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert drop_contaminated(
        create_corpus_df(spark, BENCHMARK_ITEMS), create_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(BENCHMARK_ITEMS)
