from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df, prose, sentences
from tests.support import collect_sorted_tuples
from tilth.llm.repeated_spans import (
    Spans,
    remove_repeated_spans,
    split_sentences,
    strip_repeated_spans,
)


@given(st.text("ab.!\n 。\"'"))
@settings(deadline=None)
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_splits_sentences_on_punctuation_and_newlines():
    text = 'One 1.5 a.b. "Two!"  Three\n\n四。五'
    assert split_sentences(text) == [
        "One 1.5 a.b. ",
        '"Two!"  ',
        "Three\n\n",
        "四。",
        "五",
    ]


def test_span_dedup_matches_sequential_reference(spark):
    rng = Random(0)
    sentence_pool = [f"{prose(seed, 3)}. " for seed in range(7)]
    documents = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(12)) for doc_id in range(80)
    }
    seen, expected = set(), []
    for doc_id, doc_sentences in documents.items():
        duplicate_indices = set()
        for start in range(len(doc_sentences) - 2):
            if (span := tuple(doc_sentences[start : start + 3])) in seen:
                duplicate_indices.update(range(start, start + 3))
            seen.add(span)
        text = "".join(
            sentence
            for i, sentence in enumerate(doc_sentences)
            if i not in duplicate_indices
        )
        expected.append((doc_id, text, len(doc_sentences), len(duplicate_indices)))
    rows = [
        (doc_id, "".join(doc_sentences))
        for doc_id, doc_sentences in reversed(documents.items())
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_spans(create_corpus_df(spark, rows), Spans(min_words=0))
        )
        == expected
    )


def test_removes_duplicate_passages_but_keeps_short_repeats_and_edge_case_rows(spark):
    passage = sentences(1, 6)
    long_sentence = sentences(2, 1, words=60)
    short_span = "Yes. No. Maybe. "
    prefix = sentences(3, 4)
    suffix = sentences(4, 4)
    long_text = sentences(5, 900, words=40)
    cases = [
        (None, short_span + long_sentence, short_span + long_sentence),
        (1, passage, passage),
        (1, passage, passage),
        (2, prefix + passage.replace(" ", "  ") + suffix, prefix + suffix),
        (3, sentences(6, 1) + short_span, sentences(6, 1) + short_span),
        (4, long_text + long_sentence, long_text),
        (5, sentences(7, 3) * 3, sentences(7, 3)),
        (6, None, ""),
        (7, "", ""),
        *((doc_id, passage, "") for doc_id in range(10, 300)),
    ]
    cleaned_df = remove_repeated_spans(
        create_corpus_df(spark, [case[:2] for case in cases])
    )
    assert collect_sorted_tuples(cleaned_df.select("doc_id", "text")) == [
        (doc_id, text) for doc_id, _, text in cases
    ]


@given(st.text("abc. \t\x1c\xa0", max_size=200))
@settings(deadline=None)
def test_chunking_is_lossless_and_respects_max_words(text):
    chunks, words_per_chunk = Spans(max_words=8).split(text)
    assert "".join(chunks) == text
    assert all(len(words) <= 8 for words in words_per_chunk)


def test_detects_unpunctuated_duplicate_passage_at_any_offset(spark):
    passages = [prose(seed, 51) for seed in range(100)]
    rows = [
        (i, f"{prose(1000 + i, i % 37)} {passages[i % 100]} {prose(2000 + i, i % 23)}")
        for i in range(200)
    ]
    cleaned = collect_sorted_tuples(
        remove_repeated_spans(create_corpus_df(spark, rows)).select("doc_id", "text")
    )
    assert cleaned[:100] == rows[:100]
    for (i, text), (_, cleaned_text) in zip(rows[100:], cleaned[100:]):
        assert 25 <= len(text.split()) - len(cleaned_text.split()) <= 51
        assert cleaned_text.startswith(
            prose(1000 + i, i % 37)
        ) and cleaned_text.endswith(prose(2000 + i, i % 23))


def test_detects_duplicate_passage_starting_and_ending_mid_sentence(spark):
    sentence_lengths = [
        (25, 26),
        (14, 23, 14),
        (13, 8, 16, 14),
        (18, 5, 5, 5, 18),
        (12, 27, 12),
        (1, 49, 1),
    ] * 20
    passages = [
        ". ".join(prose(10 * i + j, length) for j, length in enumerate(lengths))
        for i, lengths in enumerate(sentence_lengths)
    ]
    contexts = [
        (prose(5000 + i, 1 + i % 17), f"{prose(6000 + i, 1 + i % 13)}.")
        for i in range(240)
    ]
    rows = [
        (i, f"{prefix} {passages[i % 120]} {suffix}")
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = collect_sorted_tuples(
        remove_repeated_spans(create_corpus_df(spark, rows)).select("doc_id", "text")
    )
    assert cleaned[:120] == rows[:120]
    for (_, text), (_, cleaned_text), (prefix, suffix) in zip(
        rows[120:], cleaned[120:], contexts[120:], strict=True
    ):
        assert 27 <= len(text.split()) - len(cleaned_text.split()) <= 51
        assert cleaned_text.startswith(prefix) and cleaned_text.endswith(suffix)


def test_sentence_counts_are_independent_of_chunking(spark):
    passage = sentences(1, 2, words=60)
    unique_text = sentences(2, 3, words=25)
    cleaned_df = remove_repeated_spans(
        create_corpus_df(spark, [(1, passage), (2, unique_text + passage)])
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (1, passage, 2, 0),
        (2, unique_text, 5, 2),
    ]


def test_strip_repeated_spans_changes_only_text_column(spark):
    passage = sentences(1, 6)
    unique_text = sentences(2, 2)
    rows = [
        ("web", None, passage),
        ("books", 2, unique_text + passage),
        ("books", 2, unique_text + passage),
        (None, 3, None),
    ]
    documents_df = create_corpus_df(
        spark, rows, "firsts string, doc_id bigint, text string"
    )
    stripped_df = strip_repeated_spans(documents_df)
    assert stripped_df.columns == documents_df.columns
    assert collect_sorted_tuples(stripped_df.drop("text")) == collect_sorted_tuples(
        documents_df.drop("text")
    )
    assert collect_sorted_tuples(stripped_df.select("doc_id", "text")) == [
        (None, passage),
        (2, unique_text),
        (2, unique_text),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).count() == 0
    assert strip_repeated_spans(create_corpus_df(spark, [])).collect() == []
