from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_corpus_df, get_physical_plan, prose
from tests.support import create_df
from tilth.llm.blocks import extract_leaf_blocks
from tilth.llm.crf import ChainModel, LabelledChains
from tilth.llm.extraction import extract_main_text, fit_extractor, extract_page_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_PAGES_SCHEMA = "html string, main_text string"
CHAIN = {
    "features": [["a"], ["a", "b"], [], ["b"]],
    "relations": [0, 1, 0, 1],
    "labels": [True, False, False, True],
}


def make_page(seed: int, num_paragraphs: int = 3) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected main text."""
    content = [
        prose(seed, 4),
        *(f"{prose(100 * seed + n, 5 + 7 * (n % 5))}." for n in range(num_paragraphs)),
    ]
    ad_html = f'<div class="ad"><p>{content[1]}</p></div>' * (seed % 2)
    body = ad_html.join(f"<p>{text}" for text in content[1:3]) + "".join(
        f"<p>{text}</p>" for text in content[3:]
    )
    html = (
        f"<title>{content[0]}</title><nav><a href=/>{prose(seed, 2)}</a></nav>"
        f"<div><h1>{content[0]}</h1>{body}</div>"
        f'<div id="comments"><p>{prose(-seed - 1, 25)}!</p></div><footer>&copy; {prose(seed, 3)}</footer>'
    )
    return html, "\n\n".join(content)


def chain_score(weights: np.ndarray, labels: tuple[bool, ...]) -> float:
    feature_weights = dict(zip("ab", weights))
    transition_weights = weights[2:].reshape(2, 2, 2)
    emission_score = sum(
        feature_weights[name]
        for names, label in zip(CHAIN["features"], labels)
        for name in names
        if label
    )
    return emission_score + sum(
        transition_weights[r, int(a), int(b)]
        for r, a, b in zip(CHAIN["relations"][1:], labels, labels[1:])
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [make_page(seed, 2 + seed % 6) for seed in range(1, 30)]
    return fit_extractor(
        create_corpus_df(
            spark,
            [*pages, pages[0], make_page(31, 150), (None, "x"), ("", "")],
            LABELLED_PAGES_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a\n <b>b</b>c &amp;amp; &#233;<br>d<p>e", ["a bc &amp; é d", "e"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- no -->yes<div hidden><p>no</div>',
            ["yes"],
        ),
        (
            "<div>a<div>b</div>c</div></span></p><![x[ y ]]><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ('<p style="display: none">a<p>b<button>c</button>', ["b"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unread", "malformed", "hidden", "deep"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_block_features_include_ancestors():
    (block,) = extract_leaf_blocks(
        '<article><div class="userComments"><p><a>link</a></p></div></article>'
    )
    assert {"in:article", "theme:comments", "tag:p", "parent:div", "linked:4"} <= set(
        block.features
    )


def test_full_page_wrapper_adds_no_boilerplate_features():
    html = '<form><div class="with-sidebar"><h1>a</h1><p>b c d</p><div id="sidebar">e</div></div></form>'
    boilerplate_features = [
        {"in:form", "theme:sidebar"} & set(block.features)
        for block in extract_leaf_blocks(html)
    ]
    assert boilerplate_features == [set(), set(), {"theme:sidebar"}]


@pytest.mark.parametrize("seed", range(5))
def test_crf_loss_gradient_and_decoding_match_brute_force(seed):
    chains = LabelledChains(pa.Table.from_pylist([CHAIN]), 2)
    weights = np.random.default_rng(seed).normal(size=10)
    scores = {
        labels: chain_score(weights, labels)
        for labels in product((False, True), repeat=4)
    }
    loss, gradient = chains.loss(weights)
    assert loss == pytest.approx(
        np.logaddexp.reduce([*scores.values()]) - scores[tuple(CHAIN["labels"])]
    )
    numerical_gradient = [
        (chains.loss(weights + 1e-6 * unit_vector)[0] - loss) / 1e-6
        for unit_vector in np.eye(10)
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-4)
    model = ChainModel(
        dict(zip("ab", weights.tolist())), weights[2:].reshape(2, 2, 2).tolist()
    )
    assert tuple(model.decode(CHAIN["features"], CHAIN["relations"])) == max(
        scores, key=scores.get
    )


def test_held_out_pages_are_extracted_exactly(model):
    for html, expected_text in (
        make_page(seed, 2 + seed % 9) for seed in range(50, 80)
    ):
        assert extract_page_text(html, model) == expected_text


def test_handles_edge_case_rows(spark, model):
    (html, text), (long_html, long_text) = make_page(40), make_page(41, 3_000)
    rows = [
        (1, "u", html),
        (1, "u", html),
        (None, None, long_html),
        (2, "v", None),
        (3, "w", ""),
    ]
    extracted_df = extract_main_text(create_corpus_df(spark, rows, PAGES_SCHEMA), model)
    expected_rows = [
        (*row[:2], text, len(text))
        for row, text in zip(rows, [text, text, long_text, "", ""])
    ]
    assert [tuple(row) for row in extracted_df.collect()] == expected_rows
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_handles_empty_input(spark, model):
    assert (
        extract_main_text(create_corpus_df(spark, [], PAGES_SCHEMA), model).count() == 0
    )
    assert (
        extract_page_text(
            make_page(1)[0], fit_extractor(create_df(spark, [], LABELLED_PAGES_SCHEMA))
        )
        == ""
    )
