from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import create_corpus_df, get_physical_plan, prose
from tests.support import create_df
from tilth.llm.optimize import minimize
from tilth.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    hash_ngrams,
    score_toxicity,
    toxicity_scores,
)

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def make_toxic_text(seed: int) -> str:
    # "zorblax" is a synthetic toxic token used only for testing.
    return f"{prose(seed, 20)} zorblax {prose(seed + 500, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id % 4 == 0 else prose(doc_id, 41))
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    edge_case_rows = [rows[0], (None, make_toxic_text(1)), (200, None)]
    edge_case_labels = [labels[0], (None, 1), (5, None), (200, 0)]
    return fit_toxicity(
        create_corpus_df(spark, rows + edge_case_rows),
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_scores_unseen_and_edge_case_rows_on_full_text(spark, model):
    long_text = prose(7, 30_000)
    toxic_rows = [
        (1, make_toxic_text(901)),
        (1, make_toxic_text(901)),
        (None, make_toxic_text(902).upper()),
        (3, f"{long_text} zorblax"),
    ]
    clean_rows = [(4, prose(903, 40)), (5, None), (6, ""), (7, long_text)]
    scores_df = score_toxicity(create_corpus_df(spark, toxic_rows + clean_rows), model)
    assert [(row.doc_id, row.score >= 0.5) for row in scores_df.collect()] == [
        *((doc_id, True) for doc_id, _ in toxic_rows),
        *((doc_id, False) for doc_id, _ in clean_rows),
    ]
    assert "Exchange" not in get_physical_plan(scores_df)


def test_drop_toxic_preserves_clean_rows(spark, model):
    documents_df = create_corpus_df(
        spark, [(1, make_toxic_text(901)), (2, None), (None, prose(3, 30))]
    )
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[1:]
    assert drop_toxic(create_corpus_df(spark, []), model).count() == 0


def test_toxic_token_ngrams_have_positive_weights(model):
    weights = dict(zip(model.grams, model.effects))
    assert all(weights[ngram] > 0 for ngram in hash_ngrams("zorblax"))


def test_model_fit_without_labels_drops_no_rows(spark):
    untrained_model = fit_toxicity(
        create_corpus_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        drop_toxic(
            create_corpus_df(spark, [(1, make_toxic_text(1)), (2, None)]),
            untrained_model,
        ).count()
        == 2
    )


def test_holdout_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir).where("held_out")
    holdout_pdf = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() >= 0.85
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() <= 0.01


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 6)) * [1, 2, 5, 10, 0.5, 1]
    targets = rng.normal(size=50)
    weights = minimize(
        lambda w: (
            ((features @ w - targets) ** 2).sum(),
            2 * (features @ w - targets) @ features,
        ),
        6,
    )
    np.testing.assert_allclose(
        weights, np.linalg.lstsq(features, targets)[0], atol=1e-2
    )
