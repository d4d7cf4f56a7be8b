"""Tests for the positive-unlabelled classifier on unseen documents. The junk text is synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_sorted
from tunetable.llm.quality import (
    QualityModel,
    estimate_class_prior,
    fit_quality_model,
    non_negative_risk_gradient,
)


def random_junk_text(rng: random.Random) -> str:
    words = random_text(rng, rng.randrange(40, 200)).split()
    return rng.choice(
        [
            " ".join(words).upper(),
            " $$ ".join(words),
            " ".join(words[:6] * 30),
            "\n".join(words),
        ]
    )


def make_web_corpus(seed: int, num_good: int, num_junk: int) -> list[tuple]:
    rng = random.Random(seed)
    return list(
        enumerate(
            [random_text(rng, rng.randrange(40, 200)) for _ in range(num_good)]
            + [random_junk_text(rng) for _ in range(num_junk)]
        )
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    trusted_df = documents(spark, make_web_corpus(1, 600, 0))
    unlabelled_df = documents(spark, make_web_corpus(2, 1050, 450))
    return fit_quality_model(trusted_df, unlabelled_df, max_fitted_rows=1000)


def test_estimates_class_prior_and_rejects_unseen_junk(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.04)
    predictions = collect_sorted(
        model.classify(documents(spark, make_web_corpus(3, 200, 200))),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean([predicted == (doc_id < 200) for doc_id, predicted in predictions])
        >= 0.98
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = documents(spark, make_web_corpus(4, 500, 0))
    assert (
        fit_quality_model(documents(spark, make_web_corpus(5, 200, 0)), clean_df)
        .keep_good(clean_df)
        .count()
        == 500
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = documents(spark, edge_case_rows())
    scored_rows = collect_sorted(model.classify(docs_df), "text", "score")
    assert len(scored_rows) == len(edge_case_rows()) and len(set(scored_rows)) == len(
        {row[1] for row in edge_case_rows()}
    )
    assert all(
        0 <= score <= 1 and (score == 0 or (text or "").split())
        for text, score in scored_rows
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "text", "score") == [
        (text, "score") for text, score in scored_rows if score >= 0.3
    ]
    assert 0 <= fit_quality_model(docs_df, docs_df).prior <= 1


def test_scores_are_neutral_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, make_web_corpus(6, 2, 2))
    neutral_model = fit_quality_model(empty_df, docs_df)
    assert (
        collect_sorted(neutral_model.classify(docs_df), "score", "predicted")
        == [(0.5, 1)] * 4
    )
    assert neutral_model.classify(empty_df).isEmpty()


def test_gradient_matches_unbiased_risk_unless_negative_class_risk_is_below_zero():
    def risk_terms(
        trusted_logit: float, unlabelled_logit: float
    ) -> tuple[float, float]:
        return 0.6 * np.logaddexp(0, -trusted_logit), np.logaddexp(
            0, unlabelled_logit
        ) - 0.6 * np.logaddexp(0, trusted_logit)

    for trusted_logit, unlabelled_logit, objective in [
        (0.5, 0.2, sum),
        (3.0, -1.0, lambda terms: -terms[1]),
    ]:
        baseline = objective(risk_terms(trusted_logit, unlabelled_logit))
        eps = 1e-6
        deltas = [
            objective(risk_terms(trusted_logit + eps, unlabelled_logit)) - baseline,
            objective(risk_terms(trusted_logit, unlabelled_logit + eps)) - baseline,
        ]
        gradients = non_negative_risk_gradient(
            0.6, np.array([trusted_logit]), np.array([unlabelled_logit])
        )
        assert np.concatenate(gradients) == pytest.approx(
            np.array(deltas) / eps, abs=1e-5
        )


def test_prior_estimate_uses_widest_bin_without_negatives():
    assert estimate_class_prior(
        np.array([0, 5000, 4999, 1]), np.array([2000, 4000, 4000, 0])
    ) == pytest.approx(0.8)
