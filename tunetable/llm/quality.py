"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text.

Web text is a mixture: a fraction `prior` is positive (like the trusted documents) and the rest is negative (low
quality). The negative-class loss can therefore be estimated without bias, as the loss on web text minus `prior` times
the loss on trusted text. A flexible model would drive this estimate negative, so it is clamped at zero (Kiryo et al.,
2017):

    risk = prior * E_trusted[loss(positive)] + max(0, E_web[loss(negative)] - prior * E_trusted[loss(negative)])

The class prior comes from best-bin estimation (Garg et al., 2021). The top-scoring bin is assumed to contain no
negatives, so the prior is the fraction of web text in that bin divided by the fraction of trusted text in it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import select_texts, unique_column_name
from tunetable.llm.tasks import (
    Batches,
    checkpoint,
    chunks,
    map_batches,
    prepare_session,
    chunk_texts,
)
from tunetable.llm.text_statistics import FEATURE_NAMES, compute_text_statistics

THRESHOLD = 0.3
MAX_FITTED_ROWS = 20_000

# Knots of the piecewise linear model, as distances from the trusted median on the scale used by `Basis`.
_KNOTS = np.array([1.0, 1.5, 2.0, 2.5, 3.0])
_MIN_SCALE = 0.01

_STEPS, _LEARNING_RATE, _MOMENTUM = 400, 0.2, 0.9

# L2 regularisation strength, as an equivalent number of trusted rows. It only matters for small training sets.
_WEIGHT_DECAY_ROWS = 4

# The probability that sampling error exceeds the confidence bound used to select the best bin.
_CONFIDENCE_DELTA = 0.1
_SCORE_BINS = 1000

Gradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Basis:
    """A piecewise linear basis over each feature's scaled deviation above or below its median in trusted text."""

    median: np.ndarray
    spread: np.ndarray

    @classmethod
    def around(cls, trusted: np.ndarray) -> "Basis":
        low, median, high = np.quantile(trusted, [0.16, 0.5, 0.84], axis=0)
        return cls(median, np.maximum((high - low) / 2, _MIN_SCALE))

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with the intercept as its first column."""
        deviations = np.arcsinh((features - self.median) / self.spread)
        hinges = [
            np.maximum(sign * deviations - knot, 0)
            for sign in (1, -1)
            for knot in _KNOTS
        ]
        return np.column_stack([np.ones(len(features)), *hinges])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of text quality, with the estimated fraction of web text that is high quality."""

    basis: Basis
    weights: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the quality score for each row of features from `compute_text_statistics`."""
        has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
        return (
            _sigmoid((self.basis.expand(features) * self.weights).sum(axis=1))
            * has_words
        )

    def _score(self, text: Column) -> Column:
        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self.probabilities(compute_text_statistics(chunk))
                for chunk in chunk_texts(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

        return score_quality(text.cast("string"))

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the columns `score`, from 0 to 1, and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

        The score depends only on the full text, so duplicate texts get the same score. Text that is null or has no
        words scores 0. Existing `score` and `predicted` columns are overwritten.
        """
        prepare_session(docs.sparkSession)
        scored = docs.withColumn("score", self._score(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that `classify` predicts to be high quality, leaving their columns unchanged."""
        prepare_session(docs.sparkSession)
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self._score(F.col("text")))
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )


def _gradient_descent(
    trusted: np.ndarray, web: np.ndarray, gradient_fn: Gradient
) -> np.ndarray:
    """Minimise a risk, given its gradients with respect to the logits of the trusted and web rows."""
    weights = np.zeros(trusted.shape[1])
    velocity = 0.0
    for _ in range(_STEPS):
        trusted_grad, web_grad = gradient_fn(trusted @ weights, web @ weights)
        weight_grad = trusted_grad @ trusted / len(trusted) + web_grad @ web / len(web)
        weight_grad[1:] += _WEIGHT_DECAY_ROWS / len(trusted) * weights[1:]
        velocity = _MOMENTUM * velocity + weight_grad
        weights = weights - _LEARNING_RATE * velocity
        # Keep feature weights non-positive so that deviating from the trusted documents never raises the score.
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _balanced_logistic_gradient(
    trusted: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return -_sigmoid(-trusted) / 2, _sigmoid(web) / 2


def non_negative_risk_gradient(
    prior: float, trusted: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative PU risk under logistic loss, each scaled by its dataset's row count."""
    negative_class_risk = (
        np.logaddexp(0, web).mean() - prior * np.logaddexp(0, trusted).mean()
    )
    if negative_class_risk < 0:
        # The model has overfitted, so this step raises the estimate instead of lowering the positive-class risk.
        return prior * _sigmoid(trusted), -_sigmoid(web)
    return np.full(len(trusted), -prior), _sigmoid(web)


def estimate_class_prior(trusted_counts: np.ndarray, web_counts: np.ndarray) -> float:
    """Estimate the fraction of high-quality web text from trusted and web histograms in ascending score order."""
    trusted_tail, web_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_counts, web_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * counts.sum()))
        for counts in (trusted_counts, web_counts)
    )
    has_trusted = trusted_tail > 0
    best_bin = np.argmin(
        (web_tail[has_trusted] + error_bound) / trusted_tail[has_trusted]
    )
    return min(
        1.0,
        float(web_tail[has_trusted][best_bin] / trusted_tail[has_trusted][best_bin]),
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURE_NAMES])


def _extract_features(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        yield pa.record_batch(
            [chunk["draw"], *compute_text_statistics(chunk["text"]).T.copy()],
            ["draw", *FEATURE_NAMES],
        )


def _compute_features(docs: DataFrame) -> DataFrame:
    hashed = select_texts(docs).select(
        F.xxhash64("doc_id", "text").alias("draw"), "text"
    )
    return checkpoint(
        map_batches(
            hashed,
            _extract_features,
            ", ".join(["draw long", *(f"{name} double" for name in FEATURE_NAMES)]),
        )
    )


def _sample_features(features: DataFrame, max_rows: int) -> np.ndarray:
    # Pre-filter to about twice the required number of rows to keep the sort small.
    fraction = min(1.0, (2 * max_rows + 100) / max(features.count(), 1))
    sampled = features.filter(F.col("draw") <= (2 * fraction - 1) * 2.0**63)
    return _to_feature_matrix(sampled.orderBy("draw").limit(max_rows).toArrow())


def _score_histogram(features: DataFrame, model: QualityModel) -> np.ndarray:
    def assign_bins(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "bin": (
                        model.probabilities(_to_feature_matrix(batch)) * _SCORE_BINS
                    ).astype(np.int64)
                }
            )

    counts = (
        map_batches(features, assign_bins, "bin long").groupBy("bin").count().toArrow()
    )
    return np.bincount(
        counts["bin"].to_numpy(), counts["count"].to_numpy(), _SCORE_BINS + 1
    )


def fit_quality_model(
    trusted: DataFrame,
    web: DataFrame,
    prior: float | None = None,
    max_fitted_rows: int = MAX_FITTED_ROWS,
) -> QualityModel:
    """Fit a quality classifier on tables with the columns `doc_id` and `text`. Rows are not deduplicated.

    If either table is empty, return an untrained model that scores every text containing words as 0.5.

    Args:
        trusted: Known high-quality documents, drawn from the same distribution as the high-quality ones in `web`.
        web: Unlabelled documents, which may include the trusted ones.
        prior: The fraction of high-quality documents in `web`. By default it is estimated from all rows of both tables.
        max_fitted_rows: The weights are fitted on a hash sample of at most this many rows of each table.
    """
    feature_dfs = _compute_features(trusted), _compute_features(web)
    samples = [_sample_features(df, max_fitted_rows) for df in feature_dfs]
    if not all(map(len, samples)):
        basis = Basis(np.zeros(len(FEATURE_NAMES)), np.ones(len(FEATURE_NAMES)))
        return QualityModel(
            basis, np.zeros(1 + 2 * len(_KNOTS) * len(FEATURE_NAMES)), 0.5
        )
    basis = Basis.around(samples[0])
    design_matrices = [basis.expand(sample) for sample in samples]
    if prior is None:
        initial_model = QualityModel(
            basis, _gradient_descent(*design_matrices, _balanced_logistic_gradient), 0.5
        )
        prior = estimate_class_prior(
            *(_score_histogram(df, initial_model) for df in feature_dfs)
        )
    return QualityModel(
        basis,
        _gradient_descent(*design_matrices, partial(non_negative_risk_gradient, prior)),
        prior,
    )
