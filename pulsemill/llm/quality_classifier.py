"""A quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

Unlabelled web text is a mixture of positive (high-quality) text, in proportion `prior`, and
negative text. The negative-class loss is therefore the loss on the mixture minus `prior` times the
loss on trusted text. Training minimises the resulting unbiased risk while keeping that difference
non-negative (Kiryo et al., 2017). The class prior is estimated by ranking all unlabelled texts
against trusted ones (Garg et al., 2021).

Spark draws bounded samples and extracts their features. Only the feature vectors and a score
histogram are collected to the driver. Scoring is a single pass with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from pulsemill.llm import batches
from pulsemill.llm.columns import sanitize_text
from pulsemill.llm.tables import hashed_sample, with_struct_fields
from pulsemill.llm.text_features import (
    N_FEATURES,
    STYLE_FEATURES,
    WORD_BUCKETS,
    features,
)

MAX_POSITIVES = 8_000
MAX_UNLABELLED = 16_000

_STEPS, _LEARNING_RATE = 400, 0.05
# Ridge penalties for the intercept, both deviation terms of each style feature, and word buckets.
_RIDGE_PENALTIES = np.repeat(
    [0.0, 1e-3, 1e-2], [1, 2 * len(STYLE_FEATURES), WORD_BUCKETS]
)
# Minimum feature scale, so small deviations are tolerated even if trusted texts have no variance.
_MIN_SCALE = 0.05
# Width of the prior's confidence bound. Kept wide because an underestimated prior rejects good text.
_CONFIDENCE_BOUND_FACTOR = 5.0


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the deviations of a text's style features from those of trusted text."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def design(self, rows: np.ndarray) -> np.ndarray:
        """Build the design matrix for rows returned by `features`."""
        deviation = np.arcsinh(
            (rows[:, : len(STYLE_FEATURES)] - self.centre) / self.spread
        )
        hinge_terms = np.maximum(deviation, 0), np.maximum(-deviation, 0)
        return np.column_stack(
            [np.ones(len(rows)), *hinge_terms, rows[:, len(STYLE_FEATURES) :]]
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1, where higher means more similar to the trusted texts."""
        return _sigmoid((self.design(rows) * self.weights).sum(axis=1))


_NEUTRAL_MODEL = QualityModel(
    0.5,
    np.zeros(len(STYLE_FEATURES)),
    np.ones(len(STYLE_FEATURES)),
    np.zeros(len(_RIDGE_PENALTIES)),
)


def train(
    trusted: DataFrame,
    unlabelled: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    prior: float | None = None,
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on at most `max_positives` trusted and `max_unlabelled` unlabelled texts.

    If `prior` is not given, it is estimated in an extra pass over all unlabelled texts. Texts are
    deduplicated both in that pass and in the samples, and null is treated as empty. If either
    input is empty, return a neutral model that scores every text 0.5.
    """

    def sample_features(docs: DataFrame, size: int) -> np.ndarray:
        sampled = hashed_sample(
            docs.select(text_column), size, _extract_features(text_column)
        )
        flat = sampled.toArrow()["features"].combine_chunks().flatten().to_numpy()
        return np.unique(flat.reshape(-1, N_FEATURES), axis=0)

    positives = sample_features(trusted, max_positives)
    mixture = sample_features(unlabelled, max_unlabelled)
    if not len(positives) or not len(mixture):
        return _NEUTRAL_MODEL
    if prior is None:
        prior = estimate_prior(unlabelled, positives, mixture, text_column)
    model = _init_scaled_model(positives)
    gradient_fn = _non_negative_risk_gradient(
        model.design(positives), model.design(mixture), prior
    )
    return replace(model, prior=prior, weights=_minimise_with_adam(gradient_fn))


def score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add a `score` column from 0 to 1 that depends only on the text. Null is scored as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(features(texts)), pa.float64())

    return docs.withColumn(
        "score",
        batches.apply_arrow_udf(score_batch, sanitize_text(text_column), "double"),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""

    def meets_threshold(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(features(texts)) >= threshold)

    return docs.filter(
        batches.apply_arrow_udf(meets_threshold, sanitize_text(text_column), "boolean")
    )


def estimate_prior(
    unlabelled: DataFrame,
    positives: np.ndarray,
    mixture: np.ndarray,
    text_column: str = "text",
) -> float:
    """Estimate the fraction of positives among distinct unlabelled texts by best-bin estimation.

    The two samples of `features` are split into two folds, and each text is scored by a model
    trained to separate the samples in the other fold. At a threshold that no negative text reaches,
    the prior is the fraction of unlabelled texts above it divided by the fraction of trusted texts
    above it. The threshold whose ratio has the lowest upper confidence bound is used. If the
    samples are too small to split, return 1.0 (all text is positive).
    """
    folds = [
        [rows[_hash_feature_rows(rows) % 2 == n] for rows in (positives, mixture)]
        for n in (0, 1)
    ]
    if not all(len(rows) for fold in folds for rows in fold):
        return 1.0
    base_model = _init_scaled_model(positives)
    gradient_fns = (
        _balanced_risk_gradient(*map(base_model.design, fold)) for fold in folds
    )
    even_model, odd_model = (
        replace(base_model, weights=_minimise_with_adam(fn)) for fn in gradient_fns
    )

    def score_out_of_fold(rows: np.ndarray) -> np.ndarray:
        is_odd = _hash_feature_rows(rows) % 2 == 1
        # Round so that a trusted text meets its own threshold on any machine.
        return np.where(is_odd, even_model.scores(rows), odd_model.scores(rows)).round(
            9
        )

    thresholds = np.sort(score_out_of_fold(positives))
    counts = _rank_histogram(unlabelled, score_out_of_fold, thresholds, text_column)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    mixture_tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    margin = _CONFIDENCE_BOUND_FACTOR * (len(thresholds) ** -0.5 + counts.sum() ** -0.5)
    best_bin = np.argmin((mixture_tail + margin) / positive_tail)
    return float(min(mixture_tail[best_bin] / positive_tail[best_bin], 1.0))


def _rank_histogram(
    docs: DataFrame,
    score_fn: Callable[[np.ndarray], np.ndarray],
    thresholds: np.ndarray,
    text_column: str,
) -> np.ndarray:
    """Count distinct texts per bin, where bin n holds those meeting exactly n sorted thresholds."""

    def assign_bins(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        bin_indices = np.searchsorted(thresholds, score_fn(rows), "right")
        return pa.StructArray.from_arrays(
            [_hash_feature_rows(rows), bin_indices], ["identity", "bin"]
        )

    bin_struct = batches.apply_arrow_udf(
        assign_bins, sanitize_text(text_column), "identity long, bin long"
    )
    distinct = (
        with_struct_fields(docs.select(text_column), bin_struct)
        .select("identity", "bin")
        .distinct()
    )
    bins = distinct.groupBy("bin").count().toArrow()
    return np.bincount(
        bins["bin"].to_numpy(), bins["count"].to_numpy(), len(thresholds) + 1
    )


def _hash_feature_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of `features`. Duplicate texts get the same hash."""
    hashes = (xxh64_intdigest(row.tobytes()) for row in rows)
    return np.fromiter(hashes, np.uint64, len(rows)).view(np.int64)


def _init_scaled_model(positives: np.ndarray) -> QualityModel:
    """Create a zero-weight model with its style feature scaling fitted to the trusted texts."""
    low, centre, high = np.quantile(
        positives[:, : len(STYLE_FEATURES)], [0.05, 0.5, 0.95], axis=0
    )
    return replace(
        _NEUTRAL_MODEL, centre=centre, spread=np.maximum(high - low, _MIN_SCALE)
    )


# Maps weights to the gradient of a risk function.
_GradientFn = Callable[[np.ndarray], np.ndarray]


def _balanced_risk_gradient(positives: np.ndarray, mixture: np.ndarray) -> _GradientFn:
    """Return the gradient of the class-balanced logistic risk, with unlabelled text as negative."""
    return lambda weights: (
        _sigmoid(mixture @ weights) @ mixture / len(mixture)
        - _sigmoid(-(positives @ weights)) @ positives / len(positives)
    )


def _non_negative_risk_gradient(
    positives: np.ndarray, mixture: np.ndarray, prior: float
) -> _GradientFn:
    """Return the gradient function for the non-negative PU risk with logistic loss.

    The risk is prior * R(positives, +1) + max(0, R(mixture, -1) - prior * R(positives, -1)).
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        mixture_logits = mixture @ weights
        negative_risk = (
            np.logaddexp(0, mixture_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_risk_grad = _sigmoid(mixture_logits) @ mixture / len(mixture)
        negative_risk_grad -= (
            prior * _sigmoid(positive_logits) @ positives / len(positives)
        )
        if negative_risk < 0:
            # A true risk cannot be below zero, so the model is overfitting: reverse the gradient.
            return -negative_risk_grad
        return negative_risk_grad - prior * _sigmoid(
            -positive_logits
        ) @ positives / len(positives)

    return gradient


def _minimise_with_adam(gradient_fn: _GradientFn) -> np.ndarray:
    """Minimise a ridge-penalised risk with Adam, decaying the learning rate linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, len(_RIDGE_PENALTIES)))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _RIDGE_PENALTIES * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(text_column: str) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * N_FEATURES
        return pa.ListArray.from_arrays(offsets, features(texts).ravel())

    return batches.apply_arrow_udf(
        extract_batch, sanitize_text(text_column), "array<float>"
    ).alias("features")
