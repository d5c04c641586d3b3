"""Classify documents as prose or junk using regularised quadratic discriminant analysis (QDA) on text features.

Each class is a Gaussian with its own covariance. The classes are not linearly separable: prose forms a tight
cluster, surrounded by junk with excessive capitals, symbols or repetition.
"""

import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import to_utf8_bytes
from railtally.runtime import prefilter_by_keys

FEATURE_NAMES = (
    "log_words",
    "brevity",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "symbols",
    "stops_and_commas",
    "repeated_words",
    "commonest_word",
    "short_words",
    "repeated_lines",
)
_NUM_FEATURES = len(FEATURE_NAMES)
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    rb"!#$%&*+/<=>@[\]^_`{|}~",
    b".,",
)
_MIN_VARIANCE = 1e-4


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)),
        len(lines),
        len(set(lines)),
        len(word_counts),
        max(word_counts.values(), default=0),
        sum(count for word, count in word_counts.items() if len(word) <= 3),
        *(
            len(text) - len(text.translate(None, char_class))
            for char_class in _CHARACTER_CLASSES
        ),
    )


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per text, using log sizes and arcsine-sqrt ratios for near-normality."""
    counts = np.array(
        [_compute_text_counts(text) for text in to_utf8_bytes(texts)], float
    ).reshape(len(texts), len(_compute_text_counts(b"")))
    (
        words,
        word_bytes,
        lines,
        distinct_lines,
        distinct_words,
        max_word_frequency,
        short_words,
        *char_class_counts,
    ) = counts.T

    def arcsine_sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    return np.column_stack(
        [
            np.log1p(words),
            1 / np.sqrt(words + 1),
            np.log((word_bytes + 1) / (words + 1)),
            np.log((words + 1) / (lines + 1)),
            *(
                arcsine_sqrt_ratio(char_count, word_bytes)
                for char_count in char_class_counts
            ),
            arcsine_sqrt_ratio(words - distinct_words, words),
            arcsine_sqrt_ratio(np.maximum(max_word_frequency - 1, 0), words),
            arcsine_sqrt_ratio(short_words, words),
            arcsine_sqrt_ratio(lines - distinct_lines, lines),
        ]
    )


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. `whitener` is the inverse Cholesky factor of the covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussians for junk (label 0) and prose (label 1)."""

    junk: Gaussian
    prose: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1."""
        log_odds = self.prose.log_density(features) - self.junk.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


class _Moments(NamedTuple):
    rows: float
    mean: np.ndarray
    covariance: np.ndarray


def _compute_moments(gram_matrix: np.ndarray) -> _Moments:
    """Compute the count, mean and covariance from the summed outer products of feature vectors prefixed with 1."""
    row_count = gram_matrix[0, 0]
    raw_moments = gram_matrix / max(row_count, 1)
    return _Moments(
        row_count,
        raw_moments[0, 1:],
        raw_moments[1:, 1:] - np.outer(raw_moments[0, 1:], raw_moments[0, 1:]),
    )


def _sum_outer_products(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return each class's Gram matrix: the sum of x x^T over its documents, where x = [1, *features]."""

    @F.arrow_udf("array<double>")
    def build_design_rows(texts: pa.Array) -> pa.Array:
        design_matrix = np.column_stack(
            [np.ones(len(texts)), extract_document_features(texts)]
        )
        return pa.FixedSizeListArray.from_arrays(
            design_matrix.ravel(), _NUM_FEATURES + 1
        ).cast(pa.list_(pa.float64()))

    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    x = F.col("x")
    upper_indices = np.triu_indices(_NUM_FEATURES + 1)
    product_sums = F.array(
        *[F.sum(x[int(i)] * x[int(j)]) for i, j in zip(*upper_indices)]
    )
    candidate_docs = prefilter_by_keys(
        docs.select("doc_id", "text"), valid_labels.select("doc_id")
    )
    labelled = candidate_docs.select(
        "doc_id", build_design_rows("text").alias("x")
    ).join(valid_labels, "doc_id")
    gram_matrices = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for label, class_sums in labelled.groupBy("quality").agg(product_sums).collect():
        gram_matrices[label][upper_indices] = gram_matrices[label].T[upper_indices] = (
            class_sums
        )
    return gram_matrices


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.02, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the model on documents labelled 0 or 1 in `labels` (doc_id, quality). Only features are shuffled, not text.

    Each class covariance is blended with the pooled covariance by `pooling`, then with the diagonal of the overall
    variances by `shrinkage`. This keeps it invertible even with very few or near-identical documents.

    Null ids and labels are ignored. Labels are deduplicated, but documents are not. An empty class uses the other
    class's mean and covariance, so every score equals the smoothed class prior: 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    gram_matrices = _sum_outer_products(docs, labels)
    overall_moments = _compute_moments(gram_matrices.sum(axis=0))
    class_moments = [_compute_moments(matrix) for matrix in gram_matrices]
    pooled_covariance = sum(
        moments.rows * moments.covariance for moments in class_moments
    ) / max(overall_moments.rows, 1)
    diagonal = np.diag(np.diag(overall_moments.covariance) + _MIN_VARIANCE)

    def fit_gaussian(moments: _Moments) -> Gaussian:
        estimate = moments if moments.rows else overall_moments
        covariance = (1 - shrinkage) * (
            (1 - pooling) * estimate.covariance + pooling * pooled_covariance
        ) + shrinkage * diagonal
        prior = (moments.rows + 1) / (overall_moments.rows + 2)
        return Gaussian(
            estimate.mean,
            np.linalg.inv(np.linalg.cholesky(covariance)),
            float(np.log(prior)),
        )

    return QualityModel(*map(fit_gaussian, class_moments))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability of high quality, and `predicted`, 1 if the score is at least `threshold`, else 0.

    Each row is scored from its text alone, without a shuffle. Null text is treated as empty.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_document_features(texts)))

    scored = docs.withColumn("score", predict_probability("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that `score_quality` classifies as high quality, with their columns unchanged."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 1").select("row.*")
