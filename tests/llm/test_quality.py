import numpy as np
import pyarrow as pa
import pytest

from railtally.llm import quality
from tests.builders import table
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


def synthetic_text(doc_id):
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    words = prose(doc_id, 40 + doc_id % 200).split(" ")
    corrupted_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


TRAINING_ROWS = [(doc_id, synthetic_text(doc_id)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model():
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in TRAINING_ROWS]
    ignored_labels = [*labels[:50], (None, 1), (200, None), (201, 7), (999, 0)]
    docs = documents([*TRAINING_ROWS, (None, "no id"), (200, "no label"), (201, None)])
    return quality.fit_quality_model(
        with_clashing_columns(docs),
        table(LABELS_SCHEMA, labels + ignored_labels),
        0.1,
        0.2,
    )


def test_log_densities_match_gaussians_with_covariance_shrinkage(model):
    features = quality.extract_document_features(
        pa.array([text for _, text in TRAINING_ROWS])
    )
    features_by_class = features[::4], np.delete(features, np.s_[::4], axis=0)
    pooled_cov = sum(
        len(class_features) * np.cov(class_features.T, bias=True)
        for class_features in features_by_class
    ) / len(features)
    for gaussian, class_features in zip((model.junk, model.prose), features_by_class):
        blended_cov = 0.9 * np.cov(class_features.T, bias=True) + 0.1 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - class_features.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        expected = (
            np.log((len(class_features) + 1) / 202)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
        np.testing.assert_allclose(
            gaussian.log_density(features), expected, rtol=1e-6, atol=1e-6
        )


def test_filter_drops_unseen_low_quality_docs_and_preserves_columns(model):
    unseen_docs = with_clashing_columns(
        documents((doc_id, synthetic_text(doc_id)) for doc_id in range(1000, 1100))
    )
    assert_rows(
        quality.filter_by_quality(unseen_docs, model),
        unseen_docs.filter("doc_id % 4 > 0"),
    )


def test_scores_every_row_using_only_its_text(model):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, " \n", "b"),
        (3, synthetic_text(1)),
        (3, synthetic_text(1)),
        (4, "x" * 2_000_000),
    ]
    scored = quality.score_quality(
        with_clashing_columns(documents(rows)), model
    ).collect()
    scores = [row.score for row in scored]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert [row.predicted for row in scored] == [int(score >= 0.3) for score in scores]
    assert quality.score_quality(documents([]), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(labels, expected):
    docs = documents(TRAINING_ROWS[:3])
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, table(LABELS_SCHEMA, labels))
    )
    assert_rows(scored.select("score"), [(expected,)] * 3)
