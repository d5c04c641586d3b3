"""Test the joint grid search used for large trip histories on synthetic trips."""

import pytest
from pyspark.sql import functions as F

from railtally.models import joint_boosting, tuning
from railtally.models.classifiers import BoostingParams
from railtally.models.dataset import Dataset
from railtally.models.splits import NUM_FOLDS, SEED
from tests.support import collect_job_metrics
from tests.test_forest import generate_noisy_trips

# Low-cardinality features and no feature subsampling make training deterministic.
GRID = tuning.ParamGrid(
    rounds=[1, 3],
    max_depth=[1, 3],
    learning_rate=[0.4],
    column_share=[1.0],
    positive_weight=[2.7],
)


@pytest.fixture(scope="module")
def dataset(spark):
    fold = F.when(F.col("id") < 4000, F.col("id") % NUM_FOLDS)
    split = F.when(fold.isNull(), "test").otherwise("train")
    return Dataset(
        generate_noisy_trips(spark, 5000).withColumns({"fold": fold, "split": split}),
        None,
        None,
        SEED,
    )


def test_joint_grid_search_matches_separate_fits_with_fewer_jobs(
    spark, dataset, monkeypatch
):
    results = []
    separate_metrics = collect_job_metrics(
        spark, lambda: results.append(dict(tuning.search_grid(dataset, GRID)))
    )
    monkeypatch.setattr(tuning, "MAX_TRIPS_FITTED_APART", 3999)
    monkeypatch.setattr(joint_boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr("railtally.models.cells._CELLS_PER_BLOCK", 1000)
    joint_metrics = collect_job_metrics(
        spark, lambda: results.append(dict(tuning.search_grid(dataset, GRID)))
    )
    assert (
        results[1] == pytest.approx(results[0], abs=1e-12)
        and len(set(results[0].values())) == 4
    )
    assert joint_metrics.jobs < separate_metrics.jobs / 3


def test_node_splits_use_only_subsampled_features(dataset):
    fit_configs = [
        (BoostingParams(3, 1, 0.4, feature_fraction, 2.7), 0)
        for feature_fraction in (1.0, 0.8, 0.25)
    ]
    full_result, rounded_up_result, quarter_result = (
        joint_boosting.cross_validate_jointly(dataset.training, fit_configs, [3], SEED)
    )
    assert full_result == rounded_up_result != quarter_result
