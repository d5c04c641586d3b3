"""Queries for feature engineering, delay model training and scoring of planned trips.

Queries that need the tuned model search `QUICK_GRID`. The training job searches the full grid by default.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.measures import ALERT_PROBABILITY_THRESHOLD, delay_label
from railtally.jobs import publishing, review, training
from railtally.jobs.history import merge_day_files
from railtally.models import categories, features, splits
from railtally.models.bundle import DelayModel
from railtally.models.dataset import Dataset, feature_matrix
from railtally.models.features import FEATURES
from railtally.models.record import trials_to_df
from railtally.models.scaling import Scaling
from railtally.models.tuning import QUICK_GRID, ParamGrid
from railtally.operators.backtest import backtest_snapshots
from railtally.operators.history import filter_day_file_rows, dedup_by_completeness
from railtally.runtime import create_local_dataframe, new_scratch_path
from railtally.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    PLANNED_TRIP_KEY,
    PREDICTIONS,
    STRING,
    TRIP_KEY,
    struct,
)
from railtally.sources import files
from railtally.sources.store import Store
from railtally.sources.tables import read_register, read_table

log = logging.getLogger(__name__)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_history")


def _read_planned_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepare_planned_inputs(
        read_table(spark, data_dir, "planned_trips"), read_register(spark, data_dir)
    )


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's rush-hour flag, departure minute and day, planned duration and label."""
    return features.build_schedule_features(_read_history(spark, data_dir))


def fit_category_codes(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit, save and return an integer code for each category value, plus one code per column for unknown values."""
    path = save_to or new_scratch_path(spark)
    categories.fit_codes(
        features.prepare_history_inputs(_read_history(spark, data_dir))
    ).write.parquet(path)
    return spark.read.schema(categories.CATEGORY_CODES_SCHEMA).parquet(path)


def build_feature_matrix(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Return each trip's 13 features and label, and save the ordered feature names."""
    matrix, _ = feature_matrix(_read_history(spark, data_dir))
    files.write_text(
        spark,
        f"{save_to or new_scratch_path(spark)}/feature_names.txt",
        "\n".join(FEATURES),
    )
    return matrix


def encode_planned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each planned trip's 13 features with the encoder fitted on the trip history."""
    _, encoder = feature_matrix(_read_history(spark, data_dir))
    return encoder.encode(_read_planned_inputs(spark, data_dir)).select(
        *PLANNED_TRIP_KEY, *FEATURES
    )


def unseen_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of planned trips with categories unseen in training, which signals when to retrain."""
    history_inputs = features.prepare_history_inputs(_read_history(spark, data_dir))
    return categories.find_unseen_categories(
        _read_planned_inputs(spark, data_dir), history_inputs
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    seed: int = splits.SEED,
    test_share: float = splits.TEST_FRACTION,
) -> DataFrame:
    """Assign each trip to the train or test split, and each training trip to one of five stratified folds."""
    labelled = _read_history(spark, data_dir).select(
        *TRIP_KEY, delay_label(F.col("delay_minutes")).alias("label")
    )
    return splits.with_folds(splits.with_split(labelled, seed, test_share), seed)


def standardize_features(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Save the training split's means and standard deviations, and use them to standardize all trips' features."""
    matrix, _ = feature_matrix(_read_history(spark, data_dir))
    matrix = splits.with_split(matrix)
    scaling = Scaling.fit(matrix.filter(splits.is_training()))
    scaling.to_table(spark).write.parquet(save_to or new_scratch_path(spark))
    return matrix.withColumns(scaling.columns()).select(*TRIP_KEY, "split", *FEATURES)


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the full history and return each term's coefficient and odds ratio."""
    fit = training.explain_delays(_read_history(spark, data_dir))
    return create_local_dataframe(
        spark, fit.terms, struct(term=STRING, coefficient=DOUBLE, odds_ratio=DOUBLE)
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline and score every trip."""
    return training.fit_and_score(
        Dataset.prepare(_read_history(spark, data_dir)), "logistic"
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest and score every trip."""
    return training.fit_and_score(
        Dataset.prepare(_read_history(spark, data_dir)), "random_forest"
    )


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unweighted gradient-boosted trees and score every trip."""
    return training.fit_and_score(
        Dataset.prepare(_read_history(spark, data_dir)), "gradient_boosting"
    )


def train_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted gradient-boosted trees, which trade precision for recall, and score every trip."""
    return training.fit_and_score(
        Dataset.prepare(_read_history(spark, data_dir)), "weighted_boosting"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four classifiers' metrics on the same train/test split."""
    return training.compare_classifiers(Dataset.prepare(_read_history(spark, data_dir)))


def tune_boosting(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Return the grid search candidates ranked by cross-validated F1. The best one is refitted and saved."""
    tuned = training.tune_and_fit(_read_history(spark, data_dir), grid)
    tuned.model.save(new_scratch_path(spark))
    return trials_to_df(spark, tuned.trials)


def train_delay_model(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Train and save the tuned model, then reload it and score every trip."""
    history = _read_history(spark, data_dir)
    path = new_scratch_path(spark)
    training.train(history, path, grid)
    scored = DelayModel.load(spark, path).score(
        splits.with_split(features.prepare_history_inputs(history))
    )
    return scored.select(
        *TRIP_KEY, "split", "label", "delay_probability", "predicted_delay"
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Compute the tuned model's confusion matrix counts and rates on the holdout set."""
    return training.compute_test_metrics(
        training.tune_and_fit(_read_history(spark, data_dir), grid).scores
    )


def holdout_roc_curve(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Compute the tuned model's ROC curve on the holdout set, to weigh recall against false positives."""
    return training.compute_test_roc_curve(
        training.tune_and_fit(_read_history(spark, data_dir), grid).scores
    )


def feature_importance(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Rank the features by their importance in the tuned model."""
    model = training.tune_and_fit(_read_history(spark, data_dir), grid).model
    rows = [
        (*importance, rank, rank <= 10)
        for rank, importance in enumerate(model.importances(), start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        struct(
            feature=STRING, importance=DOUBLE, importance_rank=INT, in_top_ten=BOOLEAN
        ),
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Compare each trip's score before saving and after reloading the model, to check that persistence is lossless."""
    history = _read_history(spark, data_dir)
    path = new_scratch_path(spark)
    tuned = training.tune_and_fit(history, grid)
    tuned.model.save(path)
    reloaded_scores = DelayModel.load(spark, path).score(
        features.prepare_history_inputs(history)
    )
    before = tuned.scores.select(
        *TRIP_KEY, "label", F.col("delay_probability").alias("probability_before")
    )
    after = reloaded_scores.select(
        *TRIP_KEY, F.col("delay_probability").alias("probability_after")
    )
    same_prediction = (F.col("probability_before") > ALERT_PROBABILITY_THRESHOLD) == (
        F.col("probability_after") > ALERT_PROBABILITY_THRESHOLD
    )
    return before.join(after, TRIP_KEY).withColumn("same_prediction", same_prediction)


def score_planned_trips(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Train and save a model on the history, then export and return a prediction for every planned trip."""
    store = Store.scratch(spark)
    training.tune_and_fit(_read_history(spark, data_dir), grid).model.save(
        store.model_path
    )
    planned = read_table(spark, data_dir, "planned_trips")
    register = read_register(spark, data_dir)
    predictions = publishing.score_and_export(
        planned,
        register,
        store.model_path,
        store,
        datetime.now(UTC),
        all_snapshots=True,
    )
    detail_columns = [
        name for name in PREDICTIONS.names if name not in ("run_id", *PLANNED_TRIP_KEY)
    ]
    return predictions.select(*PLANNED_TRIP_KEY, *detail_columns)


def forward_backtest(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Backtest a model trained on the history against the outcomes of later planned trips, per snapshot."""
    model = training.tune_and_fit(_read_history(spark, data_dir), grid).model
    scored = model.score_planned(
        read_table(spark, data_dir, "planned_trips"), read_register(spark, data_dir)
    )
    actual_trips = filter_day_file_rows(read_table(spark, data_dir, "daily_trips"))
    return backtest_snapshots(
        scored,
        dedup_by_completeness(actual_trips, ["departure_advertised", "delay_minutes"]),
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Return the hyperparameters, test metrics, ROC curve and feature importances of a model reloaded from storage."""
    history = _read_history(spark, data_dir)
    path = new_scratch_path(spark)
    training.train(history, path, grid)
    return review.evaluate_model(history, path)


def review_scoring_run(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Return each exported prediction with its risk rank, its run's high-risk statistics and the actual outcome."""
    store = Store.scratch(spark)
    training.tune_and_fit(_read_history(spark, data_dir), grid).model.save(
        store.model_path
    )
    planned = read_table(spark, data_dir, "planned_trips")
    register = read_register(spark, data_dir)
    publishing.backfill_snapshot_scores(planned, register, store.model_path, store)
    merge_day_files(read_table(spark, data_dir, "daily_trips"), store)
    review_result = review.review_runs(store)
    for run in review_result.runs.orderBy("run_id").collect():
        log.info("%s", run)
    return review_result.trips.drop("run_id")
