"""Train the delay model and compare it with alternative classifiers."""

import logging
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.measures import (
    confusion_counts,
    classification_metrics,
    divide_or_zero,
)
from railtally.models.bundle import DelayModel
from railtally.models.classifiers import (
    CLASSIFIERS,
    LOGISTIC_MAX_ITERATIONS,
    fit_boosting,
    fit_logistic,
    predict,
)
from railtally.models.dataset import Dataset
from railtally.models.record import TrainingRecord
from railtally.models.splits import SEED, TEST_FRACTION, is_training
from railtally.models.tuning import FULL_GRID, ParamGrid, Trial, search_grid
from railtally.operators.curves import roc_areas, roc_curve
from railtally.runtime import checkpoint, run_in_parallel

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A fitted model, its ranked tuning trials, and all trips with their split and score."""

    model: DelayModel
    trials: list[Trial]
    scores: DataFrame


class LogisticFit(NamedTuple):
    """(term, coefficient, odds ratio) rows, and whether the solver converged before the iteration limit."""

    terms: list[tuple[str, float, float]]
    converged: bool


def _get_test_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(~is_training()).withColumn("weight", F.lit(1))


def compute_test_metrics(scores: DataFrame) -> DataFrame:
    """Return one row of test metrics: actual and predicted delays, confusion counts, derived rates and ROC AUC."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    totals = {
        "test_trips": tn + fp + fn + tp,
        "actual_delays": tp + fn,
        "predicted_delays": tp + fp,
    }
    return (
        _get_test_scores(scores)
        .agg(*confusion_counts())
        .select(*[total.alias(name) for name, total in totals.items()], "*")
        .withColumns(classification_metrics("accuracy", "precision", "recall", "f1"))
        .withColumn("roc_auc", roc_areas(_get_test_scores(scores), []).scalar())
    )


def compute_test_roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve on the test set."""
    return roc_curve(_get_test_scores(scores))


def tune_and_fit(
    history: DataFrame,
    grid: ParamGrid = FULL_GRID,
    seed: int = SEED,
    partitions: int | None = None,
) -> TrainingResult:
    """Run a cross-validated grid search, then refit on the full training set with the best hyperparameters."""
    dataset = Dataset.prepare(history, seed, folds=True, partitions=partitions)
    trials = search_grid(dataset, grid)
    log.info("Chose %s with a cross-validated F1 of %.3f", *trials[0])
    classifier = fit_boosting(dataset.training, seed, trials[0].settings)
    return TrainingResult(
        DelayModel(dataset.encoder, dataset.scaling, classifier),
        trials,
        predict(classifier, dataset.rows),
    )


def train(
    history: DataFrame,
    model_path: str,
    grid: ParamGrid = FULL_GRID,
    seed: int = SEED,
    partitions: int | None = None,
) -> TrainingResult:
    """Tune, refit and evaluate the delay model, and save it with its trials and test metrics."""
    result = tune_and_fit(history, grid, seed, partitions)
    metrics = checkpoint(compute_test_metrics(result.scores))
    log.info("On the test trips: %s", metrics.first())
    result.model.save(model_path)
    TrainingRecord(result.trials, seed, TEST_FRACTION, metrics).save(
        model_path, result.model
    )
    return result


def fit_and_score(dataset: Dataset, model_name: str) -> DataFrame:
    """Fit the named classifier on the training set and score all trips."""
    return predict(
        CLASSIFIERS[model_name](dataset.training, dataset.seed), dataset.rows
    )


def compare_classifiers(dataset: Dataset) -> DataFrame:
    """Fit the four classifiers in parallel on the same split and return their training accuracy and test metrics."""

    def compute_scores(model_name: str) -> DataFrame:
        scores = fit_and_score(dataset, model_name).withColumn(
            "model_name", F.lit(model_name)
        )
        return checkpoint(
            scores.select(
                "model_name", "split", "label", "delay_probability", "predicted_delay"
            )
        )

    scores = reduce(
        DataFrame.unionByName,
        run_in_parallel(dataset.rows.sparkSession, compute_scores, CLASSIFIERS),
    )
    # Give training rows zero weight to exclude them from the test metrics.
    scores = scores.withColumn("weight", (~is_training()).cast("int"))
    is_correct = F.col("label") == F.col("predicted_delay")
    accuracies = [
        divide_or_zero(F.count_if(in_split & is_correct), F.count_if(in_split)).alias(
            name
        )
        for name, in_split in (
            ("train_accuracy", is_training()),
            ("test_accuracy", ~is_training()),
        )
    ]
    return (
        scores.groupBy("model_name")
        .agg(
            F.count("*").alias("trips"),
            F.sum("label").alias("delayed_trips"),
            *accuracies,
            *confusion_counts(weight="weight"),
        )
        .withColumns(classification_metrics("precision", "recall", "f1"))
        .join(
            roc_areas(scores.filter(~is_training()), ["model_name"]),
            "model_name",
            "left",
        )
    )


def explain_delays(history: DataFrame) -> LogisticFit:
    """Fit a logistic regression on all trips to estimate each feature's delay odds ratio per standard deviation."""
    dataset = Dataset.prepare(history, test_share=0)
    if dataset.rows.select("label").distinct().count() < 2:
        log.warning("The history needs both late and punctual trips to explain delays")
        return LogisticFit([], False)
    model = fit_logistic(dataset.rows)
    iterations = model.summary.totalIterations
    converged = iterations < LOGISTIC_MAX_ITERATIONS
    log.log(
        logging.INFO if converged else logging.WARNING,
        "Converged: %s, after %d iterations",
        converged,
        iterations,
    )
    terms = [
        *zip(
            dataset.scaling.moments, model.coefficients.toArray().tolist(), strict=True
        )
    ]
    terms.append(("intercept", model.intercept))
    return LogisticFit(
        [(term, coef, math.exp(coef)) for term, coef in terms], converged
    )
