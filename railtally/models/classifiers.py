"""The four delay classifiers. Each is fitted on a DataFrame with `features` and `label` columns."""

from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.errors import EmptyResultError
from railtally.functions.measures import ALERT_PROBABILITY_THRESHOLD, flag
from railtally.models.forest import SpreadForest
from railtally.models.splits import SEED
from railtally.models.trees import TreeParams

LOGISTIC_MAX_ITERATIONS = 500

# The maximum tree depth that Spark supports.
UNLIMITED_DEPTH = 30

# Spark ML holds the whole forest in one process, which is safe only if the worst-case leaf count is within this limit.
MAX_IN_MEMORY_LEAVES = 500_000


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters. `column_share` is the fraction of features considered at each split."""

    rounds: int
    max_depth: int
    learning_rate: float
    column_share: float = 1.0
    positive_weight: float = 1.0


UNWEIGHTED_BOOSTING = BoostingParams(rounds=100, max_depth=3, learning_rate=0.1)
WEIGHTED_BOOSTING = BoostingParams(
    rounds=100, max_depth=6, learning_rate=0.3, positive_weight=4.5
)


def _count_labels(training: DataFrame) -> tuple[int, int]:
    """Return the counts of on-time and delayed trips."""
    num_on_time, num_delayed = training.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    if not num_on_time + num_delayed:
        raise EmptyResultError("There are no trips to train on.")
    return num_on_time, num_delayed


def _with_class_weights(
    training: DataFrame, negative_weight: float, positive_weight: float
) -> DataFrame:
    return training.withColumn(
        "weight",
        F.when(F.col("label") == 1, float(positive_weight)).otherwise(
            float(negative_weight)
        ),
    )


def fit_logistic(training: DataFrame, seed: int = SEED) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression.

    Minimizes the total log loss plus half the sum of squared coefficients. The optimum does not depend on `seed`.
    """
    reg_param = 1 / sum(_count_labels(training))
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=LOGISTIC_MAX_ITERATIONS,
        tol=1e-9,
    )
    return estimator.fit(training)


def fit_forest(
    training: DataFrame,
    seed: int = SEED,
    trees: int = 100,
    max_depth: int = UNLIMITED_DEPTH,
    min_leaf_trips: int = 1,
) -> RandomForestClassificationModel | SpreadForest:
    """Fit a random forest with balanced class weights.

    By default trees grow until their leaves are pure, so model size scales with the training data. Lower `max_depth`
    or raise `min_leaf_trips` to limit it. A forest that might not fit in one process is trained and stored as a
    distributed `SpreadForest`.
    """
    counts = _count_labels(training)
    weights = tuple(sum(counts) / (2 * max(count, 1)) for count in counts)
    if trees * min(sum(counts) / min_leaf_trips, 2**max_depth) > MAX_IN_MEMORY_LEAVES:
        return SpreadForest.fit(
            training, seed, trees, TreeParams(weights, max_depth, min_leaf_trips)
        )
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_trips,
        # Without cached node IDs, Spark ML broadcasts another copy of the forest for every level.
        cacheNodeIds=True,
        weightCol="weight",
        seed=seed,
    )
    return estimator.fit(_with_class_weights(training, *weights))


def fit_boosting(
    training: DataFrame,
    seed: int = SEED,
    settings: BoostingParams = WEIGHTED_BOOSTING,
    min_leaf_trips: int = 1,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees, weighting delayed trips by `settings.positive_weight`."""
    if training.isEmpty():
        raise EmptyResultError("There are no trips to train on.")
    estimator = GBTClassifier(
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.column_share)),
        minInstancesPerNode=min_leaf_trips,
        weightCol="weight",
        seed=seed,
    )
    return estimator.fit(_with_class_weights(training, 1, settings.positive_weight))


CLASSIFIERS = {
    "logistic": fit_logistic,
    "random_forest": fit_forest,
    "gradient_boosting": partial(fit_boosting, settings=UNWEIGHTED_BOOSTING),
    "weighted_boosting": partial(fit_boosting, settings=WEIGHTED_BOOSTING),
}


def predict(classifier: Model | SpreadForest, df: DataFrame) -> DataFrame:
    """Score each row, replacing `features` with `delay_probability` and `predicted_delay`."""
    probability = vector_to_array(F.col("probability"))[1].alias("delay_probability")
    scored = classifier.transform(df).select(
        *[name for name in df.columns if name != "features"], probability
    )
    return scored.withColumn(
        "predicted_delay",
        flag(F.col("delay_probability") > ALERT_PROBABILITY_THRESHOLD),
    )
