"""Grid search for class-weighted gradient-boosted trees, scored by cross-validated F1 on the late class."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.measures import confusion_counts, classification_metrics, flag
from railtally.functions.reshape import explode_structs, build_struct
from railtally.models.classifiers import BoostingParams, fit_boosting
from railtally.models.dataset import Dataset
from railtally.models.joint_boosting import cross_validate_jointly
from railtally.models.splits import NUM_FOLDS
from railtally.runtime import run_in_parallel

# Each Spark ML fit converts and caches its own copy of the data, so concurrent fits only scale to this many trips.
MAX_TRIPS_FITTED_APART = 500_000


class ParamGrid(NamedTuple):
    """The values to search for each hyperparameter. The defaults produce 108 candidates."""

    rounds: Sequence[int] = (150, 200, 225)
    max_depth: Sequence[int] = (7, 9, 10)
    learning_rate: Sequence[float] = (0.05, 0.1)
    column_share: Sequence[float] = (0.6, 0.7)
    positive_weight: Sequence[float] = (3.5, 4.0, 4.5)


FULL_GRID = ParamGrid()
# A small grid for routine retraining that runs in seconds rather than hours.
QUICK_GRID = ParamGrid(
    rounds=(5, 10),
    max_depth=(2, 4),
    learning_rate=(0.5,),
    column_share=(0.7,),
    positive_weight=(2.5, 4.0),
)


class Trial(NamedTuple):
    settings: BoostingParams
    mean_f1: float


def f1_by_num_trees(
    model: GBTClassificationModel, validation_df: DataFrame, tree_counts: Sequence[int]
) -> dict[int, float]:
    """Compute the F1 of the model's first n trees for each n in `tree_counts`, in a single pass."""
    trees, weights = model.trees, model.treeWeights
    tail_indices = range(min(tree_counts), len(trees))
    scored_df = model.transform(validation_df)
    for index in tail_indices:
        scored_df = trees[index].setPredictionCol(f"tree_{index}").transform(scored_df)
    tree_scores = F.array(
        *[F.col(f"tree_{index}") * weights[index] for index in tail_indices]
    ).cast("array<double>")
    scored_df = scored_df.select(
        "label",
        vector_to_array(F.col("rawPrediction"))[1].alias("margin"),
        tree_scores.alias("votes"),
    )

    def predict_truncated(num_trees: int) -> Column:
        excluded_scores = F.slice(
            "votes", num_trees - tail_indices.start + 1, len(tail_indices)
        )
        margin = F.aggregate(excluded_scores, F.col("margin"), lambda acc, x: acc - x)
        return build_struct(length=num_trees, predicted_delay=flag(margin > 0))

    counts_df = (
        scored_df.select("label", explode_structs(map(predict_truncated, tree_counts)))
        .groupBy("length")
        .agg(*confusion_counts())
    )
    f1_scores = {
        row.length: row.f1
        for row in counts_df.withColumns(classification_metrics("f1")).collect()
    }
    return {num_trees: f1_scores.get(num_trees, 0.0) for num_trees in tree_counts}


def search_grid(
    dataset: Dataset, grid: ParamGrid = FULL_GRID, width: int = 8
) -> list[Trial]:
    """Return every candidate with its mean F1 across folds, best first. Ties go to smaller hyperparameter values.

    A boosted model can be truncated to fewer trees, so candidates that differ only in `rounds` share one fit:
    the full grid needs 180 fits instead of 540. Up to `width` fits run concurrently on the same cores. Together
    they use twice as many tasks as a single fit, because cores would otherwise idle between passes. On large
    datasets the fits are trained jointly instead, sharing each pass and one binned copy of the data.
    """
    df = dataset.rows.coalesce(
        math.ceil(2 * dataset.rows.rdd.getNumPartitions() / width)
    )
    tree_counts = sorted(set(grid.rounds))
    max_rounds_params = [
        BoostingParams(tree_counts[-1], *other_params)
        for other_params in dict.fromkeys(product(*grid[1:]))
    ]

    def fit_and_evaluate(fit: tuple[BoostingParams, int]) -> dict[int, float]:
        params, fold = fit
        # Test trips have a null fold, so both filters exclude them.
        model = fit_boosting(df.filter(F.col("fold") != fold), dataset.seed, params)
        return f1_by_num_trees(model, df.filter(F.col("fold") == fold), tree_counts)

    fits = list(product(max_rounds_params, range(NUM_FOLDS)))
    if dataset.training.count() > MAX_TRIPS_FITTED_APART:
        cv_results = cross_validate_jointly(
            dataset.training, fits, tree_counts, dataset.seed
        )
    else:
        cv_results = run_in_parallel(
            dataset.rows.sparkSession, fit_and_evaluate, fits, width
        )
    scores = defaultdict(list)
    for (params, _), fit_scores in zip(fits, cv_results, strict=True):
        for num_trees, f1 in fit_scores.items():
            scores[params._replace(rounds=num_trees)].append(f1)
    trials = [
        Trial(params, fmean(fold_scores)) for params, fold_scores in scores.items()
    ]
    return sorted(trials, key=lambda trial: (-trial.mean_f1, trial.settings))
