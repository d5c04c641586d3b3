"""Read-only evaluation of stored scoring runs and the current model. No model is trained."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.errors import MissingInputError
from railtally.jobs.training import compute_test_metrics, compute_test_roc_curve
from railtally.models.bundle import DelayModel
from railtally.models.features import prepare_history_inputs
from railtally.models.record import TrainingRecord
from railtally.models.splits import is_training, with_split
from railtally.operators.backtest import backtest_runs
from railtally.operators.predictions import prediction_summary, review_predictions
from railtally.runtime import checkpoint, create_local_dataframe
from railtally.schemas import DOUBLE, STRING, struct
from railtally.sources.store import Store

_EVALUATION_SCHEMA = struct(section=STRING, name=STRING, threshold=DOUBLE, value=DOUBLE)


class RunReview(NamedTuple):
    """`trips` holds each prediction with its rank, run-level high-risk stats and outcome; `runs` holds run totals."""

    trips: DataFrame
    runs: DataFrame


def review_runs(store: Store, run_id: str | None = None) -> RunReview:
    """Compare one or all exported scoring runs with the stored history, including runs that have no outcomes yet."""
    if run_id is not None and not store.predictions.holds(run_id):
        raise MissingInputError(
            f"There is no scoring run {run_id} in {store.predictions.path}"
        )
    predictions = store.predictions.read(None if run_id is None else [run_id])
    history = store.history.read()
    runs = prediction_summary(predictions).join(
        backtest_runs(predictions, history).drop("predictions"), "run_id"
    )
    return RunReview(review_predictions(predictions, history), runs)


def evaluate_model(history: DataFrame, model_path: str) -> DataFrame:
    """Evaluate a saved model and return rows of (section, name, threshold, value).

    The 'setting' section holds the best hyperparameters and 'importance' the feature importances. 'metric' and 'roc'
    are computed on the test split of `history`. The split is determined by the trip key and the saved seed, so
    training trips never leak into the test set, even if the history has grown since training.
    """
    spark = history.sparkSession
    model = DelayModel.load(spark, model_path)
    record = TrainingRecord.load(spark, model_path, model)
    test_trips = with_split(
        prepare_history_inputs(history), record.seed, record.test_share
    ).filter(~is_training())
    scores = checkpoint(
        model.score(test_trips).select(
            "split", "label", "delay_probability", "predicted_delay"
        )
    )

    def unpivot_metrics(section: str, metrics: DataFrame) -> DataFrame:
        double_metrics = metrics.select(
            *[F.col(column).cast("double") for column in metrics.columns]
        )
        return double_metrics.unpivot("threshold", None, "name", "value").withColumn(
            "section", F.lit(section)
        )

    best_trial = record.trials[0]
    metadata = [
        ("setting", *pair)
        for pair in [
            *best_trial.settings._asdict().items(),
            ("mean_f1", best_trial.mean_f1),
        ]
    ]
    metadata += [("importance", *pair) for pair in model.importances()]
    sections = [
        create_local_dataframe(
            spark,
            [(section, name, None, float(value)) for section, name, value in metadata],
            _EVALUATION_SCHEMA,
        ),
        unpivot_metrics(
            "metric", compute_test_metrics(scores).withColumn("threshold", F.lit(None))
        ),
        unpivot_metrics(
            "roc", compute_test_roc_curve(scores).select("threshold", "tpr", "fpr")
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
