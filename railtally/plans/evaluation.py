"""Queries that summarize stored predictions and evaluate them against actual outcomes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.jobs import publishing
from railtally.operators import backtest, curves, predictions
from railtally.operators.skew import salted_join_with_duplicates
from railtally.sources.store import Store
from railtally.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _read_predictions_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_predictions(spark, data_dir), read_table(
        spark, data_dir, "trip_history"
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run and return the union of the three outputs: all trips, high-risk Parquet and high-risk CSV."""
    store = Store.scratch(spark)
    publishing.export_runs(_read_predictions(spark, data_dir), store)
    exports = {
        "all": store.predictions,
        "highrisk": store.high_risk,
        "highrisk_csv": store.high_risk_csv,
    }
    tagged_exports = [
        table.read().select(
            F.lit(name).alias("export_name"), *schemas.PREDICTIONS.names
        )
        for name, table in exports.items()
    ]
    return reduce(DataFrame.unionByName, tagged_exports)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips predicted late and on time per run."""
    return predictions.prediction_summary(_read_predictions(spark, data_dir))


def high_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction confidence for each run's high-risk trips."""
    return predictions.summarize_high_risk(_read_predictions(spark, data_dir))


def top_risk_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 trips with the highest delay probability in each run."""
    return predictions.top_risks(_read_predictions(spark, data_dir))


def match_predictions_to_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its actual trip and flag whether it was correct."""
    return backtest.match_predictions(*_read_predictions_and_history(spark, data_dir))


def backtest_predictions(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Report true positives, false negatives and false positives for the given run, or for every run."""
    return backtest.backtest_runs(
        *_read_predictions_and_history(spark, data_dir), run_id
    )


def backtest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down backtest results by operator, destination county and traffic type for error analysis."""
    return backtest.backtest_segments(*_read_predictions_and_history(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC over all predictions that have an outcome."""
    return curves.roc_curve(
        backtest.join_scores_to_outcomes(
            *_read_predictions_and_history(spark, data_dir)
        )
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per operator without ranking the scores."""
    past_predictions, history = _read_predictions_and_history(spark, data_dir)
    scores = past_predictions.select(*backtest.MATCH_KEY, "delay_probability")
    labeled_scores = salted_join_with_duplicates(
        scores, backtest.select_outcomes(history, "operator"), backtest.MATCH_KEY
    )
    return curves.estimated_roc_auc(labeled_scores, ["operator"])


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for alert thresholds in 1% steps, and flag the best threshold."""
    return curves.threshold_sweep(
        backtest.join_scores_to_outcomes(
            *_read_predictions_and_history(spark, data_dir)
        )
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed delay rate in ten probability bins."""
    return curves.calibration_curve(
        backtest.join_scores_to_outcomes(
            *_read_predictions_and_history(spark, data_dir)
        )
    )
