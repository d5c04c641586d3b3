"""Backtest predictions against actual trip outcomes.

Predictions are joined to trips on train number and advertised departure. Both sides may contain duplicate keys,
and every matching pair is counted. Null join keys never match and are dropped before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.measures import (
    confusion_counts,
    classification_metrics,
    flag,
    delay_label,
)
from railtally.functions.reshape import explode_structs, build_struct, unpivot_values
from railtally.operators.conform import require_columns
from railtally.operators.curves import classification_report
from railtally.operators.ranking import keep_last
from railtally.operators.skew import salted_join_with_duplicates

MATCH_KEY = ["advertised_train_ident", "start_planned"]


def select_outcomes(history: DataFrame, *columns: str) -> DataFrame:
    """Select the prediction join key, the actual `label` and the given columns from the trip history."""
    require_columns(
        history,
        ["advertised_train_ident", "departure_advertised", "delay_minutes"],
        "the trip history",
    )
    return history.select(
        "advertised_train_ident",
        F.col("departure_advertised").alias("start_planned"),
        delay_label(F.col("delay_minutes")).alias("label"),
        *columns,
    )


def collapse_to_weighted_rows(predictions: DataFrame, *columns: str) -> DataFrame:
    """Group predictions by the join key and the given columns, with the row count as `weight`."""
    require_columns(predictions, MATCH_KEY, "the predictions")
    return predictions.groupBy(*MATCH_KEY, *columns).agg(F.count("*").alias("weight"))


def join_scores_to_outcomes(
    predictions: DataFrame, history: DataFrame, trip_columns: Sequence[str] = ()
) -> DataFrame:
    """Return matches with `delay_probability`, `label` and `weight`, pre-aggregating duplicate predictions."""
    return collapse_to_weighted_rows(predictions, "delay_probability").join(
        select_outcomes(history, *trip_columns), MATCH_KEY
    )


def match_predictions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per matched pair with the full prediction, the actual outcome and an `is_correct` flag."""
    require_columns(predictions, MATCH_KEY, "the predictions")
    renames = {
        name: f"actual_{name}"
        for name in ("operator", "train_owner", "departure_station", "arrival_station")
    }
    trip_columns = [
        "trip_typeoftraffic",
        "end_station_county",
        "delay_minutes",
        "is_delayed",
    ]
    outcomes_df = select_outcomes(history, *renames, *trip_columns).withColumnsRenamed(
        renames
    )
    return salted_join_with_duplicates(predictions, outcomes_df, MATCH_KEY).select(
        *predictions.columns,
        *renames.values(),
        *trip_columns,
        F.col("label").alias("is_delayed_actual"),
        flag(F.col("label") == F.col("predicted_delay")).alias("is_correct"),
    )


def backtest_runs(
    predictions: DataFrame, history: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Compute confusion counts and metrics for one run or for every run. Runs without matches report zeros."""
    if run_id is not None:
        predictions = predictions.filter(F.col("run_id") == run_id)
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    return (
        collapse_to_weighted_rows(predictions, "run_id", "predicted_delay")
        .join(select_outcomes(history), MATCH_KEY)
        .groupBy("run_id")
        .agg(*confusion_counts(weight="weight"))
        .join(
            predictions.groupBy("run_id").agg(F.count("*").alias("predictions")),
            "run_id",
            "right",
        )
        .fillna(0)
        .select(
            "run_id",
            "predictions",
            (tn + fp + fn + tp).alias("matched_trips"),
            tn,
            fp,
            fn,
            tp,
        )
        .withColumns({"actual_delays": tp + fn, "predicted_delays": tp + fp})
        .withColumns(classification_metrics("accuracy", "precision", "recall", "f1"))
        .withColumn("percent_found", 100 * F.col("recall"))
    )


def backtest_segments(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute metrics by operator, destination county and traffic type, using only each trip's latest run."""
    require_columns(predictions, MATCH_KEY, "the predictions")
    run_counts_df = predictions.groupBy(*MATCH_KEY, "run_id").agg(
        F.count_if(F.col("predicted_delay") == 0).alias("on_time"),
        F.count_if(F.col("predicted_delay") == 1).alias("late"),
    )
    segments = {
        "operator": "operator",
        "county": "end_station_county",
        "traffic_type": "trip_typeoftraffic",
    }
    class_counts = [
        build_struct(predicted_delay=0, weight=F.col("on_time")),
        build_struct(predicted_delay=1, weight=F.col("late")),
    ]
    return (
        keep_last(run_counts_df, MATCH_KEY, ["run_id"])
        .join(select_outcomes(history, *segments.values()), MATCH_KEY)
        .select("*", explode_structs(class_counts))
        .select(
            "*",
            unpivot_values(
                {name: F.col(column) for name, column in segments.items()},
                "dimension",
                "group_value",
            ),
        )
        .groupBy("dimension", "group_value")
        .agg(F.sum("weight").alias("matched_trips"), *confusion_counts(weight="weight"))
        .withColumns(classification_metrics("precision", "recall", "f1"))
    )


def backtest_snapshots(scored_df: DataFrame, history: DataFrame) -> DataFrame:
    """Evaluate the scored trips of each timetable snapshot against their actual outcomes."""
    matched_df = collapse_to_weighted_rows(
        scored_df, "snapshot_date", "predicted_delay", "delay_probability"
    ).join(select_outcomes(history), MATCH_KEY)
    count_cols = ["tn", "fp", "fn", "tp"]
    metric_cols = ["precision", "recall", "f1"]
    return (
        scored_df.groupBy("snapshot_date")
        .agg(F.count("*").alias("scored_trips"))
        .join(
            classification_report(matched_df, ["snapshot_date"]),
            "snapshot_date",
            "left",
        )
        .fillna(0, count_cols + metric_cols)
        .withColumns(
            {
                "matched_trips": sum(map(F.col, count_cols)),
                "actual_delays": F.col("tp") + F.col("fn"),
            }
        )
        .select(
            "snapshot_date",
            "scored_trips",
            "matched_trips",
            "actual_delays",
            *count_cols,
            *metric_cols,
            "roc_auc",
        )
    )
