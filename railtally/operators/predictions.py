"""Summarize and rank the delay predictions of each scoring run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.measures import flag
from railtally.operators.backtest import MATCH_KEY, select_outcomes
from railtally.operators.ranking import top_per_group
from railtally.runtime import broadcast_if_small
from railtally.schemas import PLANNED_TRIP_KEY

TOP_RISKS_LIMIT = 15

_TRIP_DETAIL_COLUMNS = [
    "advertised_train_ident",
    "start_planned",
    "departure_station",
    "arrival_station",
    "operator",
    "train_owner",
]


def high_risk(predictions: DataFrame) -> DataFrame:
    """Return the trips predicted to be late."""
    return predictions.filter(F.col("predicted_delay") == 1)


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Compute the count and percentage of trips predicted late and on time per run."""
    total_count = F.count("*")
    late_count = F.count_if(F.col("predicted_delay") == 1)
    return predictions.groupBy("run_id").agg(
        total_count.alias("predictions"),
        late_count.alias("predicted_late"),
        (total_count - late_count).alias("predicted_on_time"),
        (100 * late_count / total_count).alias("percent_late"),
        (100 * (total_count - late_count) / total_count).alias("percent_on_time"),
    )


def summarize_high_risk(predictions: DataFrame) -> DataFrame:
    """Summarize high-risk trips per run: mean and max probability, and counts above 80%, 90% and the mean."""
    high_risk_trips = high_risk(predictions)
    probability = F.col("delay_probability")
    # Average as decimal: floating-point sums are order-dependent, so a score equal to the mean could compare above it.
    mean = F.avg(probability.cast("decimal(28,20)")).cast("double")
    run_means = high_risk_trips.groupBy("run_id").agg(
        F.least(F.greatest(mean, F.min(probability)), F.max(probability)).alias(
            "run_mean"
        )
    )
    return (
        high_risk_trips.join(broadcast_if_small(run_means), "run_id")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("high_risk_trips"),
            F.max("run_mean").alias("mean_probability"),
            F.max(probability).alias("max_probability"),
            F.count_if(probability > 0.8).alias("above_80"),
            F.count_if(probability > 0.9).alias("above_90"),
            F.count_if(probability > F.col("run_mean")).alias("above_mean"),
        )
    )


def _rank_by_risk(predictions: DataFrame, limit: int, *tiebreakers: str) -> DataFrame:
    order_by = [
        F.desc("delay_probability"),
        *map(F.asc_nulls_last, [*_TRIP_DETAIL_COLUMNS, "distance_km", *tiebreakers]),
    ]
    return top_per_group(
        high_risk(predictions), ["run_id"], order_by, limit, "risk_rank"
    )


def top_risks(predictions: DataFrame, limit: int = TOP_RISKS_LIMIT) -> DataFrame:
    """Return each run's highest-risk trips, with values rounded for display."""
    return _rank_by_risk(predictions, limit).select(
        "run_id",
        "risk_rank",
        *_TRIP_DETAIL_COLUMNS,
        F.bround("distance_km").alias("distance_km"),
        F.bround(100 * F.col("delay_probability"), 1).alias("risk_percent"),
    )


def review_predictions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each prediction with its top-risk rank, its run's high-risk statistics and its actual outcomes.

    Ranks and statistics are computed before joining to outcomes, so each prediction counts once.
    Predictions without a matching outcome are kept.
    """
    trip_key = F.struct("run_id", *PLANNED_TRIP_KEY).alias("trip")
    ranks = _rank_by_risk(predictions, TOP_RISKS_LIMIT, *PLANNED_TRIP_KEY).select(
        trip_key, "risk_rank"
    )
    high_risk_stats = summarize_high_risk(predictions)
    label = F.col("label")
    return (
        predictions.select("*", trip_key)
        .join(broadcast_if_small(ranks), "trip", "left")
        .join(broadcast_if_small(high_risk_stats), "run_id", "left")
        .fillna(0, ["high_risk_trips", "above_80", "above_90", "above_mean"])
        .join(
            select_outcomes(history, "trip_start_date", "delay_minutes"),
            MATCH_KEY,
            "left",
        )
        .select(
            "run_id",
            *PLANNED_TRIP_KEY,
            "start_planned",
            "delay_probability",
            "predicted_delay",
            "risk_rank",
            *high_risk_stats.drop("run_id").columns,
            "trip_start_date",
            "delay_minutes",
            label.alias("is_delayed_actual"),
            F.when(label.isNotNull(), flag(label == F.col("predicted_delay"))).alias(
                "is_correct"
            ),
        )
    )
