"""Streams that maintain live metrics: hourly traffic, daily punctuality and prediction accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railtally.functions.measures import confusion_counts, classification_metrics
from railtally.operators import announcements, backtest, trips
from railtally.operators.backtest import MATCH_KEY
from railtally.operators.punctuality import punctuality_by
from railtally.runtime import cached, create_local_dataframe
from railtally.schemas import DAILY_TRIP_KEY
from railtally.sources.store import Store
from railtally.streaming.batches import (
    log_batch_and_read_prior_rows,
    log_batch,
    update_running_sums,
    start_stream,
)

TRAFFIC_COLUMNS = (
    "activity_id",
    "activity_type",
    "advertised_time_at_location",
    "canceled",
)


def count_hourly_traffic(
    stream: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count distinct events per advertised hour, handling duplicate and arbitrarily late announcements."""
    name = "hourly_traffic"
    event_date = F.col("hour_start").cast("date")

    def update_traffic(batch: DataFrame, batch_id: int) -> None:
        with cached(announcements.dedup_events(batch)) as events:
            prior_events = log_batch_and_read_prior_rows(
                events, batch_id, store, name, "activity_id", "advertised"
            )
            deltas = announcements.compute_traffic_increments(
                events, prior_events
            ).withColumn("event_date", event_date)
            store.hourly_traffic.replace(
                update_running_sums(
                    deltas, batch_id, store, name, ["event_date", "hour_start"]
                )
            )

    return start_stream(
        stream.select(*TRAFFIC_COLUMNS), store, name, update_traffic, every
    )


def track_daily_punctuality(
    stream: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain punctuality metrics per date. Only each batch's candidate endpoints are logged, not its events."""
    name = "daily_punctuality"

    def update_punctuality(batch: DataFrame, batch_id: int) -> None:
        endpoints = trips.find_trip_endpoints(batch).dropna(subset=DAILY_TRIP_KEY)
        dates, logged = log_batch(endpoints, batch_id, store, name, "trip_start_date")
        metrics = punctuality_by(
            trips.to_timed_trips(trips.merge_endpoints(logged)), "trip_start_date"
        ).collect()
        table = store.daily_punctuality
        table.replace(
            create_local_dataframe(store.spark, metrics, table.schema), regroup=False
        )
        # A new final arrival with no actual time retracts its trip, which can leave the date with no trips.
        table.replace_with_nothing(
            set(dates) - {row.trip_start_date for row in metrics}
        )

    return start_stream(
        stream.select(*trips.BASE_COLUMNS), store, name, update_punctuality, every
    )


def monitor_predictions(
    predictions: DataFrame, history: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Join predictions to trips, whichever arrives first, and maintain confusion matrix counts per trip date.

    Each pair is written only under the batch in which its second side arrives. Pairs with identical predictions
    that are matched in the same batch collapse into one row, with their count in `weight`.
    """
    name = "prediction_monitor"
    is_trip = F.col("label").isNotNull()

    def join_outcomes(prediction_rows: DataFrame, outcome_rows: DataFrame) -> DataFrame:
        # Pre-aggregate duplicate predictions so that any number of them joins as a single row.
        weighted = backtest.collapse_to_weighted_rows(
            prediction_rows.filter(~is_trip), "run_id", "predicted_delay"
        )
        return weighted.join(
            outcome_rows.filter(is_trip).select(*MATCH_KEY, "trip_start_date", "label"),
            MATCH_KEY,
        )

    def update_accuracy(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            prior_rows = log_batch_and_read_prior_rows(
                batch, batch_id, store, name, *MATCH_KEY
            )
            new_pairs = join_outcomes(batch, batch.union(prior_rows)).union(
                join_outcomes(prior_rows, batch)
            )
            with cached(new_pairs.withColumn("batch_id", F.lit(batch_id))) as pairs:
                store.matched_pairs.replace(pairs)
                measures = F.sum("weight").alias("matched_trips"), *confusion_counts(
                    weight="weight"
                )
                deltas = pairs.groupBy("trip_start_date").agg(*measures)
                counts = update_running_sums(
                    deltas, batch_id, store, name, ["trip_start_date"]
                )
        store.prediction_accuracy.replace(
            counts.withColumns(classification_metrics("precision", "recall"))
        )

    combined_stream = predictions.select(
        *MATCH_KEY, "run_id", "predicted_delay"
    ).unionByName(
        backtest.select_outcomes(history, "trip_start_date"), allowMissingColumns=True
    )
    return start_stream(
        combined_stream.dropna(subset=MATCH_KEY), store, name, update_accuracy, every
    )
