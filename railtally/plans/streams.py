"""Queries that replay stored tables as a stream and return the sink table once all input is processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.jobs import training
from railtally.models.tuning import QUICK_GRID, ParamGrid
from railtally.operators.deliveries import summarize_fetches
from railtally.operators.trips import BASE_COLUMNS
from railtally.sources.store import Store
from railtally.sources.tables import read_register, read_table
from railtally.streaming import ingest, monitoring, scoring
from railtally.streaming.batches import replay_as_stream


def _replay_input_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay an input table as a file stream. Pass `columns` to copy only the columns the stream reads."""
    return replay_as_stream(
        read_table(spark, data_dir, name).select(*columns), schemas.INPUT_TABLES[name]
    )


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into the raw table and summarize it per day and kind."""
    store = Store.scratch(spark)
    ingest.land_feed(
        _replay_input_table(spark, data_dir, "feed_responses"), store
    ).awaitTermination()
    return summarize_fetches(store.raw_days.read())


def stream_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the initial deliveries and refetches, and return the resulting daily trips."""
    store = Store.scratch(spark)
    initial, refetches = (
        read_table(spark, data_dir, name)
        for name in ("announcements", "announcement_refetches")
    )
    deliveries = initial.unionByName(refetches, allowMissingColumns=True).select(
        *ingest.TRIP_REFRESH_COLUMNS
    )
    delivery_stream = replay_as_stream(deliveries, schemas.DELIVERIES)
    ingest.refresh_trips(
        delivery_stream, read_register(spark, data_dir), store
    ).awaitTermination()
    return store.daily_trips.read()


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the day files, upsert them into an empty history table and return the result."""
    store = Store.scratch(spark)
    ingest.upsert_history(
        _replay_input_table(spark, data_dir, "daily_trips"), store
    ).awaitTermination()
    return store.history.read().drop("merge_action")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all announcements and return distinct event counts per advertised hour."""
    store = Store.scratch(spark)
    announcements = _replay_input_table(
        spark, data_dir, "announcements", monitoring.TRAFFIC_COLUMNS
    )
    monitoring.count_hourly_traffic(announcements, store).awaitTermination()
    return store.hourly_traffic.read().drop("event_date")


def stream_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all announcements and return punctuality per date."""
    store = Store.scratch(spark)
    announcements = _replay_input_table(spark, data_dir, "announcements", BASE_COLUMNS)
    monitoring.track_daily_punctuality(announcements, store).awaitTermination()
    return store.daily_punctuality.read()


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions and outcomes, and return confusion matrix metrics per trip date."""
    store = Store.scratch(spark)
    predictions, history = (
        _replay_input_table(spark, data_dir, name)
        for name in ("past_predictions", "trip_history")
    )
    monitoring.monitor_predictions(predictions, history, store).awaitTermination()
    return store.prediction_accuracy.read()


def stream_score_planned_trips(
    spark: SparkSession, data_dir: str, grid: ParamGrid = QUICK_GRID
) -> DataFrame:
    """Train a model, then score the planned trips as a stream and return the predictions."""
    store = Store.scratch(spark)
    training.tune_and_fit(read_table(spark, data_dir, "trip_history"), grid).model.save(
        store.model_path
    )
    planned = _replay_input_table(spark, data_dir, "planned_trips")
    register = read_register(spark, data_dir)
    scoring.score_planned(planned, register, store.model_path, store).awaitTermination()
    columns = [
        *schemas.PLANNED_TRIP_KEY,
        "start_planned",
        "delay_probability",
        "predicted_delay",
    ]
    return store.live_predictions.read().select(columns)
