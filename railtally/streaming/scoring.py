"""Streaming inference on planned trips as their snapshots arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railtally.models.bundle import DelayModel
from railtally.operators.predictions import high_risk
from railtally.runtime import cached
from railtally.sources.store import Store
from railtally.streaming.batches import start_stream


def score_planned(
    planned_trips: DataFrame,
    register: DataFrame,
    model_path: str,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Write a prediction for each trip and an alert for each predicted delay. The model is loaded once at startup.

    Both tables are partitioned by batch, so a replayed batch overwrites its alerts instead of duplicating them.
    """
    model = DelayModel.load(store.spark, model_path)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            model.score_planned(batch, register).withColumn("batch_id", F.lit(batch_id))
        ) as scored:
            store.live_predictions.replace(scored)
            store.alerts.replace(high_risk(scored))

    return start_stream(planned_trips, store, "planned_scoring", score_batch, every)
