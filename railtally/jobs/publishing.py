"""Publish the output tables: the punctuality report and the scoring run exports."""

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from railtally import schemas
from railtally.models.bundle import DelayModel
from railtally.operators.conform import add_missing_columns
from railtally.operators.predictions import high_risk, prediction_summary
from railtally.operators.punctuality import punctuality_report, drop_canceled
from railtally.runtime import cached
from railtally.sources.store import Store

log = logging.getLogger(__name__)

RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M"


def refresh_report(
    history: DataFrame, store: Store, exclude_canceled: bool = False
) -> DataFrame:
    """Overwrite the stored punctuality report and return it."""
    report = punctuality_report(drop_canceled(history) if exclude_canceled else history)
    report.write.parquet(store.report_path, "overwrite")
    return store.spark.read.schema(report.schema).parquet(store.report_path)


def export_runs(predictions: DataFrame, store: Store) -> list[Row]:
    """Overwrite each run's full export and both high-risk exports, and return one summary row per run."""
    predictions = add_missing_columns(predictions, schemas.SCORED_TRIPS)
    run_summaries = prediction_summary(predictions).collect()
    store.predictions.replace(predictions)
    for export in (store.high_risk, store.high_risk_csv):
        if any(run.predicted_late for run in run_summaries):
            export.replace(high_risk(predictions))
        export.replace_with_nothing(
            run.run_id for run in run_summaries if not run.predicted_late
        )
    for run in run_summaries:
        log.info(
            "Run %s: %d trips predicted late, %d on time",
            run.run_id,
            run.predicted_late,
            run.predicted_on_time,
        )
    return run_summaries


def score_and_export(
    planned: DataFrame,
    register: DataFrame,
    model_path: str,
    store: Store,
    run_time: datetime,
    all_snapshots: bool = False,
) -> DataFrame:
    """Score the latest snapshot (or all snapshots) with a saved model and return the exported predictions."""
    model = DelayModel.load(store.spark, model_path)
    if not all_snapshots:
        planned = planned.filter(
            F.col("snapshot_date") == planned.agg(F.max("snapshot_date")).first()[0]
        )
    run_id = run_time.strftime(RUN_TIMESTAMP_FORMAT)
    with cached(
        model.score_planned(planned, register).withColumn("run_id", F.lit(run_id))
    ) as predictions:
        export_runs(predictions, store)
    return store.predictions.read([run_id])


def backfill_snapshot_scores(
    planned: DataFrame,
    register: DataFrame,
    model_path: str,
    store: Store,
    time_of_day: time = time(21),
) -> list[Row]:
    """Backfill one scoring run per snapshot, timestamped at `time_of_day` on the day before the snapshot date."""
    run_date = F.translate(F.date_sub("snapshot_date", 1).cast("string"), "-", "")
    scored = DelayModel.load(store.spark, model_path).score_planned(planned, register)
    with cached(
        scored.withColumn("run_id", F.concat(run_date, F.lit(f"_{time_of_day:%H%M}")))
    ) as predictions:
        return export_runs(predictions, store)
