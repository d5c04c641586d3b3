"""Nightly pipeline that turns API responses into raw partitions, daily trips, planned trips and the trip history."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from railtally.errors import RailtallyError
from railtally.jobs import daily_trips, history, landing, planned_trips
from railtally.operators.days import days_before
from railtally.operators.history import with_day_file_name
from railtally.sources.store import Store
from railtally.sources.tables import read_json_bodies, read_register

log = logging.getLogger(__name__)

STEPS = ("fetch", "fetch_planned", "process", "transform_planned", "combine")


class StepResult(NamedTuple):
    step_no: int
    step_name: str
    as_of: date
    status: Literal["ok", "failed", "skipped", "not_run"]
    rows_written: int | None


def is_aborted(results: Sequence[StepResult]) -> bool:
    """Return whether any step failed other than 'combine', which has no downstream steps and reruns the next night."""
    return any(
        result.status == "failed" and result.step_name != "combine"
        for result in results
    )


def run_nightly(
    data_dir: str,
    store: Store,
    as_of: date,
    steps: Collection[str] = STEPS,
    process_days: Sequence[date] | Literal["all"] | None = None,
    incremental: bool = False,
    traffic_field: str = "Text",
    fall_back: bool = False,
) -> list[StepResult]:
    """Run the selected steps in order, each reading the output of earlier steps. A step fails if it writes no rows.

    `data_dir` contains the API responses and the station register. `process_days` overrides the days that 'process'
    builds (default: the two before `as_of`). With `incremental`, 'combine' merges only those days into the
    history. This keeps its cost constant as the history grows, but does not delete trips removed by a refetch.

    'transform_planned' takes traffic type labels from `traffic_field`. It reads only tomorrow's snapshot, unless
    `fall_back` is set, in which case missing departures or arrivals come from the most recently saved snapshot.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(f"Unknown steps: {', '.join(sorted(unknown))}")
    spark = store.spark
    days = None if process_days == "all" else process_days or days_before(as_of)

    def fetch() -> int:
        summaries = landing.land_feed(
            read_json_bodies(spark, data_dir, "feed_responses"), store, as_of
        )
        return sum(summary.rows for summary in summaries)

    def fetch_planned() -> int:
        return landing.land_snapshots(
            read_json_bodies(spark, data_dir, "planned_documents"), store, as_of
        ).count()

    def process() -> int:
        summaries = daily_trips.build_days(
            store.raw_days.read(days), read_register(spark, data_dir), store, days
        )
        return daily_trips.publish_day_files(
            [summary.ingest_date for summary in summaries if summary.trips], store
        )

    def transform_planned() -> int:
        tomorrow = as_of + timedelta(days=1)
        records = (
            planned_trips.read_landed_records(store, tomorrow)
            if fall_back
            else store.snapshots.read([tomorrow])
        )
        planned_trips.curate_records(
            records, read_register(spark, data_dir), store, traffic_field
        )
        return store.planned_trips.read([tomorrow]).count()

    def combine() -> int:
        if not incremental:
            return history.consolidate(store).rows_after
        dates = history.merge_day_files(
            with_day_file_name(store.daily_trips.read(days)), store
        )
        return store.history.read(dates).count()

    results = []
    actions = zip(
        STEPS, (fetch, fetch_planned, process, transform_planned, combine), strict=True
    )
    for step_no, (name, action) in enumerate(actions, start=1):
        status = "not_run" if name in steps else "skipped"
        row_count = None
        if name in steps and not is_aborted(results):
            try:
                row_count = action()
            except (RailtallyError, PySparkException, Py4JJavaError) as error:
                log.error("Step %s: %s", name, error)
                row_count = 0
            status = "ok" if row_count else "failed"
        log.log(
            logging.WARNING if status == "failed" else logging.INFO,
            "Step %s: %s, rows: %s",
            name,
            status,
            row_count,
        )
        results.append(StepResult(step_no, name, as_of, status, row_count))
    return results
