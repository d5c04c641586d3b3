"""Keeping the trip history: consolidated whole, merged date by date, or rebuilt from raw days."""

import json
import logging
from contextlib import suppress
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from railtally.errors import EmptyResultError
from railtally.jobs.daily_trips import publish_day_files, write_days
from railtally.operators.days import collect_distinct_dates
from railtally.operators.history import (
    filter_day_file_rows,
    merge_trips,
    dedup_by_completeness,
    with_day_file_name,
)
from railtally.sources import files
from railtally.sources.day_files import read_day_files
from railtally.sources.history import PUBLISH_SORT_COLUMNS
from railtally.sources.loose_files import READ_FAILURE, SPARK_ERRORS
from railtally.sources.store import Store

log = logging.getLogger(__name__)


class ConsolidationResult(NamedTuple):
    rows_before: int
    rows_after: int
    unreadable_files: tuple[str, ...] = ()

    @property
    def removed_share(self) -> float:
        return 1 - self.rows_after / self.rows_before


def _replace_history(day_file_rows: DataFrame, store: Store) -> ConsolidationResult:
    counts_by_date = dict(day_file_rows.groupBy("trip_start_date").count().collect())
    if not counts_by_date:
        raise EmptyResultError(
            "There are no daily trips; the history is left as it was."
        )
    # A trip has at most one row per file, so one range shuffle serves both the deduplication and the sorted write.
    store.history.overwrite(
        dedup_by_completeness(day_file_rows.repartitionByRange(*PUBLISH_SORT_COLUMNS)),
        counts_by_date,
    )
    result = ConsolidationResult(
        sum(counts_by_date.values()), store.history.read().count()
    )
    log.info(
        "Consolidated %d rows into %d trips (%.1f%% removed)",
        *result[:2],
        100 * result.removed_share,
    )
    return result


def consolidate(store: Store) -> ConsolidationResult:
    """Overwrite the history with the most complete row per train and date across the store's day files.

    Corruption is rare, so files are only verified after a read failure. Corrupt files are skipped entirely.
    """

    def run_consolidation(verify: bool) -> ConsolidationResult:
        day_files = read_day_files(store.spark, store.day_files_path, verify)
        return _replace_history(day_files.rows, store)._replace(
            unreadable_files=tuple(day_files.unreadable)
        )

    try:
        return run_consolidation(verify=False)
    except SPARK_ERRORS as error:
        if READ_FAILURE not in str(error):
            raise
    return run_consolidation(verify=True)


def merge_day_files(day_file_rows: DataFrame, store: Store) -> list[date]:
    """Upsert day-file rows into the history and return the affected dates. Only those dates are read and rewritten."""
    store.history.recover()
    updates = filter_day_file_rows(day_file_rows)
    dates = collect_distinct_dates(updates, "trip_start_date")
    if dates:
        store.history.rewrite_dates(merge_trips(store.history.read(dates), updates))
    log.info("Merged day files into %d dates of the history", len(dates))
    return dates


def backfill(
    announcements: DataFrame,
    register: DataFrame,
    store: Store,
    days_per_job: int = 31,
    resume: bool = True,
) -> ConsolidationResult:
    """Rebuild the trips and day file for every ingested day, then rebuild the history from them.

    Progress is saved after each job, so an interrupted backfill skips completed days unless `resume` is False.
    """
    progress_path = f"{store.root}/state/backfilled_days.json"
    trip_counts = {}
    if resume:
        # If the progress file is missing or was only partially written, restart from the beginning.
        with suppress(json.JSONDecodeError):
            trip_counts = json.loads(files.read_text(store.spark, progress_path) or "")
    pending_days = [
        day
        for day in collect_distinct_dates(announcements)
        if str(day) not in trip_counts
    ]
    for days in batched(pending_days, days_per_job):
        summaries = write_days(announcements, register, store, days)
        publish_day_files(
            [summary.ingest_date for summary in summaries if summary.trips], store
        )
        trip_counts.update(
            {str(summary.ingest_date): summary.trips for summary in summaries}
        )
        files.write_text(store.spark, progress_path, json.dumps(trip_counts))
    backfilled_trips = store.daily_trips.read(
        day for day, count in trip_counts.items() if count
    )
    result = _replace_history(with_day_file_name(backfilled_trips), store)
    files.write_text(store.spark, progress_path, "{}")
    return result
