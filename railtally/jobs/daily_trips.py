"""Build and rebuild daily trips from ingested announcements."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.errors import EmptyResultError
from railtally.operators import deliveries, trips
from railtally.operators.days import (
    days_before,
    collect_distinct_dates,
    filter_by_dates,
)
from railtally.operators.history import day_file_name, with_day_file_name
from railtally.runtime import cached, checkpoint
from railtally.sources.day_files import truncate_day_files, write_day_files
from railtally.sources.store import Store

log = logging.getLogger(__name__)


class DayBuildSummary(NamedTuple):
    """A day's trip count, station enrichment coverage and number of trips that never ran."""

    ingest_date: date
    trips: int = 0
    origin_share: float = 0.0
    destination_share: float = 0.0
    county_share: float = 0.0
    distance_share: float = 0.0
    never_ran: int = 0


def write_days(
    announcements: DataFrame,
    register: DataFrame,
    store: Store,
    days: Sequence[date] | None = None,
    impute: bool = True,
) -> list[DayBuildSummary]:
    """Build and write trips for `days` (default: all) in one job, and return a summary per day.

    A day with trips is overwritten in both output tables, so a trip that moves between them leaves no stale row. A day
    without trips is treated as failed, and its existing partitions are left unchanged.
    """
    with cached(
        trips.build_trips(filter_by_dates(announcements, days), register, impute)
    ) as trips_df:
        coverage = trips.enrichment_coverage(trips_df, F.count_if(trips.never_ran()))
        summary_by_day = {
            row.ingest_date: DayBuildSummary(*row) for row in coverage.collect()
        }
        outputs = (
            (
                store.daily_trips,
                ~trips.never_ran(),
                [
                    day
                    for day, summary in summary_by_day.items()
                    if summary.never_ran == summary.trips
                ],
            ),
            (
                store.canceled_trips,
                trips.never_ran(),
                [
                    day
                    for day, summary in summary_by_day.items()
                    if not summary.never_ran
                ],
            ),
        )
        for table, condition, empty_days in outputs:
            if len(empty_days) < len(summary_by_day):
                table.replace(trips_df.filter(condition))
            table.replace_with_nothing(empty_days)
    summaries = [
        summary_by_day.get(day, DayBuildSummary(day))
        for day in (collect_distinct_dates(announcements) if days is None else days)
    ]
    for summary in summaries:
        if summary.trips:
            percentages = 100 * summary.origin_share, 100 * summary.destination_share
            log.info(
                "Built %s: %d trips, %.1f%% of origins and %.1f%% of destinations named",
                *summary[:2],
                *percentages
            )
        else:
            log.warning("No trips could be built for %s", summary.ingest_date)
    return summaries


def build_days(
    announcements: DataFrame,
    register: DataFrame,
    store: Store,
    days: Sequence[date] | None = None,
    as_of: date | None = None,
    impute: bool = True,
) -> list[DayBuildSummary]:
    """Build trips for `days`, falling back to the two days before `as_of`, then to all days. Raise if none has trips.

    Trips with no actual times are written to the canceled table. These only occur when `impute` is False.
    """
    if days is None and as_of:
        days = days_before(as_of)
    summaries = write_days(announcements, register, store, days, impute)
    if not any(summary.trips for summary in summaries):
        raise EmptyResultError("No trips could be built for any day.")
    return summaries


def publish_day_files(days: Sequence[date], store: Store) -> int:
    """Write each day's stored trips to a day file for the history, and return the total trip count.

    Files for days with no remaining trips are truncated, so the next consolidation does not restore deleted trips.
    """
    stored_trips = store.daily_trips.read(days)
    write_day_files(with_day_file_name(stored_trips), store.day_files_path)
    counts = dict(stored_trips.groupBy("ingest_date").count().collect())
    truncate_day_files(
        store.spark,
        store.day_files_path,
        [day_file_name(day) for day in days if day not in counts],
    )
    return sum(counts.values())


def overwrite_days(trips_df: DataFrame, store: Store, days: Sequence[date]) -> None:
    """Overwrite the partitions for `days` with `trips_df`, truncating any that no longer have trips."""
    store.daily_trips.replace(trips_df)
    store.daily_trips.replace_with_nothing(
        set(days) - set(collect_distinct_dates(trips_df))
    )
    store.canceled_trips.replace_with_nothing(days)


def rebuild_days(
    deliveries_df: DataFrame, register: DataFrame, store: Store, days: Sequence[date]
) -> DataFrame:
    """Rebuild `days` from their latest deliveries, and return trip change counts for each day in `deliveries_df`."""

    def count_trips_per_day(alias: str) -> DataFrame:
        return (
            store.daily_trips.read()
            .groupBy("ingest_date")
            .agg(F.count("*").alias(alias))
        )

    latest_rows = deliveries.get_latest_delivery_rows(
        deliveries.to_raw_layout(filter_by_dates(deliveries_df, days))
    )
    with cached(trips.build_trips(latest_rows, register)) as rebuilt_trips:
        # Checkpoint the change counts first, because they read the trips that are about to be overwritten.
        changes = trips.count_trip_changes(store.daily_trips.read(days), rebuilt_trips)
        changes = checkpoint(
            changes.join(count_trips_per_day("trips_before"), "ingest_date", "full")
        )
        overwrite_days(rebuilt_trips, store, days)
    return (
        deliveries_df.select("ingest_date")
        .distinct()
        .join(changes, "ingest_date", "left")
        .join(count_trips_per_day("trips_after"), "ingest_date", "left")
        .fillna(0)
        .withColumn("rebuilt", F.col("ingest_date").isin(list(days)))
        .select(
            "ingest_date",
            "rebuilt",
            "trips_before",
            "trips_after",
            "added",
            "removed",
            "changed",
        )
    )
