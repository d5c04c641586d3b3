"""Queries on API responses, raw announcements and their refetches."""

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs import landing
from railtally.operators import announcements, deliveries, profiling, stations
from railtally.sources.store import Store
from railtally.sources.tables import read_json_bodies, read_register, read_table


def land_announcement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the JSON responses as typed departures and arrivals, keeping each day's latest fetch."""
    store = Store.scratch(spark)
    landing.land_feed(read_json_bodies(spark, data_dir, "feed_responses"), store)
    return store.raw_days.read().drop("fetched_at")


def validate_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each hourly fetch window for failed responses and out-of-window records, and store in-window records."""
    return landing.keep_in_window(
        read_json_bodies(spark, data_dir, "feed_responses"), Store.scratch(spark)
    )


def apply_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after refetches overwrite the (day, kind) partitions they contain."""
    store = Store.scratch(spark)
    for table in ("announcements", "announcement_refetches"):
        landing.apply_deliveries(read_table(spark, data_dir, table), store)
    return store.raw_days.read()


def guard_thin_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refetch's size, so that a failed fetch is quarantined instead of overwriting a day's valid data."""
    initial, refetches = (
        read_table(spark, data_dir, name)
        for name in ("announcements", "announcement_refetches")
    )
    return landing.apply_sound_refetches(initial, refetches, Store.scratch(spark))


def refetch_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each refetch added, removed or corrected."""
    return deliveries.count_refetch_changes(
        read_table(spark, data_dir, "announcements"),
        read_table(spark, data_dir, "announcement_refetches"),
    )


def flatten_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten announcements into scalar columns for tools that cannot read nested arrays."""
    return announcements.flatten_announcements(
        read_table(spark, data_dir, "announcements")
    )


def hourly_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows per day, local hour and kind, filling missing hours and days with zeros."""
    return announcements.count_hourly_volume(
        read_table(spark, data_dir, "announcements")
    )


def approx_announcement_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls and approximate distinct count of every announcement column."""
    return profiling.estimated_cardinality(read_table(spark, data_dir, "announcements"))


def approx_active_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct train and station counts per day, per week and overall."""
    return announcements.estimate_active_trains(
        read_table(spark, data_dir, "announcements")
    )


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from the register: one row per normalized station code, with coordinates."""
    return stations.build_station_dimension(read_register(spark, data_dir))


def station_register_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced stations whose register entries are missing or incomplete, so that they can be fixed."""
    return stations.find_register_gaps(
        read_table(spark, data_dir, "announcements"), read_register(spark, data_dir)
    )
