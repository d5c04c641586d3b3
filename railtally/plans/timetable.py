"""Queries on timetable snapshots and the planned trips derived from them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.times import utc_to_local
from railtally.jobs import landing, planned_trips
from railtally.operators import planned, profiling, reconciliation, snapshots
from railtally.sources.store import Store
from railtally.sources.tables import read_json_bodies, read_register, read_table

log = logging.getLogger(__name__)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_json_bodies(spark, data_dir, "planned_documents")


def _read_deduped_stops(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return planned.dedup_stops(
        normalize_planned_stops(spark, data_dir).select(*columns)
    )


def land_planned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each service day's timetable as JSON, and report how many delivered records fall within that day."""
    store = Store.scratch(spark)
    stored = landing.land_snapshots(_read_documents(spark, data_dir), store)
    return snapshots.landing_summary(store.snapshot_saves.read(), stored)


def resolve_planned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the snapshot for each date and source, falling back to the latest saved one if the date has none."""
    return snapshots.describe_choices(_read_documents(spark, data_dir))


def normalize_planned_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and normalize each timetable record into a stop."""
    return planned.normalize_stops(
        snapshots.planned_records(_read_documents(spark, data_dir))
    )


def dedup_planned_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the normalized stops by event ID, then by train, station and time."""
    return _read_deduped_stops(spark, data_dir).drop("merged_ids", "merged_records")


def planned_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end stations and times of each planned trip."""
    return planned.find_trip_endpoints(_read_deduped_stops(spark, data_dir))


def planned_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned trip's ordered stations and its most frequent operator, owner, origin and destination."""
    return planned.build_route_paths(_read_deduped_stops(spark, data_dir))


def curate_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each snapshot's planned trips that pass plausibility checks, with route and distance."""
    store = Store.scratch(spark)
    planned_trips.curate_documents(
        _read_documents(spark, data_dir), read_register(spark, data_dir), store
    )
    return store.planned_trips.read()


def latest_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest planned trips published for the day after the last save, falling back to older snapshots."""
    store = Store.scratch(spark)
    documents = _read_documents(spark, data_dir)
    target_date = documents.agg(
        F.date_add(utc_to_local(F.max("modified_at")).cast("date"), 1)
    ).first()[0]
    planned_trips.curate_documents(
        documents, read_register(spark, data_dir), store, target_date
    )
    return spark.read.schema(schemas.PLANNED_TRIPS).parquet(store.latest_planned_path)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned stops and daily trips removed by each deduplication stage."""
    stops = _read_deduped_stops(spark, data_dir, planned.STOP_IDENTITY_COLUMNS)
    return reconciliation.dedup_audit(stops, read_table(spark, data_dir, "daily_trips"))


def inspect_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each planned-trip column's type and missing values, and log the first rows and cancellation counts."""
    trips = read_table(spark, data_dir, "planned_trips")
    for row in profiling.preview(trips, schemas.PLANNED_TRIP_KEY, 5).collect():
        log.info("%s", row)
    log.info(
        "Trips by any_canceled: %s",
        dict(trips.groupBy("any_canceled").count().collect()),
    )
    return profiling.column_overview(trips)


def planned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, cancellations and durations per snapshot."""
    return reconciliation.summarize_snapshots(
        read_table(spark, data_dir, "planned_trips")
    )


def top_planned_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest origin-destination pairs in each snapshot."""
    return planned.top_routes(read_table(spark, data_dir, "planned_trips"))


def planned_versus_actual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and actual trips, marking each as on plan, retimed, canceled, never reported or unplanned."""
    return reconciliation.reconcile_trips(
        read_table(spark, data_dir, "planned_trips"),
        read_table(spark, data_dir, "daily_trips"),
    )


def planned_stop_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned stops per station that were unchanged, retimed, canceled or never announced."""
    stops = _read_deduped_stops(spark, data_dir, planned.STOP_IDENTITY_COLUMNS)
    return reconciliation.reconcile_stops(
        stops, read_table(spark, data_dir, "announcements")
    )
