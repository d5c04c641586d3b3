"""Timetable snapshot summaries, deduplication audits, and reconciliation against reported traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.measures import non_null_ratio
from railtally.functions.reshape import explode_structs, build_struct
from railtally.functions.text import ARRIVALS, DEPARTURES
from railtally.functions.times import LOCAL_ZONE, utc_to_local, minutes_between
from railtally.operators.days import collect_distinct_dates, filter_by_dates
from railtally.operators.distributions import exact_quantiles
from railtally.operators.history import filter_day_file_rows, dedup_by_completeness
from railtally.operators.ranking import keep_last
from railtally.runtime import checkpoint, prefilter_by_keys
from railtally.schemas import TRIP_KEY


def summarize_snapshots(planned_trips: DataFrame) -> DataFrame:
    """Return the trip count, canceled share, min/median/max duration and distance coverage per snapshot."""
    totals = planned_trips.groupBy("snapshot_date").agg(
        F.count("*").alias("trips"),
        (F.count_if(F.col("any_canceled") == 1) / F.count("*")).alias("canceled_share"),
        F.min("duration_minutes").alias("min_duration"),
        F.max("duration_minutes").alias("max_duration"),
        non_null_ratio("distance_km").alias("distance_share"),
    )
    medians = exact_quantiles(
        planned_trips, ["snapshot_date"], "duration_minutes", {"median_duration": 0.5}
    )
    return totals.join(medians, "snapshot_date", "left").select(
        "snapshot_date",
        "trips",
        "canceled_share",
        "min_duration",
        "median_duration",
        "max_duration",
        "distance_share",
    )


def dedup_audit(stops: DataFrame, reported_trips: DataFrame) -> DataFrame:
    """Count rows before and after each deduplication stage, given deduplicated stops and the trip file rows."""
    stages = []
    for source in (ARRIVALS, DEPARTURES):
        record_count, id_count, stop_count = (
            F.coalesce(F.sum(F.when(F.col("source") == source, weight)), F.lit(0))
            for weight in (F.col("merged_records"), F.col("merged_ids"), F.lit(1))
        )
        stages.append(
            build_struct(
                source=source,
                stage="activity_id",
                rows_before=record_count,
                rows_after=id_count,
            )
        )
        stages.append(
            build_struct(
                source=source,
                stage="stop_event",
                rows_before=id_count,
                rows_after=stop_count,
            )
        )
    trip_stage = filter_day_file_rows(reported_trips).agg(
        F.lit("daily_trips").alias("source"),
        F.lit("trip_key").alias("stage"),
        F.count("*").alias("rows_before"),
        F.count_distinct(*TRIP_KEY).alias("rows_after"),
    )
    rows_removed = F.col("rows_before") - F.col("rows_after")
    return (
        stops.agg(explode_structs(stages))
        .unionByName(trip_stage)
        .withColumns(
            {
                "rows_removed": rows_removed,
                "percent_removed": F.try_divide(100 * rows_removed, "rows_before"),
            }
        )
    )


def reconcile_trips(
    planned_trips: DataFrame, reported_trips: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Join planned and reported trips on train and date, and classify each outcome.

    A reported trip with no plan is 'unplanned' only if its local departure date has a snapshot. Otherwise it is
    dropped, as there is no timetable to compare it with.
    """
    join_keys = ["advertised_train_ident", "trip_date"]
    plans = planned_trips.filter(F.col(join_keys[0]).isNotNull()).select(
        join_keys[0],
        F.col("service_date").alias("trip_date"),
        "snapshot_date",
        "start_planned",
    )
    latest_plans = keep_last(plans, join_keys, ["snapshot_date"]).drop("snapshot_date")
    reports = dedup_by_completeness(
        filter_day_file_rows(reported_trips),
        ["departure_advertised", "delay_minutes", "canceled"],
    )
    shift_minutes = minutes_between(
        F.col("start_planned"), F.col("departure_advertised")
    )
    outcome = (
        F.when(F.col("file_name").isNull(), "not_reported")
        .when(F.col("start_planned").isNull(), "unplanned")
        .when(F.col("canceled"), "canceled")
        .when(shift_minutes != 0, "retimed")
        .otherwise("as_planned")
    )
    departs_on_snapshot_date = (
        utc_to_local("departure_advertised", time_zone)
        .cast("date")
        .isin(collect_distinct_dates(planned_trips, "snapshot_date"))
    )
    return (
        latest_plans.join(
            reports.withColumnRenamed("trip_start_date", "trip_date"), join_keys, "full"
        )
        .filter(F.col("start_planned").isNotNull() | departs_on_snapshot_date)
        .select(
            *join_keys,
            outcome.alias("outcome"),
            "start_planned",
            "departure_advertised",
            shift_minutes.alias("shift_minutes"),
            "delay_minutes",
        )
    )


def reconcile_stops(stops: DataFrame, announcements: DataFrame) -> DataFrame:
    """Count the planned stops that were unchanged, retimed, canceled or never announced, per snapshot and station.

    Only snapshots whose date has ingested announcements are included. Announcements for planned ids are aggregated to
    one row per id in a single shuffle, so a heavily duplicated id causes neither join fan-out nor skew.
    """
    # Wrap the timestamp in a struct for null-safe equality.
    advertised_time = F.struct("advertised_time_at_location")
    planned_stops = filter_by_dates(
        stops, collect_distinct_dates(announcements), "snapshot_date"
    ).filter(F.col("activity_id").isNotNull())
    planned_stops = checkpoint(
        planned_stops.select(
            "snapshot_date",
            "location_signature",
            "activity_id",
            advertised_time.alias("time"),
        )
    )
    reported_stops = (
        prefilter_by_keys(announcements, planned_stops.select("activity_id"))
        .groupBy("activity_id")
        .agg(
            F.bool_or(F.col("canceled").eqNullSafe(True)).alias("called_off"),
            F.collect_set(advertised_time).alias("times"),
        )
    )
    not_canceled = ~F.col("called_off")
    time_matches = F.array_contains("times", F.col("time"))
    return (
        planned_stops.join(reported_stops, "activity_id", "left")
        .groupBy("snapshot_date", "location_signature")
        .agg(
            F.count("*").alias("planned_stops"),
            F.count_if(F.col("called_off").isNull()).alias("gone_stops"),
            F.count_if("called_off").alias("canceled_stops"),
            F.count_if(not_canceled & time_matches).alias("kept_stops"),
            F.count_if(not_canceled & ~time_matches).alias("retimed_stops"),
        )
    )
