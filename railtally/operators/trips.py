"""Aggregate per-station announcements into one trip per train and date.

A trip is the first departure and the last arrival of a train on one UTC date, within one ingest date. Ingest
dates are independent, so each can be built and rebuilt separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.measures import (
    PUNCTUALITY_THRESHOLD_SECONDS,
    non_null_ratio,
    flag,
)
from railtally.functions.reshape import build_struct
from railtally.functions.text import ARRIVALS, DEPARTURES, activity_kind
from railtally.functions.times import (
    minutes_between,
    rounded_minutes_between,
    seconds_between,
    weekday_flag,
)
from railtally.operators.conform import require_columns, add_missing_columns
from railtally.operators.stations import with_station_details

REQUIRED_COLUMNS = (
    "advertised_train_ident",
    "activity_type",
    "location_signature",
    "advertised_time_at_location",
    "time_at_location_with_seconds",
    "ingest_date",
)
# Input columns for basic and detailed endpoints, respectively.
BASE_COLUMNS = (*REQUIRED_COLUMNS, "activity_id", "canceled", "operator")
DETAILED_COLUMNS = (*BASE_COLUMNS, "train_owner", "type_of_traffic", "deviation")


def find_trip_endpoints(
    announcements: DataFrame, *extra_group_cols: str, detailed: bool = False
) -> DataFrame:
    """Return `departure` and `arrival` structs and `announcement_rows` per train, UTC date and ingest date.

    A single aggregation finds both endpoints, so tasks shuffle one row per group rather than per announcement.
    Events are ordered by advertised time, then id (nulls last), then their other fields, so the result is
    deterministic. Without `detailed`, the station, owner and nested array columns are not read.
    `extra_group_cols` adds grouping columns, whose partial results can be combined with `merge_endpoints`.
    """
    require_columns(announcements, REQUIRED_COLUMNS, "the announcements")
    arrival_fields = {
        "advertised": F.col("advertised_time_at_location"),
        "lacks_id": F.col("activity_id").isNull(),
        "activity_id": F.col("activity_id"),
        "actual": F.col("time_at_location_with_seconds"),
        "canceled": F.coalesce("canceled", F.lit(False)),
    }
    departure_fields = {**arrival_fields, "operator": F.col("operator")}
    if detailed:
        arrival_fields.update(signature=F.col("location_signature"))
        departure_fields.update(
            signature=F.col("location_signature"),
            train_owner=F.col("train_owner"),
            traffic=F.get("type_of_traffic.code", 0),
            deviation=F.get("deviation.description", 0),
        )
    return (
        add_missing_columns(announcements, schemas.ANNOUNCEMENTS)
        .withColumns(
            {
                "trip_start_date": arrival_fields["advertised"].cast("date"),
                "kind": activity_kind("activity_type"),
            }
        )
        .groupBy(*schemas.DAILY_TRIP_KEY, *extra_group_cols)
        .agg(
            F.min(
                F.when(F.col("kind") == DEPARTURES, build_struct(**departure_fields))
            ).alias("departure"),
            F.max(
                F.when(F.col("kind") == ARRIVALS, build_struct(**arrival_fields))
            ).alias("arrival"),
            F.count("*").alias("announcement_rows"),
        )
    )


def merge_endpoints(endpoints: DataFrame) -> DataFrame:
    """Merge partial endpoint aggregates into one row per daily trip key."""
    return endpoints.groupBy(schemas.DAILY_TRIP_KEY).agg(
        F.min("departure").alias("departure"),
        F.max("arrival").alias("arrival"),
        F.sum("announcement_rows").alias("announcement_rows"),
    )


def _is_canceled() -> Column:
    return F.col("departure.canceled") | F.col("arrival.canceled")


def _classify_endpoints() -> Column:
    """Label each endpoints row as a trip, a canceled trip, or with its rejection reason."""
    return (
        F.when(
            F.col("advertised_train_ident").isNull()
            | F.col("trip_start_date").isNull(),
            "no_key",
        )
        .when(F.col("departure").isNull(), "no_departure")
        .when(F.col("arrival").isNull(), "no_arrival")
        .when(_is_canceled(), "canceled_trip")
        .when(
            F.col("departure.actual").isNull() | F.col("arrival.actual").isNull(),
            "no_actual_time",
        )
        .otherwise("trip")
    )


def to_timed_trips(endpoints: DataFrame, impute: bool = True) -> DataFrame:
    """Filter endpoints to valid trips and add their times, delay, duration and operator.

    A trip needs both actual times unless it is canceled. With `impute`, a canceled trip's missing actual times
    are filled with the advertised times, so that it counts as punctual.
    """

    def get_actual_time(endpoint: str) -> Column:
        return (
            F.coalesce(f"{endpoint}.actual", f"{endpoint}.advertised")
            if impute
            else F.col(f"{endpoint}.actual")
        )

    departure_actual = get_actual_time("departure")
    arrival_actual = get_actual_time("arrival")
    arrival_advertised = F.col("arrival.advertised")
    trips = endpoints.filter(
        F.col("advertised_train_ident").isNotNull()
        & _classify_endpoints().isin("trip", "canceled_trip")
    )
    return trips.withColumns(
        {
            "departure_advertised": F.col("departure.advertised"),
            "departure_actual": departure_actual,
            "arrival_advertised": arrival_advertised,
            "arrival_actual": arrival_actual,
            "delay_minutes": minutes_between(arrival_advertised, arrival_actual),
            "duration_actual_minutes": rounded_minutes_between(
                departure_actual, arrival_actual, 0
            ).cast("bigint"),
            "canceled": _is_canceled(),
            "operator": F.col("departure.operator"),
            "is_delayed": flag(
                seconds_between(arrival_advertised, arrival_actual)
                > PUNCTUALITY_THRESHOLD_SECONDS
            ),
        }
    )


def to_standard_trips(
    endpoints: DataFrame, register: DataFrame, impute: bool = True
) -> DataFrame:
    """Build the standard trip table from detailed endpoints."""
    start_time = F.col("departure_advertised")
    trips = to_timed_trips(endpoints, impute).withColumns(
        {
            "location_signature_departure": F.col("departure.signature"),
            "location_signature_arrival": F.col("arrival.signature"),
            "train_owner": F.col("departure.train_owner"),
            "trip_typeoftraffic": F.col("departure.traffic"),
            "deviation_description": F.col("departure.deviation"),
            "start_hour": F.hour(start_time),
            "start_day_of_month": F.dayofmonth(start_time),
            "start_month": F.month(start_time),
            "is_weekday": weekday_flag(start_time),
        }
    )
    enriched = with_station_details(
        trips, register, "location_signature_departure", "location_signature_arrival"
    )
    return enriched.select(schemas.DAILY_TRIPS.names)


def build_trips(
    announcements: DataFrame, register: DataFrame, impute: bool = True
) -> DataFrame:
    """Build the standard trip table for all ingest dates, using one shuffle and two station lookups."""
    return to_standard_trips(
        find_trip_endpoints(announcements, detailed=True), register, impute
    )


def never_ran() -> Column:
    """Return a predicate for trips with neither an actual departure nor an actual arrival."""
    return F.col("departure_actual").isNull() & F.col("arrival_actual").isNull()


def audit_rejections(announcements: DataFrame) -> DataFrame:
    """Count groups and announcements by ingest date and outcome (trip, canceled trip or rejection reason)."""
    return (
        find_trip_endpoints(announcements)
        .groupBy("ingest_date", _classify_endpoints().alias("outcome"))
        .agg(
            F.count("*").alias("group_count"),
            F.sum("announcement_rows").alias("announcement_rows"),
        )
    )


def enrichment_coverage(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the non-null ratio of each column enriched from the station register, per ingest date."""
    return trips.groupBy("ingest_date").agg(
        F.count("*").alias("trips"),
        non_null_ratio("departure_station").alias("origin_share"),
        non_null_ratio("arrival_station").alias("destination_share"),
        non_null_ratio("end_station_county").alias("county_share"),
        non_null_ratio("distance_km").alias("distance_share"),
        *extra_aggs,
    )


def count_trip_changes(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Count the trips added, removed or changed between two builds, per ingest date."""

    def pack_as_struct(trips: DataFrame, name: str) -> DataFrame:
        return trips.select(
            *schemas.DAILY_TRIP_KEY, F.struct(*schemas.TRIPS.names).alias(name)
        )

    old_row, new_row = F.col("old"), F.col("new")
    return (
        pack_as_struct(old_trips, "old")
        .join(pack_as_struct(new_trips, "new"), schemas.DAILY_TRIP_KEY, "full")
        .groupBy("ingest_date")
        .agg(
            F.count_if(old_row.isNull()).alias("added"),
            F.count_if(new_row.isNull()).alias("removed"),
            F.count_if(old_row != new_row).alias("changed"),
        )
    )
