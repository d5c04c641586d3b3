"""Normalize timetable records into planned stops and aggregate them into planned trips.

A planned trip is a train's stops on one UTC date within one snapshot. Stops with a null train number also
form a trip, so the trip key can be heavily skewed. A trip's stops are therefore never collected in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.measures import flag
from railtally.functions.reshape import unpivot_values
from railtally.functions.text import ARRIVALS, DEPARTURES, concat_labels, trimmed
from railtally.functions.times import parse_utc, rounded_minutes_between, weekday_flag
from railtally.operators.ranking import keep_first, nulls_last, top_per_group
from railtally.operators.snapshots import SNAPSHOT
from railtally.operators.stations import with_planned_distance

UNKNOWN_STATION = "<UNKNOWN>"
# No timetabled trip lasts longer than 25 hours.
MAX_DURATION_MINUTES = 1500

_TIME_COLUMN = "advertised_time_at_location"
# Columns required for deduplication. Callers that need no others can prune to these first.
STOP_IDENTITY_COLUMNS = [
    "document_id",
    "record_no",
    *SNAPSHOT,
    "activity_id",
    "advertised_train_ident",
    _TIME_COLUMN,
    "location_signature",
]
_TRIP_KEY = ["advertised_train_ident", "service_date", "snapshot_date"]
_MODE_COLUMNS = ["operator", "train_owner", "from_locations", "to_locations"]


def normalize_stops(records: DataFrame, traffic_field: str = "Text") -> DataFrame:
    """Flatten and clean timetable records into stops. `traffic_field` selects the traffic type's 'Text' or 'Code'."""
    return records.select(
        "document_id",
        "record_no",
        *SNAPSHOT,
        trimmed("ActivityId").alias("activity_id"),
        trimmed("AdvertisedTrainIdent").alias("advertised_train_ident"),
        parse_utc(F.col("AdvertisedTimeAtLocation")).alias(_TIME_COLUMN),
        F.upper(trimmed("LocationSignature")).alias("location_signature"),
        concat_labels(F.col("FromLocation"), "LocationName").alias("from_locations"),
        concat_labels(F.col("ToLocation"), "LocationName").alias("to_locations"),
        trimmed("Operator").alias("operator"),
        trimmed("TrainOwner").alias("train_owner"),
        flag(F.col("Canceled")).alias("canceled"),
        concat_labels(F.col("TypeOfTraffic"), traffic_field).alias("type_of_traffic"),
        concat_labels(F.col("Deviation"), "Description").alias("deviation"),
    )


def dedup_stops(stops: DataFrame) -> DataFrame:
    """Deduplicate stops within each snapshot and source, first by event ID, then by train, station and time.

    Each output row includes `merged_ids` and `merged_records` counts for the rows it represents, so audits
    do not need a second pass over the JSON.
    """
    deduped_by_id = keep_first(
        stops,
        ["activity_id", *SNAPSHOT],
        [*nulls_last(_TIME_COLUMN), "document_id", "record_no"],
        F.count("*").alias("copies"),
    )
    return keep_first(
        deduped_by_id,
        ["advertised_train_ident", _TIME_COLUMN, "location_signature", *SNAPSHOT],
        nulls_last("activity_id"),
        F.count("*").alias("merged_ids"),
        F.sum("copies").alias("merged_records"),
    ).drop("copies")


def _with_service_date_and_sort_key(stops: DataFrame) -> DataFrame:
    """Add `service_date` and `place`, a struct sort key that orders the stops within a trip."""
    sort_key = F.struct(_TIME_COLUMN, *nulls_last("activity_id"), "source")
    return stops.withColumns(
        {"service_date": F.col(_TIME_COLUMN).cast("date"), "place": sort_key}
    )


def _endpoint_aggregates() -> list[Column]:
    """Build aggregates for the first departure (`start`) and last arrival (`end`), falling back to any stop type."""
    start = F.struct(
        (F.col("source") != DEPARTURES).alias("stands_in"),
        "place",
        "location_signature",
        F.col("from_locations").alias("announced"),
        "operator",
        "train_owner",
        "type_of_traffic",
        "deviation",
    )
    end = F.struct(
        (F.col("source") == ARRIVALS).alias("is_proper"),
        "place",
        "location_signature",
        F.col("to_locations").alias("announced"),
    )
    return [F.min(start).alias("start"), F.max(end).alias("end")]


def _endpoint_columns() -> dict[str, Column]:
    """Return the trip columns derived from the `start` and `end` stops."""

    def resolve_station(endpoint: str) -> Column:
        first_announced = trimmed(F.substring_index(f"{endpoint}.announced", ",", 1))
        return F.coalesce(
            f"{endpoint}.location_signature", first_announced, F.lit(UNKNOWN_STATION)
        )

    start_time = F.col(f"start.place.{_TIME_COLUMN}")
    end_time = F.col(f"end.place.{_TIME_COLUMN}")
    return {
        "start_planned": start_time,
        "end_planned": end_time,
        "duration_minutes": rounded_minutes_between(start_time, end_time, 2).cast(
            "double"
        ),
        "start_station": resolve_station("start"),
        "end_station": resolve_station("end"),
        "start_operator": F.col("start.operator"),
        "start_owner": F.col("start.train_owner"),
        "start_typeoftraffic": F.col("start.type_of_traffic"),
        "start_deviation": F.col("start.deviation"),
        "start_hour": F.hour(start_time),
        "start_weekday": F.weekday(start_time),
        "start_month": F.month(start_time),
        "is_weekday": weekday_flag(start_time),
    }


def find_trip_endpoints(stops: DataFrame) -> DataFrame:
    """Return the start and end stations and times of each planned trip."""
    endpoints = (
        _with_service_date_and_sort_key(stops)
        .groupBy(_TRIP_KEY)
        .agg(*_endpoint_aggregates())
    )
    columns = _endpoint_columns()
    return endpoints.withColumns(columns).select(*schemas.PLANNED_TRIP_KEY, *columns)


def _summarize_trips(stops: DataFrame) -> DataFrame:
    """Compute each trip's endpoints, route, most frequent attribute values and duplicate count.

    Deduplicated stops are pre-aggregated to one row per visited station and one per attribute value before
    grouping by trip, so the route is the only list collected.
    """
    dated_stops = _with_service_date_and_sort_key(stops)
    station_visits = dated_stops.groupBy(*_TRIP_KEY, "location_signature").agg(
        *_endpoint_aggregates(),
        F.min("place").alias("first_visit"),
        F.max("canceled").alias("canceled"),
        F.sum(F.col("merged_records") - 1).alias("duplicates"),
    )
    attribute_counts = (
        dated_stops.select(
            *_TRIP_KEY,
            "merged_records",
            unpivot_values(
                {name: F.col(name) for name in _MODE_COLUMNS}, "attribute", "value"
            ),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*_TRIP_KEY, "attribute", "value")
        # Count the same column that `station_visits` sums so both branches reuse the deduplication shuffle.
        .agg(F.count("merged_records").alias("votes"))
    )
    route_entry = F.when(
        F.col("location_signature").isNotNull(),
        F.struct("first_visit", "location_signature"),
    )
    mode_sort_key = F.struct(-F.col("votes"), "value")
    trips = (
        station_visits.unionByName(attribute_counts, allowMissingColumns=True)
        .groupBy(_TRIP_KEY)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_list(route_entry))["location_signature"].alias(
                "route"
            ),
            F.max("canceled").alias("any_canceled"),
            F.sum("duplicates").alias("duplicates"),
            *[
                F.min(F.when(F.col("attribute") == name, mode_sort_key))["value"].alias(
                    name
                )
                for name in _MODE_COLUMNS
            ],
        )
    )
    station_count = F.size("route")
    return trips.withColumns(
        {
            "stops_count": station_count,
            "through_stations": F.when(station_count > 0, F.array_join("route", ",")),
        }
    )


def build_route_paths(stops: DataFrame) -> DataFrame:
    """Return each planned trip's stations in first-visit order, cancellation flag and most frequent attribute values."""
    return _summarize_trips(stops.withColumn("merged_records", F.lit(1))).select(
        *schemas.PLANNED_TRIP_KEY,
        "stops_count",
        "through_stations",
        "any_canceled",
        *_MODE_COLUMNS,
    )


def build_planned_trips(stops: DataFrame, station_register: DataFrame) -> DataFrame:
    """Build all planned trips, including implausible ones. `duplicates` counts the stops removed by deduplication."""
    trips = _summarize_trips(stops).withColumns(
        {**_endpoint_columns(), "trip_date": F.col("service_date")}
    )
    return with_planned_distance(trips, station_register).select(
        *schemas.PLANNED_TRIPS.names, "duplicates"
    )


def is_plausible() -> Column:
    """Check whether a planned trip's duration is between 0 and `MAX_DURATION_MINUTES`."""
    return F.col("duration_minutes").between(0, MAX_DURATION_MINUTES)


def top_routes(planned_trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent origin-destination pairs in each snapshot."""
    route = F.concat_ws("→", "start_station", "end_station").alias("route")
    counts = planned_trips.groupBy("snapshot_date", route).agg(
        F.count("*").alias("trips")
    )
    ranked = top_per_group(
        counts, ["snapshot_date"], [F.desc("trips"), "route"], limit, "route_rank"
    )
    return ranked.select("snapshot_date", "route_rank", "route", "trips")
