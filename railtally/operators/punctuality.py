"""RT+5 punctuality by operator, location and time.

Canceled trips are included and count as punctual unless they arrived late. Pass `drop_canceled(trips)` to exclude them.
Every report aggregates before joining or ranking to avoid skew from a dominant operator or hub.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.measures import (
    PUNCTUALITY_THRESHOLD_SECONDS,
    delayed_count,
    punctuality_metrics,
)
from railtally.functions.reshape import unpivot_values
from railtally.functions.sketches import approx_quantiles
from railtally.functions.text import ARRIVALS, activity_kind, station_code
from railtally.functions.times import (
    LOCAL_ZONE,
    utc_to_local,
    minutes_between,
    seconds_between,
)
from railtally.operators.distributions import exact_quantiles
from railtally.operators.stations import build_station_dimension
from railtally.runtime import checkpoint

DISTANCE_BIN_KM = 100


def _is_not_canceled() -> Column:
    return ~F.col("canceled").eqNullSafe(True)


def drop_canceled(trips: DataFrame) -> DataFrame:
    """Drop canceled trips, keeping those where `canceled` is false or null."""
    return trips.filter(_is_not_canceled())


def punctuality_by(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute trip and delayed counts, punctuality and mean delay per group, or overall if no columns are given."""
    return trips.groupBy(*group_cols).agg(*punctuality_metrics())


def punctuality_report(trips: DataFrame) -> DataFrame:
    """Compute punctuality overall and by operator, destination county, hour, weekday and month in one scan."""
    dimensions = {
        "overall": F.lit("all"),
        "operator": F.col("operator"),
        "county": F.col("end_station_county"),
        "hour": F.col("start_hour").cast("string"),
        "weekday": F.weekday("trip_start_date").cast("string"),
        "month": F.col("start_month").cast("string"),
    }
    unpivoted = trips.select(
        "is_delayed",
        "delay_minutes",
        unpivot_values(dimensions, "dimension", "group_value"),
    )
    return punctuality_by(unpivoted, "dimension", "group_value")


def punctuality_by_destination(
    trips: DataFrame, station_register: DataFrame
) -> DataFrame:
    """Compute punctuality per destination station, joined with station attributes for plotting on a map."""
    stations = build_station_dimension(station_register).drop("register_rows")
    metrics = punctuality_by(
        trips, station_code("location_signature_arrival").alias("station_code")
    )
    return metrics.join(stations, "station_code", "left").select(
        *stations.columns, *metrics.columns[1:]
    )


def punctuality_by_local_time(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute punctuality per departure weekday (Monday is 0) and hour in the given time zone."""
    local_time = utc_to_local("departure_advertised", zone)
    return punctuality_by(
        trips,
        F.weekday(local_time).alias("local_weekday"),
        F.hour(local_time).alias("local_hour"),
    )


def punctuality_by_route(trips: DataFrame) -> DataFrame:
    """Compute punctuality, median delay and maximum delay per origin-destination pair."""
    route_key = ["origin_code", "destination_code"]
    origin = F.col("location_signature_departure")
    destination = F.col("location_signature_arrival")
    trips_with_route = trips.filter(
        origin.isNotNull() & destination.isNotNull()
    ).withColumns(
        {
            "origin_code": station_code(origin),
            "destination_code": station_code(destination),
        }
    )
    metrics = trips_with_route.groupBy(route_key).agg(
        *punctuality_metrics(), F.max("delay_minutes").alias("max_delay_minutes")
    )
    medians = exact_quantiles(
        trips_with_route, route_key, "delay_minutes", {"median_delay_minutes": 0.5}
    )
    return metrics.join(medians, route_key, "left").select(
        *metrics.columns[:-1], "median_delay_minutes", "max_delay_minutes"
    )


def risk_factors(trips: DataFrame) -> DataFrame:
    """Compute the delay rate by distance band, hour and weekday flag, and its ratio to the overall rate."""
    distance_band = (
        F.floor(F.col("distance_km") / DISTANCE_BIN_KM) * DISTANCE_BIN_KM
    ).alias("distance_band_km")
    delay_rate = F.try_divide(delayed_count(), F.count("*"))
    return (
        trips.groupBy(distance_band, "start_hour", "is_weekday")
        .agg(
            F.count("*").alias("trips"),
            delayed_count().alias("delayed_trips"),
            delay_rate.alias("delayed_share"),
        )
        .withColumn(
            "relative_risk",
            F.try_divide("delayed_share", trips.agg(delay_rate).scalar()),
        )
    )


def monthly_scorecard(trips: DataFrame) -> DataFrame:
    """Rank operators per month by the punctuality of non-canceled trips, reporting cancellations separately."""
    num_canceled = F.count_if(~_is_not_canceled())
    num_operated = F.count_if(_is_not_canceled())
    num_delayed = F.count_if(_is_not_canceled() & (F.col("is_delayed") == 1))
    metrics = trips.groupBy(
        F.trunc("trip_start_date", "month").alias("month_start"), "operator"
    ).agg(
        F.count("*").alias("trips"),
        num_canceled.alias("canceled_trips"),
        num_operated.alias("run_trips"),
        (num_canceled / F.count("*")).alias("canceled_share"),
        num_delayed.alias("delayed_trips"),
        (1 - F.try_divide(num_delayed, num_operated)).alias("punctuality"),
        F.avg(F.when(_is_not_canceled(), F.col("delay_minutes"))).alias(
            "mean_delay_minutes"
        ),
    )
    # Each window partition holds only one row per operator.
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(F.desc_nulls_last("punctuality"))
    )
    return metrics.withColumn(
        "punctuality_rank", F.when(F.col("punctuality").isNotNull(), rank)
    )


def county_trend(trips: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day punctuality per destination county for every date in the trips' date range."""
    county_col = "end_station_county"
    date_col = "trip_start_date"
    counts = checkpoint(
        punctuality_by(trips, county_col, date_col).select(
            county_col, date_col, "trips", "delayed_trips"
        )
    )
    date_range = counts.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    date_spine = (
        counts.select(county_col)
        .distinct()
        .withColumn("days", date_range)
        .select(county_col, F.explode("days").alias(date_col))
    )
    daily_counts = (
        counts.unionByName(date_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy(county_col, date_col)
        .agg(
            F.sum("trips").alias("trips"), F.sum("delayed_trips").alias("delayed_trips")
        )
    )
    window_7d = Window.partitionBy(county_col).orderBy(date_col).rowsBetween(-6, 0)
    return daily_counts.withColumns(
        {
            "punctuality": 1 - F.try_divide("delayed_trips", "trips"),
            "trips_7d": F.sum("trips").over(window_7d),
            "punctuality_7d": 1
            - F.try_divide(
                F.sum("delayed_trips").over(window_7d), F.sum("trips").over(window_7d)
            ),
        }
    )


def _filter_station_arrivals(announcements: DataFrame) -> DataFrame:
    """Return the arrivals with a non-null station and advertised time."""
    has_station_and_time = (
        F.col("location_signature").isNotNull()
        & F.col("advertised_time_at_location").isNotNull()
    )
    return announcements.filter(
        has_station_and_time & (activity_kind("activity_type") == ARRIVALS)
    ).select(
        "advertised_train_ident",
        station_code("location_signature").alias("station_code"),
        F.col("advertised_time_at_location").alias("advertised"),
        F.col("time_at_location_with_seconds").alias("actual"),
        "canceled",
    )


def punctuality_by_station(announcements: DataFrame) -> DataFrame:
    """Compute punctuality per station, deduplicating arrivals by train, station and advertised time."""
    arrivals = (
        _filter_station_arrivals(announcements)
        .filter(F.col("advertised_train_ident").isNotNull())
        .groupBy("advertised_train_ident", "station_code", "advertised")
        .agg(F.bool_or("canceled").alias("canceled"), F.max("actual").alias("actual"))
    )
    advertised_time = F.col("advertised")
    actual_time = F.when(_is_not_canceled(), F.col("actual"))
    num_delayed = F.count_if(
        seconds_between(advertised_time, actual_time) > PUNCTUALITY_THRESHOLD_SECONDS
    )
    return arrivals.groupBy("station_code").agg(
        F.count("*").alias("calls"),
        F.count_if("canceled").alias("canceled_calls"),
        F.count(actual_time).alias("measured_calls"),
        num_delayed.alias("delayed_calls"),
        (1 - F.try_divide(num_delayed, F.count(actual_time))).alias("punctuality"),
        F.avg(minutes_between(advertised_time, actual_time)).alias(
            "mean_delay_minutes"
        ),
    )


def station_delay_quantiles(announcements: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles per station. Only sketches are shuffled, so busy hubs do not cause skew."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    quantiles = approx_quantiles(F.col("delay"), probabilities.values())
    return (
        _filter_station_arrivals(announcements)
        .filter(_is_not_canceled() & F.col("actual").isNotNull())
        .withColumn("delay", minutes_between(F.col("advertised"), F.col("actual")))
        .groupBy("station_code")
        .agg(
            F.count("*").alias("arrivals"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
