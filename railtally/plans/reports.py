"""Queries that report RT+5 punctuality: the share of arrivals at most 5 min 59 s late."""

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.times import LOCAL_ZONE
from railtally.jobs import publishing
from railtally.operators import punctuality, sections, trips
from railtally.sources.store import Store
from railtally.sources.tables import read_register, read_table


def operator_punctuality_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per operator directly from the raw announcements."""
    endpoints = trips.find_trip_endpoints(read_table(spark, data_dir, "announcements"))
    return punctuality.punctuality_by(trips.to_timed_trips(endpoints), "operator")


def refresh_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the stored report: overall, and by operator, destination county, hour, weekday and month."""
    return publishing.refresh_report(
        read_table(spark, data_dir, "trip_history"), Store.scratch(spark)
    )


def delay_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per destination station, with coordinates for a map."""
    return punctuality.punctuality_by_destination(
        read_table(spark, data_dir, "trip_history"), read_register(spark, data_dir)
    )


def delay_by_local_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute punctuality by weekday and hour in the local time zone."""
    return punctuality.punctuality_by_local_time(
        read_table(spark, data_dir, "trip_history"), zone
    )


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality, median delay and maximum delay for each directed route."""
    return punctuality.punctuality_by_route(read_table(spark, data_dir, "trip_history"))


def delay_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how delay risk varies with distance, hour and weekday."""
    return punctuality.risk_factors(read_table(spark, data_dir, "trip_history"))


def operator_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators per month, without counting canceled trips as on time."""
    return punctuality.monthly_scorecard(read_table(spark, data_dir, "trip_history"))


def county_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day punctuality per destination county."""
    return punctuality.county_trend(read_table(spark, data_dir, "trip_history"))


def station_stop_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per station, including intermediate stops."""
    return punctuality.punctuality_by_station(
        read_table(spark, data_dir, "announcements")
    )


def delay_growth_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in delay minutes between consecutive stations, to show where delays arise."""
    return sections.delay_growth(read_table(spark, data_dir, "announcements"))


def approx_station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay at each station."""
    return punctuality.station_delay_quantiles(
        read_table(spark, data_dir, "announcements")
    )
