"""Queries for getting to know the trip history before reporting or modelling on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from railtally import schemas
from railtally.operators import distributions, history, profiling
from railtally.sources.history import PUBLISH_SORT_COLUMNS
from railtally.sources.tables import read_table

_NUMERIC_COLUMNS = [
    field.name for field in schemas.TRIPS if isinstance(field.dataType, NumericType)
]
_CATEGORICAL_COLUMNS = [
    "canceled",
    "operator",
    "train_owner",
    "trip_typeoftraffic",
    "end_station_county",
    "deviation_description",
]


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip history, excluding the lineage columns added by the store."""
    trips = read_table(spark, data_dir, "trip_history")
    return trips.select([name for name in schemas.TRIPS.names if name in trips.columns])


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, date range, distinct day and train counts, and delay rate."""
    return history.history_summary(_read_history(spark, data_dir))


def preview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten trips, ordered by date and train."""
    return profiling.preview(_read_history(spark, data_dir), PUBLISH_SORT_COLUMNS, 10)


def history_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column."""
    return profiling.value_counts(
        _read_history(spark, data_dir), _CATEGORICAL_COLUMNS
    ).withColumnRenamed("count", "trips")


def profile_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per column to detect constant and identifier columns."""
    return profiling.column_cardinality(_read_history(spark, data_dir))


def describe_history_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of every numeric column."""
    return profiling.describe_numeric_columns(
        _read_history(spark, data_dir), _NUMERIC_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric columns, excluding `delay_minutes` as `is_delayed` is derived from it."""
    columns = [name for name in _NUMERIC_COLUMNS if name != "delay_minutes"]
    return profiling.correlations(_read_history(spark, data_dir), columns, "is_delayed")


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of arrival delays with 50 equal-width bins."""
    return distributions.histogram(
        _read_history(spark, data_dir), "delay_minutes"
    ).withColumnRenamed("count", "trips")


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for arrival delay using exact quartiles."""
    stats = distributions.box_stats(_read_history(spark, data_dir), "delay_minutes")
    return stats.withColumnRenamed("median", "median_delay")


def approx_operator_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for arrival delay per operator using approximate quartiles."""
    return (
        distributions.estimated_box_stats(
            _read_history(spark, data_dir), ["operator"], "delay_minutes"
        )
        .withColumnRenamed("median", "median_delay")
        .withColumn("outliers", F.col("low_outliers") + F.col("high_outliers"))
        .drop("low_outliers", "high_outliers")
    )
