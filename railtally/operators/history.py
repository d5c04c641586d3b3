"""Maintain the trip history, keeping the most complete record for each train and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.measures import delayed_count, divide_or_zero
from railtally.operators.ranking import keep_last

# Daily files are named trips_combined_YYYYMMDD.parquet. Canceled-trip files and the total file share their directory.
DAY_FILE_PREFIX = "trips_combined_"
DAY_FILE_SUFFIX = ".parquet"
CANCELED_MARK = "_canceled"
TOTAL_FILE = "trips_combined_total.parquet"

_NON_KEY_COLUMNS = tuple(
    name for name in schemas.TRIPS.names if name not in schemas.TRIP_KEY
)


def is_day_file(file_name: str) -> bool:
    """Check whether a file name identifies a daily trip file."""
    is_trip_file = file_name.startswith(DAY_FILE_PREFIX) and file_name.endswith(
        DAY_FILE_SUFFIX
    )
    return is_trip_file and CANCELED_MARK not in file_name and file_name != TOTAL_FILE


def filter_day_file_rows(trips: DataFrame) -> DataFrame:
    """Keep the trips whose `file_name` identifies a daily trip file."""
    file_name = F.col("file_name")
    is_trip_file = file_name.startswith(DAY_FILE_PREFIX) & file_name.endswith(
        DAY_FILE_SUFFIX
    )
    return trips.filter(
        is_trip_file & ~file_name.contains(CANCELED_MARK) & (file_name != TOTAL_FILE)
    )


def day_file_name(ingest_date: date) -> str:
    """Return the daily file name for an ingest date."""
    return f"{DAY_FILE_PREFIX}{ingest_date:%Y%m%d}{DAY_FILE_SUFFIX}"


def with_day_file_name(daily_trips: DataFrame) -> DataFrame:
    """Add a `file_name` column derived from `ingest_date`."""
    date_str = F.translate(F.col("ingest_date").cast("string"), "-", "")
    return daily_trips.withColumn(
        "file_name", F.concat(F.lit(DAY_FILE_PREFIX), date_str, F.lit(DAY_FILE_SUFFIX))
    )


def with_ingest_date(trips: DataFrame) -> DataFrame:
    """Add an `ingest_date` column parsed from `file_name`. Inverse of `with_day_file_name`."""
    date_str = F.substring("file_name", len(DAY_FILE_PREFIX) + 1, 8)
    return trips.withColumn("ingest_date", F.try_to_date(date_str, "yyyyMMdd"))


def _non_null_count() -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in _NON_KEY_COLUMNS).alias(
        "filled"
    )


def dedup_by_completeness(
    trips: DataFrame, value_cols: Sequence[str] = _NON_KEY_COLUMNS
) -> DataFrame:
    """Keep the row with the fewest nulls per train and date, breaking ties by the latest file.

    All columns count towards completeness, but only the key, `value_cols` and `file_name` are shuffled and kept.
    """
    candidates = trips.select(
        *schemas.TRIP_KEY, *value_cols, "file_name", _non_null_count()
    )
    return keep_last(candidates, schemas.TRIP_KEY, ["filled", "file_name"]).drop(
        "filled"
    )


def merge_trips(history: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Upsert rows from daily files into the trip history and return the result.

    `merge_action` records the outcome for each row: 'inserted', 'replaced' or 'kept'. Merging the same file
    again preserves the existing action of its rows, so the merge is idempotent.
    """
    incoming = new_trips.select(*schemas.FILED_TRIPS.names, F.lit(True).alias("is_new"))
    candidates = history.withColumn("is_new", F.lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    stored = F.max(
        F.when(~F.col("is_new"), F.struct("file_name", "merge_action"))
    ).alias("stored")
    is_same_file = F.col("stored.file_name").eqNullSafe(F.col("file_name"))
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_same_file, F.coalesce("stored.merge_action", F.lit("kept")))
        .otherwise("replaced")
    )
    merged = keep_last(
        candidates, schemas.TRIP_KEY, [_non_null_count(), "file_name", "is_new"], stored
    )
    return merged.select(*schemas.FILED_TRIPS.names, action.alias("merge_action"))


def history_summary(history: DataFrame) -> DataFrame:
    """Return a single row with the trip count, date range, distinct days and trains, and delay rate."""
    return history.agg(
        F.count("*").alias("trips"),
        F.min("trip_start_date").alias("first_date"),
        F.max("trip_start_date").alias("last_date"),
        F.count_distinct("trip_start_date").alias("distinct_days"),
        F.count_distinct("advertised_train_ident").alias("distinct_trains"),
        delayed_count().alias("delayed_trips"),
        divide_or_zero(100 * delayed_count(), F.count("*")).alias("delayed_percent"),
    )
