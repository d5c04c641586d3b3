"""Queries that build trips from announcements, and the history from trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.errors import EmptyResultError
from railtally.jobs import daily_trips, history, nightly
from railtally.operators import runs, trips
from railtally.operators.days import collect_distinct_dates
from railtally.operators.history import with_ingest_date
from railtally.runtime import create_local_dataframe
from railtally.schemas import BIGINT, DATE, INT, STRING, struct
from railtally.sources.day_files import write_day_files
from railtally.sources.store import Store
from railtally.sources.tables import read_register, read_table


def _create_store_with_day_files(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    write_day_files(read_table(spark, data_dir, "daily_trips"), store.day_files_path)
    return store


def build_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one trip per train, trip date and ingest date, with delay, duration, station names and distance."""
    store = Store.scratch(spark)
    daily_trips.build_days(
        read_table(spark, data_dir, "announcements"),
        read_register(spark, data_dir),
        store,
    )
    return store.daily_trips.read()


def split_fully_canceled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips without imputing actual times, and route fully canceled trips to a separate output."""
    store = Store.scratch(spark)
    empty_register = create_local_dataframe(spark, [], schemas.STATION_REGISTER)
    daily_trips.write_days(
        read_table(spark, data_dir, "announcements"),
        empty_register,
        store,
        impute=False,
    )
    main = store.daily_trips.read().withColumn("output_name", F.lit("main"))
    canceled = store.canceled_trips.read().withColumn("output_name", F.lit("canceled"))
    time_columns = [
        "departure_advertised",
        "departure_actual",
        "arrival_advertised",
        "arrival_actual",
    ]
    return main.union(canceled).select(
        "ingest_date",
        *schemas.TRIP_KEY,
        "output_name",
        "canceled",
        *time_columns,
        "delay_minutes"
    )


def rebuild_refetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all days, rebuild the refetched ones, and count the changes to their trips."""
    store = Store.scratch(spark)
    initial, refetches = (
        read_table(spark, data_dir, name)
        for name in ("announcements", "announcement_refetches")
    )
    register = read_register(spark, data_dir)
    daily_trips.write_days(initial, register, store)
    deliveries = initial.unionByName(refetches, allowMissingColumns=True)
    return daily_trips.rebuild_days(
        deliveries, register, store, collect_distinct_dates(refetches)
    )


def trip_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every announcement as either used in a trip or rejected with a reason."""
    return trips.audit_rejections(read_table(spark, data_dir, "announcements"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trips enriched with station names, county and distance, per ingest date."""
    enriched_trips = trips.build_trips(
        read_table(spark, data_dir, "announcements"), read_register(spark, data_dir)
    )
    return trips.enrichment_coverage(enriched_trips)


def stitch_overnight_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct complete train runs across midnight and across ingest dates."""
    return runs.stitch_runs(read_table(spark, data_dir, "announcements"))


def consolidate_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the day files into the trip history, keeping the most complete row per train and date."""
    store = _create_store_with_day_files(spark, data_dir)
    history.consolidate(store)
    return store.history.read().select(schemas.TRIPS.names)


def upsert_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day files into the stored history and return it with each trip's merge action."""
    store = Store.scratch(spark)
    store.history.overwrite(read_table(spark, data_dir, "trip_history"))
    history.merge_day_files(read_table(spark, data_dir, "daily_trips"), store)
    return store.history.read().drop("file_name")


def backfill_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from all ingested days and return it with each trip's ingest date."""
    store = Store.scratch(spark)
    history.backfill(
        read_table(spark, data_dir, "announcements"),
        read_register(spark, data_dir),
        store,
    )
    return with_ingest_date(store.history.read()).select(
        *schemas.TRIPS.names, "ingest_date"
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five nightly steps as of the latest fetch, and return each step's status and written row count."""
    as_of = (
        read_table(spark, data_dir, "feed_responses")
        .agg(F.max("fetched_at").cast("date"))
        .first()[0]
    )
    if as_of is None:
        raise EmptyResultError("There are no responses to take the night's date from.")
    results = nightly.run_nightly(
        data_dir, _create_store_with_day_files(spark, data_dir), as_of
    )
    schema = struct(
        step_no=INT, step_name=STRING, as_of=DATE, status=STRING, rows_written=BIGINT
    )
    return create_local_dataframe(spark, results, schema)
