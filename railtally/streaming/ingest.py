"""Streams that keep the raw announcements, daily trips and trip history up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railtally.jobs.daily_trips import overwrite_days
from railtally.jobs.history import merge_day_files
from railtally.jobs.landing import extend_deliveries
from railtally.operators import trips
from railtally.operators.deliveries import get_latest_delivery_rows, to_raw_layout
from railtally.operators.feed import decode_responses
from railtally.runtime import cached
from railtally.sources.store import Store
from railtally.streaming.batches import log_batch, start_stream

TRIP_REFRESH_COLUMNS = (*trips.DETAILED_COLUMNS, "fetched_at")


def land_feed(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the latest fetch per date and kind in the raw store. A fetch may span any number of batches."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        extend_deliveries(decode_responses(batch), batch_id, store)

    return start_stream(responses, store, "feed_landing", land_batch, every)


def refresh_trips(
    deliveries: DataFrame, register: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Rebuild the daily trips for each date in a batch from that date's latest deliveries.

    Only each delivery's candidate endpoints are logged, so a rebuild reads about one row per trip.
    """
    name = "trip_refresh"

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        endpoints = trips.find_trip_endpoints(
            to_raw_layout(batch), "kind", "fetched_at", detailed=True
        )
        dates, logged = log_batch(endpoints, batch_id, store, name, "ingest_date")
        with cached(
            trips.to_standard_trips(
                trips.merge_endpoints(get_latest_delivery_rows(logged)), register
            )
        ) as daily_trips:
            overwrite_days(daily_trips, store, dates)

    return start_stream(
        deliveries.select(*TRIP_REFRESH_COLUMNS), store, name, refresh_batch, every
    )


def upsert_history(
    day_file_trips: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert day-file rows into the history as they arrive. The merge is idempotent, so no batch log is needed."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_day_files(batch, store)

    return start_stream(day_file_trips, store, "history_upsert", upsert_batch, every)
