"""Streaming tests. Streams restart for each new set of input files, which also covers checkpoint recovery."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from railtally import schemas
from railtally.models.bundle import DelayModel
from railtally.models.classifiers import BoostingParams, fit_boosting
from railtally.models.dataset import Dataset
from railtally.sources.partitions import PartitionedTable
from railtally.streaming import batches, ingest, monitoring, scoring
from tests.builders import (
    DAY,
    NEXT_DAY,
    arrival,
    at,
    response_body,
    day_file_name,
    departure,
    journey,
    prediction,
    station_register,
    feed_record,
    feed_response,
    table,
    trip,
    write_file,
)
from tests.support import assert_rows, collect_job_metrics


class FileStreamHarness:
    """A streaming file source backed by a directory that tests add Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = batches.watch_folder(
            spark, str(folder), schema, files_per_batch=1
        )

    def add(self, *rows):
        write_file(self.folder / f"{next(self.numbers)}.parquet", self.schema, rows)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    source_ids = count()
    return lambda schema: FileStreamHarness(
        spark, tmp_path / f"inbox{next(source_ids)}", schema
    )


@pytest.fixture
def run_twice(monkeypatch):
    """Return a helper that fails a stream right after a table write, then restarts it to replay the micro-batch."""
    original_write = PartitionedTable._write

    def run(start_query, fail_after_table):
        def write_then_fail(self, *args):
            original_write(self, *args)
            if self.path == fail_after_table.path:
                raise RuntimeError("killed by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed by the test"
        ):
            patch.setattr(PartitionedTable, "_write", write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_replay_emits_all_rows_across_multiple_batches(store):
    df = table("n int", [(n % 7,) for n in range(20)])
    collected = []
    stream_df = batches.replay_as_stream(df, df.schema)
    batches.start_stream(
        stream_df,
        store,
        "probe",
        lambda batch_df, _: collected.append(batch_df.collect()),
        None,
    ).awaitTermination()
    assert len(collected) == 3
    assert_rows([row for batch in collected for row in batch], df)


def test_fetch_can_span_batches_and_supersedes_late_arriving_older_fetch(
    inbox, store, run_twice
):
    def make_response(fetch_day, activity_id):
        return feed_response(
            response_body(feed_record("Avgang", ActivityId=activity_id)), fetch_day
        )

    responses = inbox(schemas.FEED_RESPONSES)
    ingest.land_feed(responses.add(feed_response(None)), store).awaitTermination()
    ingest.land_feed(
        responses.add(make_response(22, "first half")), store
    ).awaitTermination()
    responses.add(make_response(22, "second half"), make_response(21, "stale"))
    run_twice(lambda: ingest.land_feed(responses.stream, store), store.raw_days)
    assert_rows(
        store.raw_days.read().select("activity_id"), [("first half",), ("second half",)]
    )


def test_refetch_removes_stale_trips_and_adds_trips_from_later_batch(
    inbox, store, run_twice
):
    deliveries = inbox(schemas.DELIVERIES)
    refetch = {"fetched_at": at("23:00")}

    def start_refresh():
        return ingest.refresh_trips(deliveries.stream, station_register(), store)

    def read_daily_trips():
        return store.daily_trips.read().select(
            "advertised_train_ident", "delay_minutes"
        )

    deliveries.add(*journey("1"), *journey("2"), *journey("tomorrow", day=NEXT_DAY))
    start_refresh().awaitTermination()
    deliveries.add(arrival(train="unmatched", **refetch))
    start_refresh().awaitTermination()
    assert_rows(read_daily_trips(), [("tomorrow", 0.0)])
    deliveries.add(arrival(late_by=600, train="2", **refetch))
    run_twice(start_refresh, store.daily_trips)
    assert_rows(read_daily_trips(), [("tomorrow", 0.0), ("2", 10.0)])


def test_history_upsert_is_independent_of_file_order(inbox, store):
    source = inbox(schemas.FILED_TRIPS)
    source.add(
        trip("tied", file_name=day_file_name(22)),
        trip("thin", file_name=day_file_name(22)),
    )
    ingest.upsert_history(source.stream, store).awaitTermination()
    source.add(
        trip("tied", file_name=day_file_name(21)),
        trip("thin", file_name=day_file_name(21), operator="A"),
    )
    ingest.upsert_history(source.stream, store).awaitTermination()
    history_df = store.history.read().select("advertised_train_ident", "file_name")
    assert_rows(history_df, [("tied", day_file_name(22)), ("thin", day_file_name(21))])


def test_hourly_traffic_deduplicates_late_arriving_events(inbox, store, run_twice):
    announcements = inbox(schemas.ANNOUNCEMENTS)
    event = departure("08:59")
    announcements.add(
        event,
        event,
        {**arrival(), "advertised_time_at_location": None},
        arrival(day=NEXT_DAY),
    )
    monitoring.count_hourly_traffic(announcements.stream, store).awaitTermination()
    announcements.add(
        {**event, "canceled": True, "ingest_date": NEXT_DAY}, arrival("08:00")
    )
    run_twice(
        lambda: monitoring.count_hourly_traffic(announcements.stream, store),
        store.hourly_traffic,
    )
    assert_rows(store.hourly_traffic.read([DAY]), [(at("08:00"), 2, 1, 1, 1, DAY)])
    assert store.hourly_traffic.read().count() == 2


def test_later_arrival_updates_or_retracts_trip(inbox, store):
    announcements = inbox(schemas.ANNOUNCEMENTS)
    steps = [
        (journey("1"), [(DAY, 1, 0, 1.0, 0.0)]),
        ([arrival("10:00", None)], []),
        ([arrival("11:00", 600)], [(DAY, 1, 1, 0.0, 10.0)]),
    ]
    for events, expected in steps:
        monitoring.track_daily_punctuality(
            announcements.add(*events), store
        ).awaitTermination()
        assert_rows(store.daily_punctuality.read(), expected)


def test_matched_pairs_are_written_exactly_once_regardless_of_arrival_order(
    inbox, store, run_twice
):
    predictions = inbox(schemas.PREDICTIONS)
    history = inbox(schemas.TRIPS)

    def start_monitoring():
        return monitoring.monitor_predictions(predictions.stream, history.stream, store)

    predictions.add(
        prediction("1", 0.9),
        prediction("1", 0.9),
        prediction("2", 0.9),
        prediction(None, 0.9),
    )
    history.add(trip("2"), trip("3", delay_minutes=7.0))
    start_monitoring().awaitTermination()
    predictions.add(prediction("3", 0.1))
    history.add(trip("1", delay_minutes=6.0))
    run_twice(start_monitoring, store.matched_pairs)
    assert_rows(store.prediction_accuracy.read(), [(DAY, 4, 0, 1, 1, 2, 2 / 3, 2 / 3)])
    assert_rows(
        store.matched_pairs.read().select("advertised_train_ident", "weight"),
        [("1", 2), ("2", 1), ("3", 1)],
    )


def hour_of_feed(hour):
    return {
        schemas.FEED_RESPONSES: [
            feed_response(
                response_body(
                    *[feed_record("Avgang", f"{hour:02}:00") for _ in range(500)]
                )
            )
        ]
    }


def hour_of_traffic(hour):
    return {
        schemas.ANNOUNCEMENTS: [departure(f"{hour:02}:{i % 60:02}") for i in range(500)]
    }


def hour_of_predictions(hour):
    trains = list(map(str, range(250)))
    start = at(f"{hour:02}:00")
    return {
        schemas.PREDICTIONS: [
            prediction(train, 0.9, start_planned=start) for train in trains
        ],
        schemas.TRIPS: [trip(train, departure_advertised=start) for train in trains],
    }


@pytest.mark.parametrize(
    ("start", "hour_of"),
    [
        (ingest.land_feed, hour_of_feed),
        (monitoring.count_hourly_traffic, hour_of_traffic),
        (monitoring.monitor_predictions, hour_of_predictions),
    ],
)
def test_batch_cost_scales_with_new_rows_not_existing_daily_data(
    spark, inbox, store, start, hour_of
):
    sources = {schema: inbox(schema) for schema in hour_of(0)}

    def process_hours(*hours):
        streams = [
            source.add(*[row for hour in hours for row in hour_of(hour)[source.schema]])
            for source in sources.values()
        ]
        return collect_job_metrics(
            spark, lambda: start(*streams, store).awaitTermination()
        )

    _ = process_hours(0)
    baseline_metrics = process_hours(1)
    _ = process_hours(*range(2, 23))
    final_metrics = process_hours(23)
    assert 500 <= final_metrics.rows_written <= 1.1 * baseline_metrics.rows_written
    assert final_metrics.rows_shuffled <= 1.1 * baseline_metrics.rows_shuffled + 10


def test_batch_replay_does_not_duplicate_alerts(inbox, store, run_twice):
    history = [
        trip(str(n), distance_km=500.0 * (n % 2), delay_minutes=10.0 * (n % 2))
        for n in range(100)
    ]
    dataset = Dataset.prepare(table(schemas.TRIPS, history))
    stump = fit_boosting(
        dataset.training,
        settings=BoostingParams(rounds=1, max_depth=1, learning_rate=0.1),
    )
    DelayModel(dataset.encoder, dataset.scaling, stump).save(store.model_path)
    planned = inbox(schemas.PLANNED_TRIPS)

    def start_scoring():
        return scoring.score_planned(
            planned.stream, station_register(), store.model_path, store
        )

    planned.add(
        trip("far", snapshot_date=DAY, distance_km=480.0),
        trip("near", snapshot_date=DAY),
    )
    start_scoring().awaitTermination()
    planned.add(trip("farther", snapshot_date=DAY, distance_km=900.0))
    run_twice(start_scoring, store.alerts)
    assert_rows(
        store.alerts.read().select("advertised_train_ident"), [("far",), ("farther",)]
    )
    assert store.live_predictions.read().count() == 3
