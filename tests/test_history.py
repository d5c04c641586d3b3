from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from railtally import schemas
from railtally.errors import EmptyResultError, MissingColumnsError
from railtally.jobs import daily_trips, history
from railtally.sources.day_files import read_day_files, write_day_files
from railtally.sources.partitions import PartitionedTable
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    corrupt_last_row_group,
    day_file_name,
    journey,
    station_register,
    table,
    trip,
)
from tests.support import assert_rows, collect_job_metrics


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def make_filed_trips_df(*trips):
    return table(schemas.FILED_TRIPS, trips)


def read_history(store, *columns):
    return store.history.read().select("advertised_train_ident", *columns)


def write_single_row_parquet(directory, name, **columns):
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({column: [value] for column, value in columns.items()}),
        Path(directory, name),
    )


def test_legacy_and_current_day_files_are_read_with_standard_schema(spark, tmp_path):
    directory, special_char_name = (
        tmp_path / "day files",
        "trips_combined_50%+å #1.parquet",
    )
    write_single_row_parquet(
        directory,
        day_file_name(1),
        AdvertisedTrainIdent=7,
        TripDate=DAY,
        start_planned="2026-10-20T10:00:00+02:00",
    )
    write_single_row_parquet(
        directory,
        day_file_name(2),
        advertised_train_ident="replaced",
        trip_start_date=DAY,
    )
    write_single_row_parquet(directory, "trips_combined_total.parquet", anything=1)
    # Simulate a corrupt file.
    (directory / day_file_name(3)).write_text("not Parquet")
    write_day_files(
        make_filed_trips_df(
            trip("8", file_name=day_file_name(2)),
            trip("9", file_name=special_char_name),
        ),
        str(directory),
    )

    result = read_day_files(spark, str(directory))
    assert result.unreadable == [str(directory / day_file_name(3))]
    assert result.rows.dtypes == make_filed_trips_df().dtypes
    expected = [
        ("7", at("08:00"), day_file_name(1)),
        ("8", at("08:00"), day_file_name(2)),
        ("9", at("08:00"), special_char_name),
    ]
    assert_rows(
        result.rows.select(
            "advertised_train_ident", "departure_advertised", "file_name"
        ),
        expected,
    )


def test_corrupt_day_files_are_skipped_entirely(spark, tmp_path):
    # Simulated corruption: an empty file, a truncated file, an empty directory, and a corrupt part among valid ones.
    key = {"advertised_train_ident": "1", "trip_start_date": DAY}
    write_single_row_parquet(tmp_path, day_file_name(1), **key)
    valid_bytes = (tmp_path / day_file_name(1)).read_bytes()
    (tmp_path / day_file_name(2)).touch()
    (tmp_path / day_file_name(3)).write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (tmp_path / day_file_name(4)).mkdir()
    write_single_row_parquet(tmp_path / day_file_name(5), "a.parquet", **key)
    (tmp_path / day_file_name(5) / "b.parquet").write_bytes(valid_bytes[:-1])

    result = read_day_files(spark, str(tmp_path))
    assert result.unreadable == [
        str(tmp_path / day_file_name(day)) for day in (2, 3, 4, 5)
    ]
    assert_rows(result.rows.select("file_name"), [(day_file_name(1),)])


def test_files_with_valid_footer_and_corrupt_row_group_are_reported_and_skipped(store):
    directory = Path(store.day_files_path)
    write_day_files(
        make_filed_trips_df(
            trip("sound", file_name=day_file_name(1)),
            trip("own", file_name=day_file_name(2)),
        ),
        str(directory),
    )
    imported_table = pa.table(
        {
            "advertised_train_ident": list(map(str, range(9000))),
            "trip_start_date": [DAY] * 9000,
        }
    )
    pq.write_table(imported_table, directory / day_file_name(3), row_group_size=5000)
    for path in (
        *directory.glob(f"*={day_file_name(2)}/*.parquet"),
        directory / day_file_name(3),
    ):
        corrupt_last_row_group(path)
    report = history.consolidate(store)
    assert [path.rpartition("_")[2] for path in report.unreadable_files] == [
        "20261002.parquet",
        "20261003.parquet",
    ]
    assert_rows(read_history(store), [("sound",)])


def test_consolidate_deduplicates_once_and_avoids_a_job_per_managed_file(spark, store):
    def write_trips(num_days):
        trips = [
            trip(str(number), file_name=day_file_name(day))
            for day in range(num_days)
            for number in range(100)
        ]
        write_day_files(make_filed_trips_df(*trips), store.day_files_path)

    write_trips(2)
    initial_metrics, rerun_metrics = (
        collect_job_metrics(spark, lambda: history.consolidate(store)) for _ in range(2)
    )
    assert rerun_metrics.rows_shuffled == initial_metrics.rows_shuffled
    write_trips(28)
    assert (
        collect_job_metrics(spark, lambda: history.consolidate(store)).jobs
        <= rerun_metrics.jobs + 1
    )


def test_trip_is_removed_from_canceled_output_when_actual_times_arrive(store):
    for actual_time, expected_counts in (
        (None, (0, 1)),
        (at("09:00"), (1, 0)),
        (None, (0, 1)),
    ):
        events_df = table(
            schemas.ANNOUNCEMENTS,
            journey("1", canceled=True, time_at_location_with_seconds=actual_time),
        )
        daily_trips.build_days(events_df, station_register(), store, impute=False)
        assert (
            store.daily_trips.read().count(),
            store.canceled_trips.read().count(),
        ) == expected_counts


def test_readable_day_file_requires_both_key_columns(spark, tmp_path):
    write_single_row_parquet(tmp_path, day_file_name(1), advertised_train_ident="1")
    with pytest.raises(
        MissingColumnsError, match=f"{day_file_name(1)}: trip_start_date"
    ):
        read_day_files(spark, str(tmp_path))


def test_deduplication_prefers_most_complete_then_latest_row(store):
    trips_df = make_filed_trips_df(
        trip("9", file_name=day_file_name(1), operator=""),
        trip("9", file_name=day_file_name(2)),
        trip("10", file_name=day_file_name(1), operator="old"),
        trip("10", file_name=day_file_name(2), train_owner="new"),
        trip("11", file_name="trips_combined_20261002_canceled.parquet"),
    )
    write_day_files(trips_df, store.day_files_path)
    report = history.consolidate(store)
    assert (report.rows_before, report.rows_after, report.removed_share) == (4, 2, 0.5)
    assert [
        tuple(row) for row in read_history(store, "operator", "train_owner").collect()
    ] == [
        ("10", None, "new"),
        ("9", "", None),
    ]


def test_every_history_file_is_sorted_by_train(store):
    trains = [str(number * 37 % 101) for number in range(101)]
    store.history.overwrite(
        make_filed_trips_df(
            *[trip(train, day) for train in trains for day in (DAY, NEXT_DAY)]
        )
    )
    history.merge_day_files(
        make_filed_trips_df(
            *[trip(f"{train}x", file_name=day_file_name(21)) for train in trains]
        ),
        store,
    )
    ids_per_file = [
        pq.ParquetFile(path).read()[0].to_pylist()
        for path in Path(store.history.path).glob("*=*/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 303 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_empty_consolidation_leaves_history_unchanged(store):
    store.history.overwrite(make_filed_trips_df(trip("1")))
    with pytest.raises(EmptyResultError):
        history.consolidate(store)
    assert_rows(read_history(store), [("1",)])


def test_history_overwrite_replaces_all_partitions_only_on_success(store):
    store.history.overwrite(make_filed_trips_df(trip("old"), trip("old", NEXT_DAY)))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.history.overwrite(
            make_filed_trips_df(trip("new")).withColumn(
                "operator", F.raise_error("disk full").cast("string")
            )
        )
    assert_rows(read_history(store), [("old",)] * 2)
    store.history.overwrite(make_filed_trips_df(trip("new")))
    assert_rows(read_history(store), [("new",)])


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(store):
    store.history.overwrite(
        make_filed_trips_df(
            trip("full", operator="A"), trip("tied"), trip("elsewhere", NEXT_DAY)
        )
    )
    unaffected_files = sorted(Path(store.history.path).glob(f"*={NEXT_DAY}/*"))
    updates_df = make_filed_trips_df(
        *[trip(train, file_name=day_file_name(21)) for train in ("full", "tied", "new")]
    )
    for _ in range(2):
        assert history.merge_day_files(updates_df, store) == [DAY]
        expected = [
            ("full", "kept"),
            ("tied", "replaced"),
            ("new", "inserted"),
            ("elsewhere", "kept"),
        ]
        assert_rows(read_history(store, "merge_action"), expected)
    assert sorted(Path(store.history.path).glob(f"*={NEXT_DAY}/*")) == unaffected_files


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    store, monkeypatch
):
    def clear_partition_and_fail(self, rows, regroup=True):
        self.replace_with_nothing([DAY])
        raise SimulatedJobFailure

    store.history.overwrite(make_filed_trips_df(trip("only here")))
    updates_df = make_filed_trips_df(trip("new", file_name=day_file_name(21)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PartitionedTable, "replace", clear_partition_and_fail)
        history.merge_day_files(updates_df, store)
    assert read_history(store).isEmpty()
    history.merge_day_files(updates_df, store)
    assert_rows(
        read_history(store, "merge_action"),
        [("only here", "kept"), ("new", "inserted")],
    )


def test_interrupted_backfill_resumes_with_remaining_days(store, monkeypatch):
    split_trip_events = journey("split") + journey("split", ingest_date=NEXT_DAY)
    events_df = table(
        schemas.ANNOUNCEMENTS,
        journey("1") + journey("2", day=NEXT_DAY) + split_trip_events,
    )
    attempts = []
    original_write_days = history.write_days

    def fail_on_second_call(announcements_df, stations_df, target_store, days):
        attempts.append(days)
        if len(attempts) == 2:
            raise SimulatedJobFailure
        return original_write_days(announcements_df, stations_df, target_store, days)

    monkeypatch.setattr(history, "write_days", fail_on_second_call)
    with pytest.raises(SimulatedJobFailure):
        history.backfill(events_df, station_register(), store, days_per_job=1)
    history.backfill(events_df, station_register(), store, days_per_job=1)
    assert attempts == [(DAY,), (NEXT_DAY,), (NEXT_DAY,)]
    expected = [
        ("1", day_file_name(20)),
        ("2", day_file_name(21)),
        ("split", day_file_name(21)),
    ]
    assert_rows(read_history(store, "file_name"), expected)
    history.consolidate(store)
    assert_rows(read_history(store, "file_name"), expected)
