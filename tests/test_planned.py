import json
from datetime import timedelta
from pathlib import Path

import pytest

from railtally import schemas
from railtally.errors import EmptyResultError
from railtally.jobs import planned_trips
from railtally.operators import planned, stations
from tests.builders import (
    DAY,
    NEXT_DAY,
    STATIONS,
    at,
    planned_document,
    station_register,
    station,
    stop,
    table,
)
from tests.support import assert_rows


def make_planned_documents_df(*documents):
    return table(schemas.PLANNED_DOCUMENTS, documents)


def make_timetable_documents(day, train="1", **columns):
    return [
        planned_document(
            "departures",
            stop("08:00", "Aa", day, AdvertisedTrainIdent=train),
            day=day,
            **columns
        ),
        planned_document(
            "arrivals",
            stop("09:00", "Bb", day, AdvertisedTrainIdent=train),
            day=day,
            **columns
        ),
    ]


def test_plausible_duration_bounds_are_inclusive():
    durations_df = table(
        "duration_minutes double", [(-1.0,), (0.0,), (1500.0,), (1500.01,), (None,)]
    )
    assert_rows(durations_df.filter(planned.is_plausible()), [(0.0,), (1500.0,)])


def test_planned_distance_uses_last_non_null_geometry_per_station_code():
    entries = [
        *STATIONS,
        station(3, " bb ", "Moved", "POINT (18 61)"),
        station(4, "BB", "Unplaced", None),
    ]
    endpoints_df = table(
        "start_station string, end_station string", [("Aa", "BB"), ("AA", "B B")]
    )
    result_df = stations.with_planned_distance(
        endpoints_df, table(schemas.STATION_REGISTER, entries)
    )
    assert_rows(result_df, [("Aa", "BB", 222.39), ("AA", "B B", None)])


def test_curation_publishes_most_recent_stored_snapshot_as_latest(spark, store):
    negative_duration_docs = [
        planned_document("departures", stop("12:00", day=NEXT_DAY)),
        planned_document("arrivals", stop("11:00", day=NEXT_DAY)),
    ]
    documents_df = make_planned_documents_df(
        *make_timetable_documents(NEXT_DAY, "2"),
        *make_timetable_documents(NEXT_DAY, "2"),
        *negative_duration_docs
    )
    assert planned_trips.curate_documents(documents_df, station_register(), store) == (
        1,
        2,
        1,
        1.0,
    )
    planned_trips.curate_documents(
        make_planned_documents_df(*make_timetable_documents(DAY)),
        station_register(),
        store,
    )
    assert_rows(
        store.planned_trips.read().select("snapshot_date"), [(DAY,), (NEXT_DAY,)]
    )
    assert_rows(
        spark.read.parquet(store.latest_planned_path),
        store.planned_trips.read([NEXT_DAY]),
    )


def test_missing_target_snapshot_falls_back_to_last_modified(store):
    target_date = DAY + timedelta(days=5)
    documents_df = make_planned_documents_df(
        *make_timetable_documents(DAY, "resaved", modified_at=at("23:00")),
        *make_timetable_documents(NEXT_DAY)
    )
    planned_trips.curate_documents(documents_df, station_register(), store, target_date)
    assert_rows(
        store.planned_trips.read().select(schemas.PLANNED_TRIP_KEY),
        [(target_date, "resaved", DAY)],
    )


def test_curation_of_empty_input_raises_without_writing(store):
    with pytest.raises(EmptyResultError):
        planned_trips.curate_documents(
            make_planned_documents_df(planned_document("arrivals", body=None)),
            station_register(),
            store,
        )
    assert not Path(store.root).exists()
