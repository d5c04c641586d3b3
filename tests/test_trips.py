import random

import pytest

from railtally import schemas
from railtally.errors import EmptyResultError, MissingColumnsError
from railtally.jobs import daily_trips
from railtally.operators import runs, stations, trips
from railtally.sources.tables import read_register
from tests.builders import (
    DAY,
    NEXT_DAY,
    arrival,
    at,
    departure,
    journey,
    station_register,
    station,
    table,
)
from tests.support import assert_rows


def make_announcements_df(events):
    return table(schemas.ANNOUNCEMENTS, events)


def build_trips_from_events(events, *columns):
    return trips.build_trips(make_announcements_df(events), station_register()).select(
        "advertised_train_ident", *columns
    )


def test_trip_is_delayed_above_359_seconds():
    events = [
        event
        for seconds in (359, 359.5, 360, -60)
        for event in journey(str(seconds), seconds)
    ]
    expected = [
        ("359", 0, 359 / 60),
        ("359.5", 1, 359.5 / 60),
        ("360", 1, 6.0),
        ("-60", 0, -1.0),
    ]
    assert_rows(
        build_trips_from_events(events, "is_delayed", "delay_minutes"), expected
    )


def test_durations_round_half_to_even_and_may_be_negative():
    arrivals = [
        arrival("08:02:30", train="a"),
        arrival("08:03:30", train="b"),
        arrival("07:00", train="c"),
    ]
    events = [departure(train=train) for train in "abc"] + arrivals
    assert_rows(
        build_trips_from_events(events, "duration_actual_minutes"),
        [("a", 2), ("b", 4), ("c", -60)],
    )


def test_each_event_group_yields_trip_or_rejection_reason():
    events = [
        *journey(None),
        departure("23:30", train="over midnight"),
        arrival("00:30", train="over midnight", day=NEXT_DAY, ingest_date=DAY),
        departure("07:00", None, train="first unmeasured"),
        *journey("first unmeasured"),
        *journey("canceled", None, canceled=True),
        *journey("canceled midway"),
        arrival("08:30", train="canceled midway", canceled=True),
    ]
    assert_rows(
        build_trips_from_events(events, "canceled", "delay_minutes"),
        [("canceled", True, 0.0), ("canceled midway", False, 0.0)],
    )
    outcome_counts = {
        "no_key": 2,
        "no_arrival": 1,
        "no_departure": 1,
        "no_actual_time": 3,
        "canceled_trip": 2,
        "trip": 3,
    }
    assert_rows(
        trips.audit_rejections(make_announcements_df(events)),
        [(DAY, outcome, 1, row_count) for outcome, row_count in outcome_counts.items()],
    )


def test_attributes_use_first_array_element_of_departure_only():
    events = [
        departure(
            type_of_traffic=[None, {"code": "T2"}],
            deviation=[{"description": "Works"}, {"description": "x"}],
        ),
        arrival(operator="Late claim", type_of_traffic=[{"code": "T3"}]),
    ]
    assert_rows(
        build_trips_from_events(
            events, "operator", "trip_typeoftraffic", "deviation_description"
        ),
        [("1", None, None, "Works")],
    )


def test_trips_do_not_span_ingest_dates():
    assert build_trips_from_events(
        [departure(), arrival(ingest_date=NEXT_DAY)]
    ).isEmpty()


def test_simultaneous_events_are_ordered_by_activity_id_nulls_last():
    delay_by_id = {"b": 60, "a": 120, None: 180}
    events = [
        departure(activity_id=activity_id, operator=activity_id)
        for activity_id in delay_by_id
    ]
    events += [
        arrival(late_by=delay, activity_id=activity_id)
        for activity_id, delay in delay_by_id.items()
    ]
    assert_rows(
        build_trips_from_events(events, "operator", "delay_minutes"), [("1", "a", 3.0)]
    )


def test_conflicting_duplicates_resolve_independently_of_row_order():
    events = [
        departure(late_by=delay, activity_id="d", operator=operator)
        for delay in (0, 9)
        for operator in "AB"
    ]
    events += [arrival(late_by=delay, activity_id="a") for delay in (1, 400, 7)]
    shuffled_df = make_announcements_df(
        random.Random(2).sample(events * 2, 2 * len(events))
    ).repartition(3)
    assert_rows(
        trips.build_trips(shuffled_df, station_register()),
        trips.build_trips(make_announcements_df(events), station_register()),
    )


def test_station_joins_neither_duplicate_nor_drop_trips():
    register_with_duplicates_df = station_register().union(
        table(
            schemas.STATION_REGISTER, [station(9, " b b", "Beta yard", "POINT (1 1)")]
        )
    )
    events = [
        *journey("known"),
        departure(train="lost", location_signature=None),
        arrival(train="lost"),
    ]
    result_df = trips.build_trips(
        make_announcements_df(events), register_with_duplicates_df
    ).select("departure_station", "arrival_station", "distance_km")
    assert_rows(
        result_df, [("Alpha", "Beta", 111.19492664455873), (None, "Beta", None)]
    )


def test_station_dimension_requires_only_a_code_column():
    result_df = stations.build_station_dimension(
        table("location_code string", [("aa",), ("A A",), (None,)])
    )
    assert_rows(result_df, [("AA", None, None, None, None, 2)])
    with pytest.raises(MissingColumnsError):
        stations.build_station_dimension(table("name string", []))


def test_optional_columns_and_register_may_be_missing(spark, tmp_path):
    required_only_df = make_announcements_df(journey("1")).select(
        *trips.REQUIRED_COLUMNS
    )
    result_df = trips.build_trips(required_only_df, read_register(spark, str(tmp_path)))
    assert_rows(
        result_df.select("canceled", "operator", "arrival_station"),
        [(False, None, None)],
    )
    with pytest.raises(MissingColumnsError, match="location_signature"):
        trips.build_trips(
            required_only_df.drop("location_signature"), station_register()
        )


def test_build_days_overwrites_only_partitions_that_yield_trips(store):
    daily_trips.build_days(
        make_announcements_df(journey("old") + journey("old", day=NEXT_DAY)),
        station_register(),
        store,
    )
    refetched_df = make_announcements_df([*journey("new"), departure(day=NEXT_DAY)])
    for _ in range(2):
        report = daily_trips.build_days(
            refetched_df, station_register(), store, as_of=DAY.replace(day=22)
        )
        assert [day_report[:3] for day_report in report] == [
            (DAY, 1, 1.0),
            (NEXT_DAY, 0, 0.0),
        ]
        stored_df = store.daily_trips.read().select(
            "ingest_date", "advertised_train_ident"
        )
        assert_rows(stored_df, [(DAY, "new"), (NEXT_DAY, "old")])
    with pytest.raises(EmptyResultError):
        daily_trips.build_days(refetched_df, station_register(), store, days=[NEXT_DAY])


def test_canceled_trips_without_actual_times_are_stored_separately(store):
    events = [
        departure(late_by=None, canceled=True),
        arrival(late_by=None),
        *journey("half", None, canceled=True),
    ]
    daily_trips.build_days(
        make_announcements_df(events), station_register(), store, impute=False
    )
    assert_rows(store.canceled_trips.read().select("advertised_train_ident"), [("1",)])
    assert_rows(
        store.daily_trips.read().select("advertised_train_ident", "delay_minutes"),
        [("half", None)],
    )


def test_rebuild_days_clears_partition_when_refetch_yields_no_trips(store):
    initial_df = make_announcements_df(journey("1") + journey("1", day=NEXT_DAY))
    daily_trips.build_days(initial_df, station_register(), store)
    refetched_df = table(
        schemas.DELIVERIES, [arrival(train="other", fetched_at=at("23:00"))]
    )
    deliveries_df = initial_df.unionByName(refetched_df, allowMissingColumns=True)
    changes_df = daily_trips.rebuild_days(
        deliveries_df, station_register(), store, [DAY]
    )
    assert_rows(
        changes_df, [(DAY, True, 1, 0, 0, 1, 0), (NEXT_DAY, False, 1, 1, 0, 0, 0)]
    )


def test_runs_split_only_at_gaps_over_six_hours():
    events = [
        departure("17:59", activity_id="moved"),
        departure("23:59", activity_id="moved", location_signature="Öc"),
        arrival("05:59", 90, day=NEXT_DAY),
        departure("11:59:00.000001", day=NEXT_DAY, activity_id="moved"),
    ]
    second_run_time = at("11:59:00.000001", NEXT_DAY)
    expected = [
        ("1", at("17:59"), at("05:59", NEXT_DAY), "Aa", "Bb", 1.5, 2, 2),
        ("1", second_run_time, second_run_time, "Aa", None, None, 1, 1),
    ]
    assert_rows(runs.stitch_runs(make_announcements_df(events * 2)), expected)
