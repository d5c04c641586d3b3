"""Test queries on small synthetic inputs against hand-computed results, covering nulls, ties and boundary values."""

import logging
import math
from datetime import date, datetime, timedelta

import pytest

from railtally.models.features import FEATURES
from railtally.plans.catalog import all_queries
from tests.builders import (
    DAY,
    NEXT_DAY,
    STATIONS,
    arrival,
    at,
    day_file_name,
    departure,
    planned_document,
    event,
    prediction,
    station,
    stop,
    trip,
    write_inputs,
)
from tests.support import assert_rows


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, *args, **tables):
        return all_queries()[name](
            spark, write_inputs(tmp_path, **{"station_info": STATIONS, **tables}), *args
        )

    return run_query


def trips(columns, *rows):
    """Build one trip per row, each with a unique train ID. A `day` column sets the trip date."""
    return [
        trip(str(train_number), **dict(zip(columns.split(), row)))
        for train_number, row in enumerate(rows)
    ]


def make_planned_trip(train, day=DAY, **overrides):
    key = {"advertised_train_ident": train, "snapshot_date": day, "service_date": day}
    return {**key, "start_planned": at("08:00", day), **overrides}


def test_ingest_volume_groups_by_local_hour_and_zero_fills_missing_days(query):
    third_day = DAY + timedelta(days=2)
    events = [
        *[departure("21:59:59")] * 2,
        arrival("22:00"),
        event(" Avgang", "22:30"),
        event(None, "22:00", day=date(2026, 10, 1), ingest_date=DAY),
        departure(day=third_day, advertised_time_at_location=None),
    ]
    volume_df = query("hourly_ingest_volume", announcements=events)
    assert_rows(
        volume_df.filter("total_rows > 0"),
        [(DAY, 23, 2, 0, 0, 2, 5), (DAY, 0, 0, 1, 2, 3, 5)],
    )
    hours_per_day_df = volume_df.groupBy("ingest_date", "day_rows").count()
    assert_rows(hours_per_day_df, [(DAY, 5, 24), (NEXT_DAY, 0, 24), (third_day, 0, 24)])


def test_register_gaps_report_first_missing_field_of_first_entry(query):
    register = [
        *STATIONS,
        station(3, "c c", None, None),
        station(4, "CC", "Late entry", "POINT (1 2)"),
        station(5, "Dd", "Delta", "POINT (1)", None),
        station(6, "Ee", "Epsilon", "POINT (1 2)", None),
    ]
    stops = [
        ("Aa", "1"),
        (None, "1"),
        ("Dd", "1"),
        ("Ee", None),
        ("Xx", "1"),
        *[("Cc", "1")] * 2,
        ("\xa0cc", "01"),
    ]
    events = [arrival(location_signature=code, train=train) for code, train in stops]
    events[-1]["ingest_date"] = NEXT_DAY
    expected = [
        ("CC", "no_name", 3, 2, 2, DAY, NEXT_DAY),
        ("DD", "no_position", 1, 1, 1, DAY, DAY),
        ("EE", "no_county", 1, 0, 1, DAY, DAY),
        ("XX", "not_listed", 1, 1, 1, DAY, DAY),
    ]
    assert_rows(
        query("station_register_gaps", announcements=events, station_info=register),
        expected,
    )


def test_planned_summary_interpolates_median_duration(query):
    rows = [
        ("1", 10, 1, 5.0),
        ("2", 10, 0, None),
        (None, 21, 0, None),
        ("3", 90, 0, 0.0),
    ]
    planned_trips = [
        make_planned_trip(
            train, duration_minutes=minutes, any_canceled=canceled, distance_km=km
        )
        for train, minutes, canceled, km in rows
    ]
    assert_rows(
        query("planned_summary", planned_trips=planned_trips),
        [(DAY, 4, 0.25, 10.0, 15.5, 90.0, 0.5)],
    )


def test_top_ten_routes_break_ties_by_code_point(query):
    start_stations = ["Ö", "Ö", "Å", "a", "<UNKNOWN>", *"HGFEDCBA"]
    planned_trips = [
        make_planned_trip(str(train_number), start_station=start, end_station="X")
        for train_number, start in enumerate(start_stations)
    ]
    single_trip_routes = [
        (DAY, rank, f"{start}→X", 1)
        for rank, start in enumerate(["<UNKNOWN>", *"ABCDEFGH"], start=2)
    ]
    assert_rows(
        query("top_planned_routes", planned_trips=planned_trips),
        [(DAY, 1, "Ö→X", 2), *single_trip_routes],
    )


def test_dedup_audit_reports_all_five_stages_even_when_empty(query):
    duplicate_id_stops = [stop("08:00", ActivityId="a"), stop("09:00", ActivityId=" a")]
    null_id_stops = [stop("10:00", ActivityId=None), stop("11:00", ActivityId=None)]
    documents = [
        planned_document(
            "arrivals", *duplicate_id_stops, *null_id_stops, stop("08:00", " aa")
        )
    ]
    daily_trips = [
        trip("1", file_name=file_name)
        for file_name in (
            day_file_name(1),
            day_file_name(2),
            "trips_combined_total.parquet",
        )
    ]
    expected = [
        ("arrivals", "activity_id", 5, 3, 2, 40.0),
        ("arrivals", "stop_event", 3, 2, 1, 100 / 3),
        ("departures", "activity_id", 0, 0, 0, None),
        ("departures", "stop_event", 0, 0, 0, None),
        ("daily_trips", "trip_key", 2, 1, 1, 50.0),
    ]
    assert_rows(
        query("dedup_audit", planned_documents=documents, daily_trips=daily_trips),
        expected,
    )


def test_planned_versus_actual_trips_assigns_first_matching_outcome(query):
    planned_trips = [
        make_planned_trip(train)
        for train in ("kept", "moved", "off", "silent", "timeless", None)
    ]
    planned_trips.append(
        make_planned_trip(
            "kept", snapshot_date=DAY - timedelta(days=5), start_planned=at("07:00")
        )
    )
    actual_trips = [
        trip("kept", delay_minutes=2.0),
        trip("moved", departure_advertised=at("07:59:30")),
        trip("off", departure_advertised=at("09:00"), canceled=True),
        trip("timeless", departure_advertised=None),
        trip("extra", departure_advertised=at("21:59")),
        trip("after local midnight", departure_advertised=at("22:00")),
    ]
    daily_trips = [{**row, "file_name": day_file_name(20)} for row in actual_trips]
    result_df = query(
        "planned_versus_actual_trips",
        planned_trips=planned_trips,
        daily_trips=daily_trips,
    )
    expected = [
        ("kept", "as_planned", 0.0, 2.0),
        ("moved", "retimed", -0.5, None),
        ("off", "canceled", 60.0, None),
        ("silent", "not_reported", None, None),
        ("timeless", "as_planned", None, None),
        ("extra", "unplanned", None, None),
    ]
    assert_rows(
        result_df.select(
            "advertised_train_ident", "outcome", "shift_minutes", "delay_minutes"
        ),
        expected,
    )


def test_planned_stops_are_classified_as_missing_canceled_unchanged_or_retimed(query):
    stops = [
        stop(f"0{hour}:00", ActivityId=activity_id)
        for hour, activity_id in enumerate(["gone", "off", " kept", "moved", None])
    ]
    stops.append(
        stop("05:00", None, ActivityId="timeless", AdvertisedTimeAtLocation="soon")
    )
    documents = [
        planned_document("arrivals", *stops),
        planned_document("arrivals", stops[2], day=date(2026, 1, 1)),
    ]
    events = [
        arrival("01:00", activity_id="off"),
        arrival("01:30", activity_id="off", canceled=True),
        *[event("Passage", "02:00", activity_id="kept", ingest_date=NEXT_DAY)] * 2,
        arrival("02:30", activity_id="kept"),
        arrival("03:01", activity_id="moved"),
        arrival(activity_id="timeless", advertised_time_at_location=None),
    ]
    result_df = query(
        "planned_stop_outcomes", planned_documents=documents, announcements=events
    )
    assert_rows(result_df, [(DAY, "AA", 4, 1, 1, 1, 1), (DAY, None, 1, 0, 0, 1, 0)])


def test_inspect_planned_trips_counts_nulls_and_logs_preview(query, caplog):
    planned_trips = [
        make_planned_trip(
            str(train_number), operator="" if train_number < 5 else None, any_canceled=1
        )
        for train_number in range(7, 0, -1)
    ]
    with caplog.at_level(logging.INFO, "railtally"):
        result_df = query("inspect_planned_trips", planned_trips=planned_trips).filter(
            "column_no IN (5, 13)"
        )
    assert_rows(
        result_df,
        [
            ("start_planned", 5, "timestamp_ntz", 7, 0, 7),
            ("operator", 13, "string", 7, 3, 4),
        ],
    )
    assert [
        train_number
        for train_number in range(1, 8)
        if f"ident='{train_number}'" in caplog.text
    ] == [1, 2, 3, 4, 5]
    assert "any_canceled: {1: 7}" in caplog.text


def test_history_summary_compares_train_ids_as_strings(query):
    history = [
        trip("1", is_delayed=1),
        trip("01"),
        trip("1", NEXT_DAY, is_delayed=0),
        trip("2", NEXT_DAY),
    ]
    assert_rows(
        query("history_summary", trip_history=history),
        [(4, DAY, NEXT_DAY, 2, 3, 1, 25.0)],
    )
    assert_rows(
        query("history_summary", trip_history=[]), [(0, None, None, 0, 0, 0, 0.0)]
    )


def test_preview_orders_by_date_then_train_id_as_string(query):
    history = [
        trip("0", NEXT_DAY),
        *(trip(str(train_number)) for train_number in range(1, 12)),
    ]
    result_df = query("preview_history", trip_history=history).select(
        "preview_no", "advertised_train_ident"
    )
    assert_rows(result_df, enumerate(["1", "10", "11", *"2345678"], start=1))


def test_value_counts_exclude_nulls_and_assign_unique_ranks(query):
    history = trips(
        "operator canceled",
        ("b", True),
        ("b", False),
        ("B", None),
        ("", None),
        (None, None),
    )
    operator_counts = [
        ("operator", "b", 2, 1),
        ("operator", "", 1, 2),
        ("operator", "B", 1, 3),
    ]
    canceled_counts = [("canceled", "false", 1, 1), ("canceled", "true", 1, 2)]
    assert_rows(
        query("history_value_counts", trip_history=history),
        operator_counts + canceled_counts,
    )


def test_quartiles_are_interpolated_and_single_value_stddev_is_null(query):
    history = trips(
        "delay_minutes start_hour",
        (1, 7),
        (1, None),
        (3, None),
        (11, None),
        (None, None),
    )
    result_df = query("describe_history_numbers", trip_history=history)
    expected = [
        ("delay_minutes", 4, 4.0, math.sqrt(68 / 3), 1.0, 1.0, 2.0, 5.0, 11.0),
        ("start_hour", 1, 7.0, None, *[7.0] * 5),
        ("distance_km", 0, *[None] * 7),
    ]
    assert_rows(
        result_df.filter(
            "column_name IN ('delay_minutes', 'start_hour', 'distance_km')"
        ),
        expected,
    )


def test_punctuality_report_counts_each_trip_once_per_dimension(query):
    history = trips(
        "operator start_hour is_delayed delay_minutes",
        ("A", 8, 1, 9),
        ("a", 8, 0, -1),
        (None,) * 4,
    )
    overall_metrics = (3, 1, 2 / 3, 4.0)
    null_group_metrics = (1, 0, 1.0, None)
    expected = [
        ("overall", "all", *overall_metrics),
        ("operator", "A", 1, 1, 0.0, 9.0),
        ("operator", "a", 1, 0, 1.0, -1.0),
        ("operator", None, *null_group_metrics),
        ("county", None, *overall_metrics),
        ("hour", "8", 2, 1, 0.5, 4.0),
        ("hour", None, *null_group_metrics),
        ("month", None, *overall_metrics),
        ("weekday", "1", *overall_metrics),
    ]
    assert_rows(query("refresh_punctuality_report", trip_history=history), expected)


def test_destinations_join_on_normalized_station_code(query):
    columns = "location_signature_arrival is_delayed delay_minutes"
    history = trips(columns, ("b b", 1, 8), ("BB",), ("Xx", 0, 1), (None,))
    expected = [
        ("BB", "Beta", "North", 60.0, 18.0, 2, 1, 0.5, 8.0),
        ("XX", *[None] * 4, 1, 0, 1.0, 1.0),
        (*[None] * 5, 1, 0, 1.0, None),
    ]
    assert_rows(query("delay_by_location", trip_history=history), expected)


def test_repeated_local_hour_at_dst_end_forms_one_group(query):
    departure_times = [
        datetime(2026, 10, 25, 0, 30),
        datetime(2026, 10, 25, 1, 30),
        datetime(2026, 10, 25, 23),
        None,
    ]
    result_df = query(
        "delay_by_local_time",
        trip_history=trips("departure_advertised", *zip(departure_times)),
    )
    assert_rows(
        result_df.select("local_weekday", "local_hour", "trips"),
        [(6, 2, 2), (0, 0, 1), (None, None, 1)],
    )


def test_routes_are_directed_and_require_origin_and_destination(query):
    outbound_rows = [("a", " B", delay, int(delay > 6)) for delay in (-2, 0, 3, 19)]
    columns = "location_signature_departure location_signature_arrival delay_minutes is_delayed"
    result_df = query(
        "delay_by_route",
        trip_history=trips(
            columns, *outbound_rows, ("A", "B"), ("B", "A"), ("A", None, 5)
        ),
    )
    assert_rows(
        result_df,
        [
            ("A", "B", 5, 1, 0.8, 5.0, 1.5, 19.0),
            ("B", "A", 1, 0, 1.0, None, None, None),
        ],
    )


def test_relative_risk_uses_overall_delay_rate_as_baseline(query):
    history = trips(
        "distance_km is_delayed", (99.99, 1), (0, None), (100, 0), (None, 0)
    )
    expected = [(0, 2, 1, 0.5, 2.0), (100, 1, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    assert_rows(
        query("delay_risk_factors", trip_history=history).drop(
            "start_hour", "is_weekday"
        ),
        expected,
    )
    assert_rows(
        query("delay_risk_factors", trip_history=history[3:]).select("relative_risk"),
        [(None,)],
    )


def test_scorecard_counts_cancellations_separately_and_ranks_ties_equally(query):
    rows = [
        ("A", True, 1, 60),
        ("A", None, 0, 2),
        (None, False),
        ("C", False, 1, 7),
        ("D", True, 0, 0),
    ]
    result_df = query(
        "operator_monthly_scorecard",
        trip_history=trips("operator canceled is_delayed delay_minutes", *rows),
    )
    expected = [
        ("A", 2, 1, 1, 0.5, 0, 1.0, 2.0, 1),
        (None, 1, 0, 1, 0.0, 0, 1.0, None, 1),
        ("C", 1, 0, 1, 0.0, 1, 0.0, 7.0, 3),
        ("D", 1, 1, 0, 1.0, 0, None, None, None),
    ]
    assert_rows(result_df, [(date(2026, 10, 1), *row) for row in expected])


def test_punctuality_trend_uses_rolling_window_of_seven_calendar_days(query):
    days = [DAY + timedelta(days=offset) for offset in range(8)]
    history = trips(
        "day is_delayed",
        (days[0], 1),
        (days[0], 0),
        (days[0], None),
        (days[6], 1),
        (days[7], 0),
    )
    expected = [
        (days[0], 3, 1, 2 / 3, 3, 2 / 3),
        *((day, 0, 0, None, 3, 2 / 3) for day in days[1:6]),
        (days[6], 1, 1, 0.0, 4, 0.5),
        (days[7], 1, 0, 1.0, 2, 0.5),
    ]
    assert_rows(
        query("county_punctuality_trend", trip_history=history),
        [(None, *row) for row in expected],
    )


def test_stop_punctuality_deduplicates_stops_keeping_latest_actual_time(query):
    events = [
        arrival("09:00", 0),
        arrival("09:00", 360, location_signature=" bb"),
        arrival("10:00", 359),
        arrival("11:00", 900),
        arrival("11:00", None, canceled=True),
        arrival("12:00", None),
        arrival("13:00", train=None),
        departure(),
    ]
    assert_rows(
        query("station_stop_punctuality", announcements=events),
        [("BB", 4, 1, 2, 1, 0.5, 719 / 120)],
    )


def test_delay_growth_pairs_consecutive_departure_and_arrival_at_different_stations(
    query,
):
    days = [DAY + timedelta(days=offset) for offset in range(3)]
    events = [
        *(departure("21:00", 359, day=day, train="sleeper") for day in days[:2]),
        *(
            arrival("03:00", 359 + 60 * delay_growth, day=day, train="sleeper")
            for day, delay_growth in zip(days[1:], (3, -1))
        ),
        departure("21:00", 0, train="sleeper", location_signature="a a"),
        *(departure("08:00", train=train) for train in ("slow", "off", "loop", "tied")),
        arrival("14:00:01", train="slow"),
        arrival("09:00", 900, train="off"),
        arrival("09:00", None, train="off", canceled=True),
        arrival("09:00", train="loop", location_signature="AA"),
        arrival("10:00", train="loop"),
        arrival("08:00", train="tied"),
        departure("09:00", train="tied", location_signature="Bb"),
        arrival("09:00", None, train="tied", location_signature="Cc"),
    ]
    expected = [("AA", "BB", 3, 2, 1.0, 3.0, 1), ("AA", "CC", 1, 0, None, 0.0, 0)]
    assert_rows(query("delay_growth_by_section", announcements=events), expected)


KNOWN_TRIPS = trips(
    "location_signature_departure departure_station operator",
    ("a a", "Alpha", "Z"),
    ("Bb", "Beta", "M"),
)
PLANNED_TRIPS_TO_ENCODE = [
    make_planned_trip(
        "1",
        start_station="Aa",
        start_operator="Z",
        operator="M",
        start_hour=9,
        start_month=10,
        is_weekday=1,
    ),
    make_planned_trip(
        None,
        start_station="Xx",
        start_operator="z",
        start_hour=10,
        start_month=10,
        is_weekday=0,
        distance_km=2.5,
    ),
]


def test_category_audit_distinguishes_unseen_from_null(query):
    result_df = query(
        "unseen_category_audit",
        trip_history=KNOWN_TRIPS,
        planned_trips=PLANNED_TRIPS_TO_ENCODE,
    ).filter("null_trips < 2")
    expected = [
        ("location_signature_departure", 0, 1, 1),
        ("operator", 0, 1, 1),
        ("departure_station", 1, 0, 0),
    ]
    assert_rows(
        result_df, [(DAY, column, 2, *counts, 0.5) for column, *counts in expected]
    )


def test_planned_trips_use_category_encodings_from_history(query):
    expected = [
        (DAY, "1", DAY, 0.0, 9, 20, 10, 1, 1, 0, 0, 1, 0, 0, 0, 0),
        (DAY, None, DAY, 2.5, 10, 20, 10, 0, 0, 2, 0, 2, 0, 0, 2, 0),
    ]
    assert_rows(
        query(
            "encode_planned_features",
            trip_history=KNOWN_TRIPS,
            planned_trips=PLANNED_TRIPS_TO_ENCODE,
        ),
        expected,
    )


def test_feature_order_is_saved_with_matrix(query, tmp_path):
    matrix_df = query("build_feature_matrix", str(tmp_path), trip_history=KNOWN_TRIPS)
    assert (
        (tmp_path / "feature_names.txt").read_text().split()
        == matrix_df.columns[2:-1]
        == FEATURES
    )


def test_prediction_summary_uses_predicted_delay_flag_and_includes_duplicates(query):
    predictions = [
        *[prediction(None, 0.9)] * 2,
        prediction("1", 0.1, predicted_delay=1),
        prediction("2", 0.2),
    ]
    result_df = query(
        "prediction_summary",
        past_predictions=[*predictions, prediction("1", 0.1, "20261020_0900")],
    )
    assert_rows(
        result_df,
        [
            ("20261019_0900", 4, 3, 1, 75.0, 25.0),
            ("20261020_0900", 1, 0, 1, 0.0, 100.0),
        ],
    )


def test_top_risk_trains_are_ranked_before_rounding_half_to_even(query):
    predictions = [
        prediction("9", 0.81251, distance_km=3.5),
        *(prediction(train, 0.8125, distance_km=2.5) for train in (None, "9", "10")),
        *[prediction("5", 0.6)] * 20,
        prediction("unflagged", 0.99, predicted_delay=0),
    ]
    top_risk_df = query("top_risk_trains", past_predictions=predictions)
    expected = [
        ("9", 4.0, 81.3),
        ("10", 2.0, 81.2),
        ("9", 2.0, 81.2),
        (None, 2.0, 81.2),
        *[("5", None, 60.0)] * 11,
    ]
    result_df = top_risk_df.select(
        "risk_rank", "advertised_train_ident", "distance_km", "risk_percent"
    )
    assert_rows(result_df, [(rank, *row) for rank, row in enumerate(expected, start=1)])


def test_predictions_join_on_exact_departure_time_and_six_minutes_counts_as_delayed(
    query,
):
    history = trips(
        "delay_minutes is_delayed operator", (6, 1, "Ran"), (5.99, 1), (None,), (9, 1)
    )
    predictions = [
        *[prediction("0", 0.9, operator="Planned")] * 2,
        prediction("1", 0.9),
        prediction("2", 0.1),
    ]
    predictions += [
        prediction("3", 0.9, start_planned=at("08:00:01")),
        prediction(None, 0.9),
    ]
    matched_df = query(
        "match_predictions_to_outcomes",
        past_predictions=predictions,
        trip_history=history,
    )
    result_df = matched_df.select(
        "advertised_train_ident",
        "operator",
        "actual_operator",
        "is_delayed_actual",
        "is_correct",
    )
    assert_rows(
        result_df,
        [
            *[("0", "Planned", "Ran", 1, 1)] * 2,
            ("1", None, None, 0, 0),
            ("2", None, None, 0, 1),
        ],
    )


def test_segment_backtest_uses_only_latest_prediction_run_per_trip(query):
    history = trips("delay_minutes operator", (6, "A"), (None, "A"), (0, None))
    latest_prediction = prediction("0", 0.9, "20261020_0700")
    predictions = [
        prediction("0", 0.1),
        latest_prediction,
        latest_prediction,
        prediction("1", 0.9),
        prediction("2", 0),
    ]
    overall_metrics = (4, 1, 1, 0, 2, 2 / 3, 1.0, 0.8)
    expected = [
        ("operator", "A", 3, 0, 1, 0, 2, 2 / 3, 1.0, 0.8),
        ("operator", None, 1, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ("county", None, *overall_metrics),
        ("traffic_type", None, *overall_metrics),
    ]
    assert_rows(
        query(
            "backtest_by_segment", past_predictions=predictions, trip_history=history
        ),
        expected,
    )
