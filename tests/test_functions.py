from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from railtally.functions import geo, text, times
from railtally.functions.envelope import REPORTED_RECORD_SCHEMA, parse_response_records
from tests.builders import response_body, table


def assert_column_mapping(transform, data_type, cases):
    """Assert that the column function `transform` maps each key in `cases` to its value."""
    df = table(f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", transform(F.col("value"))).collect()) == cases


def test_parse_utc_converts_timestamps_and_returns_null_for_invalid_input():
    cases = {
        "2025-10-22T00:30:00.000+02:00": datetime(2025, 10, 21, 22, 30),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-10-25T01:30:00.250Z": datetime(2026, 10, 25, 1, 30, 0, 250000),
    }
    invalid = [
        "2026-02-30T10:00:00",
        "2026-10-25T24:00:00",
        "2026-10-25",
        "2026",
        "now",
        "2026-10-25T01:30:00\n",
        "",
    ]
    assert_column_mapping(
        times.parse_utc, "string", {**cases, **dict.fromkeys([*invalid, None])}
    )


def test_service_day_bounds_handle_dst_transitions():
    cases = {
        date(2026, 3, 29): (datetime(2026, 3, 28, 23), datetime(2026, 3, 29, 22)),
        date(2026, 10, 24): (datetime(2026, 10, 23, 22), datetime(2026, 10, 24, 22)),
        date(2026, 10, 25): (datetime(2026, 10, 24, 22), datetime(2026, 10, 25, 23)),
    }
    assert_column_mapping(
        lambda day: F.struct(*times.service_day_bounds(day)), "date", cases
    )


def test_time_arithmetic_ignores_dst_gap_in_session_timezone():
    def diff_and_truncate(start_time):
        end_time = F.lit("2026-03-08 03:30:30").cast("timestamp_ntz")
        return F.struct(
            times.minutes_between(start_time, end_time),
            times.truncate_to_hour(start_time),
        )

    assert_column_mapping(
        diff_and_truncate,
        "timestamp_ntz",
        {datetime(2026, 3, 8, 2, 30): (60.5, datetime(2026, 3, 8, 2))},
    )


def test_text_normalization_handles_unicode_whitespace():
    assert_column_mapping(
        text.station_code, "string", {" sö\u00a0c\t": "SÖC", "\u2003": "", None: None}
    )
    assert_column_mapping(
        text.trimmed,
        "string",
        {"\u00a0a b\t\u3000": "a b", " ": "", "\u200ba": "\u200ba"},
    )


def test_activity_kind_ignores_case_but_not_whitespace():
    cases = {
        "AVGÅNG": "departures",
        "Ankomster": "arrivals",
        " Avgang": None,
        "Passage": None,
        None: None,
    }
    assert_column_mapping(text.activity_kind, "string", cases)


def test_concat_labels_handles_arrays_objects_and_strings():
    cases = {
        '[{"k": " B"}, {"k": "A"}, {"k": "B"}, {"k": ""}, {"k": null}, {"other": "x"}, null, "b"]': "B,A,b",
        '{"k": "lone"}': "lone",
        '{"other": "x"}': None,
        '" plain "': "plain",
        '"[not a list]"': "[not a list]",
        '"{}"': "{}",
        "[]": None,
        "null": None,
        None: None,
    }
    assert_column_mapping(
        lambda value: text.concat_labels(F.parse_json(value), "k"), "string", cases
    )


def test_parse_position_reads_longitude_first():
    cases = {
        "POINT (18.0 59.5)": (59.5, 18.0),
        "SRID=4326;POINT(\u00a0-3 +4 ) POINT (1 2)": (4.0, -3.0),
        **dict.fromkeys(
            ["POINT EMPTY", "POINT (17,4 57,6)", "point (1 2)", "POINT (1 2 3)", None],
            (None, None),
        ),
    }
    assert_column_mapping(geo.parse_position, "string", cases)


def test_great_circle_distance():
    origin = geo.parse_position(F.lit("POINT (18 59)"))
    cases = {
        "POINT (18 60)": pytest.approx(111.195, abs=1e-3),
        "POINT (18 59)": 0.0,
        "POINT (-162 -59)": pytest.approx(20015.087, abs=1e-3),
        "nowhere": None,
    }
    assert_column_mapping(
        lambda point: geo.great_circle_km(origin, geo.parse_position(point)),
        "string",
        cases,
    )


def test_records_are_parsed_only_from_complete_valid_responses():
    # The malformed response bodies are synthetic.
    valid_body = response_body({"ActivityId": "a"}, {"ActivityId": "b", "Extra": [1]})
    malformed_bodies = [
        valid_body[:-1],
        valid_body[:-30],
        valid_body + " trailing",
        valid_body + "}",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("[1]", "NaN"),
        '{"RESPONSE":{"RESULT":[]}}',
        '{"RESPONSE":{"RESULT":[{"ERROR":{}},{"TrainAnnouncement":[{"ActivityId":"late"}]}]}}',
        '{"RESPONSE":{"RESULT":[{"TrainAnnouncement":{"ActivityId":"lone"}}]}}',
        "<html>down</html>",
        "",
        None,
    ]
    cases = {
        valid_body: ["a", "b"],
        f"\n {valid_body}\n": ["a", "b"],
        valid_body.replace("}]}}", "},5]}}"): ["a", "b"],
        response_body(): [],
        response_body(None, 7, "{}", {"ActivityId": "a"}, {}): ["a", None],
        **dict.fromkeys(malformed_bodies),
    }
    assert_column_mapping(
        lambda value: parse_response_records(value, REPORTED_RECORD_SCHEMA)[
            "ActivityId"
        ],
        "string",
        cases,
    )


def test_field_type_mismatch_does_not_affect_other_fields_or_records():
    mistyped_body = response_body(
        {"ActivityId": "a", "FromLocation": ["Aa"], "Deviation": "x", "Operator": "O"},
        {"Operator": "P"},
    )
    assert_column_mapping(
        lambda value: parse_response_records(value, REPORTED_RECORD_SCHEMA)["Operator"],
        "string",
        {mistyped_body: ["O", "P"]},
    )
