"""Check approximate aggregates against exact brute-force results, within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from railtally import schemas
from railtally.plans import evaluation, exploration, raw, reports
from tests.builders import DAY, event, prediction, trip, write_inputs
from tests.support import pairwise_auc

RNG = random.Random(3)
EDGE_CASE_ARRAYS = [
    None,
    [],
    [None],
    [{"code": "a"}],
    [{"description": "a"}],
    [{"code": "a"}, {"code": "b"}],
]

EVENTS = [
    event(
        RNG.choice(["Ankomst"] * 5 + ["ARRIVAL", "Avgang", " Ankomst", None]),
        "09:00",
        None if RNG.random() < 0.05 else round(RNG.expovariate(0.005)) - 60,
        DAY + timedelta(days=RNG.randrange(9)),
        train=RNG.choice([None, "", str(RNG.randrange(20_000))]),
        location_signature=RNG.choice(
            ["Hub"] * 6 + [" h\u00a0ub", "Öc", "öc", "", None]
        ),
        canceled=RNG.choice([False] * 8 + [True, None]),
        deviation=RNG.choice(EDGE_CASE_ARRAYS),
    )
    for _ in range(30_000)
]
EVENTS += EVENTS[:500] + [event("Ankomst", "09:00", 30, location_signature="Lone")]

TRIPS = [
    trip(
        str(number),
        operator=RNG.choice(["Wide", "Wide", "Tight", "Tied", None]),
        delay_minutes=delay,
    )
    for number in range(4000)
    for delay in [None if number % 50 == 0 else RNG.expovariate(0.2) - 1]
] + [trip("early", operator="Never late", delay_minutes=-90.0)]


def is_late(row):
    return int((row["delay_minutes"] or 0) >= 6)


def synthetic_score(row):
    score = 0.7 * RNG.random() + 0.3 * is_late(row)
    return {"Tight": 0.5 + score / 1e9, "Tied": round(score * 2) / 2}.get(
        row["operator"], score
    )


SCORES = {row["advertised_train_ident"]: synthetic_score(row) for row in TRIPS}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    predictions = [prediction(*train_score) for train_score in SCORES.items()] + [
        prediction(None, 0.9)
    ]
    input_dir = tmp_path_factory.mktemp("estimates")
    return write_inputs(
        input_dir,
        announcements=EVENTS,
        trip_history=TRIPS,
        past_predictions=predictions,
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def code(row):
    return (
        None
        if row["location_signature"] is None
        else "".join(row["location_signature"].split()).upper()
    )


def assert_near_quantile(estimate, values, quantile):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not an observed value"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def assert_near_count(estimate, values):
    assert abs(estimate - len(values)) <= max(2, 0.05 * len(values))


def test_station_delay_quantiles(spark, data_dir):
    delays = group_by_key(
        (
            code(row),
            (
                row["time_at_location_with_seconds"]
                - row["advertised_time_at_location"]
            ).total_seconds()
            / 60,
        )
        for row in EVENTS
        if row["activity_type"] in ("Ankomst", "ARRIVAL")
        and row["time_at_location_with_seconds"]
        if code(row) is not None and not row.get("canceled")
    )
    actual = reports.approx_station_delay_quantiles(spark, data_dir).collect()
    assert {row.station_code: row[1:4] for row in actual} == {
        k: (len(v), min(v), max(v)) for k, v in delays.items()
    }
    for row in actual:
        for percentile in (50, 90, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}"], delays[row.station_code], percentile / 100
            )


def test_operator_box_stats(spark, data_dir):
    delays = group_by_key(
        (row["operator"], row["delay_minutes"])
        for row in TRIPS
        if row["delay_minutes"] is not None
    )
    actual = exploration.approx_operator_box_stats(spark, data_dir).collect()
    assert {row.operator: row.value_count for row in actual} == {
        name: len(values) for name, values in delays.items()
    }
    for row in actual:
        values, max_whisker_length = delays[row.operator], 1.5 * (row.q3 - row.q1)
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_delay, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, quantile)
        inliers = [
            value
            for value in values
            if row.q1 - max_whisker_length <= value <= row.q3 + max_whisker_length
        ]
        assert row[-3:] == (min(inliers), max(inliers), len(values) - len(inliers))


def test_announcement_cardinality(spark, data_dir):
    actual = raw.approx_announcement_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in actual] == schemas.ANNOUNCEMENTS.names
    assert sum(row.is_nested for row in actual) == 4
    for row in actual:
        values = [announcement.get(row.column_name) for announcement in EVENTS]
        assert row.null_rows == values.count(None)
        assert_near_count(row.distinct_estimate, set(map(repr, values)))
        assert row.column_name != "deviation" or row.distinct_estimate == len(
            EDGE_CASE_ARRAYS
        )


def test_active_trains(spark, data_dir):
    def get_period_keys(day):
        return (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        )

    expected = group_by_key(
        (period, row)
        for row in EVENTS
        for period in get_period_keys(row["ingest_date"])
    )
    actual = raw.approx_active_trains(spark, data_dir).collect()
    assert {row[:2]: row.announcement_rows for row in actual} == {
        key: len(rows) for key, rows in expected.items()
    }
    for row in actual:
        assert_near_count(
            row.trains_estimate,
            {item["advertised_train_ident"] for item in expected[row[:2]]} - {None},
        )
        assert_near_count(
            row.stations_estimate, set(map(code, expected[row[:2]])) - {None}
        )


def test_roc_auc_is_accurate_for_spread_clustered_and_tied_scores(spark, data_dir):
    labeled_scores = group_by_key(
        (row["operator"], (is_late(row), SCORES[row["advertised_train_ident"]]))
        for row in TRIPS
    )
    actual = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert {row.operator for row in actual} == set(labeled_scores)
    for row in actual:
        labels, scores = zip(*labeled_scores[row.operator])
        assert (row.positives, row.negatives) == (labels.count(1), labels.count(0))
        assert row.auc_estimate == pytest.approx(
            pairwise_auc(labels, scores), abs=0.006
        )
