"""Tests for profiling empty tables, constant columns and other edge cases."""

import pytest

from railtally import schemas
from railtally.errors import MissingInputError
from railtally.operators import announcements, distributions, profiling, punctuality
from railtally.plans import timetable
from railtally.plans.catalog import load_sql_definition
from tests.builders import table, trip, write_inputs
from tests.support import assert_matches_sql, assert_rows, running

FIXED_SHAPE_QUERIES = [
    "history_summary",
    "profile_history_columns",
    "describe_history_numbers",
    "correlation_matrix",
    "delay_histogram",
    "delay_box_stats",
    "inspect_planned_trips",
    "dedup_audit",
    "fit_category_codes",
    "alert_threshold_sweep",
    "prediction_calibration",
]


def numbers(*values):
    return table("x double", [(value,) for value in values])


def test_fixed_shape_reports_match_sql_on_empty_tables(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **dict.fromkeys(schemas.INPUT_TABLES, []))
    with running(spark, FIXED_SHAPE_QUERIES, data_dir) as results:
        for name, future in results.items():
            assert_matches_sql(future.result(), load_sql_definition(name), data_dir)


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="planned_trips"):
        timetable.inspect_planned_trips(spark, str(tmp_path))


def test_only_last_bin_includes_upper_edge():
    histogram_df = distributions.histogram(numbers(0.0, 1.0, 3.0, None), "x", bins=3)
    assert_rows(histogram_df, [(0, 0.0, 1.0, 1), (1, 1.0, 2.0, 1), (2, 2.0, 3.0, 1)])


def test_constant_column_histogram_has_unit_range():
    assert_rows(
        distributions.histogram(numbers(4.0, 4.0), "x", bins=2),
        [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 2)],
    )


def test_value_on_iqr_bound_is_not_an_outlier():
    stats_df = distributions.box_stats(numbers(-1.5, 2.0, 3.0, 4.0, 7.0), "x")
    assert_rows(stats_df, [(5, 2.0, 3.0, 4.0, 2.0, 7.0, 1, 0)])


def test_cardinality_treats_signed_zeros_as_equal_and_null_as_a_value():
    assert_rows(
        profiling.column_cardinality(numbers(0.0, -0.0, None, None)),
        [("x", 2, 2, 1, True, True)],
    )


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs():
    df = table(
        "x double, y double", [(0.1, float(y)) for y in range(30)] + [(5.0, None)]
    ).repartition(7)
    expected = [
        ("x", "x", 31, 1.0, None),
        ("y", "x", 30, None, None),
        ("x", "y", 30, None, 2),
        ("y", "y", 30, 1.0, 1),
    ]
    assert_rows(profiling.correlations(df, ["x", "y"], "y"), expected)


def test_flattening_is_schema_driven():
    df = table(
        "tags array<string>, legs array<struct<km:int>>",
        [(["a"], [(1,), (2,)]), (None, []), ([], None)],
    )
    flattened_df = announcements.flatten_first_elements(df)
    assert flattened_df.columns == ["tags", "legs_km"]
    assert_rows(flattened_df, [(["a"], 1), (None, None), ([], None)])


def test_canceled_trips_count_as_punctual_unless_filtered_out():
    trips_df = table(
        schemas.TRIPS, [trip("1", canceled=True, is_delayed=0), trip("2", is_delayed=1)]
    )
    assert punctuality.punctuality_by(trips_df).first().punctuality == 0.5
    assert (
        punctuality.punctuality_by(punctuality.drop_canceled(trips_df))
        .first()
        .punctuality
        == 0.0
    )
