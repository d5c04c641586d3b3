import csv
from pathlib import Path

import pytest

from railtally import schemas
from railtally.errors import MissingColumnsError
from railtally.jobs import publishing
from railtally.operators import backtest, curves, predictions
from tests.builders import at, prediction, table, trip
from tests.support import assert_rows


def predicted(*rows):
    return table(schemas.PREDICTIONS, rows)


def make_predictions_df(labels, scores):
    return table(
        "label int, delay_probability double, weight bigint",
        [(*pair, 1) for pair in zip(labels, scores)],
    )


def test_tied_scores_produce_single_roc_point():
    expected = [
        (0.9, 1, 0, 0.5, 0.0, 0.875),
        (0.5, 2, 1, 1.0, 0.5, 0.875),
        (0.2, 2, 2, 1.0, 1.0, 0.875),
    ]
    assert_rows(
        curves.roc_curve(make_predictions_df([0, 1, 0, 1], [0.2, 0.5, 0.5, 0.9])),
        expected,
    )


def test_roc_auc_is_null_for_single_class():
    assert_rows(
        curves.roc_curve(make_predictions_df([0], [0.2])),
        [(0.2, 0, 1, None, 1.0, None)],
    )


def test_score_equal_to_threshold_is_classified_negative():
    scores = [percent / 100 for percent in range(101)]
    sweep_df = curves.threshold_sweep(make_predictions_df([1] * 101, scores)).select(
        "threshold_percent", "tp", "fn", "is_best"
    )
    assert_rows(
        sweep_df,
        [(percent, 100 - percent, percent + 1, percent == 0) for percent in range(101)],
    )


def test_probability_of_one_falls_in_last_calibration_bin():
    bins_df = curves.calibration_curve(make_predictions_df([1, 0], [1.0, 0.9])).filter(
        "matched_trips > 0"
    )
    assert_rows(bins_df, [(9, 2, 1, 0.95, 0.5)])


def test_above_mean_count_excludes_scores_equal_to_mean():
    rows = [prediction("1", 0.7, "equal")] * 7 + [
        prediction("1", score, "spread") for score in (0.6, 0.7, 0.8)
    ]
    summary_df = predictions.summarize_high_risk(
        predicted(*rows, prediction("1", 0.1, "calm"))
    )
    assert_rows(
        summary_df, [("equal", 7, 0.7, 0.7, 0, 0, 0), ("spread", 3, 0.7, 0.8, 0, 0, 1)]
    )


def test_backtest_keeps_duplicates_and_does_not_match_null_keys():
    history_df = table(
        schemas.TRIPS,
        [trip("1", delay_minutes=6.0), trip("2", delay_minutes=359.5 / 60), trip("3")],
    )
    rows = [prediction(train, 0.9, "a") for train in ("1", "1", "2", None)] + [
        prediction("3", 0.1, "a")
    ]
    predictions_df = predicted(
        *rows, prediction("1", 0.9, "b", start_planned=at("08:01"))
    )
    unmatched_run = ("b", 1, *[0] * 7, *[0.0] * 5)
    expected = [
        ("a", 5, 4, 1, 1, 0, 2, 2, 3, 0.75, 2 / 3, 1.0, 0.8, 100.0),
        unmatched_run,
    ]
    assert_rows(backtest.backtest_runs(predictions_df, history_df), expected)
    assert_rows(
        backtest.backtest_runs(predictions_df, history_df, "b"), [unmatched_run]
    )
    with pytest.raises(MissingColumnsError, match="delay_minutes"):
        backtest.backtest_runs(predictions_df, history_df.drop("delay_minutes"))
    with pytest.raises(MissingColumnsError, match="advertised_train_ident"):
        backtest.backtest_runs(
            predictions_df.drop("advertised_train_ident"), history_df
        )


def test_export_roundtrip_is_lossless(store):
    texts = [
        None,
        "",
        " ",
        " 007\t",
        'a,"b"',
        '""',
        "line\nbreak",
        "cr\r\nlf\r",
        "back\\",
        "\\N",
        "null",
        "#1",
        "Åö",
    ]
    overrides = {"start_planned": at("08:00:00.000001"), "distance_km": 1e-7 / 3}
    predictions_df = predicted(
        *[prediction(text, 2 / 3, "007", operator=text, **overrides) for text in texts]
    )
    publishing.export_runs(predictions_df, store)
    assert_rows(store.high_risk_csv.read(), predictions_df)
    assert_rows(store.predictions.read().select(predictions_df.columns), predictions_df)

    [part_path] = Path(store.high_risk_csv.path).glob("*/*.csv")
    with part_path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(row["operator"] for row in csv.DictReader(csv_file)) == sorted(
            text or "" for text in texts
        )


def test_reexport_overwrites_run_even_without_alerts(store):
    publishing.export_runs(
        predicted(prediction("1", 0.9, "a"), prediction("2", 0.9, "b")), store
    )
    publishing.export_runs(predicted(prediction("3", 0.1, "a")), store)
    assert_rows(
        store.predictions.read().select("run_id", "advertised_train_ident"),
        [("a", "3"), ("b", "2")],
    )
    for export in (store.high_risk, store.high_risk_csv):
        assert_rows(export.read().select("run_id"), [("b",)])
