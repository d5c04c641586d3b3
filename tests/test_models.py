"""Tests for the ML queries, using a synthetic history where operator, distance and rush hour drive delays."""

import math
import random
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally import schemas
from railtally.errors import EmptyResultError, MissingColumnsError, MissingInputError
from railtally.jobs import publishing, review, training
from railtally.models import categories, classifiers, features, splits, tuning
from railtally.models.bundle import DelayModel
from railtally.models.dataset import Dataset
from railtally.models.features import FEATURES
from railtally.plans.catalog import load_sql_definition
from tests.builders import (
    STATIONS,
    at,
    day_file_name,
    station_register,
    table,
    trip,
    write_inputs,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    connect_duckdb,
    pairwise_auc,
    running,
    settings,
    collect_job_metrics,
)

FIRST_DAY = date(2026, 9, 1)
OPERATOR_RISK = {"Able": -1.0, "Middling": 0.0, "Tardy": 1.2, "": 0.0, None: 0.0}
# Eleven queries tune a model, so restrict the quick grid to the subset that performs best on this history.
ONE_FIT_GRID = tuning.QUICK_GRID._replace(max_depth=(2,), positive_weight=(2.5,))

MODEL_QUERIES = [
    "compare_models",
    "train_weighted_boosting",
    "split_train_test",
    "standardize_features",
    "fit_logistic_coefficients",
    "train_logistic",
    "train_random_forest",
    "train_gradient_boosting",
    "train_delay_model",
    "holdout_metrics",
    "holdout_roc_curve",
    "tune_boosting",
    "feature_importance",
    "model_roundtrip",
    "score_planned_trips",
    "stream_score_planned_trips",
    "forward_backtest",
    "evaluate_saved_model",
    "review_scoring_run",
]


def generate_synthetic_trips(day_offsets, trains_per_day):
    rng = random.Random(day_offsets[0])
    for day in (FIRST_DAY + timedelta(days=offset) for offset in day_offsets):
        for train in range(trains_per_day):
            operator = rng.choice(list(OPERATOR_RISK))
            hour = rng.randrange(24)
            distance = rng.uniform(0, 500)
            logit = (
                -3.5
                + OPERATOR_RISK[operator]
                + distance / 200
                + 1.3 * (hour in features.RUSH_HOURS)
            )
            delay = (
                12.0
                if rng.random() < 1 / (1 + math.exp(-logit))
                else rng.choice([-1.0, 5.99, None])
            )
            yield trip(
                str(train),
                day,
                departure_advertised=at(f"{hour:02}:00", day),
                location_signature_departure=rng.choice(["Aa", " aa", "Öc", None]),
                operator=operator,
                distance_km=None if rng.random() < 0.03 else distance,
                delay_minutes=delay,
                start_hour=hour,
                start_day_of_month=day.day,
                start_month=day.month,
                is_weekday=int(day.weekday() < 5),
                file_name=day_file_name(1),
            )


def plan_of(row, **changes):
    day = row["trip_start_date"]
    start = {
        "start_planned": row["departure_advertised"],
        "start_station": "AA",
        "start_operator": row["operator"],
    }
    return {
        **row,
        **start,
        "snapshot_date": day,
        "service_date": day,
        "end_station": "<UNKNOWN>",
        **changes,
    }


HISTORY = list(generate_synthetic_trips(range(24), 120))
OUTCOMES = list(generate_synthetic_trips([24, 25], 250))
PLANNED = [
    *map(plan_of, OUTCOMES),
    plan_of(OUTCOMES[0], advertised_train_ident=None),
    plan_of(
        OUTCOMES[0],
        advertised_train_ident="new",
        start_operator="Unseen",
        snapshot_date=date(2026, 9, 30),
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "trip_history": HISTORY,
        "daily_trips": OUTCOMES,
        "planned_trips": PLANNED,
        "station_info": STATIONS,
    }
    return write_inputs(tmp_path_factory.mktemp("learned"), **tables)


@pytest.fixture(scope="class")
def rows_of(spark, data_dir):
    with running(spark, MODEL_QUERIES, data_dir, grid=ONE_FIT_GRID) as results:
        yield lambda name: sorted(
            results[name].result().rows, key=lambda row: str(row[:3])
        )


@pytest.fixture(scope="module")
def matrix(data_dir):
    """Return the unscaled features and labels from the reference SQL, in the same row order as `rows_of`."""
    rows = sorted(
        connect_duckdb(data_dir)
        .sql(load_sql_definition("build_feature_matrix"))
        .fetchall(),
        key=str,
    )
    return np.array([row[2:-1] for row in rows], dtype=float), np.array(
        [row[-1] for row in rows]
    )


def standardize(values, reference):
    return (values - reference.mean(axis=0)) / np.where(
        reference.std(axis=0) > 0, reference.std(axis=0), 1
    )


def fit_logistic_newton(values, labels):
    """Fit logistic regression (summed log loss + 0.5 * ||w||^2) and return the coefficients, intercept last."""
    design = np.c_[values, np.ones(len(values))]
    penalty = np.diag([1.0] * values.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(hessian, design.T @ (probs - labels) + penalty @ coefs)
    return coefs


def compute_metrics(pairs):
    """Return tn, fp, fn, tp, precision, recall, F1 and ROC AUC for (label, probability) pairs."""
    confusion = Counter((label, score > 0.5) for label, score in pairs)
    tn, fp, fn, tp = (
        confusion[label, predicted] for label in (0, 1) for predicted in (False, True)
    )
    rates = (
        tp / max(tp + fp, 1),
        tp / max(tp + fn, 1),
        2 * tp / max(2 * tp + fp + fn, 1),
    )
    return tn, fp, fn, tp, *rates, pairwise_auc(*zip(*pairs)) if pairs else None


def get_split_predictions(rows, split):
    return [(row.label, row.delay_probability) for row in rows if row.split == split]


class TestModelQueries:
    def test_holdout_is_20_percent_and_folds_are_stratified(self, rows_of):
        rows = rows_of("split_train_test")
        holdout_rows = [row for row in rows if row.split == "test"]
        assert len(rows) == len(HISTORY) and {row.fold for row in holdout_rows} == {
            None
        }
        assert abs(len(holdout_rows) - 0.2 * len(rows)) <= 1 + 2 * math.sqrt(len(rows))
        for label in (0, 1):
            fold_sizes = Counter(
                row.fold for row in rows if row.split == "train" and row.label == label
            )
            assert (
                set(fold_sizes) == set(range(5))
                and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
            )

    def test_scaler_is_fitted_on_training_split_only(self, rows_of, matrix):
        rows, (values, _) = rows_of("standardize_features"), matrix
        expected = standardize(
            values,
            values[[row.split == "train" for row in rows_of("split_train_test")]],
        )
        np.testing.assert_allclose([row[3:] for row in rows], expected, atol=1e-9)

    def test_logistic_coefficients_match_reference_solver(self, rows_of, matrix):
        values, labels = matrix
        expected = dict(
            zip(
                [*FEATURES, "intercept"],
                fit_logistic_newton(standardize(values, values), labels),
            )
        )
        actual = {
            row.term: row.coefficient for row in rows_of("fit_logistic_coefficients")
        }
        assert actual == pytest.approx(expected, abs=0.005)
        assert actual["start_month"] == 0

    def test_logistic_scores_match_reference_fit_on_training_split(
        self, rows_of, matrix
    ):
        rows, (values, labels) = rows_of("train_logistic"), matrix
        is_training = [row.split == "train" for row in rows]
        scaled = standardize(values, values[is_training])
        coefs = fit_logistic_newton(scaled[is_training], labels[is_training])
        expected = 1 / (1 + np.exp(-scaled @ coefs[:-1] - coefs[-1]))
        np.testing.assert_allclose(
            [row.delay_probability for row in rows], expected, atol=1e-3
        )

    @pytest.mark.parametrize("model_name", [*classifiers.CLASSIFIERS, "delay_model"])
    def test_models_detect_synthetic_signal_in_holdout(self, rows_of, model_name):
        rows = rows_of(f"train_{model_name}")
        expected = [(row.split, row.label) for row in rows_of("split_train_test")]
        assert [(row.split, row.label) for row in rows] == expected
        assert all(row.predicted_delay == (row.delay_probability > 0.5) for row in rows)
        *_, recall, _, auc = compute_metrics(get_split_predictions(rows, "test"))
        assert auc >= 0.65
        assert recall >= 0.25 or model_name in ("logistic", "gradient_boosting")

    def test_comparison_matches_individual_model_metrics(self, rows_of):
        expected = []
        for name in classifiers.CLASSIFIERS:
            rows = rows_of(f"train_{name}")
            accuracies = [
                fmean(
                    label == (score > 0.5)
                    for label, score in get_split_predictions(rows, s)
                )
                for s in ("train", "test")
            ]
            expected.append(
                (
                    name,
                    len(rows),
                    sum(row.label for row in rows),
                    *accuracies,
                    *compute_metrics(get_split_predictions(rows, "test")),
                )
            )
        assert_rows(rows_of("compare_models"), expected)

    def test_holdout_metrics_and_roc_match_tuned_model_scores(self, rows_of):
        pairs = get_split_predictions(rows_of("train_delay_model"), "test")
        tn, fp, fn, tp, *rates = compute_metrics(pairs)
        totals = len(pairs), tp + fn, tp + fp
        assert_rows(
            rows_of("holdout_metrics"),
            [(*totals, tn, fp, fn, tp, (tn + tp) / len(pairs), *rates)],
        )
        roc_points = []
        for threshold in {score for _, score in pairs}:
            counts = Counter(label for label, score in pairs if score >= threshold)
            roc_points.append(
                (
                    threshold,
                    counts[1],
                    counts[0],
                    counts[1] / (tp + fn),
                    counts[0] / (tn + fp),
                    rates[-1],
                )
            )
        assert_rows(rows_of("holdout_roc_curve"), roc_points)

    def test_saved_model_evaluation_matches_training_results(self, rows_of):
        best_trial = next(
            row for row in rows_of("tune_boosting") if row.candidate_rank == 1
        ).asDict()
        expected = [
            ("setting", name, None, float(value))
            for name, value in list(best_trial.items())[:-1]
        ]
        expected += [
            ("metric", name, None, float(n))
            for name, n in rows_of("holdout_metrics")[0].asDict().items()
        ]
        expected += [
            ("importance", row.feature, None, row.importance)
            for row in rows_of("feature_importance")
        ]
        expected += [
            ("roc", n, row.threshold, row[n])
            for row in rows_of("holdout_roc_curve")
            for n in ("tpr", "fpr")
        ]
        assert_rows(rows_of("evaluate_saved_model"), expected)

    def test_review_ranks_predictions_per_run_and_joins_outcomes(self, rows_of):
        outcomes_by_key = {
            (t["advertised_train_ident"], t["departure_advertised"]): t
            for t in OUTCOMES
        }
        expected = []
        for day in {row["snapshot_date"] for row in PLANNED}:
            run_rows = [
                row
                for row in rows_of("score_planned_trips")
                if row.snapshot_date == day
            ]
            flagged = [row for row in run_rows if row.predicted_delay]
            top = sorted(
                flagged,
                key=lambda row: (
                    -row.delay_probability,
                    row.advertised_train_ident or "~",
                ),
            )[:15]
            probs = [row.delay_probability for row in flagged]
            mean = fmean(probs) if probs else None
            counts_above = [
                sum(prob > threshold for prob in probs)
                for threshold in (0.8, 0.9, mean)
            ]
            for row in run_rows:
                outcome = [None] * 4
                if matched := outcomes_by_key.get(
                    (row.advertised_train_ident, row.start_planned)
                ):
                    label = int(matched["delay_minutes"] == 12)
                    outcome = (
                        matched["trip_start_date"],
                        matched["delay_minutes"],
                        label,
                        int(label == row.predicted_delay),
                    )
                scores = (
                    row.delay_probability,
                    row.predicted_delay,
                    top.index(row) + 1 if row in top else None,
                )
                expected.append(
                    (
                        *row[:4],
                        *scores,
                        len(probs),
                        mean,
                        max(probs, default=None),
                        *counts_above,
                        *outcome,
                    )
                )
        assert_rows(rows_of("review_scoring_run"), expected)

    def test_candidates_are_ranked_by_f1(self, rows_of):
        ranked = sorted(
            rows_of("tune_boosting"), key=lambda row: (-row.mean_f1, row[:5])
        )
        assert [row.candidate_rank for row in ranked] == list(
            range(1, math.prod(map(len, ONE_FIT_GRID)) + 1)
        )
        assert ranked[0].mean_f1 >= 0.3

    def test_informative_features_have_highest_importance(self, rows_of):
        ranked = sorted(
            rows_of("feature_importance"), key=lambda row: row.importance_rank
        )
        importances = {row.feature: row.importance for row in ranked}
        assert sorted(importances) == sorted(FEATURES) and sum(
            importances.values()
        ) == pytest.approx(1)
        assert {"distance_km", "operator_encoded"} <= set(
            list(importances)[:3]
        ) and importances["start_month"] == 0
        assert [row.in_top_ten for row in ranked] == [True] * 10 + [False] * 3

    def test_model_roundtrip_preserves_predictions(self, rows_of):
        rows = rows_of("model_roundtrip")
        assert len(rows) == len(HISTORY)
        assert all(
            row.same_prediction
            and abs(row.probability_before - row.probability_after) <= 1e-12
            for row in rows
        )

    def test_batch_and_streaming_scores_match_for_all_planned_trips(self, rows_of):
        batch = rows_of("score_planned_trips")
        stream = rows_of("stream_score_planned_trips")
        get_trip_fields = itemgetter(
            "advertised_train_ident", "operator", "distance_km"
        )
        assert_rows(map(get_trip_fields, batch), map(get_trip_fields, PLANNED))
        assert_rows(
            stream, ([row[name] for name in stream[0].asDict()] for row in batch)
        )

    def test_forward_backtest_metrics_match_actual_outcomes(self, rows_of):
        labels = {
            (t["advertised_train_ident"], t["departure_advertised"]): t["delay_minutes"]
            == 12
            for t in OUTCOMES
        }
        expected = []
        for day in {row["snapshot_date"] for row in PLANNED}:
            scores = {
                (row.advertised_train_ident, row.start_planned): row.delay_probability
                for row in rows_of("score_planned_trips")
                if row.snapshot_date == day
            }
            pairs = [
                (int(labels[key]), score)
                for key, score in scores.items()
                if key in labels
            ]
            expected.append(
                (
                    day,
                    len(scores),
                    len(pairs),
                    sum(label for label, _ in pairs),
                    *compute_metrics(pairs),
                )
            )
        assert_rows(rows_of("forward_backtest"), expected)
        assert all(
            row.roc_auc >= 0.65
            for row in rows_of("forward_backtest")
            if row.matched_trips
        )


def test_models_meet_quality_thresholds_on_supplied_data(spark, data_root):
    names = ["compare_models", "evaluate_saved_model", "forward_backtest"]
    with running(spark, names, str(data_root / "sf0.01")) as results:
        comparison, evaluation, backtest = (
            results[name].result().rows for name in names
        )
    aucs, recalls = (
        {row.model_name: row[name] for row in comparison}
        for name in ("roc_auc", "recall")
    )
    assert aucs.pop("logistic") >= 0.62 and min(aucs.values()) >= 0.65
    assert recalls["random_forest"] >= 0.2 and recalls["weighted_boosting"] >= 0.25
    assert recalls["weighted_boosting"] > recalls["gradient_boosting"]
    metrics = {row.name: row.value for row in evaluation}
    assert metrics["mean_f1"] >= 0.3 and metrics["roc_auc"] >= 0.65
    assert fmean(row.roc_auc for row in backtest if row.roc_auc is not None) >= 0.58


SMALL_BOOSTING_PARAMS = classifiers.BoostingParams(
    rounds=4, max_depth=2, learning_rate=0.3, column_share=0.6, positive_weight=3.5
)


@pytest.fixture(scope="module")
def dataset():
    return Dataset.prepare(table(schemas.TRIPS, HISTORY), folds=True)


@pytest.fixture(scope="module")
def model(dataset):
    return DelayModel(
        dataset.encoder,
        dataset.scaling,
        classifiers.fit_boosting(dataset.training, settings=SMALL_BOOSTING_PARAMS),
    )


def test_shared_fit_cv_score_matches_separate_fit_with_fewer_rounds(dataset):
    two_round_params = SMALL_BOOSTING_PARAMS._replace(rounds=2)
    trials = dict(
        tuning.search_grid(
            dataset,
            tuning.ParamGrid([2, 4], *[[value] for value in SMALL_BOOSTING_PARAMS[1:]]),
            width=2,
        )
    )
    fold_f1_scores = []
    for fold in range(splits.NUM_FOLDS):
        fold_model = classifiers.fit_boosting(
            dataset.rows.filter(F.col("fold") != fold), settings=two_round_params
        )
        validation_rows = classifiers.predict(
            fold_model, dataset.rows.filter(F.col("fold") == fold)
        ).collect()
        fold_f1_scores.append(
            compute_metrics(get_split_predictions(validation_rows, "train"))[6]
        )
    assert (
        trials[two_round_params]
        == pytest.approx(fmean(fold_f1_scores))
        != trials[SMALL_BOOSTING_PARAMS]
    )
    assert math.prod(map(len, tuning.FULL_GRID)) == 108


def test_grid_search_selects_best_depth_and_class_weight(dataset):
    trials = tuning.search_grid(
        dataset, tuning.ParamGrid([2], [1, 3], [0.3], [1.0], [1.0, 3.5])
    )
    assert trials[0].settings == classifiers.BoostingParams(2, 3, 0.3, 1.0, 3.5)
    assert all(
        len(getattr(tuning.QUICK_GRID, name)) > 1
        for name in ("rounds", "max_depth", "positive_weight")
    )


def test_partition_count_uses_default_parallelism_unless_overridden(spark, dataset):
    assert dataset.rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    custom_dataset = Dataset.prepare(
        table(schemas.TRIPS, HISTORY[:50]), folds=True, partitions=3
    )
    assert custom_dataset.rows.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("folds", [False, True])
def test_partition_count_scales_with_history_size(monkeypatch, folds):
    monkeypatch.setattr("railtally.models.dataset.TRIPS_PER_TASK", 20)
    df = Dataset.prepare(table(schemas.TRIPS, HISTORY[:90]), folds=folds).rows
    assert df.rdd.getNumPartitions() == 5 and df.count() == 90


def test_fold_assignment_shuffles_only_training_rows(spark):
    history_df = table(schemas.TRIPS, HISTORY)
    metrics = collect_job_metrics(
        spark, lambda: Dataset.prepare(history_df, test_share=0.5, folds=True)
    )
    # Every trip is shuffled once with its features; fold assignment shuffles each training trip three more times.
    assert 2.4 * len(HISTORY) < metrics.rows_shuffled < 2.8 * len(HISTORY)


def test_tree_depth_and_leaf_size_limits_are_opt_in(dataset):
    assert classifiers.fit_forest(dataset.training, trees=1).trees[0].depth > 12
    assert (
        classifiers.fit_forest(dataset.training, trees=1, max_depth=3).trees[0].depth
        == 3
    )
    small_df = dataset.training.filter("advertised_train_ident = '1'")
    assert (
        classifiers.fit_boosting(small_df, settings=SMALL_BOOSTING_PARAMS)
        .trees[0]
        .depth
        > 0
    )
    assert (
        classifiers.fit_boosting(
            small_df, settings=SMALL_BOOSTING_PARAMS, min_leaf_trips=20
        )
        .trees[0]
        .depth
        == 0
    )


def test_splits_depend_on_seed_not_row_order_or_partitioning(spark, dataset):
    trips_df = features.prepare_history_inputs(
        table(schemas.TRIPS, HISTORY[::-1]).repartition(5)
    )
    columns = [*schemas.TRIP_KEY, "split", "fold"]
    with settings(spark, LARGE_SCALE_CONF):
        assert_rows(
            splits.with_folds(splits.with_split(trips_df)).select(columns),
            dataset.rows.select(columns),
        )
    assert (
        not splits.with_split(trips_df, seed=7)
        .subtract(splits.with_split(trips_df))
        .isEmpty()
    )


def test_holdout_labels_do_not_leak_into_training(dataset, model):
    holdout_keys = {
        row[:2] for row in dataset.rows.filter(~splits.is_training()).collect()
    }
    relabeled = [
        (
            {**t, "delay_minutes": 99.0}
            if tuple(map(t.get, schemas.TRIP_KEY)) in holdout_keys
            else t
        )
        for t in HISTORY
    ]
    refitted = classifiers.fit_boosting(
        Dataset.prepare(table(schemas.TRIPS, relabeled)).training,
        settings=SMALL_BOOSTING_PARAMS,
    )
    assert_rows(
        classifiers.predict(refitted, dataset.rows),
        classifiers.predict(model.classifier, dataset.rows),
    )


def test_unknown_category_keeps_sorted_index_when_present_in_data():
    values = zip(["b", "a", "c", None], ["Z", "UNKNOWN", "A", None])
    history_df = table(
        schemas.TRIPS,
        [trip(str(n), operator=a, train_owner=b) for n, (a, b) in enumerate(values)],
    )
    encoder = categories.CategoryEncoder(
        categories.fit_codes(features.prepare_history_inputs(history_df))
    )
    new_df = table(
        schemas.TRIPS,
        [trip("1", operator="c", train_owner="Z"), trip("2", operator="z"), trip("3")],
    )
    encoded_df = encoder.encode(features.prepare_history_inputs(new_df)).select(
        "operator_encoded", "train_owner_encoded"
    )
    assert_rows(encoded_df, [(2, 2), (3, 1), (3, 1)])


def test_only_categorical_columns_are_optional(model):
    planned_df = table(schemas.PLANNED_TRIPS, PLANNED[:3])
    scores = model.score_planned(
        planned_df.drop("start_operator", "end_station"), station_register()
    ).collect()
    assert len(scores) == 3 and all(0 < row.delay_probability < 1 for row in scores)
    with pytest.raises(MissingColumnsError, match="start_hour"):
        model.score_planned(planned_df.drop("start_hour"), station_register())
    with pytest.raises(MissingColumnsError, match="delay_minutes"):
        Dataset.prepare(table(schemas.TRIPS, []).drop("delay_minutes"))


def test_scoring_defaults_to_latest_snapshot(model, store):
    model.save(store.model_path)
    planned_df = table(schemas.PLANNED_TRIPS, PLANNED)
    run_time = datetime(2026, 9, 29, 9, 5)
    exported_df = publishing.score_and_export(
        planned_df, station_register(), store.model_path, store, run_time
    )
    assert_rows(
        exported_df.select("run_id", "advertised_train_ident"),
        [("20260929_0905", "new")],
    )


def test_load_rejects_missing_or_mismatched_classifier(spark, dataset, model, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "partial"
    model.save(str(complete_dir))
    shutil.copytree(
        complete_dir, partial_dir, ignore=shutil.ignore_patterns("classifier")
    )
    with pytest.raises(MissingInputError, match="lacks: classifier"):
        DelayModel.load(spark, str(partial_dir))
    classifiers.fit_boosting(
        dataset.training, settings=SMALL_BOOSTING_PARAMS._replace(rounds=1)
    ).save(str(partial_dir / "classifier"))
    with pytest.raises(MissingInputError, match="another classifier"):
        DelayModel.load(spark, str(partial_dir))


def test_evaluation_requires_training_metadata(model, tmp_path):
    model.save(str(tmp_path))
    with pytest.raises(MissingInputError, match="trials"):
        review.evaluate_model(table(schemas.TRIPS, HISTORY), str(tmp_path))


def test_explain_delays_is_empty_without_delayed_trips():
    assert training.explain_delays(table(schemas.TRIPS, [trip("1"), trip("2")])) == (
        [],
        False,
    )


@pytest.mark.parametrize("model_name", classifiers.CLASSIFIERS)
def test_fit_raises_on_empty_input(dataset, model_name):
    with pytest.raises(EmptyResultError):
        classifiers.CLASSIFIERS[model_name](dataset.rows.limit(0))


def test_schedule_features_support_local_timezone():
    trips_df = table(schemas.TRIPS, [trip("1", start_hour=8)])
    assert features.build_schedule_features(trips_df).first().is_rush_hour == 1
    assert (
        features.build_schedule_features(trips_df, "Europe/Stockholm")
        .first()
        .is_rush_hour
        == 0
    )
