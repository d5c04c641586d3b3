import json
from pathlib import Path

import pytest

from railtally import cli, schemas
from railtally.plans.catalog import all_queries
from tests.builders import (
    AS_OF,
    DAY,
    TOMORROW,
    at,
    response_body,
    day_file_name,
    journey,
    write_nightly_inputs,
    stop,
    trip,
    write_file,
    write_inputs,
)
from tests.support import assert_rows, settings


@pytest.fixture
def command(spark):
    def run(*args):
        timezone_key = "spark.sql.session.timeZone"
        with settings(spark, {timezone_key: "UTC"}):
            return cli.main([str(arg) for arg in args])

    return run


def test_only_early_step_failures_return_nonzero_exit_code(command, store, tmp_path):
    nightly_args = (
        "nightly",
        "--data",
        tmp_path,
        "--store",
        store.root,
        "--as-of",
        AS_OF,
    )
    assert command(*nightly_args) == 1
    assert command(*nightly_args, "--only", "combine") == 0


def test_pipeline_runs_end_to_end_from_nightly_to_backtest(
    command, spark, store, tmp_path, capsys
):
    data_args = ("--data", write_nightly_inputs(tmp_path))
    store_args = ("--store", store.root)
    assert (
        command(
            "nightly",
            *data_args,
            *store_args,
            "--as-of",
            AS_OF,
            "--skip",
            "process",
            "combine",
        )
        == 0
    )
    assert (
        command(
            "nightly",
            *data_args,
            *store_args,
            "--as-of",
            AS_OF,
            "--process-all",
            "--traffic-field",
            "Code",
        )
        == 0
    )
    assert (store.raw_days.read().count(), store.history.read().count()) == (2, 1)

    assert command("report", *store_args) == 0
    assert spark.read.parquet(store.report_path).count() == 6

    base_trip = store.history.read().first().asDict() | {"file_name": day_file_name(21)}
    mostly_late_trips = [
        base_trip | {"advertised_train_ident": str(n), "delay_minutes": n}
        for n in range(2, 30)
    ]
    write_inputs(tmp_path, daily_trips=mostly_late_trips)
    assert command("merge", *data_args, *store_args) == 0
    grid = {
        "rounds": [1],
        "max_depth": [1],
        "learning_rate": [0.1],
        "column_share": [1],
        "positive_weight": [4],
    }
    assert command("train", *store_args, "--grid", json.dumps(grid)) == 0
    assert (
        command("score", *data_args, *store_args, "--run-time", "2026-10-22T09:15") == 0
    )
    assert_rows(
        store.high_risk.read().select("run_id", "snapshot_date"),
        [("20261022_0915", TOMORROW)],
    )

    write_inputs(
        tmp_path,
        daily_trips=[trip("1", TOMORROW, file_name=day_file_name(23), delay_minutes=9)],
    )
    assert command("merge", *data_args, *store_args) == 0
    capsys.readouterr()
    assert command("backtest", *store_args, "--run-id", "20261022_0915") == 0
    assert json.loads(capsys.readouterr().out)["percent_found"] == 100

    def run_and_parse_output(*args):
        assert command(*args, *store_args) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    totals, riskiest = run_and_parse_output("review", "--run-id", "20261022_0915")
    assert (
        totals["predicted_late"],
        totals["tp"],
        riskiest["risk_rank"],
        riskiest["is_correct"],
    ) == (1, 1, 1, 1)
    assert command("review", *store_args, "--run-id", "20200101_0000") == 1
    metrics = {
        (row["section"], row["name"]): row["value"]
        for row in run_and_parse_output("evaluate")
    }
    assert len(metrics) == 6 + 12 + 13 and metrics["setting", "positive_weight"] == 4
    top_risk_df = all_queries()["top_risk_trains"](spark, f"{store.root}/curated")
    assert_rows(
        top_risk_df.select("run_id", "advertised_train_ident"), [("20261022_0915", "1")]
    )


@pytest.mark.parametrize("day_file_is_copied_in", [False, True])
def test_consolidate_does_not_restore_trip_removed_by_refetch(
    command, store, tmp_path, day_file_is_copied_in
):
    null_time_events = [
        event | {"time_at_location_with_seconds": None}
        for event in journey("1", fetched_at=at("23:00"))
    ]
    write_inputs(
        tmp_path,
        announcements=journey("1") + journey("2", day=AS_OF),
        announcement_refetches=null_time_events,
    )
    common_args = ("--data", tmp_path, "--store", store.root)
    assert command("import-raw", *common_args) == 0
    if day_file_is_copied_in:
        write_file(
            Path(store.day_files_path, day_file_name(20)), schemas.TRIPS, [trip("1")]
        )
    assert (
        command(
            "build-trips",
            *common_args,
            "--dates",
            AS_OF,
            *[DAY][day_file_is_copied_in:],
        )
        == 0
    )
    assert (
        command("refetch", *common_args)
        == command("consolidate", *common_args[2:])
        == 0
    )
    assert_rows(store.history.read().select("advertised_train_ident"), [("2",)])


def test_queries_are_listed_with_descriptions(command, capsys):
    assert command("query") == 0
    listing = capsys.readouterr().out
    assert "build_daily_trips" in listing and "None" not in listing


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []


def test_archive_import_supports_incremental_updates(command, store, tmp_path):
    data_args = ("--data", tmp_path)
    store_args = ("--store", store.root)
    archive_dir = tmp_path / "archive"
    for kind, event in zip(("departures", "arrivals"), journey("1")):
        write_file(archive_dir / f"{kind}_20261020.parquet", schemas.EVENT, [event])
    write_file(archive_dir / day_file_name(19), schemas.TRIPS, [trip("archived")])
    (archive_dir / f"arrivals_{DAY}.json").write_text(
        response_body(stop("09:00", TypeOfTraffic={"Code": "T1", "Text": "Local"}))
    )
    archive_args = (
        "--announcements",
        archive_dir,
        "--timetables",
        archive_dir,
        "--trips",
        archive_dir,
    )
    assert command("import-files", *store_args, *archive_args) == 0

    assert (
        command(
            "curate-planned",
            *data_args,
            *store_args,
            "--target",
            TOMORROW,
            "--traffic-field",
            "Code",
        )
        == 0
    )
    assert_rows(
        store.planned_trips.read().select("snapshot_date", "start_typeoftraffic"),
        [(TOMORROW, "T1")],
    )

    assert command("build-trips", *data_args, *store_args, "--as-of", AS_OF) == 0
    write_inputs(
        tmp_path, announcement_refetches=journey("1", 600, fetched_at=at("23:00"))
    )
    assert command("refetch", *data_args, *store_args) == 0
    assert command("consolidate", *store_args) == 0
    delays_df = store.history.read().select("advertised_train_ident", "delay_minutes")
    assert_rows(delays_df, [("1", 10.0), ("archived", None)])


def test_stream_processes_existing_input_files(command, store, tmp_path):
    write_file(
        tmp_path / "announcements.parquet" / "part.parquet",
        schemas.ANNOUNCEMENTS,
        journey("1"),
    )
    assert (
        command("stream", "punctuality", "--data", tmp_path, "--store", store.root) == 0
    )
    assert_rows(store.daily_punctuality.read(), [(DAY, 1, 0, 1.0, 0.0)])
