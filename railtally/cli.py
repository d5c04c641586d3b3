"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.errors import RailtallyError
from railtally.functions.times import LOCAL_ZONE
from railtally.jobs import (
    archive,
    daily_trips,
    history,
    landing,
    nightly,
    planned_trips,
    publishing,
    review,
    training,
)
from railtally.models.splits import SEED
from railtally.models.tuning import FULL_GRID, QUICK_GRID, ParamGrid
from railtally.operators.backtest import backtest_runs
from railtally.operators.days import LOOKBACK_DAYS, days_before, collect_distinct_dates
from railtally.operators.deliveries import DELIVERY_KEY, MIN_ROW_RATIO
from railtally.plans.catalog import all_queries
from railtally.runtime import build_session
from railtally.sources.day_files import write_day_files
from railtally.sources.store import Store
from railtally.sources.tables import (
    read_json_bodies,
    read_parquet,
    read_register,
    read_table,
)
from railtally.streaming import ingest, monitoring, scoring
from railtally.streaming.batches import watch_folder

log = logging.getLogger(__name__)

STREAMS = ("feed", "trips", "history", "traffic", "punctuality", "scores", "accuracy")


def _read_history(store: Store) -> DataFrame:
    return read_parquet(store.spark, store.history.path, schemas.TRIPS)


def _print_rows(summary: DataFrame) -> None:
    for row in summary.collect():
        print(json.dumps(row.asDict(), default=str))


def _run_nightly(store: Store, args: argparse.Namespace) -> None:
    """Run the five nightly steps."""
    steps = (
        [args.only]
        if args.only
        else [step for step in nightly.STEPS if step not in args.skip]
    )
    days = "all" if args.process_all else args.process_dates
    options = args.incremental, args.traffic_field, args.fall_back
    if nightly.is_aborted(
        nightly.run_nightly(args.data, store, args.as_of, steps, days, *options)
    ):
        raise RailtallyError("The nightly run was aborted.")


def _ingest_feed(store: Store, args: argparse.Namespace) -> None:
    """Ingest API responses into daily raw partitions."""
    landing.land_feed(
        read_json_bodies(store.spark, args.data, "feed_responses"),
        store,
        args.as_of,
        args.lookback,
    )


def _ingest_planned(store: Store, args: argparse.Namespace) -> None:
    """Ingest timetable documents as snapshots."""
    landing.land_snapshots(
        read_json_bodies(store.spark, args.data, "planned_documents"), store, args.as_of
    )


def _import_raw(store: Store, args: argparse.Namespace) -> None:
    """Import an announcements table into the raw store as each day's initial delivery."""
    landing.apply_deliveries(read_table(store.spark, args.data, "announcements"), store)


def _import_files(store: Store, args: argparse.Namespace) -> None:
    """Import directories of date-stamped files into the store."""
    if args.folders:
        archive.import_folders(args.folders, store)
    if args.announcements:
        archive.import_announcements(args.announcements, store)
    if args.timetables:
        archive.import_timetables(args.timetables, store)
    if args.trips:
        archive.import_trips(args.trips, store)


def _refetch(store: Store, args: argparse.Namespace) -> None:
    """Apply refetched days to the raw store and rebuild their trips. Refetches with too few rows are quarantined."""
    refetches = read_table(store.spark, args.data, "announcement_refetches")
    check_results = landing.apply_sound_refetches(
        store.raw_days.read(), refetches, store, args.min_ratio
    )
    _print_rows(check_results.orderBy(DELIVERY_KEY))
    days = collect_distinct_dates(check_results.filter("accepted"))
    register = read_register(store.spark, args.data)
    _print_rows(
        daily_trips.rebuild_days(
            store.raw_days.read(days), register, store, days
        ).orderBy("ingest_date")
    )
    daily_trips.publish_day_files(days, store)


def _build_trips(store: Store, args: argparse.Namespace) -> None:
    """Build trips from daily raw partitions and write their day files."""
    days = days_before(args.as_of) if args.as_of else args.dates
    register = read_register(store.spark, args.data)
    summaries = daily_trips.build_days(
        store.raw_days.read(days), register, store, days, impute=not args.no_impute
    )
    daily_trips.publish_day_files(
        [summary.ingest_date for summary in summaries if summary.trips], store
    )


def _curate_planned(store: Store, args: argparse.Namespace) -> None:
    """Build planned trips from ingested snapshots."""
    records = planned_trips.read_landed_records(store, args.target)
    planned_trips.curate_records(
        records, read_register(store.spark, args.data), store, args.traffic_field
    )


def _consolidate(store: Store, args: argparse.Namespace) -> None:
    """Overwrite the history with the most complete row per trip across all day files."""
    history.consolidate(store)


def _merge(store: Store, args: argparse.Namespace) -> None:
    """Write a table of daily trips as day files and merge it into the history."""
    day_file_rows = read_table(store.spark, args.data, "daily_trips")
    write_day_files(day_file_rows, store.day_files_path)
    history.merge_day_files(day_file_rows, store)


def _backfill(store: Store, args: argparse.Namespace) -> None:
    """Rebuild all trips and the history from the raw partitions."""
    history.backfill(
        store.raw_days.read(),
        read_register(store.spark, args.data),
        store,
        resume=not args.restart,
    )


def _refresh_report(store: Store, args: argparse.Namespace) -> None:
    """Refresh the punctuality report."""
    publishing.refresh_report(_read_history(store), store, args.exclude_canceled)


def _train(store: Store, args: argparse.Namespace) -> None:
    """Tune, evaluate and save the delay model."""
    training.train(
        _read_history(store),
        args.model or store.model_path,
        args.grid,
        args.seed,
        args.partitions,
    )


def _evaluate(store: Store, args: argparse.Namespace) -> None:
    """Show the saved model's hyperparameters, test metrics and feature importances without retraining."""
    metrics = review.evaluate_model(
        _read_history(store), args.model or store.model_path
    )
    _print_rows(metrics.filter("section != 'roc'").drop("threshold"))
    if args.output:
        metrics.write.parquet(args.output)


def _score(store: Store, args: argparse.Namespace) -> None:
    """Score planned trips and export the predictions."""
    path = store.planned_trips.path if args.all_snapshots else store.latest_planned_path
    planned = read_parquet(store.spark, path, schemas.PLANNED_TRIPS)
    register = read_register(store.spark, args.data)
    model_path = args.model or store.model_path
    publishing.score_and_export(
        planned, register, model_path, store, args.run_time, args.all_snapshots
    )


def _review(store: Store, args: argparse.Namespace) -> None:
    """Show each scoring run's totals and highest-risk trips, with actual outcomes where available."""
    result = review.review_runs(store, args.run_id)
    _print_rows(result.runs.orderBy("run_id"))
    _print_rows(
        result.trips.filter("risk_rank IS NOT NULL").orderBy("run_id", "risk_rank")
    )
    if args.output:
        result.trips.write.parquet(args.output)


def _backtest(store: Store, args: argparse.Namespace) -> None:
    """Backtest exported predictions against the history."""
    _print_rows(
        backtest_runs(
            store.predictions.read(), _read_history(store), args.run_id
        ).orderBy("run_id")
    )


def _run_stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming query over files arriving in the input table directories."""

    def read_stream(table: str) -> DataFrame:
        path = f"{args.data}/{table}.parquet"
        return watch_folder(
            store.spark, path, schemas.INPUT_TABLES[table], args.files_per_batch
        )

    match args.name:
        case "feed":
            query = ingest.land_feed(read_stream("feed_responses"), store, args.every)
        case "trips":
            deliveries = read_stream("announcements").unionByName(
                read_stream("announcement_refetches"), allowMissingColumns=True
            )
            query = ingest.refresh_trips(
                deliveries, read_register(store.spark, args.data), store, args.every
            )
        case "history":
            query = ingest.upsert_history(read_stream("daily_trips"), store, args.every)
        case "traffic":
            query = monitoring.count_hourly_traffic(
                read_stream("announcements"), store, args.every
            )
        case "punctuality":
            query = monitoring.track_daily_punctuality(
                read_stream("announcements"), store, args.every
            )
        case "scores":
            register = read_register(store.spark, args.data)
            query = scoring.score_planned(
                read_stream("planned_trips"),
                register,
                store.model_path,
                store,
                args.every,
            )
        case _:
            query = monitoring.monitor_predictions(
                read_stream("past_predictions"),
                read_stream("trip_history"),
                store,
                args.every,
            )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_grid(text: str) -> ParamGrid:
    return {"full": FULL_GRID, "quick": QUICK_GRID}.get(text) or ParamGrid(
        **json.loads(text)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railtally", description="Rail trip and punctuality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(ZoneInfo(LOCAL_ZONE))
    parse_date = date.fromisoformat
    traffic_field_kwargs = {
        "choices": ("Text", "Code"),
        "default": "Text",
        "help": "how to name traffic types",
    }

    def add_job_command(
        name: str, handler: Callable, reads_inputs: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--store", required=True, help="root folder of the stored tables"
        )
        if reads_inputs:
            command.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return command

    command = add_job_command("nightly", _run_nightly)
    command.add_argument(
        "--as-of",
        type=parse_date,
        default=now.date(),
        help="the night's date (default: today)",
    )
    step_group = command.add_mutually_exclusive_group()
    date_group = command.add_mutually_exclusive_group()
    step_group.add_argument("--skip", nargs="+", choices=nightly.STEPS, default=[])
    step_group.add_argument("--only", choices=nightly.STEPS)
    date_group.add_argument(
        "--process-dates",
        nargs="+",
        type=parse_date,
        help="build these days instead of the last two",
    )
    date_group.add_argument(
        "--process-all", action="store_true", help="build every raw day"
    )
    command.add_argument(
        "--incremental",
        action="store_true",
        help="merge the built days instead of consolidating",
    )
    command.add_argument("--traffic-field", **traffic_field_kwargs)
    command.add_argument(
        "--fall-back",
        action="store_true",
        help="fill a missing timetable side from the last saved",
    )

    command = add_job_command("land-feed", _ingest_feed)
    command.add_argument(
        "--as-of",
        type=parse_date,
        help="land the days before this date (default: all days)",
    )
    command.add_argument(
        "--lookback", type=int, default=LOOKBACK_DAYS, help="how many days before it"
    )

    command = add_job_command("land-planned", _ingest_planned)
    command.add_argument(
        "--as-of",
        type=parse_date,
        help="land the day after this date (default: all days)",
    )

    add_job_command("import-raw", _import_raw)

    command = add_job_command("import-files", _import_files, reads_inputs=False)
    command.add_argument(
        "folders",
        nargs="*",
        help="folders of announcement files, with timetables under planned/",
    )
    command.add_argument(
        "--announcements",
        nargs="+",
        help="folders of departures_ and arrivals_YYYYMMDD.parquet",
    )
    command.add_argument(
        "--timetables",
        nargs="+",
        help="folders of departures_ and arrivals_YYYY-MM-DD.json",
    )
    command.add_argument("--trips", help="folder of trips_combined_YYYYMMDD.parquet")

    command = add_job_command("refetch", _refetch)
    command.add_argument(
        "--min-ratio",
        type=float,
        default=MIN_ROW_RATIO,
        help="least share of the stored rows",
    )

    command = add_job_command("build-trips", _build_trips)
    date_group = command.add_mutually_exclusive_group()
    date_group.add_argument(
        "--dates",
        nargs="+",
        type=parse_date,
        help="build these days (default: all days)",
    )
    date_group.add_argument(
        "--as-of", type=parse_date, help="build the two days before this date"
    )
    command.add_argument(
        "--no-impute",
        action="store_true",
        help="leave canceled trips' missing times empty",
    )

    command = add_job_command("curate-planned", _curate_planned)
    command.add_argument(
        "--target", type=parse_date, help="the date to plan (default: every snapshot)"
    )
    command.add_argument("--traffic-field", **traffic_field_kwargs)

    add_job_command("consolidate", _consolidate, reads_inputs=False)
    add_job_command("merge", _merge)

    command = add_job_command("backfill", _backfill)
    command.add_argument(
        "--restart",
        action="store_true",
        help="ignore the progress of a stopped backfill",
    )

    command = add_job_command("report", _refresh_report, reads_inputs=False)
    command.add_argument(
        "--exclude-canceled",
        action="store_true",
        help="don't count canceled trips as punctual",
    )

    command = add_job_command("train", _train, reads_inputs=False)
    command.add_argument(
        "--grid",
        type=_parse_grid,
        default=FULL_GRID,
        help="'full', 'quick', or a JSON object of lists",
    )
    command.add_argument("--seed", type=int, default=SEED)
    command.add_argument(
        "--partitions",
        type=int,
        help="tasks in each pass of a fit (default: at least one per core)",
    )
    command.add_argument("--model", help="model folder (default: the store's)")

    command = add_job_command("evaluate", _evaluate, reads_inputs=False)
    command.add_argument("--model", help="model folder (default: the store's)")
    command.add_argument(
        "--output",
        help="also write all figures, with the ROC curve, to this new Parquet folder",
    )

    command = add_job_command("score", _score)
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="stamps the run (default: now)",
    )
    command.add_argument(
        "--all-snapshots",
        action="store_true",
        help="score more than the latest snapshot",
    )
    command.add_argument("--model", help="model folder (default: the store's)")

    command = add_job_command("review", _review, reads_inputs=False)
    command.add_argument("--run-id", help="one run, as YYYYMMDD_HHMM (default: all)")
    command.add_argument(
        "--output",
        help="also write every prediction beside its outcome to this new Parquet folder",
    )

    command = add_job_command("backtest", _backtest, reads_inputs=False)
    command.add_argument("--run-id", help="one run, as YYYYMMDD_HHMM (default: all)")

    command = add_job_command("stream", _run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: catch up and end)",
    )
    command.add_argument("--files-per-batch", type=int, default=1000)

    command = subparsers.add_parser(
        "query", help="Run a ready-made query, or list them all."
    )
    command.add_argument("name", nargs="?", choices=all_queries(), metavar="name")
    command.add_argument("--data", default=".", help="folder of the input tables")
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    command.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railtally").setLevel(logging.INFO)
    try:
        if args.command != "query":
            args.run(Store(build_session(), args.store), args)
        elif args.name:
            _run_query(build_session(), args)
        else:
            for name, query in all_queries().items():
                print(f"{name:32} {query.__doc__}")
    except RailtallyError as error:
        log.error("%s", error)
        return 1
    return 0
