"""Test helpers for running queries and comparing results regardless of engine or row order."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from railtally import schemas
from railtally.plans.catalog import all_queries

# Disable partition coalescing and automatic broadcast joins so small test data is processed like large data.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Result(NamedTuple):
    columns: list[str]
    rows: list[Row]


@contextmanager
def running(
    spark: SparkSession, names: Iterable[str], data_dir: str, **options
) -> Iterator[dict[str, Future]]:
    """Run the named queries concurrently, passing each only the options it accepts.

    On small tables, most of a query's runtime is Spark scheduling overhead.
    """

    def run_query(name: str) -> Result:
        query = all_queries()[name]
        result = query(
            spark,
            data_dir,
            **{
                key: options[key]
                for key in signature(query).parameters
                if key in options
            },
        )
        return Result(result.columns, result.collect())

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class JobMetrics(NamedTuple):
    """Spark job and row counts for a block of code."""

    jobs: int
    rows_read: int
    rows_shuffled: int
    rows_written: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` and aggregate the stage metrics of its jobs from Spark's status store."""
    context = spark.sparkContext._jsc.sc()

    def get_next_job_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().numTotalJobs()

    def get_job_stages(job_id: int) -> dict:
        """Return stages by ID. Long sessions evict skipped stages first; those did no work, but all executed stages must be present."""
        stages_by_id = {}
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds:
            with suppress(Py4JJavaError):
                stages_by_id[stage_id] = context.statusStore().lastStageAttempt(
                    stage_id
                )
        n_completed = sum(
            stage.status().toString() == "COMPLETE" for stage in stages_by_id.values()
        )
        assert n_completed >= context.statusStore().job(job_id).numCompletedStages()
        return stages_by_id

    first_job_id = get_next_job_id()
    action()
    job_ids = range(first_job_id, get_next_job_id())
    stages = {
        stage_id: stage
        for job_id in job_ids
        for stage_id, stage in get_job_stages(job_id).items()
    }.values()
    counts = [
        (stage.inputRecords(), stage.shuffleWriteRecords(), stage.outputRecords())
        for stage in stages
    ]
    return JobMetrics(len(job_ids), *map(sum, zip((0, 0, 0), *counts)))


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair of scores, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return (
        float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
        if positives.size and negatives.size
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table present in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_rows(found: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-9 for floats."""
    found, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result: Result, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns and rows that DuckDB returns for `sql`."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert_rows(result.rows, expected.fetchall())
