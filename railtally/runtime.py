"""Spark session setup and execution helpers shared by all jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.errors import ConfigurationError
from railtally.sources import files

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_TARGET_PARTITION_BYTES = 8 * 1024 * 1024

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Files written by pandas contain nanosecond timestamps, which Spark can only read as longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Resource sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("railtally").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="railtally-")
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/railtally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, so that they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and have Spark delete the plan's shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = rows.select("*")
    finally:
        conf.set(conf_key, previous_value)
    return checkpoint(cleanup_enabled_df)


def checkpoint_and_coalesce(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and coalesce small partitions by size, targeting at least one partition per core.

    A filter or aggregation can leave many nearly empty partitions, and every read of a
    plain checkpoint would launch a task for each of them.
    """
    spark, rows = rows.sparkSession, checkpoint(rows)
    size_bytes = files.size(
        spark, rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return rows.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(size_bytes / _TARGET_PARTITION_BYTES),
        )
    )


def materialize_to_parquet(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table with the given writer options, and read it back.

    Use this in loops: a checkpoint inherits its plan's size estimate, which blows up with each iteration of joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_size_bytes() -> Column:
    """Return an aggregate expression that estimates the rows' total size in bytes from their JSON encoding."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def broadcast_if_small(
    summary: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint an aggregate that will be joined back to its source, and broadcast it if it fits in `limit_bytes`.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle the large side of the join.
    Above the limit, no broadcast hint is added and a regular shuffle join applies.
    """
    summary = checkpoint_and_coalesce(summary)
    return F.broadcast(summary) if _is_small(summary, limit_bytes) else summary


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Semi-join `rows` to `keys_df` if the keys are small enough to broadcast; otherwise return `rows` unchanged.

    This avoids aggregating keys in a large table that a later join would discard anyway.
    """
    keys_df = checkpoint_and_coalesce(keys_df.distinct())
    return (
        rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if _is_small(keys_df, limit_bytes)
        else rows
    )


def _is_small(rows: DataFrame, limit_bytes: int) -> bool:
    return rows.agg(estimated_size_bytes()).first()[0] <= limit_bytes


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from a few Python rows. Its size is known, and scanning it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, action: Callable, items: Iterable, width: int = 8
) -> list:
    """Submit the Spark jobs of `action(item)` concurrently, and return the results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
