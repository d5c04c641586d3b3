"""File stream helpers and the batch log that makes micro-batch replay idempotent."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railtally.functions.times import epoch_seconds
from railtally.operators.days import collect_distinct_dates
from railtally.runtime import cached, prefilter_by_keys, new_scratch_path
from railtally.schemas import BIGINT, struct
from railtally.sources import files
from railtally.sources.partitions import PartitionedTable
from railtally.sources.store import Store


def watch_folder(
    spark: SparkSession, directory: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(directory)
    )


def replay_as_stream(
    df: DataFrame, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a table, unchanged, as a file stream of `num_batches` micro-batches. Use this to backfill a stream."""
    spark = df.sparkSession
    source_dir = new_scratch_path(spark)
    # Write several files per batch so that an occasional small file does not change the batch count.
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / num_batches**2)
    ).parquet(source_dir)
    num_files = sum(
        name.endswith(".parquet") for name in files.list_names(spark, source_dir)
    )
    return watch_folder(spark, source_dir, schema, math.ceil(num_files / num_batches))


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that calls `process_batch`, resuming from the checkpoint for `name`.

    `every` is the trigger interval, such as '5 minutes'. Without it, the query processes available data and stops.
    Spark cannot see which columns `process_batch` uses, so select them on `stream` to enable column pruning.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{name}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _batch_log_table(
    df: DataFrame, store: Store, name: str, date_col: str
) -> PartitionedTable:
    """Return the log table, partitioned by `date_col` and batch so a replayed batch overwrites only its own rows."""
    return store.table(
        f"streams/{name}/log",
        struct(df.schema.toNullable(), batch_id=BIGINT),
        date_col,
        "batch_id",
    )


def log_batch(
    df: DataFrame, batch_id: int, store: Store, name: str, date_col: str
) -> tuple[list[date], DataFrame]:
    """Write a pre-aggregated batch to a stream's log, and return the affected dates and all their logged rows."""
    log_table = _batch_log_table(df, store, name, date_col)
    with cached(df):
        dates = collect_distinct_dates(df, date_col)
        log_table.replace(df.withColumn("batch_id", F.lit(batch_id)))
    return dates, log_table.read(dates)


def log_batch_and_read_prior_rows(
    df: DataFrame, batch_id: int, store: Store, name: str, id_col: str, time_col: str
) -> DataFrame:
    """Log a batch and return a superset of the prior rows that match it on `id_col` and `time_col`.

    A filter on the batch's hours is pushed down to skip other files by their statistics, and the remaining rows are
    prefiltered by the batch's keys before any shuffle. Cost therefore scales with the batch, not the date partition.
    """
    epoch_hour = F.floor(epoch_seconds(F.col(time_col)) / 3600).cast("int")
    log_rows = df.withColumns(
        {"log_date": F.col(time_col).cast("date"), "log_hour": epoch_hour}
    )
    log_table = _batch_log_table(log_rows, store, name, "log_date")
    batch_hours = log_rows.select("log_date", "log_hour").distinct().collect()
    log_table.replace(log_rows.withColumn("batch_id", F.lit(batch_id)))
    is_relevant = F.col("log_hour").isin([hour for _, hour in batch_hours]) & (
        F.col("batch_id") < batch_id
    )
    prior_rows = log_table.read(day for day, _ in batch_hours).filter(is_relevant)
    return prefilter_by_keys(prior_rows, df.select(id_col, time_col)).select(df.columns)


def update_running_sums(
    deltas: DataFrame, batch_id: int, store: Store, name: str, keys: Sequence[str]
) -> DataFrame:
    """Log a batch's per-key deltas and return the totals across all batches for the affected dates.

    The first key must be the date column. All non-key columns are summed.
    """
    _, logged = log_batch(deltas, batch_id, store, f"{name}/sums", keys[0])
    return logged.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in deltas.drop(*keys).columns]
    )
