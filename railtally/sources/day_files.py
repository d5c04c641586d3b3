"""Read and write daily trip files, whose schemas have drifted over time.

A day file is a Parquet file or dataset. External files are stored under their own names. Files written by this
module are stored as `file_name=<name>` partitions, so that a single job can write any number of them. A partition
takes precedence over an external file of the same name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.operators.conform import conform_trips
from railtally.operators.history import is_day_file
from railtally.sources import files
from railtally.sources.loose_files import LooseFiles, Scan, read_scans, scans_by_layout
from railtally.sources.partitions import PartitionedTable


def _day_file_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, base_dir, schemas.FILED_TRIPS, ["file_name"])


def write_day_files(trips: DataFrame, base_dir: str) -> None:
    """Write trips partitioned by `file_name`, overwriting the matching partitions."""
    _day_file_table(trips.sparkSession, base_dir).replace(trips)


def truncate_day_files(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> None:
    """Write an empty partition for each named day file that exists, either as a partition or as an external file."""
    table = _day_file_table(spark, base_dir)
    table.write_empty(
        set(names) & {*files.list_names(spark, base_dir), *table.folders()}
    )


def _source_file_name(spark: SparkSession, base_dir: str) -> Column:
    """Extract the name of a row's source day file from the URI of its part file."""

    def decode_path(text: Column) -> Column:
        # A plus sign is literal in a path, but `url_decode` would turn it into a space.
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    depth = files.absolute_path(spark, base_dir).count("/")
    entry = decode_path(
        F.regexp_extract(
            "_metadata.file_path",
            rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)",
            1,
        )
    )
    return F.when(
        entry.startswith("file_name="), decode_path(F.substring_index(entry, "=", -1))
    ).otherwise(entry)


def read_day_files(
    spark: SparkSession, base_dir: str, verify: bool = True
) -> LooseFiles:
    """Read trips from all readable day files, conformed to the standard schema. Fails if a file lacks a key column.

    Partitions written by this module have the declared schema and share one scan; only external files are inspected
    individually. See `read_scans` for `verify`.
    """
    partitions = {
        name: path
        for name, path in _day_file_table(spark, base_dir).folders().items()
        if is_day_file(name)
    }
    external_paths = [
        f"{base_dir}/{name}"
        for name in files.list_names(spark, base_dir)
        if is_day_file(name) and name not in partitions
    ]

    def conform(df: DataFrame, path: str) -> DataFrame:
        return conform_trips(
            df.withColumn("file_name", _source_file_name(spark, base_dir)), path
        )

    scans = [
        Scan(schemas.TRIPS, list(partitions.values())),
        *scans_by_layout(spark, external_paths),
    ]
    return read_scans(spark, scans, schemas.FILED_TRIPS, conform, verify)
