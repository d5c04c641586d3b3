"""Readers for the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.errors import MissingInputError
from railtally.operators.conform import standard_name, cast_to_schema
from railtally.runtime import create_local_dataframe
from railtally.sources import files

log = logging.getLogger(__name__)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the names and types in `schema`. Missing columns are left for jobs to validate."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    return cast_to_schema(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, either a single file or a partitioned directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.INPUT_TABLES[name])


def read_json_bodies(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON bodies, repartitioning up to the default parallelism if needed.

    JSON compresses so well that a file too small to split can still take seconds to parse.
    """
    bodies = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        bodies.repartition(parallelism)
        if bodies.rdd.getNumPartitions() < parallelism
        else bodies
    )


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station register, or return an empty one if it is missing: trips are useful without station details."""
    try:
        register = read_table(spark, data_dir, "station_info")
    except MissingInputError as error:
        log.warning("%s; station names and distances will be null", error)
        return create_local_dataframe(spark, [], schemas.STATION_REGISTER)
    return register.toDF(*map(standard_name, register.columns))
