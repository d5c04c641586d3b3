"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.runtime import get_shuffle_partitions

_ROWS_PER_SALT = 200
_HOT_KEYS_PER_TASK = 10
_DUPLICATES_PER_CHUNK = 100


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to `lookup`, salting hot keys to distribute their rows across tasks.

    The most frequent keys, up to ten times the shuffle partition count, are salted, and their `lookup` rows are
    replicated for each salt. This bounds the broadcast list of hot keys, and any key beyond the limit holds less
    than a tenth of an average partition's rows.

    The salt is a row hash, so it is deterministic across task retries. Exact duplicates share a salt and should be
    pre-aggregated into counts. `df` is read twice, `lookup` should have few rows per key, and the join keys must
    have the same types on both sides.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        df.groupBy(F.xxhash64(*join_keys).alias("_hot"))
        .count()
        .filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_hot")
        .limit(_HOT_KEYS_PER_TASK * num_partitions)
        .select(
            "_hot",
            F.least(
                F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(num_partitions)
            ).alias("_salts"),
        )
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hot", F.xxhash64(*join_keys)).join(
            F.broadcast(hot_keys), "_hot", "left"
        )

    row_hash = F.xxhash64(*[name for name, dtype in df.dtypes if "map<" not in dtype])
    salted = with_salt_count(df).select(
        *df.columns, F.pmod(row_hash, salt_count).alias("_salt")
    )
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def salted_join_with_duplicates(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run an inner `salted_join` on data that may have many exact duplicates, which would all hash to one salt.

    Duplicates are collapsed into counts, split into numbered chunks, and expanded back into rows after the join.
    """
    chunk_start = F.col("_first")
    duplicate_count = F.col("_copies")
    row_counts = (
        df.dropna(subset=list(join_keys))
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    chunks = row_counts.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(_DUPLICATES_PER_CHUNK))),
    )
    duplicate_index = F.explode(
        F.sequence(
            chunk_start,
            F.least(duplicate_count, chunk_start + _DUPLICATES_PER_CHUNK - 1),
        )
    )
    return (
        salted_join(chunks, lookup, join_keys)
        .withColumn("_copy", duplicate_index)
        .drop("_copies", "_first", "_copy")
    )
