"""Skew-tolerant deduplication, ranking and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.runtime import checkpoint

SortOrder = Sequence[Column | str]


def nulls_last(name: str) -> list[Column]:
    """Return struct fields that sort a column in ascending order with nulls last."""
    return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order and computing `extra_aggs` over all rows of the key.

    Null keys compare equal. Partial aggregation means that a heavily duplicated key shuffles only one row
    per task.
    """
    return _keep_one_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by)), extra_aggs
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the last row in sort order."""
    return _keep_one_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by)), extra_aggs
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(selected_row.alias("_kept"), *extra_aggs)
    original_cols = [name if name in keys else f"_kept.{name}" for name in df.columns]
    return grouped.select(*original_cols, *grouped.columns[len(keys) + 1 :])


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<name>` and a group total `total_<name>` for each measure.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned and summed per
    partition, and only the subtotals are combined. `order_by` must be unique within a group. Range bounds are
    sampled, so the partitioned data is checkpointed to give both downstream branches the same partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_cols = ["_range", *group_cols]
    segment_key = F.struct(*segment_cols).alias("_piece")

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this table is small enough to broadcast.
    offsets = (
        partitioned.groupBy(segment_cols)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            segment_key,
            F.count("*").over(group_window).alias("_pieces"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"_all_{name}")
                for name in measures
            ],
        )
        .filter(F.col("_pieces") > 1)
    )

    segment_window = Window.partitionBy(*segment_cols).orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, measure in measures.items():
        totals.append(
            (
                F.coalesce(f"_before_{name}", F.lit(0))
                + F.sum(measure).over(running_window)
            ).alias(f"running_{name}")
        )
        totals.append(
            F.coalesce(f"_all_{name}", F.sum(measure).over(full_segment_window)).alias(
                f"total_{name}"
            )
        )
    return (
        partitioned.repartitionById(
            max(1, partitioned.rdd.getNumPartitions()), "_range"
        )
        .select("*", segment_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .select(*df.columns, *totals)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number` but distributing large groups across tasks."""
    numbered = with_running_totals(df, group_cols, order_by, {name: F.lit(1)})
    return numbered.withColumnRenamed(f"running_{name}", name).drop(f"total_{name}")
