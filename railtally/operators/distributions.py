"""Quantiles, histograms and box plots of numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reshape import build_struct
from railtally.functions.sketches import approx_quantiles
from railtally.operators.ranking import with_running_totals
from railtally.runtime import broadcast_if_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles by linear interpolation for each group with non-null values.

    Spark's `percentile` holds all of a group's distinct values in one task. This counts each distinct value
    first, then computes cumulative counts over value ranges, so even large groups stay distributed.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, F.col(column).cast("double").alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = with_running_totals(
        counts, group_cols, ["_value"], {"values": F.col("_copies")}
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_values") > position, F.col("_value")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total_values") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*group_cols).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count values in equal-width bins from min to max. Only the last bin includes its upper edge."""
    non_null_df = df.filter(F.col(column).isNotNull())
    margin = F.when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    bounds = non_null_df.agg(
        build_struct(low=F.min(column) - margin, high=F.max(column) + margin).alias(
            "bounds"
        )
    )
    low = F.col("bounds.low")
    span = F.col("bounds.high") - F.col("bounds.low")
    bin_no = F.least(
        F.floor((F.col(column) - low) * bins / span), F.lit(bins - 1)
    ).cast("int")
    counts = (
        non_null_df.withColumn("bounds", bounds.scalar())
        .groupBy(bin_no.alias("bin_no"))
        .count()
    )
    edges = (
        bounds.filter(low.isNotNull())
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "bin_no",
            (low + F.col("bin_no") * span / bins).alias("bin_start"),
            (low + (F.col("bin_no") + 1) * span / bins).alias("bin_end"),
        )
    )
    return edges.join(counts, "bin_no", "left").fillna({"count": 0})


def _whisker_aggregates(column: str, q1: Column, q3: Column) -> list[Column]:
    """Build whisker and outlier count aggregates, with fences 1.5 IQR below `q1` and above `q3`."""
    value = F.col(column)
    fence_offset = 1.5 * (q3 - q1)
    inlier = F.when(value.between(q1 - fence_offset, q3 + fence_offset), value)
    return [
        F.min(inlier).alias("lower_whisker"),
        F.max(inlier).alias("upper_whisker"),
        F.count_if(value < q1 - fence_offset).alias("low_outliers"),
        F.count_if(value > q3 + fence_offset).alias("high_outliers"),
    ]


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's exact quartiles, whiskers and outlier counts."""
    quartile_row = exact_quantiles(df, [], column, QUARTILES).first()
    quartiles = {name: F.lit(quartile_row[name]).cast("double") for name in QUARTILES}
    return df.agg(
        F.count(column).alias("value_count"),
        *[value.alias(name) for name, value in quartiles.items()],
        *_whisker_aggregates(column, quartiles["q1"], quartiles["q3"]),
    )


def estimated_box_stats(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute approximate box plot statistics per group, in two scans that shuffle only sketches and counts."""
    non_null_df = df.filter(F.col(column).isNotNull()).select(
        F.struct(*group_cols).alias("group"), column
    )
    quartiles = approx_quantiles(F.col(column), QUARTILES.values())
    group_quartiles = non_null_df.groupBy("group").agg(
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    )
    return (
        non_null_df.join(broadcast_if_small(group_quartiles), "group")
        .select("group.*", column, *QUARTILES)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("value_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            *_whisker_aggregates(column, F.col("q1"), F.col("q3")),
        )
    )
