"""Data profiling for any DataFrame: column statistics, value distributions and correlations.

Each profile unpivots the columns and aggregates once instead of scanning once per column. Unpartitioned
windows used to rank columns hold only one row per input column.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from railtally.functions.reshape import explode_structs, build_struct, unpivot_values
from railtally.functions.sketches import hll_sketch
from railtally.functions.times import epoch_seconds
from railtally.operators.distributions import exact_quantiles
from railtally.operators.ranking import with_row_number
from railtally.runtime import create_local_dataframe
from railtally.schemas import INT, STRING, struct

_MERGE_PARTITIONS = 512


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType | MapType)


def _as_scalar(field: StructField) -> Column:
    """Convert a column to scalar values that are equal if and only if the original values are."""
    value = F.col(field.name)
    if _is_nested(field):
        return F.to_json(value)
    if isinstance(field.dataType, TimestampNTZType):
        return epoch_seconds(value)
    # Adding zero normalizes -0.0 to 0.0.
    return value + 0 if isinstance(field.dataType, DoubleType | FloatType) else value


def _as_scalars(df: DataFrame) -> DataFrame:
    return df.select(*[_as_scalar(field).alias(field.name) for field in df.schema])


def _value_frequencies(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column, including nulls."""
    string_cols = {name: F.col(name).cast("string") for name in df.columns}
    return (
        df.select(unpivot_values(string_cols, "column_name", "column_value"))
        .groupBy("column_name", "column_value")
        .count()
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows in sort order, numbered by `preview_no`. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("preview_no"), "*"
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and total, null and non-null row counts."""
    column_stats = [
        build_struct(
            column_name=name,
            column_no=position,
            data_type=data_type,
            total_rows=F.count("*"),
            null_rows=F.count("*") - F.count(name),
            filled_rows=F.count(name),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(explode_structs(column_stats))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in the given columns and rank by frequency within each column."""
    counts = _value_frequencies(df.select(*columns)).filter(
        F.col("column_value").isNotNull()
    )
    ranked = with_row_number(
        counts, ["column_name"], [F.desc("count"), "column_value"], "value_rank"
    )
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute null counts and exact cardinality (including null) per column, flagging the ten lowest and highest."""
    cardinalities = (
        _value_frequencies(_as_scalars(df))
        .groupBy("column_name")
        .agg(
            F.sum(F.when(F.col("column_value").isNull(), F.col("count"))).alias(
                "null_rows"
            ),
            F.count("*").alias("distinct_values"),
        )
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in df.columns], struct(column_name=STRING)
    )
    rank = F.col("variety_rank")
    return (
        column_names_df.join(cardinalities, "column_name", "left")
        .fillna(0)
        .withColumn(
            "variety_rank",
            F.row_number().over(Window.orderBy("distinct_values", "column_name")),
        )
        .withColumns(
            {"in_lowest_ten": rank <= 10, "in_highest_ten": rank > len(df.columns) - 10}
        )
    )


def estimated_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate cardinality per column, in one scan that shuffles only sketches."""
    # Merge sketches in two stages so that no single task receives the sketches of every scan task.
    buckets = _as_scalars(df).groupBy(
        (F.spark_partition_id() % _MERGE_PARTITIONS).alias("_portion")
    )
    partial_sketches = buckets.agg(
        *[
            build_struct(
                nulls=F.count_if(F.isnull(name)), sketch=hll_sketch(F.col(name))
            ).alias(name)
            for name in df.columns
        ]
    )

    def summarize_column(field: StructField) -> Column:
        null_count = F.coalesce(F.sum(f"{field.name}.nulls"), F.lit(0))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"{field.name}.sketch")) + (
            null_count > 0
        ).cast("bigint")
        return build_struct(
            column_name=field.name,
            is_nested=_is_nested(field),
            null_rows=null_count,
            distinct_estimate=estimate,
        )

    return partial_sketches.agg(explode_structs(map(summarize_column, df.schema)))


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each given column."""
    numeric_cols = {name: F.col(name).cast("double") for name in columns}
    summary_stats = df.agg(
        explode_structs(
            build_struct(
                column_name=name,
                value_count=F.count(value),
                mean_value=F.avg(value),
                std_value=F.stddev_samp(value),
                min_value=F.min(value),
                max_value=F.max(value),
            )
            for name, value in numeric_cols.items()
        )
    )
    unpivoted = df.select(unpivot_values(numeric_cols, "column_name", "value"))
    quartiles = exact_quantiles(
        unpivoted, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return summary_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute Pearson correlations over pairwise-complete rows, ranking columns by their correlation with `target`."""
    pairs = list(enumerate(combinations_with_replacement(columns, 2)))
    observations = df.select(
        explode_structs(
            build_struct(
                pair=pair_id, x=F.col(a).cast("double"), y=F.col(b).cast("double")
            )
            for pair_id, (a, b) in pairs
        )
    ).dropna()
    # Rounding error can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    pair_stats = observations.groupBy("pair").agg(
        F.count("*").alias("pair_count"),
        F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))).alias(
            "correlation"
        ),
    )
    cells = sorted(
        {(pair_id, *names) for pair_id, (a, b) in pairs for names in ((a, b), (b, a))}
    )
    matrix = create_local_dataframe(
        df.sparkSession, cells, struct(pair=INT, column_a=STRING, column_b=STRING)
    )
    rank_window = Window.partitionBy("column_b").orderBy(
        F.round("correlation", 9).desc_nulls_last(), "column_a"
    )
    return (
        matrix.join(pair_stats, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
        .withColumn(
            "target_rank",
            F.when(F.col("column_b") == target, F.row_number().over(rank_window)),
        )
    )
