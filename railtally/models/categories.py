"""Ordinal encoding for categorical columns.

Codes are stored in a lookup table and applied with joins, so cardinality is not limited by a single machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reshape import unpivot_values
from railtally.models.features import CATEGORICAL_FEATURES
from railtally.operators.ranking import with_row_number
from railtally.runtime import (
    BROADCAST_LIMIT_BYTES,
    checkpoint,
    create_local_dataframe,
    estimated_size_bytes,
)
from railtally.schemas import BIGINT, INT, STRING, struct

UNKNOWN = "UNKNOWN"
CATEGORY_CODES_SCHEMA = struct(
    column_name=STRING, category=STRING, code=INT, trips=BIGINT
)


def _count_categories(inputs: DataFrame, *group_cols: str) -> DataFrame:
    values = unpivot_values(
        {name: F.col(name) for name in CATEGORICAL_FEATURES}, "column_name", "category"
    )
    # Aggregate before unpivoting, since trips with the same route and operator share all categorical values.
    counts = (
        inputs.groupBy(*group_cols, *CATEGORICAL_FEATURES)
        .count()
        .select(*group_cols, "count", values)
    )
    return counts.groupBy(*group_cols, "column_name", "category").agg(
        F.sum("count").alias("trips")
    )


def fit_codes(inputs: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's values in sorted order.

    'UNKNOWN' represents null and unseen values and gets the last code. If it already occurs in the data, it keeps its
    sorted position.
    """
    counts = _count_categories(inputs)
    null_placeholders = [(name, None, 0) for name in CATEGORICAL_FEATURES]
    categories = (
        counts.union(
            create_local_dataframe(
                inputs.sparkSession, null_placeholders, counts.schema.toNullable()
            )
        )
        .groupBy(
            "column_name", F.coalesce("category", F.lit(UNKNOWN)).alias("category")
        )
        .agg(
            F.sum("trips").alias("trips"), (F.count("category") == 0).alias("is_added")
        )
    )
    numbered = with_row_number(
        categories, ["column_name"], ["is_added", "category"], "position"
    )
    return numbered.withColumn("code", (F.col("position") - 1).cast("int")).select(
        CATEGORY_CODES_SCHEMA.names
    )


class CategoryEncoder:
    """Encodes categories using a lookup table. A column's codes are broadcast only if they fit the size limit."""

    def __init__(self, codes: DataFrame):
        self.codes = checkpoint(codes.select(CATEGORY_CODES_SCHEMA.names))
        column_stats = self.codes.groupBy("column_name").agg(
            F.max(F.when(F.col("category") == UNKNOWN, F.col("code"))).alias(
                "unknown_code"
            ),
            (estimated_size_bytes() <= BROADCAST_LIMIT_BYTES).alias("is_small"),
        )
        self._columns = sorted(column_stats.collect())

    def encode(self, inputs: DataFrame) -> DataFrame:
        """Replace each categorical column with an integer `<name>_encoded` column."""
        for name, _, is_small in self._columns:
            codes = self.codes.filter(F.col("column_name") == name)
            lookup = codes.select(
                F.col("category").alias(name), F.col("code").alias(f"{name}_encoded")
            )
            inputs = inputs.join(
                F.broadcast(lookup) if is_small else lookup, name, "left"
            )
        return inputs.drop(*CATEGORICAL_FEATURES).fillna(
            {f"{name}_encoded": unknown_code for name, unknown_code, _ in self._columns}
        )


def find_unseen_categories(planned: DataFrame, history: DataFrame) -> DataFrame:
    """Count planned trips whose category is null or absent from the history, per snapshot and column."""
    history_counts = _count_categories(history).withColumnRenamed(
        "trips", "history_trips"
    )
    is_null = F.col("category").isNull()
    is_unseen = ~is_null & F.col("history_trips").isNull()
    return (
        _count_categories(planned, "snapshot_date")
        .join(history_counts, ["column_name", "category"], "left")
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(is_null, F.col("trips")).otherwise(0)).alias("null_trips"),
            F.sum(F.when(is_unseen, F.col("trips")).otherwise(0)).alias("unseen_trips"),
            F.count_if(is_unseen).alias("unseen_values"),
        )
        .withColumn(
            "unknown_share",
            (F.col("null_trips") + F.col("unseen_trips")) / F.col("trips"),
        )
    )
