"""Prepare the trip history for model training."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.models.categories import CategoryEncoder, fit_codes
from railtally.models.features import FEATURES, prepare_history_inputs
from railtally.models.scaling import Scaling
from railtally.models.splits import (
    SEED,
    TEST_FRACTION,
    is_training,
    with_folds,
    with_split,
)
from railtally.runtime import checkpoint
from railtally.schemas import TRIP_KEY

# A gradient boosting task reads a few hundred bytes of cached objects per trip on every pass.
TRIPS_PER_TASK = 500_000

# Declaring both classes lets Spark ML fit on data that contains only one of them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def feature_matrix(history: DataFrame) -> tuple[DataFrame, CategoryEncoder]:
    """Return each trip's key, 13 unscaled features and label, along with the fitted category encoder."""
    inputs = prepare_history_inputs(history)
    encoder = CategoryEncoder(fit_codes(inputs))
    return encoder.encode(inputs).select(*TRIP_KEY, *FEATURES, "label"), encoder


def _merge_by_trip_key(
    matrix: DataFrame, other: DataFrame, partitions: int
) -> DataFrame:
    """Merge two DataFrames on the trip key in one shuffle. Avoids a join, which would pick its own partition count.

    Non-key columns should be numeric: `max` on strings makes Spark sort all rows and skip codegen for the aggregate.
    """
    combined = matrix.unionByName(other, allowMissingColumns=True).repartition(
        partitions, *TRIP_KEY
    )
    return combined.groupBy(TRIP_KEY).agg(
        *[F.max(name).alias(name) for name in combined.drop(*TRIP_KEY).columns]
    )


@dataclass(frozen=True)
class Dataset:
    """Rows of trip key, `split`, `label`, scaled `features` and optional `fold`, with the fitted encoder and scaling."""

    rows: DataFrame
    encoder: CategoryEncoder
    scaling: Scaling
    seed: int

    @classmethod
    def prepare(
        cls,
        history: DataFrame,
        seed: int = SEED,
        test_share: float = TEST_FRACTION,
        folds: bool = False,
        partitions: int | None = None,
    ) -> "Dataset":
        """Label, encode, split and scale the history. Each training pass runs `partitions` tasks.

        The default is one partition per core, or more if a task would otherwise exceed `TRIPS_PER_TASK` trips.
        Rows are partitioned and sorted by key only, then checkpointed, so recovering from a lost executor takes one
        read instead of recomputing the joins. Tree models sample per partition, so pass the same `partitions` and
        `seed` to reproduce a fit on another cluster.
        """
        matrix, encoder = feature_matrix(history)
        cores = history.sparkSession.sparkContext.defaultParallelism
        partitions = partitions or max(
            cores, math.ceil(history.count() / TRIPS_PER_TASK)
        )
        matrix = matrix.select(*TRIP_KEY, "label", *FEATURES)
        if folds:
            labelled = with_split(
                prepare_history_inputs(history).select(*TRIP_KEY, "label"),
                seed,
                test_share,
            )
            matrix = _merge_by_trip_key(
                matrix,
                with_folds(labelled.filter(is_training()), seed).drop("split"),
                partitions,
            )
        else:
            matrix = matrix.repartition(partitions, *TRIP_KEY)
        matrix = with_split(matrix, seed, test_share).select(
            *TRIP_KEY, "split", *matrix.drop(*TRIP_KEY).columns
        )
        matrix = checkpoint(matrix.sortWithinPartitions(TRIP_KEY))
        scaling = Scaling.fit(matrix.filter(is_training()))
        scaled = (
            matrix.withColumn("features", scaling.vector())
            .withMetadata("label", _BINARY_LABEL_METADATA)
            .drop(*FEATURES)
        )
        return cls(scaled, encoder, scaling, seed)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(is_training())
