"""Feature binning for tree models. A cell is a distinct combination of bins; its trips follow the same tree paths."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.models.trees import MAX_BINS
from railtally.operators.ranking import with_running_totals
from railtally.runtime import checkpoint

_CELLS_PER_BLOCK = 20_000


def compute_bin_edges(training: DataFrame) -> list[np.ndarray]:
    """Compute quantile bin edges for each feature. Low-cardinality features get one bin per distinct value."""
    values = training.select(
        F.posexplode(vector_to_array("features")).alias("feature", "value")
    )
    measures = {"trips": F.col("count"), "values": F.lit(1)}
    ranked = with_running_totals(
        values.groupBy("feature", "value").count(), ["feature"], ["value"], measures
    )
    quantile = F.floor(
        MAX_BINS * (F.col("running_trips") - F.col("count") / 2) / F.col("total_trips")
    )
    bin_id = F.when(
        F.col("total_values") <= MAX_BINS, F.col("running_values")
    ).otherwise(quantile)
    bins = ranked.groupBy("feature", bin_id).agg(
        F.array(F.min("value"), F.max("value")).alias("span")
    )
    feature_bounds = sorted(
        bins.groupBy("feature")
        .agg(F.flatten(F.sort_array(F.collect_list("span"))))
        .collect()
    )
    return [
        np.reshape(bounds[1:-1], (-1, 2)).mean(axis=1) for _, bounds in feature_bounds
    ]


def bin_features(edges: list[np.ndarray]) -> Column:
    """Return a binary `cell` column with the bin indices of `features`, one byte per feature."""

    @F.arrow_udf("binary")
    def assign_bins(features: pa.Array) -> pa.Array:
        columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
        bins = np.stack(
            [np.searchsorted(*feature) for feature in zip(edges, columns)], axis=1
        ).astype("u1")
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    return assign_bins(vector_to_array("features")).alias("cell")


def pack_into_blocks(cells: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition distinct cells into blocks, and return the blocks and the total cell count.

    Each row holds a `block` ID, the concatenated `bins` of its cells and an array for each remaining column.
    Block assignment depends only on the data, so it is the same on any cluster.
    """
    cells = checkpoint(cells)
    num_cells = cells.count()
    num_blocks = max(1, math.ceil(num_cells / _CELLS_PER_BLOCK))
    assigned = cells.withColumn(
        "block", F.pmod(F.xxhash64("cell"), F.lit(num_blocks)).cast("int")
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct(*cells.columns))).alias("cells")
    grouped = (
        assigned.repartitionById(num_blocks, "block").groupBy("block").agg(sorted_cells)
    )
    packed_bins = (
        F.array_join(F.col("cells.cell").cast("array<string>"), "")
        .cast("binary")
        .alias("bins")
    )
    return (
        checkpoint(
            grouped.select(
                "block", packed_bins, *[f"cells.{name}" for name in cells.columns[1:]]
            )
        ),
        num_cells,
    )
