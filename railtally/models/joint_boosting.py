"""Cross-validation of multiple gradient-boosted tree models using shared passes over the data.

The algorithm follows Spark ML's gradient-boosted trees: 32 bins per feature, regression trees fitted to the log-loss
gradient, and per-node feature subsampling. Trips are binned once for all fits, and a single Spark job aggregates the
histograms for the next tree level of every fit.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from railtally.models.cells import compute_bin_edges, bin_features, pack_into_blocks
from railtally.models.classifiers import BoostingParams
from railtally.models.splits import NUM_FOLDS
from railtally.models.trees import MAX_BINS, find_leaves

# A candidate's hyperparameters and its validation fold.
FitSpec = tuple[BoostingParams, int]

_FITS_PER_PASS = 20
_CELLS_PER_TASK = 250_000
_ROUNDS_PER_CHECKPOINT = 20
# Histograms use fixed-point integers so that their sum does not depend on the reduce order.
_FIXED_POINT_SCALE = 2**20
_NODE_DTYPE = np.dtype(
    [("feature", "u2"), ("cut", "u1"), ("depth", "u1"), ("left", "i4"), ("value", "f8")]
)


class _TrainingBlock(NamedTuple):
    """A block of cells (distinct binned feature vectors), with trip counts by fold and label and margins per fit."""

    bins: np.ndarray
    trips: np.ndarray
    margins: np.ndarray


def _init_block(fits: int, row: Row) -> _TrainingBlock:
    trip_counts = np.array(row.trips, "u4").reshape(-1, NUM_FOLDS, 2)
    bins = np.frombuffer(row.bins, "u1").reshape(len(trip_counts), -1)
    return _TrainingBlock(
        np.asfortranarray(bins),
        trip_counts.transpose(1, 2, 0).copy(),
        np.zeros((fits, len(trip_counts))),
    )


def _last_level_offset(tree: np.ndarray) -> int:
    return int(np.searchsorted(tree["depth"], tree["depth"][-1]))


def _compute_histograms(
    fits: Sequence[FitSpec],
    growing: Mapping[int, np.ndarray],
    blocks: Iterator[_TrainingBlock],
) -> Iterable[tuple[int, np.ndarray]]:
    """Sum each fit's training weights and weighted residuals by last-level node, feature and bin."""
    histograms = {}
    for block in blocks:
        total_counts = block.trips.sum(axis=0, dtype=float)
        columns = block.bins.T.astype(np.intp)
        for fit_idx, tree in growing.items():
            (settings, fold), level_offset = fits[fit_idx], _last_level_offset(tree)
            negatives, positives = total_counts - block.trips[fold]
            positives *= settings.positive_weight
            weight = negatives + positives
            residual = 2 * (
                positives - negatives - weight * np.tanh(block.margins[fit_idx])
            )
            # Cells in leaves above the last level accumulate in row 0, which is dropped below.
            row_offsets = (
                np.maximum(find_leaves(tree, block.bins) - level_offset + 1, 0)
                * MAX_BINS
            )
            # Pack weight and residual into a complex number to sum both in one pass.
            stats = weight + 1j * residual
            packed_hist = np.zeros(
                (len(columns), len(tree) - level_offset + 1, MAX_BINS), complex
            )
            for feature_hist, bins in zip(packed_hist, columns):
                np.add.at(feature_hist.ravel(), row_offsets + bins, stats)
            block_hist = np.stack([packed_hist.real, packed_hist.imag]).swapaxes(1, 2)
            histograms[fit_idx] = histograms.get(fit_idx, 0) + np.rint(
                block_hist[:, 1:] * _FIXED_POINT_SCALE
            ).astype("i8")
    return histograms.items()


def _grow_tree_level(
    tree: np.ndarray,
    histogram: np.ndarray,
    settings: BoostingParams,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a copy of the tree with its last-level nodes split to maximize the reduction in residual variance."""
    tree, level_offset = tree.copy(), _last_level_offset(tree)
    left_stats = histogram.cumsum(axis=-1)
    right_stats = left_stats[..., -1:] - left_stats
    means = [
        residual / np.maximum(weight, 1)
        for weight, residual in (left_stats, right_stats)
    ]
    tree["value"][level_offset:] = means[0][:, 0, -1]

    gain = (means[0] - means[1]) ** 2 * left_stats[0] * right_stats[0]
    num_nodes, num_features = gain.shape[:2]
    gain[
        rng.random((num_nodes, num_features)).argsort(axis=1)
        >= math.ceil(settings.column_share * num_features)
    ] = 0
    split_nodes = np.flatnonzero(
        gain.any(axis=(1, 2)) & (tree["depth"][level_offset:] < settings.max_depth)
    )
    feature, split_bin = np.divmod(
        gain.reshape(num_nodes, -1).argmax(axis=1)[split_nodes], MAX_BINS
    )

    children = np.zeros(2 * len(split_nodes), _NODE_DTYPE)
    children["depth"] = tree["depth"][-1] + 1
    children["value"][::2], children["value"][1::2] = (
        side[split_nodes, feature, split_bin] for side in means
    )
    (
        tree["feature"][level_offset + split_nodes],
        tree["cut"][level_offset + split_nodes],
    ) = (feature, split_bin)
    tree["left"][level_offset + split_nodes] = len(tree) + 2 * np.arange(
        len(split_nodes)
    )
    return np.concatenate([tree, children])


def _fit_next_trees(
    blocks: RDD, fits: Sequence[FitSpec], seed: int, length: int
) -> list[np.ndarray]:
    """Train the next tree for every fit, using one pass over the data per tree level."""

    def grow_level(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        fit_idx, histogram = item
        rng = np.random.default_rng(
            [length, int(growing[fit_idx]["depth"][-1]), seed % 2**64]
        )
        return fit_idx, _grow_tree_level(
            growing[fit_idx], histogram, fits[fit_idx][0], rng
        )

    num_partitions = min(len(fits), blocks.context.defaultParallelism)
    trees = growing = {
        fit_idx: np.zeros(1, _NODE_DTYPE) for fit_idx in range(len(fits))
    }
    while growing:
        histograms = blocks.mapPartitions(
            partial(_compute_histograms, fits, growing)
        ).reduceByKey(add, num_partitions)
        trees = trees | histograms.map(grow_level).collectAsMap()
        growing = {
            fit_idx: trees[fit_idx]
            for fit_idx, prev_tree in growing.items()
            if prev_tree["depth"][-1]
            < trees[fit_idx]["depth"][-1]
            < fits[fit_idx][0].max_depth
        }
    return list(trees.values())


def _update_margins(
    trees: Sequence[np.ndarray], steps: Sequence[float], block: _TrainingBlock
) -> _TrainingBlock:
    updates = [
        step * tree["value"][find_leaves(tree, block.bins)]
        for tree, step in zip(trees, steps, strict=True)
    ]
    return block._replace(margins=block.margins + updates)


def _compute_validation_f1(blocks: RDD, fits: Sequence[FitSpec]) -> list[float]:
    def count_outcomes(block: _TrainingBlock) -> np.ndarray:
        negatives, positives = block.trips[[fold for _, fold in fits]].transpose(
            1, 0, 2
        )
        predicted_positive = block.margins > 0
        return np.sum(
            [
                positives * predicted_positive,
                np.where(predicted_positive, negatives, positives),
            ],
            axis=-1,
            dtype="i8",
        )

    true_positives, misclassified = blocks.map(count_outcomes).treeReduce(add)
    return (
        2 * true_positives / np.maximum(2 * true_positives + misclassified, 1)
    ).tolist()


def _validate_fits(
    rows: RDD, fits: Sequence[FitSpec], tree_counts: Sequence[int], seed: int
) -> list[dict[int, float]]:
    cached_rdds = [
        rows.map(partial(_init_block, len(fits))).persist(StorageLevel.MEMORY_AND_DISK)
    ]
    scores = {}
    try:
        for num_trees in range(1, max(tree_counts) + 1):
            trees = _fit_next_trees(cached_rdds[-1], fits, seed, num_trees)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The first tree is fitted directly to the labels (-1 and 1), which equal half the initial residuals.
            steps = [
                settings.learning_rate if num_trees > 1 else 0.5 for settings, _ in fits
            ]
            cached_rdds.append(
                cached_rdds[-1]
                .map(partial(_update_margins, trees, steps))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            if num_trees % _ROUNDS_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            if num_trees in tree_counts:
                scores[num_trees] = _compute_validation_f1(cached_rdds[-1], fits)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [dict(zip(scores, fit_scores)) for fit_scores in zip(*scores.values())]


def cross_validate_jointly(
    train_df: DataFrame, fits: Sequence[FitSpec], tree_counts: Sequence[int], seed: int
) -> list[dict[int, float]]:
    """Return each fit's validation F1 by number of trees, after training on all trips in the other folds."""
    conditions = [
        (F.col("fold") == fold) & (F.col("label") == label)
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    ]
    binned_df = train_df.select(
        bin_features(compute_bin_edges(train_df)), "fold", "label"
    )
    blocks_df, num_cells = pack_into_blocks(
        binned_df.groupBy("cell").agg(
            F.array(*map(F.count_if, conditions)).alias("trips")
        )
    )
    num_partitions = max(
        train_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_cells / _CELLS_PER_TASK),
    )
    rows = (
        blocks_df.withColumn("trips", F.flatten("trips")).coalesce(num_partitions).rdd
    )
    return [
        scores
        for batch in batched(fits, _FITS_PER_PASS)
        for scores in _validate_fits(rows, batch, tree_counts, seed)
    ]
