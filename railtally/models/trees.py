"""Decision tree routines that run within a single task: histogram building, split selection and traversal.

Each sample holds its binned features (`bins`) and the number of trips it represents per label (`trips`).
"""

import math
from typing import NamedTuple

import numpy as np

MAX_BINS = 32

# A tree is an array of nodes. Bins above `cut` go to the right child at index `left + 1`. Leaves have `left == 0`.
NODE_DTYPE = np.dtype(
    [
        ("feature", "u2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("left", "i4"),
        ("trips", "i8", 2),
    ]
)


class TreeParams(NamedTuple):
    """Class weights (on time, late) and stopping criteria for a tree."""

    weights: tuple[float, float]
    max_depth: int
    min_leaf_trips: int


def seedling(trips: np.ndarray, depth: int = 0) -> np.ndarray:
    """Create a tree with a single leaf node."""
    return np.array([(0, 0, depth, 0, trips)], NODE_DTYPE)


def is_splittable(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    """Return a mask of the nodes that contain both labels and have not reached the maximum depth."""
    return nodes["trips"].all(axis=1) & (nodes["depth"] < params.max_depth)


def late_probabilities(tree: np.ndarray, params: TreeParams) -> np.ndarray:
    """Return the class-weighted fraction of late trips per node, or 0.5 for a tree with no sampled trips."""
    negatives, positives = (tree["trips"] * params.weights).T
    return np.divide(
        positives,
        negatives + positives,
        out=np.full(len(tree), 0.5),
        where=negatives + positives > 0,
    )


def find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of binned features."""
    # Leaves point to themselves so that traversal can be vectorized across all rows.
    is_leaf = tree["left"] == 0
    left = np.where(is_leaf, np.arange(len(tree)), tree["left"])
    split_bin = np.where(is_leaf, MAX_BINS, tree["cut"])
    flat_bins = bins.T.ravel()
    offsets = tree["feature"].astype(np.intp) * len(bins)
    node_idx = np.zeros(len(bins), np.intp)
    row_idx = np.arange(len(bins))
    for _ in range(np.ptp(tree["depth"])):
        node_idx = left.take(node_idx) + (
            flat_bins.take(offsets.take(node_idx) + row_idx) > split_bin.take(node_idx)
        )
    return node_idx


def sample_features(
    num_nodes: int, num_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `ceil(sqrt(num_features))` candidate split features for each node."""
    return rng.random((num_nodes, num_features)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(num_features))
    ]


def build_histogram(
    samples: np.ndarray, node_idx: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Count trips by label, node, sampled feature and bin. `node_idx` maps each sample to its row in `features`."""
    num_sampled = features.shape[1]
    bins = np.take_along_axis(samples["bins"], features[node_idx], axis=1)
    flat_idx = (
        (node_idx[:, None] * num_sampled + np.arange(num_sampled)) * MAX_BINS + bins
    ).ravel()
    counts = [
        np.bincount(flat_idx, trips.repeat(num_sampled), features.size * MAX_BINS)
        for trips in samples["trips"].T
    ]
    return np.reshape(counts, (2, *features.shape, MAX_BINS))


def split(
    tree: np.ndarray,
    leaves: np.ndarray,
    features: np.ndarray,
    histogram: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Return the tree with the given leaves split to maximize Gini gain, using the counts from `build_histogram`."""
    nonempty_bins = np.flatnonzero(histogram.any(axis=0))
    leaf_idx = nonempty_bins // (features.shape[1] * MAX_BINS)
    totals = tree["trips"][leaves].T
    # Each sampled feature's bins add up to its leaf's total, so one cumulative sum covers all features.
    offsets = totals.repeat(features.shape[1], axis=1)
    offsets = offsets.cumsum(axis=1) - offsets
    left = histogram.reshape(2, -1).take(nonempty_bins, axis=1).cumsum(
        axis=1
    ) - offsets.take(nonempty_bins // MAX_BINS, axis=1)
    right = totals.take(leaf_idx, axis=1) - left

    left_weight, right_weight = (
        side[0] * params.weights[0] + side[1] * params.weights[1]
        for side in (left, right)
    )
    is_valid = (
        np.minimum(left[0] + left[1], right[0] + right[1]) >= params.min_leaf_trips
    )
    # The gain equals the impurity decrease up to a factor that is constant within each leaf.
    numerator = (left[1] * right[0] - left[0] * right[1]) ** 2
    gain = np.divide(
        numerator,
        left_weight * right_weight,
        out=np.zeros(len(nonempty_bins)),
        where=is_valid,
    )
    max_gain = np.maximum.reduceat(
        gain, np.searchsorted(leaf_idx, np.arange(len(leaves)))
    )
    best_splits = np.flatnonzero((gain == max_gain[leaf_idx]) & (gain > 0))
    best_splits = best_splits[np.diff(leaf_idx[best_splits], prepend=-1) > 0]

    parents = leaves[leaf_idx[best_splits]]
    children = np.zeros(2 * len(best_splits), NODE_DTYPE)
    children["trips"][::2], children["trips"][1::2] = (
        left[:, best_splits].T,
        right[:, best_splits].T,
    )
    children["depth"] = tree["depth"][parents].repeat(2) + 1
    new_tree = np.concatenate([tree, children])
    new_tree["feature"][parents] = features.ravel()[
        nonempty_bins[best_splits] // MAX_BINS
    ]
    new_tree["cut"][parents] = nonempty_bins[best_splits] % MAX_BINS
    new_tree["left"][parents] = np.arange(len(tree), len(new_tree), 2)
    return new_tree


def grow_subtree(
    samples: np.ndarray, depth: int, params: TreeParams, rng: np.random.Generator
) -> np.ndarray:
    """Grow the full subtree of a node at `depth` from all samples that reach that node."""
    tree = seedling(samples["trips"].sum(axis=0), depth)
    node_idx = np.zeros(len(samples), np.intp)
    level_offset = 0
    while (can_split := is_splittable(tree[level_offset:], params)).any():
        active_idx = np.flatnonzero(can_split[node_idx - level_offset])
        samples = samples.take(active_idx)
        node_idx = node_idx[active_idx]
        leaves = level_offset + np.flatnonzero(can_split)
        leaf_idx = (can_split.cumsum() - 1)[node_idx - level_offset]
        features = sample_features(len(leaves), samples["bins"].shape[1], rng)
        level_offset = len(tree)
        tree = split(
            tree, leaves, features, build_histogram(samples, leaf_idx, features), params
        )
        routed_idx = np.flatnonzero(tree["left"][node_idx])
        samples = samples.take(routed_idx)
        parents = node_idx[routed_idx]
        node_idx = tree["left"][parents] + (
            samples["bins"][np.arange(len(parents)), tree["feature"][parents]]
            > tree["cut"][parents]
        )
    return tree
