"""A distributed random forest for models too large for one machine, stored as a DataFrame of subtrees.

Unpruned trees have a node for every few trips, and Spark ML holds all nodes in one process. Here the driver holds only
the top levels of each tree (the trunk): the nodes with too many trips for one task, which are split using histograms
aggregated by Spark. Trips are then grouped by trunk leaf, and tasks grow the subtree (branch) below each leaf. Rows
are grouped the same way for scoring.

The algorithm follows Spark ML: 32 bins per feature, Poisson bootstrap, sqrt feature sampling per node, Gini impurity,
and averaged leaf probabilities. Unlike Spark ML, it does not merge sibling leaves with the same prediction.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from railtally.models import trees
from railtally.models.cells import compute_bin_edges, bin_features, pack_into_blocks
from railtally.models.trees import NODE_DTYPE, TreeParams
from railtally.runtime import checkpoint_and_release

MAX_SUBTREE_TRIPS = 250_000

_CELLS_PER_TASK = 1_000_000
# Votes are fixed-point integers with this scale, so their sum does not depend on summation order.
_VOTE_SCALE = 2**30


def _repartition_and_group(
    df: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Group by `keys` with at least one partition per core, since the groups are compute-heavy for their size."""
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _unpack_records(chunks: Iterable[pa.Scalar], dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(chunk.as_py() for chunk in chunks), dtype)


def _partition_by_leaf(
    tree: int, trunk: np.ndarray, block: int, records: np.ndarray
) -> Iterator[tuple[int, int, int, bytes]]:
    """Partition a block's records by trunk leaf, yielding (tree, leaf, block, serialized records)."""
    leaf_ids = trees.find_leaves(trunk, records["bins"])
    order = leaf_ids.argsort(kind="stable")
    unique_leaves, starts = np.unique(leaf_ids[order], return_index=True)
    for leaf, chunk in zip(
        unique_leaves.tolist(), np.split(records.take(order), starts[1:])
    ):
        yield tree, leaf, block, chunk.tobytes()


def _leaf_partitions_to_df(chunks: RDD) -> DataFrame:
    return chunks.toDF("tree int, leaf int, block int, records binary")


@dataclass(frozen=True)
class _BootstrapSampler:
    """Draws each tree's bootstrap sample. Samples are regenerated deterministically on each pass and never stored."""

    seed: int
    width: int

    @property
    def sample(self) -> np.dtype:
        return np.dtype([("bins", "u1", (self.width,)), ("trips", "u4", 2)])

    def of(self, tree: int, block: Row) -> np.ndarray:
        samples = np.empty(len(block.trips), self.sample)
        samples["bins"] = np.frombuffer(block.bins, "u1").reshape(-1, self.width)
        samples["trips"] = self._draw(0, tree, block.block).poisson(block.trips)
        return samples.compress(samples["trips"].any(axis=1))

    def at(self, tree: int, node: int) -> np.random.Generator:
        """Return the random generator used to sample features for a node and its subtree."""
        return self._draw(1, tree, node)

    def _draw(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([*stream_key, self.seed % 2**64])


def _grow_top_levels(
    blocks: RDD,
    bootstrap: _BootstrapSampler,
    num_trees: int,
    params: TreeParams,
    branch_trips: int,
) -> dict[int, np.ndarray]:
    """Split all nodes with more than `branch_trips` trips. Each pass over the blocks grows one level of every tree."""

    def count_sampled_labels(block: Row) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (tree, bootstrap.of(tree, block)["trips"].sum(axis=0))
            for tree in range(num_trees)
        )

    def build_histograms(partition: Iterator[Row]) -> Iterable[tuple[int, np.ndarray]]:
        histograms = {}
        for block in partition:
            for tree, (leaves, features) in nodes_to_split.items():
                samples = bootstrap.of(tree, block)
                leaf_ids = trees.find_leaves(trunks[tree], samples["bins"])
                mask = np.isin(leaf_ids, leaves)
                histogram = trees.build_histogram(
                    samples.compress(mask),
                    np.searchsorted(leaves, leaf_ids[mask]),
                    features,
                )
                histograms[tree] = histograms.get(tree, 0) + histogram
        return histograms.items()

    def split_nodes(tree_histogram: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        tree, histogram = tree_histogram
        return tree, trees.split(trunks[tree], *nodes_to_split[tree], histogram, params)

    num_partitions = blocks.context.defaultParallelism
    trunks = (
        blocks.flatMap(count_sampled_labels)
        .reduceByKey(add, num_partitions)
        .mapValues(trees.seedling)
        .collectAsMap()
    )
    level_offsets = dict.fromkeys(trunks, 0)
    while True:
        nodes_to_split = {}
        for tree, offset in level_offsets.items():
            frontier = trunks[tree][offset:]
            needs_split = trees.is_splittable(frontier, params) & (
                frontier["trips"].sum(axis=1) > branch_trips
            )
            if len(leaves := offset + np.flatnonzero(needs_split)):
                features = [
                    trees.sample_features(1, bootstrap.width, bootstrap.at(tree, leaf))
                    for leaf in leaves
                ]
                nodes_to_split[tree] = leaves, np.concatenate(features)
        if not nodes_to_split:
            return trunks
        level_offsets = {tree: len(trunks[tree]) for tree in nodes_to_split}
        trunks |= (
            blocks.mapPartitions(build_histograms)
            .reduceByKey(add, num_partitions)
            .map(split_nodes)
            .collectAsMap()
        )


@dataclass(frozen=True)
class SpreadForest:
    """A distributed random forest.

    `trunks` holds the top levels of each tree, and `branches` holds the subtree below each trunk leaf as
    (tree, leaf, nodes) rows.
    """

    edges: list[np.ndarray]
    growth: TreeParams
    trunks: dict[int, np.ndarray]
    branches: DataFrame

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        seed: int,
        num_trees: int,
        params: TreeParams,
        branch_trips: int = MAX_SUBTREE_TRIPS,
    ) -> "SpreadForest":
        """Fit `num_trees` trees on all rows of `features` and `label`, with at most `branch_trips` trips per subtree."""
        edges = compute_bin_edges(training)
        bootstrap = _BootstrapSampler(seed, len(edges))
        label_counts = F.array(
            *[F.count_if(F.col("label") == label) for label in (0, 1)]
        ).alias("trips")
        blocks_df, num_cells = pack_into_blocks(
            training.select(bin_features(edges), "label")
            .groupBy("cell")
            .agg(label_counts)
        )
        blocks = blocks_df.withColumn("trips", F.flatten("trips")).rdd.map(
            lambda row: Row(
                block=row.block, bins=row.bins, trips=np.reshape(row.trips, (-1, 2))
            )
        )
        trunks = _grow_top_levels(blocks, bootstrap, num_trees, params, branch_trips)

        def partition_samples(block: Row) -> Iterator[tuple[int, int, int, bytes]]:
            for tree, trunk in trunks.items():
                # A leaf that still exceeds `branch_trips` had no valid split, so it is terminal.
                needs_subtree = trees.is_splittable(trunk, params) & (
                    trunk["trips"].sum(axis=1) <= branch_trips
                )
                chunks = _partition_by_leaf(
                    tree, trunk, block.block, bootstrap.of(tree, block)
                )
                yield from (chunk for chunk in chunks if needs_subtree[chunk[1]])

        def fit_subtree(chunks: pa.Table) -> pa.Table:
            tree = chunks["tree"][0].as_py()
            leaf = chunks["leaf"][0].as_py()
            samples = _unpack_records(chunks["records"], bootstrap.sample)
            nodes = trees.grow_subtree(
                samples, trunks[tree]["depth"][leaf], params, bootstrap.at(tree, leaf)
            )
            return (
                chunks.select(["tree", "leaf"])
                .slice(0, 1)
                .append_column("nodes", pa.array([nodes.tobytes()]))
            )

        num_partitions = math.ceil(num_cells * num_trees / _CELLS_PER_TASK)
        groups = _repartition_and_group(
            _leaf_partitions_to_df(blocks.flatMap(partition_samples)),
            num_partitions,
            "tree",
            "leaf",
        )
        subtrees = groups.applyInArrow(fit_subtree, "tree int, leaf int, nodes binary")
        return cls(edges, params, trunks, checkpoint_and_release(subtrees))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `probability` vector with one entry per class, as Spark ML classifiers do."""
        binned = df.select("*", bin_features(self.edges))
        cell_probabilities = checkpoint_and_release(
            self._late_shares(binned.select("cell").distinct())
        )
        probability = array_to_vector(
            F.array(1 - F.col("late_share"), "late_share")
        ).alias("probability")
        return binned.join(cell_probabilities, "cell").select(*df.columns, probability)

    def _late_shares(self, cells: DataFrame) -> DataFrame:
        """Compute each cell's delay probability.

        Cells are shuffled to their subtree in each tree, then the votes are regrouped by block and averaged per cell.
        """
        trunks = self.trunks
        params = self.growth
        num_features = len(self.edges)
        record_dtype = np.dtype([("bins", "u1", (num_features,)), ("place", "u2")])
        blocks, num_cells = pack_into_blocks(cells)

        def partition_cells(block: Row) -> Iterator[tuple[int, int, int, bytes]]:
            records = np.empty(len(block.bins) // num_features, record_dtype)
            records["bins"] = np.frombuffer(block.bins, "u1").reshape(-1, num_features)
            records["place"] = np.arange(len(records))
            for tree, trunk in trunks.items():
                yield from _partition_by_leaf(tree, trunk, block.block, records)

        def compute_votes(
            key: tuple[pa.Scalar, ...], chunks: pa.Table, subtree: pa.Table
        ) -> pa.Table:
            tree, leaf = (value.as_py() for value in key)
            nodes = (
                _unpack_records(subtree["nodes"], NODE_DTYPE)
                if len(subtree)
                else trunks[tree][leaf : leaf + 1]
            )
            votes = np.rint(
                trees.late_probabilities(nodes, params) * _VOTE_SCALE
            ).astype("u4")
            records = _unpack_records(chunks["records"], record_dtype)
            ends = np.cumsum(
                [
                    len(chunk.as_buffer()) // record_dtype.itemsize
                    for chunk in chunks["records"]
                ],
                dtype=int,
            )
            output_columns = {
                "places": records["place"],
                "votes": votes[trees.find_leaves(nodes, records["bins"])],
            }
            predictions = chunks.select(["block"])
            for name, values in output_columns.items():
                serialized = [
                    segment.tobytes() for segment in np.split(values, ends)[:-1]
                ]
                predictions = predictions.append_column(
                    name, pa.array(serialized, pa.binary())
                )
            return predictions

        def average_votes(predictions: pa.Table, block: pa.Table) -> pa.Table:
            bins = block["bins"][0].as_py()
            vote_sums = np.bincount(
                _unpack_records(predictions["places"], record_dtype["place"]),
                _unpack_records(predictions["votes"], "u4"),
            )
            block_cells = [
                bins[start : start + num_features]
                for start in range(0, len(bins), num_features)
            ]
            return pa.table(
                {
                    "cell": block_cells,
                    "late_share": vote_sums / (_VOTE_SCALE * len(trunks)),
                }
            )

        num_partitions = max(
            math.ceil(num_cells * len(trunks) / _CELLS_PER_TASK),
            self.branches.rdd.getNumPartitions(),
        )
        cogroup_inputs = (
            _leaf_partitions_to_df(blocks.rdd.flatMap(partition_cells)),
            self.branches,
        )
        chunk_groups, subtree_groups = (
            _repartition_and_group(df, num_partitions, "tree", "leaf")
            for df in cogroup_inputs
        )
        cogroup_inputs = (
            chunk_groups.cogroup(subtree_groups).applyInArrow(
                compute_votes, "block int, places binary, votes binary"
            ),
            blocks,
        )
        vote_groups, block_groups = (
            _repartition_and_group(df, blocks.rdd.getNumPartitions(), "block")
            for df in cogroup_inputs
        )
        return vote_groups.cogroup(block_groups).applyInArrow(
            average_votes, "cell binary, late_share double"
        )
