"""Test memory-efficient random forest training on synthetic trips."""

import re

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from railtally.models import classifiers, trees
from railtally.models.cells import compute_bin_edges
from railtally.models.forest import SpreadForest
from tests.support import pairwise_auc

TREE_PARAMS = trees.TreeParams(weights=(0.6, 3.0), max_depth=30, min_leaf_trips=1)


def generate_noisy_trips(spark, num_rows):
    """Generate trips with four features of 20 values each. The first two increase the delay probability."""
    feature_cols = [
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(20)).cast("double") for i in range(4)
    ]
    label = (
        (F.pmod(F.xxhash64("id"), F.lit(400)) < feature_cols[0] * feature_cols[1])
        .cast("int")
        .alias("label")
    )
    return spark.range(num_rows).select(
        "id", label, array_to_vector(F.array(*feature_cols)).alias("features")
    )


@pytest.fixture
def large_tasks(spark):
    """Yield a function returning the sizes, in MiB, from Spark's large task binary warnings so far."""
    log4j = spark._jvm.org.apache.logging.log4j
    log_writer = spark._jvm.java.io.StringWriter()
    appender = log4j.core.appender.WriterAppender.createAppender(
        None, None, log_writer, "large_tasks", False, True
    )
    scheduler_logger = log4j.LogManager.getLogger(
        "org.apache.spark.scheduler.DAGScheduler"
    )
    original_level = scheduler_logger.getLevel()
    appender.start()
    scheduler_logger.addAppender(appender)
    scheduler_logger.setLevel(log4j.Level.WARN)
    yield lambda: [
        float(size)
        for size in re.findall(
            r"task binary with size ([\d.]+) MiB", log_writer.toString()
        )
    ]
    scheduler_logger.removeAppender(appender)
    scheduler_logger.setLevel(original_level)


def test_small_forest_matches_mllib_without_large_task_binaries(spark, large_tasks):
    trips_df = generate_noisy_trips(spark, 2000)
    forest = classifiers.fit_forest(trips_df)
    assert large_tasks() == []

    late_count = trips_df.filter("label = 1").count()
    weighted_df = trips_df.withColumn(
        "weight",
        F.when(F.col("label") == 1, 1000 / late_count).otherwise(
            1000 / (2000 - late_count)
        ),
    )
    mllib_forest = RandomForestClassifier(
        numTrees=100, maxDepth=30, weightCol="weight", seed=42
    ).fit(weighted_df)
    assert len(large_tasks()) > 5
    assert (
        classifiers.predict(forest, trips_df).collect()
        == classifiers.predict(mllib_forest, trips_df).collect()
    )


def test_large_forest_stores_nodes_in_dataframe_without_truncating_depth(spark):
    trips_df = generate_noisy_trips(spark, 8000)
    forest = classifiers.fit_forest(trips_df.filter("id < 6000"))
    subtrees = [
        np.frombuffer(row.nodes, trees.NODE_DTYPE) for row in forest.branches.collect()
    ]
    assert sum(map(len, forest.trunks.values())) == len(subtrees) == 100
    assert min(subtree["depth"].max() for subtree in subtrees) > 12

    predictions = sorted(classifiers.predict(forest, trips_df).collect())
    assert [row.id for row in predictions] == list(range(8000))
    assert (
        np.mean([row.label == row.predicted_delay for row in predictions[:6000]]) > 0.97
    )
    assert (
        pairwise_auc(
            *zip(*[(row.label, row.delay_probability) for row in predictions[6000:]])
        )
        > 0.75
    )


def test_subtrees_respect_size_limit_and_preserve_trunk_sample_counts(spark):
    trips_df = generate_noisy_trips(spark, 30_000)
    forest = SpreadForest.fit(trips_df, 1, 2, TREE_PARAMS, branch_trips=12_000)
    subtrees = {
        (row.tree, row.leaf): np.frombuffer(row.nodes, trees.NODE_DTYPE)
        for row in forest.branches.collect()
    }
    assert len(subtrees) >= 6
    for (tree_id, leaf), subtree in subtrees.items():
        leaf_node = forest.trunks[tree_id][leaf]
        assert (
            leaf_node["trips"].sum() <= 12_000
            and subtree["depth"][0] == leaf_node["depth"]
        )
        assert (
            subtree["trips"][subtree["left"] == 0].sum(axis=0).tolist()
            == leaf_node["trips"].tolist()
        )

    bins = np.array([row.features for row in sorted(trips_df.collect())]).astype("u1")
    expected = np.zeros(len(bins))
    for tree_id, trunk in forest.trunks.items():
        assert trunk["trips"][0].sum() == pytest.approx(30_000, rel=0.03)
        leaves = trees.find_leaves(trunk, bins)
        for leaf in set(leaves):
            subtree = subtrees.get((tree_id, leaf), trunk[leaf : leaf + 1])
            expected[leaves == leaf] += trees.late_probabilities(subtree, TREE_PARAMS)[
                trees.find_leaves(subtree, bins[leaves == leaf])
            ]
    for num_rows in (30_000, 1):
        predictions = sorted(
            classifiers.predict(
                forest, trips_df.filter(F.col("id") < num_rows)
            ).collect()
        )
        np.testing.assert_allclose(
            [row.delay_probability for row in predictions],
            expected[:num_rows] / 2,
            atol=1e-8,
        )


def test_tree_without_feature_subsampling_matches_mllib(spark):
    trips = generate_noisy_trips(spark, 2000).collect()
    samples = np.array(
        [(row.features[:2], (1 - row.label, row.label)) for row in trips],
        [("bins", "u1", 2), ("trips", "u4", 2)],
    )
    params = TREE_PARAMS._replace(max_depth=4, min_leaf_trips=30)
    tree = trees.grow_subtree(samples, 0, params, np.random.default_rng(0))

    rows = [
        (row.features[:2].tolist(), row.label, params.weights[row.label])
        for row in trips
    ]
    train_df = spark.createDataFrame(rows, ["x", "label", "weight"]).withColumn(
        "features", array_to_vector(F.col("x"))
    )
    # A binary label's variance is half its Gini impurity. Spark's classifier would merge leaves predicting the same class.
    mllib_tree = DecisionTreeRegressor(
        maxDepth=4, minInstancesPerNode=30, weightCol="weight"
    ).fit(train_df)
    expected = [row.prediction for row in mllib_tree.transform(train_df).collect()]
    np.testing.assert_allclose(
        trees.late_probabilities(tree, params)[
            trees.find_leaves(tree, samples["bins"])
        ],
        expected,
    )


def test_binning_preserves_rare_values_and_splits_high_cardinality_features_evenly(
    spark,
):
    id_col = F.col("id").cast("double")
    features = array_to_vector(
        F.array(id_col, F.least(id_col, F.lit(2)), F.lit(7.0))
    ).alias("features")
    continuous_edges, discrete_edges, constant_edges = compute_bin_edges(
        spark.range(320).select(features)
    )
    assert continuous_edges.tolist() == [10 * step - 0.5 for step in range(1, 32)]
    assert discrete_edges.tolist() == [0.5, 1.5] and constant_edges.tolist() == []
