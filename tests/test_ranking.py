import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.operators import distributions, ranking
from tests.builders import table
from tests.support import LARGE_SCALE_CONF, assert_rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def make_skewed_rows():
    """Build skewed rows with one hot key, one null-key group and many single-row groups."""
    rng = random.Random(1)
    keys = ["hub"] * 600 + [None] * 90 + [f"halt{i}" for i in range(40)]
    return [
        (key, position, rng.randint(-50, 50) / 4)
        for position, key in enumerate(rng.sample(keys, len(keys)))
    ]


def test_running_totals_match_sequential_sum():
    rows = make_skewed_rows()
    result_df = ranking.with_running_totals(
        table("name string, place int, amount double", rows),
        ["name"],
        [F.desc("place")],
        {"sum": F.col("amount")},
    )
    expected = []
    for name in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == name]
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    assert_rows(result_df, expected)


def test_row_numbering_spreads_hot_key_across_partitions():
    numbered_df = ranking.with_row_number(
        table("name string, place int, x double", make_skewed_rows()),
        ["name"],
        ["place"],
        "n",
    )
    hot_key_rows = [
        row
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
        if row.name == "hub"
    ]
    assert [row.n for row in sorted(hot_key_rows)] == list(range(1, 601))
    assert len({row.task for row in hot_key_rows}) > 2


def test_exact_quantiles_match_numpy():
    rows = make_skewed_rows()
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    df = table(
        "name string, place int, amount double",
        [*rows, ("hub", -1, None), ("empty", -2, None)],
    )
    expected = [
        (
            name,
            *np.quantile(
                [row[2] for row in rows if row[0] == name], list(quantiles.values())
            ).tolist(),
        )
        for name in {row[0] for row in rows}
    ]
    assert_rows(
        distributions.exact_quantiles(df, ["name"], "amount", quantiles), expected
    )


def test_keep_first_treats_null_keys_as_equal_and_supports_nulls_last():
    rows = [(None, None, "a"), (None, 5, "b"), ("k", 2, "c"), ("k", 1, None)]
    df = table("key string, time int, note string", rows)
    deduplicated_df = ranking.keep_first(
        df, ["key"], ranking.nulls_last("time"), F.count("*").alias("copies")
    )
    assert_rows(deduplicated_df, [(None, 5, "b", 2), ("k", 1, None, 2)])
