"""Test the physical plan properties needed to scale to large inputs."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railtally import runtime, schemas
from railtally.errors import ConfigurationError
from railtally.operators import backtest, trips
from railtally.operators.skew import salted_join
from railtally.plans.catalog import all_queries
from railtally.sources.tables import read_register, read_table
from tests.builders import table, trip
from tests.support import LARGE_SCALE_CONF, assert_rows, settings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def count_shuffles_by(plan, column):
    return len(re.findall(rf"[+-] Exchange hashpartitioning\({column}", plan))


def test_build_trips_shuffles_once_and_broadcasts_register_only_when_small(
    spark, data_dir
):
    def build_trips_df():
        return trips.build_trips(
            read_table(spark, data_dir, "announcements"), read_register(spark, data_dir)
        )

    broadcast_df = build_trips_df()
    plan = final_plan(broadcast_df)
    assert (
        count_shuffles_by(plan, "advertised_train_ident") == 1 and "partial_min" in plan
    )
    assert plan.count("BroadcastHashJoin") == 2
    with settings(spark, LARGE_SCALE_CONF):
        shuffled_df = build_trips_df()
        assert "Broadcast" not in final_plan(shuffled_df)
    assert_rows(shuffled_df, broadcast_df)


def test_punctuality_from_raw_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = final_plan(all_queries()["operator_punctuality_from_raw"](spark, data_dir))
    assert "deviation" not in plan and "location_signature" not in plan
    assert "PushedFilters: [IsNotNull(advertised_train_ident)" in plan


def test_planned_stop_outcomes_prefilters_with_semi_join_and_shuffles_each_side_once(
    spark, data_dir
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(all_queries()["planned_stop_outcomes"](spark, data_dir))
    assert plan.count("FileScan parquet") == 1 and "LeftSemi, BuildRight" in plan
    assert count_shuffles_by(plan, "activity_id") == 2


def test_salted_join_distributes_skewed_key_across_tasks(spark):
    skewed_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 999).otherwise(0).alias("key")
    )
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("value")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_rows = (
            salted_join(skewed_df, lookup_df, ["key"], "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_rows(
        [row[:-1] for row in joined_rows], skewed_df.join(lookup_df, "key", "left")
    )
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


@pytest.mark.parametrize("name", ["top_risk_trains", "top_planned_routes"])
def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(all_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "delay_histogram",
        "county_punctuality_trend",
        "hourly_ingest_volume",
        "alert_threshold_sweep",
    ],
)
def test_gap_filling_avoids_cross_joins(spark, data_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", final_plan(all_queries()[name](spark, data_dir))
    )


def test_match_predictions_distributes_skewed_key_across_tasks(spark):
    history_df = table(schemas.TRIPS, [trip(str(number)) for number in range(100)])
    predictions_df = spark.range(400_000, numPartitions=6).select(
        F.when(F.col("id") % 2 == 0, "1")
        .otherwise((F.col("id") % 100).cast("string"))
        .alias("advertised_train_ident"),
        F.lit("2026-10-20 08:00:00").cast("timestamp_ntz").alias("start_planned"),
        F.lit(1).alias("predicted_delay"),
    )
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        matched_df = backtest.match_predictions(predictions_df, history_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = [
            row["count"] for row in matched_df.groupBy("task").count().collect()
        ]
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) < 130_000


def test_broadcast_if_small_respects_threshold(spark):
    df = spark.range(1000)
    with settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" in final_plan(
            df.join(runtime.broadcast_if_small(df.distinct()), "id")
        )
        assert "Broadcast" not in final_plan(
            df.join(runtime.broadcast_if_small(df.distinct(), 100), "id")
        )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_cluster_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        runtime.get_checkpoint_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError):
        runtime.get_checkpoint_dir(make_cluster_session())
