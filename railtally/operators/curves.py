"""ROC, threshold and calibration metrics for predicted delay probabilities.

Unless noted otherwise, input rows have a `delay_probability`, a binary `label` (0 or 1) and a `weight` giving
the number of trips the row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.measures import confusion_counts, classification_metrics
from railtally.functions.reshape import build_struct
from railtally.functions.sketches import approx_quantiles
from railtally.operators.ranking import with_running_totals

CALIBRATION_BINS = 10

# Number of quantiles that summarize each label's scores. This adds at most 1 / _SKETCH_POINTS of error to the AUC.
_SKETCH_POINTS = 200


def _label_counts() -> list[Column]:
    label, weight = F.col("label"), F.col("weight")
    return [
        F.sum(label * weight).alias("positives"),
        F.sum((1 - label) * weight).alias("negatives"),
    ]


def _roc_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct score, with group totals and running totals by descending score."""
    counts_df = scored_df.groupBy(
        *group_cols, F.col("delay_probability").alias("threshold")
    ).agg(*_label_counts())
    count_cols = {name: F.col(name) for name in ("positives", "negatives")}
    return with_running_totals(counts_df, group_cols, [F.desc("threshold")], count_cols)


def _trapezoid_area() -> Column:
    """Aggregate `_roc_points` into the AUC using the trapezoidal rule. The result is null unless both labels occur."""
    raw_area = F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )
    return F.try_divide(
        raw_area, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("roc_auc")


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score and the AUC on every row."""
    points_df = _roc_points(scored_df, [])
    return points_df.select(
        "threshold",
        F.col("running_positives").alias("tp"),
        F.col("running_negatives").alias("fp"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
        points_df.agg(_trapezoid_area()).scalar().alias("roc_auc"),
    )


def roc_areas(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact `roc_auc` per group, giving tied scores half credit."""
    return (
        _roc_points(scored_df, group_cols).groupBy(*group_cols).agg(_trapezoid_area())
    )


def classification_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group confusion counts and metrics for `predicted_delay`, along with the exact ROC AUC."""
    return (
        scored_df.groupBy(*group_cols)
        .agg(*confusion_counts(weight="weight"))
        .withColumns(classification_metrics("accuracy", "precision", "recall", "f1"))
        .join(roc_areas(scored_df, group_cols), list(group_cols))
    )


def estimated_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per group to within 0.006 from unweighted rows, in one pass that shuffles only sketches.

    Each label's scores are reduced to evenly spaced quantiles, from which the rank-sum statistic is computed.
    Unlike with fixed bins, the error bound holds even when scores are tightly clustered.
    """
    quantile_levels = [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    is_late = F.col("label") == 1
    score = F.col("delay_probability")
    quantiles_df = scored_df.groupBy(*group_cols).agg(
        F.count_if(is_late).alias("positives"),
        F.count_if(~is_late).alias("negatives"),
        approx_quantiles(F.when(is_late, score), quantile_levels).alias("late_scores"),
        approx_quantiles(F.when(~is_late, score), quantile_levels).alias(
            "other_scores"
        ),
    )

    def compute_u_statistic(tie_break: int) -> Column:
        """Count pairs where a positive outranks a negative (Mann-Whitney U). Ties count if `tie_break` is positive."""
        sorted_scores = F.sort_array(
            F.concat(
                F.transform(
                    "late_scores",
                    lambda value: build_struct(score=value, tie=tie_break),
                ),
                F.transform(
                    "other_scores", lambda value: build_struct(score=value, tie=0)
                ),
            )
        )
        positive_ranks = F.transform(
            sorted_scores, lambda item, rank: F.abs(item["tie"]) * rank
        )
        return F.aggregate(
            positive_ranks, F.lit(0), lambda acc, rank: acc + rank
        ) - sum(range(_SKETCH_POINTS))

    auc = (compute_u_statistic(-1) + compute_u_statistic(1)) / (2 * _SKETCH_POINTS**2)
    return quantiles_df.select(
        *group_cols, "positives", "negatives", auc.alias("auc_estimate")
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics at each whole-percent threshold, and flag the one with the best F1.

    Trips are pre-aggregated by the highest threshold they strictly exceed, so the windows process only 102 rows.
    """
    score = F.col("delay_probability")
    threshold_col = "threshold_percent"
    nearest_percent = F.rint(100 * score).cast("int")
    highest_exceeded = F.when(score > nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    counts_df = scored_df.groupBy(highest_exceeded.alias(threshold_col)).agg(
        *_label_counts()
    )
    thresholds_df = scored_df.sparkSession.range(-1, 101, numPartitions=1).select(
        F.col("id").cast("int").alias(threshold_col)
    )
    below_window = Window.orderBy(threshold_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    above_window = Window.orderBy(threshold_col).rowsBetween(
        0, Window.unboundedFollowing
    )
    return (
        thresholds_df.join(counts_df, threshold_col, "left")
        .fillna(0)
        .select(
            threshold_col,
            F.sum("negatives").over(below_window).alias("tn"),
            F.sum("negatives").over(above_window).alias("fp"),
            F.sum("positives").over(below_window).alias("fn"),
            F.sum("positives").over(above_window).alias("tp"),
        )
        .filter(F.col(threshold_col) >= 0)
        .withColumns(classification_metrics("precision", "recall", "f1"))
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), threshold_col)) == 1,
        )
    )


def calibration_curve(
    scored_df: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed delay rate in equal-width probability bins."""
    score = F.col("delay_probability")
    weight = F.col("weight")
    bin_idx = (
        F.least(F.floor(num_bins * score), F.lit(num_bins - 1))
        .cast("int")
        .alias("band_no")
    )
    trip_count = F.sum(weight)
    late_count = F.sum(F.col("label") * weight)
    bin_stats_df = scored_df.groupBy(bin_idx).agg(
        trip_count.alias("matched_trips"),
        late_count.alias("actual_delays"),
        (F.sum(score * weight) / trip_count).alias("mean_probability"),
        (late_count / trip_count).alias("observed_share"),
    )
    all_bins_df = scored_df.sparkSession.range(num_bins, numPartitions=1).select(
        F.col("id").cast("int").alias("band_no")
    )
    return all_bins_df.join(bin_stats_df, "band_no", "left").fillna(
        {"matched_trips": 0, "actual_delays": 0}
    )
