"""Delay thresholds and metrics shared by reports and backtests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RT+5: an arrival up to 5 min 59 s behind schedule is punctual.
PUNCTUALITY_THRESHOLD_SECONDS = 359
# The models label a trip as delayed when it is at least six minutes late.
DELAY_THRESHOLD_MINUTES = 6
# A trip is predicted to be delayed when its probability exceeds this threshold.
ALERT_PROBABILITY_THRESHOLD = 0.5


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def delay_label(delay_minutes: Column) -> Column:
    """Return the binary label for model training and evaluation. A null delay is labelled 0."""
    return flag(delay_minutes >= DELAY_THRESHOLD_MINUTES)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def non_null_ratio(column_name: str) -> Column:
    """Return an aggregate for the fraction of rows where the column is not null."""
    return F.try_divide(F.count(column_name), F.count("*"))


def delayed_count() -> Column:
    """Return an aggregate that counts rows where `is_delayed` is 1."""
    return F.count_if(F.col("is_delayed") == 1)


def punctuality_metrics() -> list[Column]:
    """Return the aggregates over `is_delayed` and `delay_minutes` shared by all punctuality reports."""
    return [
        F.count("*").alias("trips"),
        delayed_count().alias("delayed_trips"),
        (1 - F.try_divide(delayed_count(), F.count("*"))).alias("punctuality"),
        F.avg("delay_minutes").alias("mean_delay_minutes"),
    ]


def confusion_counts(label: str = "label", weight: str | None = None) -> list[Column]:
    """Return tn, fp, fn and tp aggregates for `predicted_delay` against `label`, optionally weighted by `weight`."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    row_weight = F.col(weight) if weight else F.lit(1)

    def count_cell(actual: int, predicted: int) -> Column:
        in_cell = (F.col(label) == actual) & (F.col("predicted_delay") == predicted)
        return F.coalesce(F.sum(F.when(in_cell, row_weight)), F.lit(0))

    return [count_cell(*cell).alias(name) for name, cell in cells.items()]


def classification_metrics(*names: str) -> dict[str, Column]:
    """Compute the requested metrics (accuracy, precision, recall, f1) from the tn, fp, fn and tp columns."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    fractions = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {name: divide_or_zero(*fractions[name]) for name in names}
