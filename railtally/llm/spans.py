"""Utilities for document spans, represented as half-open intervals [start, end)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Merge overlapping or adjacent spans for each key, returning the key columns, `start` and `end`."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        previous_max_end.isNull() | (F.col("start") > previous_max_end), F.col("start")
    )
    return (
        spans.select(*keys, "start", "end", new_span_start.alias("opening"))
        .select(*keys, F.max("opening").over(window).alias("start"), "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
