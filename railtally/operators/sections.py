"""Delay gained or recovered on the sections between consecutive stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.measures import PUNCTUALITY_THRESHOLD_SECONDS
from railtally.functions.text import ARRIVALS, DEPARTURES, activity_kind, station_code
from railtally.functions.times import epoch_seconds, seconds_between

# Width of the time buckets that partition the window, as a multiple of the maximum passage duration.
_PASSAGES_PER_TIME_BUCKET = 8


def _dedup_events_with_delay(announcements: DataFrame) -> DataFrame:
    """Deduplicate events by train, kind, station and advertised time, adding `delay` in seconds (null if canceled)."""
    keys = {
        "train": F.col("advertised_train_ident"),
        "kind": activity_kind("activity_type"),
        "code": station_code("location_signature"),
        "advertised": F.col("advertised_time_at_location"),
    }
    delay = seconds_between(F.col("advertised"), F.max("time_at_location_with_seconds"))
    return (
        announcements.withColumns(keys)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.when(F.count_if("canceled") == 0, delay).alias("delay"))
        .withColumn("advertised", epoch_seconds(F.col("advertised")))
    )


def delay_growth(announcements: DataFrame, max_passage_hours: int = 6) -> DataFrame:
    """Return the passage count, delay gained and number of newly delayed passages per directed station pair.

    A passage is a departure whose train's next event is an arrival at another station within `max_passage_hours`.
    To limit skew, the window is partitioned by train and time bucket (two days by default). Each bucket overlaps
    the next by `max_passage_hours` to capture passages that cross the boundary.
    """
    max_passage_seconds = max_passage_hours * 3600
    advertised_time = F.col("advertised")
    delay = F.col("delay")
    next_event = F.col("following")
    event_bucket, first_bucket = (
        F.floor(
            (advertised_time - offset)
            / (max_passage_seconds * _PASSAGES_PER_TIME_BUCKET)
        ).cast("long")
        for offset in (0, max_passage_seconds)
    )
    bucket_window = Window.partitionBy("train", "stretch").orderBy(
        advertised_time, F.col("kind") != ARRIVALS, "code"
    )
    delay_change = next_event.delay - delay
    return (
        _dedup_events_with_delay(announcements)
        .withColumn("stretch", F.explode(F.sequence(first_bucket, event_bucket)))
        .withColumn(
            "following",
            F.lead(F.struct("kind", "code", advertised_time, delay)).over(
                bucket_window
            ),
        )
        .filter(
            (F.col("stretch") == event_bucket)
            & (F.col("kind") == DEPARTURES)
            & (next_event.kind == ARRIVALS)
        )
        .filter(
            (next_event.code != F.col("code"))
            & (next_event.advertised - advertised_time <= max_passage_seconds)
        )
        .groupBy(F.col("code").alias("from_code"), next_event.code.alias("to_code"))
        .agg(
            F.count("*").alias("passages"),
            F.count(delay_change).alias("measured_passages"),
            F.try_divide(
                F.sum(delay_change).cast("double"), 60 * F.count(delay_change)
            ).alias("mean_gain_minutes"),
            (F.sum(F.greatest(delay_change, F.lit(0))).cast("double") / 60).alias(
                "minutes_lost"
            ),
            F.count_if(
                (delay <= PUNCTUALITY_THRESHOLD_SECONDS)
                & (next_event.delay > PUNCTUALITY_THRESHOLD_SECONDS)
            ).alias("became_delayed"),
        )
    )
