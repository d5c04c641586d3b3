"""Sessionize events into complete train runs, which the daily trip key splits at midnight and across ingest dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.reshape import build_struct
from railtally.functions.text import ARRIVALS, DEPARTURES
from railtally.functions.times import epoch_seconds, minutes_between, seconds_between
from railtally.operators.announcements import with_kind

_TRAIN_COLUMN = "advertised_train_ident"


def stitch_runs(announcements: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return one row per run, starting a new run when the gap between a train's events exceeds `max_gap_hours`.

    Events are pre-aggregated into time slots of `max_gap_hours`. A slot cannot span two runs, so the
    sessionization window processes only a few rows per train and day, regardless of event volume.
    """
    gap_seconds = max_gap_hours * 3600
    advertised_time = F.col("advertised_time_at_location")
    events = (
        with_kind(announcements)
        .filter(
            F.col(_TRAIN_COLUMN).isNotNull()
            & advertised_time.isNotNull()
            & F.col("kind").isNotNull()
        )
        .withColumn(
            "slot", F.floor(epoch_seconds(advertised_time).cast("bigint") / gap_seconds)
        )
    )
    slots = _summarize_slots(events).unionByName(
        _count_ids_by_previous_slot(events), allowMissingColumns=True
    )

    # Count each id once per run, in the first slot of the run where it appears.
    is_first_occurrence = F.col("previous_slot").isNull() | (
        F.col("previous_slot") < F.col("first_slot")
    )
    runs = (
        _sessionize_slots(slots, gap_seconds)
        .groupBy(_TRAIN_COLUMN, "first_slot")
        .agg(
            F.min("earliest").alias("run_start"),
            F.max("latest").alias("run_end"),
            F.min("departure").alias("departure"),
            F.max("arrival").alias("arrival"),
            F.sum(F.when(is_first_occurrence, F.col("ids"))).alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_set("fragments"))))
            .cast("bigint")
            .alias("fragments"),
        )
    )
    return runs.select(
        _TRAIN_COLUMN,
        "run_start",
        "run_end",
        F.col("departure.signature").alias("origin"),
        F.col("arrival.signature").alias("destination"),
        minutes_between(F.col("arrival.advertised"), F.col("arrival.actual")).alias(
            "delay_minutes"
        ),
        "events",
        "fragments",
    )


def _summarize_slots(events: DataFrame) -> DataFrame:
    """Return the time range, first departure, last arrival and (ingest date, trip date) pairs per train and slot."""
    advertised_time = F.col("advertised_time_at_location")
    stop = build_struct(
        advertised=advertised_time,
        activity_id=F.col("activity_id"),
        ingest_date=F.col("ingest_date"),
        actual=F.col("time_at_location_with_seconds"),
        signature=F.col("location_signature"),
    )
    return events.groupBy(_TRAIN_COLUMN, "slot").agg(
        F.min(advertised_time).alias("earliest"),
        F.max(advertised_time).alias("latest"),
        F.min(F.when(F.col("kind") == DEPARTURES, stop)).alias("departure"),
        F.max(F.when(F.col("kind") == ARRIVALS, stop)).alias("arrival"),
        F.collect_set(F.struct("ingest_date", advertised_time.cast("date"))).alias(
            "fragments"
        ),
    )


def _sessionize_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each row to a run, identified by the run's `first_slot`."""
    train_window = Window.partitionBy(_TRAIN_COLUMN).orderBy("slot")
    previous_event_time = F.max("latest").over(
        train_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    elapsed_seconds = seconds_between(previous_event_time, F.col("earliest"))
    flagged_slots = slots.withColumn(
        "opens_run", previous_event_time.isNull() | (elapsed_seconds > gap_seconds)
    )
    return flagged_slots.withColumn(
        "first_slot",
        F.max(F.when(F.col("opens_run"), F.col("slot"))).over(train_window),
    )


def _count_ids_by_previous_slot(events: DataFrame) -> DataFrame:
    """Count distinct activity ids by train, slot and the previous slot in which each id appeared."""
    slots_per_id = events.groupBy("activity_id", _TRAIN_COLUMN).agg(
        F.sort_array(F.collect_set("slot")).alias("slots")
    )
    return (
        slots_per_id.select(
            _TRAIN_COLUMN, "slots", F.posexplode("slots").alias("place", "slot")
        )
        .groupBy(
            _TRAIN_COLUMN,
            "slot",
            F.get("slots", F.col("place") - 1).alias("previous_slot"),
        )
        .agg(F.count("*").alias("ids"))
    )
