"""Classify, flatten and aggregate raw announcements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from railtally.functions.reshape import unpivot_values
from railtally.functions.sketches import hll_sketch
from railtally.functions.text import ARRIVALS, DEPARTURES, activity_kind, station_code
from railtally.functions.times import LOCAL_ZONE, truncate_to_hour, utc_to_local


def with_kind(announcements: DataFrame) -> DataFrame:
    """Add `kind`: 'departures', 'arrivals' or null."""
    return announcements.withColumn("kind", activity_kind("activity_type"))


def flatten_first_elements(df: DataFrame) -> DataFrame:
    """Replace each array of structs with one `<array>_<field>` column per field of its first element."""
    array_fields = {
        field.name: field.dataType.elementType.names
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    }
    flat_cols = [
        F.get(name, 0)[field].alias(f"{name}_{field}")
        for name, fields in array_fields.items()
        for field in fields
    ]
    return df.select(
        *[name for name in df.columns if name not in array_fields], *flat_cols
    )


def flatten_announcements(announcements: DataFrame) -> DataFrame:
    """Flatten announcements, with `ingest_date` and `kind` as the first columns."""
    flat_df = flatten_first_elements(with_kind(announcements))
    leading_cols = ["ingest_date", "kind"]
    return flat_df.select(
        *leading_cols,
        *[name for name in flat_df.columns if name not in leading_cols],
        F.col("type_of_traffic_code").alias("trip_typeoftraffic"),
    )


def count_hourly_volume(
    announcements: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Count rows per ingest date and local hour. Missing hours and days are zero-filled to expose data loss."""
    kind = F.col("kind")
    time_col = "advertised_time_at_location"
    conditions = {
        "departures": kind == DEPARTURES,
        "arrivals": kind == ARRIVALS,
        "other_rows": kind.isNull(),
    }
    # Advertised times have low cardinality, so pre-aggregating avoids an expensive time zone conversion per row.
    counts_df = (
        with_kind(announcements)
        .groupBy("ingest_date", time_col)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy(
            "ingest_date", F.hour(utc_to_local(time_col, timezone)).alias("local_hour")
        )
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("total_rows", sum(map(F.col, conditions)))
    )
    all_hours_df = (
        announcements.agg(
            F.sequence(F.min("ingest_date"), F.max("ingest_date")).alias("days")
        )
        .select(F.explode("days").alias("ingest_date"))
        .withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    return (
        all_hours_df.join(counts_df, ["ingest_date", "local_hour"], "left")
        .fillna(0)
        .withColumn(
            "day_rows", F.sum("total_rows").over(Window.partitionBy("ingest_date"))
        )
    )


def dedup_events(announcements: DataFrame) -> DataFrame:
    """Deduplicate by activity ID and advertised time. Each flag is true if it is true for any duplicate."""
    events_df = with_kind(announcements).select(
        "activity_id",
        F.col("advertised_time_at_location").alias("advertised"),
        (F.col("kind") == DEPARTURES).alias("departs"),
        (F.col("kind") == ARRIVALS).alias("arrives"),
        "canceled",
    )
    flags = [F.bool_or(name).alias(name) for name in ("departs", "arrives", "canceled")]
    return (
        events_df.filter(F.col("advertised").isNotNull())
        .groupBy("activity_id", "advertised")
        .agg(*flags)
    )


def compute_traffic_increments(
    events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Compute count increments per advertised UTC hour from `dedup_events` output, relative to `existing_events`."""
    conditions = {
        "events": F.lit(True),
        "departures": F.col("departs"),
        "arrivals": F.col("arrives"),
        "canceled_events": F.col("canceled"),
    }
    is_new_flags = [
        F.bool_and(F.when(condition, ~F.col("is_known"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        events.withColumn("is_known", F.lit(False))
        .unionByName(existing_events.withColumn("is_known", F.lit(True)))
        .groupBy("activity_id", "advertised")
        .agg(*is_new_flags)
        .groupBy(truncate_to_hour(F.col("advertised")).alias("hour_start"))
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )


def estimate_active_trains(announcements: DataFrame) -> DataFrame:
    """Estimate distinct train and station counts per day, per week and overall.

    The table is scanned once to build daily HyperLogLog sketches, which are merged for weekly and overall counts.
    """
    day = F.col("ingest_date")
    daily_df = announcements.groupBy(day).agg(
        F.count("*").alias("rows"),
        hll_sketch(F.col("advertised_train_ident")).alias("trains"),
        hll_sketch(station_code("location_signature")).alias("stations"),
    )
    periods = {
        "day": day,
        "week": F.trunc(day, "week"),
        "all": F.lit(None).cast("date"),
    }
    return (
        daily_df.select("*", unpivot_values(periods, "period_type", "period_start"))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("rows").alias("announcement_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("trains")).alias("trains_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "stations_estimate"
            ),
        )
    )
