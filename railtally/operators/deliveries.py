"""Select the latest delivery of a day, validate refetches, and detect changes between deliveries.

A delivery is all rows sharing an `ingest_date` and `fetched_at`. A null `fetched_at` marks a day's initial
delivery and sorts first. Windows and collected lists hold one entry per delivery, not one per record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.reshape import explode_structs, build_struct
from railtally.operators.announcements import with_kind
from railtally.operators.conform import add_missing_columns
from railtally.operators.days import collect_distinct_dates, filter_by_dates
from railtally.operators.ranking import keep_last
from railtally.runtime import broadcast_if_small

DELIVERY_KEY = ["ingest_date", "fetched_at"]
DAY_KIND_KEY = ["ingest_date", "kind"]

# A refetch with less than this fraction of the day's stored row count is treated as a failed fetch.
MIN_ROW_RATIO = 0.5

_CHANGE_DETECTION_COLUMNS = [
    "advertised_time_at_location",
    "estimated_time_at_location",
    "time_at_location_with_seconds",
    "canceled",
]


def to_raw_layout(announcements: DataFrame) -> DataFrame:
    """Filter announcements to departures and arrivals, and conform them to the raw table schema."""
    df = with_kind(add_missing_columns(announcements, schemas.DELIVERIES))
    return df.filter(F.col("kind").isNotNull()).select(schemas.RAW_DAYS.names)


def get_latest_fetches(raw: DataFrame) -> DataFrame:
    """Return the latest `fetched_at` and its `row_count` for each day and kind."""
    row_counts = raw.groupBy(*DAY_KIND_KEY, "fetched_at").agg(
        F.count("*").alias("row_count")
    )
    return keep_last(row_counts, DAY_KIND_KEY, ["fetched_at"])


def summarize_fetches(raw: DataFrame) -> DataFrame:
    """Count records, distinct trains and records with an actual time per day, kind and fetch."""
    return raw.groupBy(*DAY_KIND_KEY, "fetched_at").agg(
        F.count("*").alias("stored_records"),
        F.count_distinct("advertised_train_ident").alias("trains"),
        F.count("time_at_location_with_seconds").alias("with_actual_time"),
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of `df` that match `keys_df`, using a null-safe semi join on `join_keys`."""
    aliased_keys = keys_df.select(
        *[F.col(name).alias(f"_{name}") for name in join_keys]
    )
    return df.join(
        aliased_keys,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in join_keys],
        "left_semi",
    )


def get_latest_delivery_rows(raw: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery for each day and kind, regardless of its row count."""
    # Safe to broadcast: at most two rows per calendar day.
    return filter_by_keys(
        raw, F.broadcast(get_latest_fetches(raw)), [*DAY_KIND_KEY, "fetched_at"]
    )


def validate_refetches(
    stored: DataFrame, refetches: DataFrame, min_ratio: float = MIN_ROW_RATIO
) -> DataFrame:
    """Accept or reject each refetch by comparing its row count with the day's last accepted delivery.

    Each result depends on the previous ones, so a day's row counts are folded in `fetched_at` order.
    """

    def meets_min_ratio(new_count: Column, stored_count: Column) -> Column:
        return F.coalesce(
            F.try_divide(new_count, stored_count) >= min_ratio, F.lit(True)
        )

    def update_accepted_count(stored_count: Column, new_count: Column) -> Column:
        return F.when(meets_min_ratio(new_count, stored_count), new_count).otherwise(
            stored_count
        )

    stored = filter_by_dates(stored, collect_distinct_dates(refetches))
    preceding_window = (
        Window.partitionBy("ingest_date")
        .orderBy("fetched_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_counts = (
        refetches.groupBy(DELIVERY_KEY)
        .agg(F.count("*").alias("new_rows"))
        .join(
            stored.groupBy("ingest_date").agg(F.count("*").alias("first_rows")),
            "ingest_date",
            "left",
        )
        .fillna(0)
        .withColumn("earlier_rows", F.collect_list("new_rows").over(preceding_window))
        .withColumn(
            "stored_rows",
            F.aggregate("earlier_rows", F.col("first_rows"), update_accepted_count),
        )
    )
    return row_counts.select(
        *DELIVERY_KEY,
        "new_rows",
        "stored_rows",
        F.try_divide("new_rows", "stored_rows").alias("row_ratio"),
        meets_min_ratio(F.col("new_rows"), F.col("stored_rows")).alias("accepted"),
    )


def count_refetch_changes(stored: DataFrame, refetches: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged event IDs per refetch, relative to the previous delivery."""
    stored = filter_by_dates(stored, collect_distinct_dates(refetches))
    previous_fetched_at = F.lag("fetched_at").over(
        Window.partitionBy("ingest_date").orderBy("fetched_at")
    )
    comparison_key = [*DELIVERY_KEY, "previous_fetched_at"]
    # A delivery appears in at most two comparisons: as the new side of its own and the old side of the next.
    comparison_sides = (
        refetches.select(DELIVERY_KEY)
        .distinct()
        .withColumn("previous_fetched_at", previous_fetched_at)
        .select(
            *comparison_key,
            explode_structs(
                build_struct(
                    delivery=build_struct(day=F.col("ingest_date"), at=F.col(name)),
                    is_new=is_new,
                )
                for name, is_new in (
                    ("fetched_at", True),
                    ("previous_fetched_at", False),
                )
            ),
        )
    )
    events = refetches.unionByName(stored, allowMissingColumns=True).select(
        build_struct(day=F.col("ingest_date"), at=F.col("fetched_at")).alias(
            "delivery"
        ),
        "activity_id",
        *_CHANGE_DETECTION_COLUMNS,
    )
    in_new = F.col("in_new")
    in_old = F.col("in_old")
    differs = F.col("differs")
    return (
        events.join(broadcast_if_small(comparison_sides), "delivery")
        .groupBy("activity_id", *comparison_key, *_CHANGE_DETECTION_COLUMNS)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .groupBy("activity_id", *comparison_key)
        .agg(
            F.bool_or(in_new).alias("in_new"),
            F.bool_or(in_old).alias("in_old"),
            F.bool_or(in_new != in_old).alias("differs"),
        )
        .groupBy(comparison_key)
        .agg(
            F.count_if(~in_old).alias("added"),
            F.count_if(~in_new).alias("removed"),
            F.count_if(in_new & in_old & differs).alias("changed"),
            F.count_if(~differs).alias("unchanged"),
        )
    )
