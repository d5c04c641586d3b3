"""Model features, limited to timetable information that is available before departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.measures import flag, delay_label
from railtally.functions.reshape import build_struct
from railtally.functions.text import station_code
from railtally.functions.times import utc_to_local, minutes_between
from railtally.operators.conform import require_columns, add_missing_columns
from railtally.operators.stations import with_station_details

# The morning and afternoon peaks.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# The 13 features, in feature vector order.
NUMERIC_FEATURES = [
    "distance_km",
    "start_hour",
    "start_day_of_month",
    "start_month",
    "is_weekday",
    "is_rush_hour",
]
CATEGORICAL_FEATURES = [
    "location_signature_departure",
    "location_signature_arrival",
    "operator",
    "train_owner",
    "trip_typeoftraffic",
    "departure_station",
    "arrival_station",
]
FEATURES = NUMERIC_FEATURES + [f"{name}_encoded" for name in CATEGORICAL_FEATURES]

_STORED_NUMERIC_FEATURES = [name for name in NUMERIC_FEATURES if name != "is_rush_hour"]


def _is_rush_hour(hour: Column) -> Column:
    return flag(hour.isin(*RUSH_HOURS))


def build_schedule_features(
    history: DataFrame, timezone: str | None = None
) -> DataFrame:
    """Build each trip's timetable features and label. Times are in UTC unless `timezone` is given."""
    departure_time = (
        utc_to_local("departure_advertised", timezone)
        if timezone
        else F.col("departure_advertised")
    )
    return history.select(
        *schemas.TRIP_KEY,
        _is_rush_hour(
            F.hour(departure_time) if timezone else F.col("start_hour")
        ).alias("is_rush_hour"),
        F.minute(departure_time).alias("start_minute"),
        F.dayofmonth(departure_time).alias("departure_day_of_month"),
        minutes_between(
            F.col("departure_advertised"), F.col("arrival_advertised")
        ).alias("planned_duration_min"),
        delay_label(F.col("delay_minutes")).alias("is_delayed_6min"),
    )


def _clean_features(trips: DataFrame) -> DataFrame:
    """Apply the same cleaning to historical and planned trips to prevent training-serving skew."""
    signatures = {
        name: station_code(name)
        for name in CATEGORICAL_FEATURES
        if name.startswith("location_signature")
    }
    return trips.withColumns(
        {**signatures, "is_rush_hour": _is_rush_hour(F.col("start_hour"))}
    ).fillna(0, NUMERIC_FEATURES)


def prepare_history_inputs(history: DataFrame) -> DataFrame:
    """Return each historical trip's key, numeric features, unencoded categorical features and `label`."""
    require_columns(
        history,
        [
            *schemas.TRIP_KEY,
            *_STORED_NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            "delay_minutes",
        ],
        "the trip history",
    )
    label = delay_label(F.col("delay_minutes")).alias("label")
    return _clean_features(history).select(
        *schemas.TRIP_KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label
    )


def prepare_planned_inputs(planned: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each planned trip's key, numeric features and unencoded categorical features, defined as in the history.

    Missing categorical columns are treated as unknown. The `as_planned` struct keeps the original values for exports.
    """
    required_cols = [
        *schemas.PLANNED_TRIP_KEY,
        "start_planned",
        "distance_km",
        "start_hour",
        "start_month",
        "is_weekday",
    ]
    require_columns(planned, required_cols, "the planned trips")
    as_planned = build_struct(
        start_planned=F.col("start_planned"),
        departure_station=F.col("start_station"),
        arrival_station=F.col("end_station"),
        operator=F.col("operator"),
        train_owner=F.col("train_owner"),
        distance_km=F.col("distance_km"),
    )
    planned = add_missing_columns(planned, schemas.PLANNED_TRIPS).withColumn(
        "as_planned", as_planned
    )
    aligned = with_station_details(
        planned, stations, "start_station", "end_station"
    ).withColumns(
        {
            "distance_km": F.col("as_planned.distance_km"),
            "start_day_of_month": F.dayofmonth("start_planned"),
            "location_signature_departure": F.col("start_station"),
            "location_signature_arrival": F.col("end_station"),
            "operator": F.col("start_operator"),
            "train_owner": F.col("start_owner"),
            "trip_typeoftraffic": F.col("start_typeoftraffic"),
        }
    )
    return _clean_features(aligned).select(
        *schemas.PLANNED_TRIP_KEY,
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "as_planned",
    )
