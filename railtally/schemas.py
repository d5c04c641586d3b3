"""Schemas of the stored tables. All timestamps are TIMESTAMP_NTZ values in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT, BIGINT = IntegerType(), LongType()
DATE, TIME = DateType(), TimestampNTZType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_KEY = ["advertised_train_ident", "trip_start_date"]
DAILY_TRIP_KEY = [*TRIP_KEY, "ingest_date"]
PLANNED_TRIP_KEY = ["snapshot_date", "advertised_train_ident", "service_date"]

_LOCATIONS = ArrayType(struct(location_name=STRING, priority=INT, order_no=INT))

EVENT = struct(
    activity_id=STRING,
    activity_type=STRING,
    advertised_train_ident=STRING,
    advertised_time_at_location=TIME,
    estimated_time_at_location=TIME,
    time_at_location_with_seconds=TIME,
    location_signature=STRING,
    from_location=_LOCATIONS,
    to_location=_LOCATIONS,
    information_owner=STRING,
    train_owner=STRING,
    canceled=BOOLEAN,
    operator=STRING,
    type_of_traffic=ArrayType(struct(code=STRING, text=STRING)),
    deviation=ArrayType(struct(code=STRING, description=STRING)),
)
ANNOUNCEMENTS = struct(EVENT, ingest_date=DATE)
DELIVERIES = struct(ANNOUNCEMENTS, fetched_at=TIME)
RAW_DAYS = struct(struct(ingest_date=DATE, kind=STRING, fetched_at=TIME), EVENT)

FEED_RESPONSES = struct(
    response_id=BIGINT,
    fetched_at=TIME,
    ingest_date=DATE,
    window_hour=INT,
    http_status=INT,
    body=STRING,
)
PLANNED_DOCUMENTS = struct(
    document_id=BIGINT, snapshot_date=DATE, source=STRING, modified_at=TIME, body=STRING
)

STATION_REGISTER = struct(
    row_no=BIGINT,
    location_signature=STRING,
    official_location_name=STRING,
    county_name=STRING,
    geometry=struct(wgs84=STRING),
)

TRIPS = struct(
    advertised_train_ident=STRING,
    trip_start_date=DATE,
    location_signature_departure=STRING,
    location_signature_arrival=STRING,
    departure_advertised=TIME,
    departure_actual=TIME,
    arrival_advertised=TIME,
    arrival_actual=TIME,
    delay_minutes=DOUBLE,
    duration_actual_minutes=BIGINT,
    distance_km=DOUBLE,
    canceled=BOOLEAN,
    operator=STRING,
    train_owner=STRING,
    trip_typeoftraffic=STRING,
    departure_station=STRING,
    arrival_station=STRING,
    end_station_county=STRING,
    deviation_description=STRING,
    start_hour=INT,
    start_day_of_month=INT,
    start_month=INT,
    is_weekday=INT,
    is_delayed=INT,
)
DAILY_TRIPS = struct(struct(ingest_date=DATE), TRIPS)
FILED_TRIPS = struct(TRIPS, file_name=STRING)
HISTORY = struct(FILED_TRIPS, merge_action=STRING)

PLANNED_TRIPS = struct(
    snapshot_date=DATE,
    advertised_train_ident=STRING,
    service_date=DATE,
    trip_date=DATE,
    start_planned=TIME,
    end_planned=TIME,
    duration_minutes=DOUBLE,
    start_station=STRING,
    end_station=STRING,
    stops_count=INT,
    through_stations=STRING,
    any_canceled=INT,
    operator=STRING,
    train_owner=STRING,
    from_locations=STRING,
    to_locations=STRING,
    start_operator=STRING,
    start_owner=STRING,
    start_typeoftraffic=STRING,
    start_deviation=STRING,
    start_hour=INT,
    start_weekday=INT,
    start_month=INT,
    is_weekday=INT,
    distance_km=DOUBLE,
)

_PREDICTION = struct(
    advertised_train_ident=STRING,
    start_planned=TIME,
    departure_station=STRING,
    arrival_station=STRING,
    operator=STRING,
    train_owner=STRING,
    distance_km=DOUBLE,
    predicted_delay=INT,
    delay_probability=DOUBLE,
)
PREDICTIONS = struct(struct(run_id=STRING), _PREDICTION)
SCORED_TRIPS = struct(PREDICTIONS, snapshot_date=DATE, service_date=DATE)
LIVE_PREDICTIONS = struct(
    _PREDICTION, snapshot_date=DATE, service_date=DATE, batch_id=BIGINT
)

HOURLY_TRAFFIC = struct(
    hour_start=TIME,
    events=BIGINT,
    departures=BIGINT,
    arrivals=BIGINT,
    canceled_events=BIGINT,
    event_date=DATE,
)
DAILY_PUNCTUALITY = struct(
    trip_start_date=DATE,
    trips=BIGINT,
    delayed_trips=BIGINT,
    punctuality=DOUBLE,
    mean_delay_minutes=DOUBLE,
)
MATCHED_PAIRS = struct(
    run_id=STRING,
    advertised_train_ident=STRING,
    start_planned=TIME,
    predicted_delay=INT,
    label=INT,
    weight=BIGINT,
    trip_start_date=DATE,
    batch_id=BIGINT,
)
PREDICTION_ACCURACY = struct(
    trip_start_date=DATE,
    matched_trips=BIGINT,
    tn=BIGINT,
    fp=BIGINT,
    fn=BIGINT,
    tp=BIGINT,
    precision=DOUBLE,
    recall=DOUBLE,
)

INPUT_TABLES = {
    "announcements": ANNOUNCEMENTS,
    "announcement_refetches": DELIVERIES,
    "feed_responses": FEED_RESPONSES,
    "planned_documents": PLANNED_DOCUMENTS,
    "station_info": STATION_REGISTER,
    "trip_history": TRIPS,
    "daily_trips": FILED_TRIPS,
    "planned_trips": PLANNED_TRIPS,
    "past_predictions": PREDICTIONS,
}
