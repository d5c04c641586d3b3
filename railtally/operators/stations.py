"""Station dimension and lookups built from the station register.

The register is reference data that does not grow with traffic, so it stays small. The joins use no broadcast hint:
Spark broadcasts the register based on its size on storage, and falls back to a shuffle if it exceeds the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.errors import MissingColumnsError
from railtally.functions.geo import great_circle_km, parse_position
from railtally.functions.text import station_code, trimmed
from railtally.operators.conform import add_missing_columns
from railtally.operators.ranking import keep_first, keep_last

# Station code columns used by different versions of the register, in order of preference.
CODE_COLUMNS = (
    "location_signature",
    "primary_location_code",
    "signature",
    "location_code",
)


def _conform_register(register: DataFrame) -> DataFrame:
    """Conform the register to its schema, adding missing columns as nulls and dropping rows without a code."""
    code_columns = [name for name in CODE_COLUMNS if name in register.columns]
    if not code_columns:
        raise MissingColumnsError(
            f"The station register needs one of these columns: {', '.join(CODE_COLUMNS)}"
        )
    entries = register.withColumnRenamed(code_columns[0], "location_signature")
    entries = add_missing_columns(entries, schemas.STATION_REGISTER).select(
        schemas.STATION_REGISTER.names
    )
    return entries.filter(F.col("location_signature").isNotNull())


def build_station_dimension(register: DataFrame) -> DataFrame:
    """Return one row per station code, with the name, county and position from its first register entry."""
    entries = _conform_register(register).withColumn(
        "station_code", station_code("location_signature")
    )
    first_entries = keep_first(
        entries,
        ["station_code"],
        schemas.STATION_REGISTER.names,
        F.count("*").alias("register_rows"),
    )
    return first_entries.withColumn(
        "position", parse_position(F.col("geometry.wgs84"))
    ).select(
        "station_code",
        "official_location_name",
        "county_name",
        "position.*",
        "register_rows",
    )


def _join_endpoint_stations(
    trips: DataFrame, stations: DataFrame, origin_code: Column, destination_code: Column
) -> DataFrame:
    """Left-join stations on both codes, adding `origin` and `destination` structs that are null when unmatched."""
    for endpoint, code in (("origin", origin_code), ("destination", destination_code)):
        lookup = stations.select(
            F.col("station_code").alias("_code"), F.struct("*").alias(endpoint)
        )
        trips = (
            trips.withColumn("_code", code).join(lookup, "_code", "left").drop("_code")
        )
    return trips


def with_station_details(
    trips: DataFrame, register: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Add both stations' names, the destination's county and the distance, given two signature columns."""
    enriched = _join_endpoint_stations(
        trips,
        build_station_dimension(register),
        station_code(origin_col),
        station_code(destination_col),
    )
    details = {
        "departure_station": F.col("origin.official_location_name"),
        "arrival_station": F.col("destination.official_location_name"),
        "end_station_county": F.col("destination.county_name"),
        "distance_km": great_circle_km(F.col("origin"), F.col("destination")),
    }
    return enriched.withColumns(details).drop("origin", "destination")


def with_planned_distance(planned_trips: DataFrame, register: DataFrame) -> DataFrame:
    """Add the distance in km from `start_station` to `end_station`, rounded to the nearest metre.

    Timetables describe future trips, so this uses each code's last entry with a geometry. Codes are only
    trimmed and uppercased.
    """

    def normalize_code(name: str) -> Column:
        return F.upper(trimmed(name))

    entries = _conform_register(register).filter(F.col("geometry").isNotNull())
    entries = entries.select(
        normalize_code("location_signature").alias("station_code"),
        "row_no",
        "geometry.wgs84",
    )
    positions = (
        keep_last(entries, ["station_code"], ["row_no", "wgs84"])
        .withColumn("position", parse_position(F.col("wgs84")))
        .select("station_code", "position.*")
    )
    enriched = _join_endpoint_stations(
        planned_trips,
        positions,
        normalize_code("start_station"),
        normalize_code("end_station"),
    )
    distance = F.bround(great_circle_km(F.col("origin"), F.col("destination")), 3)
    return enriched.withColumn("distance_km", distance).drop("origin", "destination")


def find_register_gaps(announcements: DataFrame, register: DataFrame) -> DataFrame:
    """Return announced stations that are missing or incomplete in the register, with metrics on the affected traffic."""
    gap_type = (
        F.when(F.col("register_rows").isNull(), "not_listed")
        .when(F.col("official_location_name").isNull(), "no_name")
        .when(F.col("latitude").isNull(), "no_position")
        .when(F.col("county_name").isNull(), "no_county")
    )
    traffic_aggs = {
        "announcement_rows": F.sum("rows"),
        "trains": F.count_distinct("advertised_train_ident"),
        "spellings": F.count_distinct("location_signature"),
        "first_seen": F.min("first"),
        "last_seen": F.max("last"),
    }
    return (
        announcements.filter(F.col("location_signature").isNotNull())
        .groupBy("location_signature", "advertised_train_ident")
        .agg(
            F.count("*").alias("rows"),
            F.min("ingest_date").alias("first"),
            F.max("ingest_date").alias("last"),
        )
        .groupBy(station_code("location_signature").alias("station_code"))
        .agg(*[measure.alias(name) for name, measure in traffic_aggs.items()])
        .join(build_station_dimension(register), "station_code", "left")
        .select("station_code", gap_type.alias("gap"), *traffic_aggs)
        .filter(F.col("gap").isNotNull())
    )
