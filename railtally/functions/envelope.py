"""Schemas and parsers for the announcement API's JSON response envelope."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from railtally.schemas import BOOLEAN, INT, STRING, struct

_LOCATIONS_TYPE = ArrayType(struct(LocationName=STRING, Priority=INT, Order=INT))

# Schema of a reported event, using the API's field names.
REPORTED_RECORD_SCHEMA = struct(
    ActivityId=STRING,
    ActivityType=STRING,
    AdvertisedTrainIdent=STRING,
    AdvertisedTimeAtLocation=STRING,
    EstimatedTimeAtLocation=STRING,
    TimeAtLocationWithSeconds=STRING,
    LocationSignature=STRING,
    FromLocation=_LOCATIONS_TYPE,
    ToLocation=_LOCATIONS_TYPE,
    InformationOwner=STRING,
    TrainOwner=STRING,
    Canceled=BOOLEAN,
    Operator=STRING,
    TypeOfTraffic=ArrayType(struct(Code=STRING, Text=STRING)),
    Deviation=ArrayType(struct(Code=STRING, Description=STRING)),
)

# Schema of a planned event. Nested fields are variants because they can be arrays, single objects or strings.
PLANNED_RECORD_SCHEMA = struct(
    ActivityId=STRING,
    AdvertisedTrainIdent=STRING,
    AdvertisedTimeAtLocation=STRING,
    LocationSignature=STRING,
    FromLocation=VariantType(),
    ToLocation=VariantType(),
    InformationOwner=STRING,
    TrainOwner=STRING,
    Canceled=BOOLEAN,
    Operator=STRING,
    TypeOfTraffic=VariantType(),
    Deviation=VariantType(),
)

TIME_ONLY_RECORD_SCHEMA = struct(AdvertisedTimeAtLocation=STRING)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def parse_response_records(body: Column, record_schema: StructType) -> Column:
    """Return the records in a response body's first result, or null if the body cannot be parsed."""
    return F.array_compact(parse_response_items(body, record_schema))


def parse_response_items(body: Column, record_schema: StructType) -> Column:
    """Parse a response body like `parse_response_records`, but keep non-object items as nulls.

    The body is first parsed with the declared schema. Only if that fails is it parsed again as a
    variant, which is slower but sets a malformed field to null without affecting the other fields.
    """
    # Both parsers stop after the first JSON value, so wrap the body and add a sentinel to detect trailing content.
    wrapped_json = F.concat(F.lit('{"bodies":['), body, F.lit('],"complete":true}'))
    envelope_schema = struct(
        RESPONSE=struct(
            RESULT=ArrayType(struct(TrainAnnouncement=ArrayType(record_schema)))
        )
    )
    wrapper_schema = struct(
        bodies=ArrayType(envelope_schema), complete=BOOLEAN, flaw=STRING
    )

    def extract_from_struct(parsed: Column) -> Column:
        is_valid = (
            parsed["flaw"].isNull()
            & parsed["complete"]
            & (F.size(parsed["bodies"]) == 1)
        )
        return F.when(
            is_valid,
            F.get(F.get(parsed["bodies"], 0)["RESPONSE"]["RESULT"], 0)[
                "TrainAnnouncement"
            ],
        )

    def extract_from_variant(parsed: Column) -> Column:
        is_single_body = F.try_variant_get(parsed, "$.bodies[1]", "variant").isNull()
        items = F.try_variant_get(
            parsed, "$.bodies[0].RESPONSE.RESULT[0].TrainAnnouncement", "variant"
        )
        return F.when(
            F.try_variant_get(parsed, "$.complete", "boolean") & is_single_body,
            items.try_cast(ArrayType(record_schema)),
        )

    return F.coalesce(
        _evaluate_once(
            F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
            extract_from_struct,
        ),
        _evaluate_once(F.try_parse_json(wrapped_json), extract_from_variant),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is not recomputed for each reference."""
    return F.get(F.transform(F.array(value), func), 0)
