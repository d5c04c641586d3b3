"""Parse hourly responses from the announcement service into typed announcements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.envelope import REPORTED_RECORD_SCHEMA, parse_response_records
from railtally.functions.times import LOCAL_ZONE, utc_to_local, parse_utc
from railtally.operators.conform import cast_to_schema

FETCH_WINDOW_KEY = ["fetched_at", "ingest_date", "window_hour"]


def _succeeded() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _in_window(advertised_time: Column, zone: str) -> Column:
    """Check whether a timestamp is in the requested local hour. Both occurrences of a repeated DST hour match."""
    local_time = utc_to_local(advertised_time, zone)
    return (local_time.cast("date") == F.col("ingest_date")) & (
        F.hour(local_time) == F.col("window_hour")
    )


def _explode_announcements(responses: DataFrame, records: Column) -> DataFrame:
    return cast_to_schema(
        responses.filter(_succeeded()).select(*FETCH_WINDOW_KEY, F.inline(records)),
        schemas.EVENT,
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses into one typed announcement per record, keeping the fetch window key."""
    return _explode_announcements(
        responses, parse_response_records(F.col("body"), REPORTED_RECORD_SCHEMA)
    )


def check_responses(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Replace `body` with parsed `records` and `verdicts`, which flags records advertised in the fetch window."""
    decoded = responses.withColumn(
        "records",
        F.when(
            _succeeded(), parse_response_records(F.col("body"), REPORTED_RECORD_SCHEMA)
        ),
    )
    advertised_times = F.transform(
        "records", lambda record: parse_utc(record["AdvertisedTimeAtLocation"])
    )
    return decoded.withColumn(
        "verdicts", F.transform(advertised_times, lambda ts: _in_window(ts, zone))
    ).drop("body")


def extract_in_window_announcements(checked_responses: DataFrame) -> DataFrame:
    """Extract the announcements advertised within their fetch window from the output of `check_responses`."""
    return _explode_announcements(
        checked_responses,
        F.filter("records", lambda _, index: F.col("verdicts")[index]),
    )


def audit_windows(checked_responses: DataFrame) -> DataFrame:
    """Summarize `check_responses` per fetch window: failed and unparseable responses, in- and out-of-window records."""

    def sum_array_sizes(flags: Column) -> Column:
        return F.sum(F.coalesce(F.array_size(flags), F.lit(0)))

    return checked_responses.groupBy(FETCH_WINDOW_KEY).agg(
        F.count("*").alias("responses"),
        F.count_if(~_succeeded()).alias("failed_responses"),
        F.count_if(_succeeded() & F.col("verdicts").isNull()).alias(
            "unreadable_responses"
        ),
        sum_array_sizes(F.col("verdicts")).alias("total_records"),
        sum_array_sizes(F.filter("verdicts", lambda in_window: in_window)).alias(
            "in_window"
        ),
        sum_array_sizes(F.filter("verdicts", lambda in_window: ~in_window)).alias(
            "outside_window"
        ),
        sum_array_sizes(
            F.filter("verdicts", lambda in_window: in_window.isNull())
        ).alias("without_time"),
    )
