"""Test data builders for a fictional railway with stations Aa, Bb and Öc."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.runtime import create_local_dataframe

DAY = date(2026, 10, 20)
NEXT_DAY = DAY + timedelta(days=1)
AS_OF = DAY + timedelta(days=2)
TOMORROW = DAY + timedelta(days=3)

_id_counter = count(1)


def at(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def table(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(SparkSession.active(), rows, schema)


def write_file(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def corrupt_last_row_group(path: Path) -> None:
    """Corrupt the first page header of a Parquet file's last row group, leaving the footer intact."""
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    offset = metadata.row_group(metadata.num_row_groups - 1).column(0).data_page_offset
    content[offset : offset + 12] = b"\xff" * 12
    path.write_bytes(content)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to `data_dir` and return its path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", schemas.INPUT_TABLES[name], rows)
    return str(data_dir)


def station(
    row_no: int,
    code: str | None,
    name: str | None,
    point: str | None,
    county: str | None = "North",
) -> dict:
    geometry = {"wgs84": point} if point else None
    return dict(
        zip(schemas.STATION_REGISTER.names, (row_no, code, name, county, geometry))
    )


STATIONS = [
    station(1, "Aa", "Alpha", "POINT (18 59)"),
    station(2, "Bb", "Beta", "POINT (18 60)"),
]


def station_register() -> DataFrame:
    return table(schemas.STATION_REGISTER, STATIONS)


def event(
    activity_type: str | None,
    time_of_day: str,
    late_by: float | None = 0,
    day: date = DAY,
    **columns,
) -> dict:
    """Build an announcement (train 1 by default) delayed by `late_by` seconds. None means no actual time."""
    advertised = at(time_of_day, day)
    return {
        "activity_id": f"id{next(_id_counter):06}",
        "activity_type": activity_type,
        "advertised_train_ident": columns.pop("train", "1"),
        "advertised_time_at_location": advertised,
        "time_at_location_with_seconds": (
            None if late_by is None else advertised + timedelta(seconds=late_by)
        ),
        "ingest_date": day,
        **columns,
    }


def departure(time_of_day: str = "08:00", late_by: float | None = 0, **columns) -> dict:
    return event(
        "Avgang", time_of_day, late_by, **{"location_signature": "Aa", **columns}
    )


def arrival(time_of_day: str = "09:00", late_by: float | None = 0, **columns) -> dict:
    return event(
        "Ankomst", time_of_day, late_by, **{"location_signature": "Bb", **columns}
    )


def journey(train: str, late_by: float | None = 0, **columns) -> list[dict]:
    return [
        departure(train=train, **columns),
        arrival(late_by=late_by, train=train, **columns),
    ]


def trip(train: str, day: date = DAY, **columns) -> dict:
    key = {"advertised_train_ident": train, "trip_start_date": day}
    return {**key, "departure_advertised": at("08:00", day), **columns}


def day_file_name(day_of_month: int) -> str:
    return f"trips_combined_202610{day_of_month:02}.parquet"


def prediction(
    train: str | None, probability: float, run_id: str = "20261019_0900", **columns
) -> dict:
    return {
        "run_id": run_id,
        "advertised_train_ident": train,
        "start_planned": at("08:00"),
        "predicted_delay": int(probability > 0.5),
        "delay_probability": probability,
        **columns,
    }


def response_body(*records: object) -> str:
    return json.dumps(
        {"RESPONSE": {"RESULT": [{"TrainAnnouncement": records}]}}, ensure_ascii=False
    )


def stop(
    time_of_day: str, signature: str | None = "Aa", day: date = DAY, **fields
) -> dict:
    """Build a JSON record for a stop of train 1."""
    return {
        "ActivityId": f"id{next(_id_counter):06}",
        "AdvertisedTrainIdent": "1",
        "AdvertisedTimeAtLocation": at(time_of_day, day).isoformat(
            timespec="milliseconds"
        )
        + "Z",
        "LocationSignature": signature,
        **fields,
    }


def feed_record(
    activity_type: str, time_of_day: str = "08:00", day: date = DAY, **fields
) -> dict:
    """Build a JSON record for an on-time event."""
    record = stop(time_of_day, day=day, ActivityType=activity_type, **fields)
    return {"TimeAtLocationWithSeconds": record["AdvertisedTimeAtLocation"], **record}


def feed_response(
    body: str | None,
    fetch_day: int = 21,
    day: date = DAY,
    status: int | None = 200,
    hour: int = 10,
) -> dict:
    values = (
        next(_id_counter),
        datetime(2026, 10, fetch_day, 7),
        day,
        hour,
        status,
        body,
    )
    return dict(zip(schemas.FEED_RESPONSES.names, values))


def planned_document(source: str, *records: dict, day: date = DAY, **columns) -> dict:
    values = (
        next(_id_counter),
        day,
        source,
        at("07:00", day - timedelta(days=1)),
        response_body(*records),
    )
    return {**dict(zip(schemas.PLANNED_DOCUMENTS.names, values)), **columns}


def write_nightly_inputs(data_dir: Path, plan_for: date = TOMORROW) -> str:
    """Write the inputs for the `AS_OF` nightly run: one reported trip, one planned trip and two day files."""
    events = [
        feed_record("Avgang"),
        feed_record("Ankomst", "09:00"),
        feed_record("Passage"),
    ]
    return write_inputs(
        data_dir,
        # The only response for the second day is a fake error page.
        feed_responses=[
            feed_response(response_body(*events), 22),
            feed_response("<html></html>", 22, NEXT_DAY),
        ],
        planned_documents=[
            planned_document(
                "departures",
                stop("08:00", day=plan_for),
                stop("23:00", day=plan_for),
                day=plan_for,
            ),
            planned_document("arrivals", stop("09:00", "Bb", plan_for), day=plan_for),
        ],
        daily_trips=[
            trip("superseded", file_name=day_file_name(20)),
            trip("older", file_name=day_file_name(19)),
        ],
        station_info=STATIONS,
    )
