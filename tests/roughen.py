"""Create a heavily fuzzed copy of a directory of tables. All injected data is synthetic and only for testing."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from railtally import schemas
from tests.builders import write_inputs

EDGE_CASE_STRINGS = [
    "",
    " ",
    "UNKNOWN",
    " Zölc\t",
    "zö lc",
    'a,"b"',
    ",x",
    "line\nbreak",
    "Å",
    "Ａ",
    "🚆",
]

# Constraints for each table: its unique key, if any, and its other non-null columns.
UNIQUE_KEYS = {
    "feed_responses": ["response_id"],
    "planned_documents": ["document_id"],
    "station_info": ["row_no"],
    "trip_history": schemas.TRIP_KEY,
    "daily_trips": [*schemas.TRIP_KEY, "file_name"],
    "planned_trips": schemas.PLANNED_TRIP_KEY,
}
NON_NULL_COLUMNS = {
    "announcements": "activity_id ingest_date",
    "announcement_refetches": "activity_id ingest_date fetched_at",
    "feed_responses": "fetched_at ingest_date window_hour",
    "planned_documents": "modified_at snapshot_date source",
    "planned_trips": "any_canceled duration_minutes end_planned end_station is_weekday start_hour start_month "
    "start_planned start_station start_weekday stops_count trip_date",
    "past_predictions": "delay_probability predicted_delay run_id start_planned",
}


def _fuzz_row(
    row: dict,
    all_rows: list[dict],
    rng: random.Random,
    key_columns=(),
    non_null_columns=(),
) -> dict:
    """Randomly replace values with nulls, edge cases or another row's values, which also duplicates IDs and timestamps."""
    row = dict(row)
    for column in [column for column in row if column not in key_columns]:
        random_value = rng.random()
        if random_value < 0.05:
            row[column] = rng.choice(all_rows[:4]).get(column)
        elif column in non_null_columns:
            continue
        elif random_value < 0.1:
            row[column] = None
        elif random_value < 0.15 and isinstance(row[column], str):
            row[column] = rng.choice(EDGE_CASE_STRINGS)
        elif random_value < 0.15 and hasattr(row[column], "hour"):
            row[column] += timedelta(
                seconds=rng.choice([0.3, 30, 359.5, 6 * 3600, -86400])
            )
    return row


def _fuzz_body(body: str | None, rng: random.Random) -> str | None:
    try:
        response = json.loads(body)
        records = response["RESPONSE"]["RESULT"][0]["TrainAnnouncement"]
    except (TypeError, ValueError, LookupError):
        return body
    records[:] = [_fuzz_row(record, records, rng) for record in records + records[::5]]
    return json.dumps(response)


def fuzz_input_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> str:
    """Write fuzzed copies of the input tables in `source_dir` to `target_dir`, preserving their constraints."""
    rng, tables = random.Random(seed), {}
    for name in schemas.INPUT_TABLES:
        rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        if name not in UNIQUE_KEYS:
            rows += rows[::3] + rows[:1] * (len(rows) // 2)
        rows = [
            {**row, "body": _fuzz_body(row["body"], rng)} if "body" in row else row
            for row in rows
        ]
        tables[name] = [
            _fuzz_row(
                row,
                rows,
                rng,
                UNIQUE_KEYS.get(name, ()),
                NON_NULL_COLUMNS.get(name, "").split(),
            )
            for row in rows
        ]
    return write_inputs(target_dir, **tables)
