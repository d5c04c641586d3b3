"""Test importing an archive of standalone files written by pandas or dumped as JSON."""

import json
import os

import pandas as pd
import pytest

from railtally import schemas
from railtally.jobs import planned_trips
from railtally.sources.day_files import read_day_files
from tests.builders import DAY, at, day_file_name, stop, table, trip
from tests.support import assert_rows


def test_read_day_files_handles_nanosecond_timestamps_and_nan_filled_columns(
    spark, tmp_path
):
    record = {
        "AdvertisedTrainIdent": "1",
        "TripStartDate": DAY,
        "DepartureAdvertised": pd.Timestamp(at("08:00")).as_unit("ns"),
        "ArrivalActual": float("nan"),
        "DurationActualMinutes": 61.0,
        "Deviation_Description": "Works",
        "end_station_county": float("nan"),
    }
    pd.DataFrame([record]).to_parquet(tmp_path / day_file_name(20))
    expected = trip(
        "1",
        duration_actual_minutes=61,
        deviation_description="Works",
        file_name=day_file_name(20),
    )
    assert_rows(
        read_day_files(spark, str(tmp_path)).rows,
        table(schemas.FILED_TRIPS, [expected]),
    )


def write_activity_parquet(path, *activity_ids, **columns):
    path.parent.mkdir(exist_ok=True)
    pd.DataFrame(
        {"ActivityId": pd.array(activity_ids, "string"), **columns}
    ).to_parquet(path, row_group_size=1)
