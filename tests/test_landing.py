from datetime import date

import pytest

from railtally import schemas
from railtally.jobs import planned_trips
from railtally.operators import deliveries
from railtally.sources.tables import read_table
from tests.builders import (
    DAY,
    arrival,
    at,
    departure,
    stop,
    table,
)
from tests.support import assert_rows


def make_feed_responses_df(*responses):
    return table(schemas.FEED_RESPONSES, responses)


def stored_ids(store):
    return sorted(row.activity_id for row in store.raw_days.read().collect())


def test_event_counts_as_changed_when_its_distinct_versions_differ():
    unchanged = departure(activity_id="same", late_by=None)
    changed = departure(activity_id="twice")
    initial_df = table(
        schemas.ANNOUNCEMENTS, [unchanged, changed, departure(activity_id="gone")]
    )
    refetch_rows = [
        unchanged,
        {**unchanged, "operator": "ignored"},
        changed,
        {**changed, "canceled": True},
        arrival(),
        arrival(),
    ]
    refetch_df = table(
        schemas.DELIVERIES, [{**row, "fetched_at": at("23:00")} for row in refetch_rows]
    )
    assert_rows(
        deliveries.count_refetch_changes(initial_df, refetch_df),
        [(DAY, at("23:00"), None, 2, 1, 1, 1)],
    )
