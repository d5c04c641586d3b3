"""Transform timetable records into curated planned trips."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.errors import EmptyResultError
from railtally.functions.measures import divide_or_zero
from railtally.functions.text import ARRIVALS, DEPARTURES
from railtally.operators import planned, snapshots
from railtally.runtime import cached
from railtally.sources.store import Store

log = logging.getLogger(__name__)


class CurationResult(NamedTuple):
    trips: int
    duplicates_removed: int
    trips_filtered: int
    distance_share: float


def curate_records(
    records: DataFrame, register: DataFrame, store: Store, traffic_field: str = "Text"
) -> CurationResult:
    """Overwrite the planned trips for each input snapshot and publish the most recent stored snapshot as the latest."""
    stops = planned.dedup_stops(planned.normalize_stops(records, traffic_field))
    is_valid = planned.is_plausible().eqNullSafe(True)
    with cached(planned.build_planned_trips(stops, register)) as trips:
        stats = trips.agg(
            F.count_if(is_valid),
            F.sum("duplicates"),
            F.count_if(~is_valid),
            divide_or_zero(
                F.count_if(is_valid & F.col("distance_km").isNotNull()),
                F.count_if(is_valid),
            ),
        )
        result = CurationResult(*stats.first())
        if not result.trips:
            raise EmptyResultError("No planned trip could be built from the timetable.")
        store.planned_trips.replace(trips.filter(is_valid))
    latest_snapshot = max(store.planned_trips.folders())
    store.planned_trips.read([latest_snapshot]).write.parquet(
        store.latest_planned_path, "overwrite"
    )
    log.info(
        "Planned %d trips: %d duplicates removed, %d trips filtered, distance share %.3f",
        *result
    )
    return result


def curate_documents(
    documents: DataFrame, register: DataFrame, store: Store, target: date | None = None
) -> CurationResult:
    """Curate all snapshots in `documents`, or only the snapshot selected for the `target` date."""
    if target:
        documents = snapshots.for_target(documents, documents, target)
    return curate_records(snapshots.planned_records(documents), register, store)


def read_landed_records(store: Store, target: date | None = None) -> DataFrame:
    """Read the records of all landed snapshots, or only of the snapshot selected for the `target` date."""
    if target is None:
        return store.snapshots.read()
    if all(store.snapshots.holds(target, source) for source in (ARRIVALS, DEPARTURES)):
        return store.snapshots.read([target])
    log.warning(
        "The timetable of %s is incomplete; the snapshots saved last stand in for what it lacks",
        target,
    )
    return snapshots.for_target(
        store.snapshots.read(), store.snapshot_saves.read(), target
    )
