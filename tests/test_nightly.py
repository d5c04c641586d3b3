from datetime import date

from railtally import schemas
from railtally.jobs import nightly
from railtally.plans import trips
from tests.builders import AS_OF, DAY, write_nightly_inputs, stop, table, trip
from tests.support import assert_rows


def get_statuses_and_row_counts(results):
    return [(result.status, result.rows_written) for result in results]


def test_nightly_run_succeeds_if_any_day_succeeds_and_overwrites_that_day(
    spark, tmp_path
):
    results = trips.nightly_run(spark, write_nightly_inputs(tmp_path)).collect()
    assert [(result.step_name, result.as_of) for result in results] == [
        (step, AS_OF) for step in nightly.STEPS
    ]
    assert get_statuses_and_row_counts(results) == [
        ("ok", 2),
        ("ok", 2),
        ("ok", 1),
        ("ok", 1),
        ("ok", 2),
    ]


def test_failed_step_aborts_downstream_steps(store, tmp_path):
    results = nightly.run_nightly(
        write_nightly_inputs(tmp_path, plan_for=DAY), store, AS_OF, nightly.STEPS[1:]
    )
    assert get_statuses_and_row_counts(results) == [
        ("skipped", None),
        ("failed", 0),
        *[("not_run", None)] * 3,
    ]
    assert nightly.is_aborted(results)


def test_incremental_run_merges_only_its_own_ingest_dates(store, tmp_path):
    old_date = date(2026, 1, 1)
    store.history.overwrite(table(schemas.TRIPS, [trip("stored", old_date)]))
    daily_trips = [
        trip("new", ingest_date=DAY),
        trip("not tonight's", old_date, ingest_date=old_date),
    ]
    store.daily_trips.replace(table(schemas.DAILY_TRIPS, daily_trips))
    assert get_statuses_and_row_counts(
        nightly.run_nightly(str(tmp_path), store, AS_OF, ["combine"], incremental=True)
    )[-1] == ("ok", 1)
    assert_rows(
        store.history.read().select("advertised_train_ident"), [("stored",), ("new",)]
    )
