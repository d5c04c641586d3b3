"""Check every query that has an exact result against its reference SQL definition."""

import pytest

from railtally.plans.catalog import all_queries, load_sql_definition
from tests.roughen import fuzz_input_tables
from tests.support import assert_matches_sql, running

QUERIES_WITH_SQL = [name for name in all_queries() if load_sql_definition(name)]


@pytest.fixture(scope="module", params=["supplied", "roughened"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "supplied":
        return str(data_root / "sf0.01")
    return fuzz_input_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("roughened")
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with running(
        spark, [name for name in QUERIES_WITH_SQL if name in selected], data_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(name, results, data_dir):
    result = results[name].result()
    assert result.rows
    assert_matches_sql(result, load_sql_definition(name), data_dir)
