"""Check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmmart.queries.catalog import get_all_queries
from filmmart.queries.definitions import list_sql_queries
from tests.support import assert_matches_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a future per selected comparison. They run concurrently, as each uses few cores."""

    def compare(name, data_dir):
        assert_matches_reference_sql(
            get_all_queries()[name](spark, data_dir), name, data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in selected_cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
