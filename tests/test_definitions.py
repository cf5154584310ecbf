"""Check each built-in query against its SQL definition on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.awkward import EdgeCaseMarket
from tests.builders import append_table_file
from tests.comparison import assert_matches_definition
from tickloom.__main__ import find_table_queries
from tickloom.sources.tables import SCHEMAS

QUERIES = find_table_queries()
SQL_DEFINITION_NAMES = {
    path.name.removesuffix(".sql")
    for path in (files("tickloom.plans") / "sql").iterdir()
}


@pytest.fixture(scope="module")
def markets(spark, samples, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_table_file(edge_case_dir, name, getattr(EdgeCaseMarket(seed=1), name)())
        append_table_file(empty_dir, name, [])
    return {"usual": samples / "sf0.001", "awkward": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, markets):
    """Yield a future per selected case. Cases run concurrently as each leaves most cores idle."""

    def check_query(name: str, market: str) -> None:
        result = QUERIES[name](spark, str(markets[market]))
        if name in SQL_DEFINITION_NAMES:
            assert_matches_definition(result, name, markets[market])
        else:
            rows = result.toArrow()
            assert market != "empty" or len(rows) == 0

    selected_items = [
        item for item in request.session.items if item.function is test_query
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["market"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, market):
    outcomes[name, market].result()
