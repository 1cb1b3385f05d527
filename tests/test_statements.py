"""Check that every query with a reference SQL statement exactly matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.catalog import QUERIES
from matchlake.operators.skew import MAX_GROUP_ROWS_CONF
from matchlake.statements import list_statements, statement
from tests.comparison import assert_same_rows, run_duckdb

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statements()]

QUERIES_WITH_SPLIT_GROUPS = [
    "int_matches_with_odds",
    "fct_team_form",
    "standings_by_date",
    "team_streaks",
    "pre_match_form",
    "match_state_history",
    "price_history",
    "sportsbook_comparison",
]


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since each uses only one core on tables this small."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    expected = run_duckdb(statement(name), folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SPLIT_GROUPS)
def test_query_matches_reference_sql_with_skewed_groups(
    spark, awkward_folder, configure, name
):
    configure(MAX_GROUP_ROWS_CONF, 5)
    assert_same_rows(
        QUERIES[name](spark, awkward_folder),
        run_duckdb(statement(name), awkward_folder),
    )
