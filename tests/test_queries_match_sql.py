"""Compare each exact query with the DuckDB reference SQL of the same name."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.discovery import discover_queries
from tests.compare import assert_tables_equal, run_sql

QUERIES = discover_queries()

# Approximate and model-based queries are tested in their own modules, against error bounds and synthetic ground truth.
APPROXIMATE_QUERIES = {
    "approx_column_cardinality",
    "approx_actor_rollup",
    "approx_frequent_people",
    "approx_duration_quantiles",
    "person_influence_rank",
    "actor_communities",
    "predict_rating",
    "predict_genre",
    "predict_country",
}


def get_reference_sql(query_name: str) -> str:
    module = importlib.import_module(
        QUERIES[query_name].__module__.replace(".queries", ".sql")
    )
    return getattr(module, query_name.upper())


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, dir_fixture): pool.submit(
                run_query, name, request.getfixturevalue(dir_fixture)
            )
            for name, dir_fixture in ((case["name"], case["folder"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(folder))
    assert_tables_equal(results[name, folder].result(), expected)
