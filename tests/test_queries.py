"""Tests that each deterministic query matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from viewtally.queries.catalog import all_queries
from viewtally.queries.statements import has_statement

QUERIES = all_queries()
SQL_BACKED_QUERIES = [name for name in QUERIES if has_statement(name)]

# Queries with special handling for hot keys.
SPLITTING_QUERIES = [
    "approx_similar_audiences",
    "co_viewed_videos",
    "expire_metrics",
    "like_bursts",
    "like_rings",
    "metrics_store_job",
    "next_video_transitions",
    "peak_concurrent_views",
    "reaction_attribution",
    "serve_current_requests",
    "store_hit_rate",
    "trending_over_time",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Return a comparison future per selected query. Queries run concurrently as planning dominates on small inputs."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_BACKED_QUERIES)
def test_matches_sql_on_edge_cases(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_matches_sql_with_hot_key_splitting(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_metrics",
        "validate_events",
        "co_viewed_videos",
        "like_rings",
        "view_spikes",
    ],
)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), name, medium_dir)
