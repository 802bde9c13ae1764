import pytest

from tallyworks.llm import queries, queries_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.benchmark_search_results: queries_sql.BENCHMARK_SEARCH_RESULTS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_indexed_search_matches_brute_force_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), medium_dir, SQL_BY_QUERY[query])
