"""Check each query against its reference SQL, where it has one."""

from pathlib import Path

import pytest

from kpimart.queries import all_queries, expected_sql, streams
from tests.compare import assert_matches_sql, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    sql = expected_sql(QUERIES_WITH_SQL[name])
    assert run_sql(
        sql, odd_dir
    ).fetchall(), "the odd rows must give every query something to find"
    assert_matches_sql(QUERIES_WITH_SQL[name](spark, odd_dir), sql, odd_dir)


def test_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_leaderboard(spark, str(tmp_path))


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
