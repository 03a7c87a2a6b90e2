"""Compare corpus queries that have a SQL equivalent against brute-force DuckDB results."""

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from wattlake.llm import queries
from wattlake.statements import render_statement

QUERIES_WITH_SQL = [
    queries.repeated_lines,
    queries.duplicate_embeddings,
    queries.best_matches,
    queries.similar_documents,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_data, query):
    folder = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(render_statement(query.__name__)))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, str(folder)), expected)
