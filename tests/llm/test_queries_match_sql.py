"""Test corpus queries that have an exact expected result against their reference SQL."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tokenmeter.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.near_duplicate_groups, "documents", sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_vectors, "embeddings", sql.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicate groups", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir('sf0.001')}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_dir("sf0.001")), expected)
