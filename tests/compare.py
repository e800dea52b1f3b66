"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topicweave.plans.definitions import with_message_views
from topicweave.sources.tables import SCHEMAS


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def query_row_counts(query: str, data_dir: str) -> Counter:
    """Run a query with the decoded message views available and return its rows as a multiset."""
    return collect_row_counts(run_duckdb_query(with_message_views(query), data_dir))


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Collect a DataFrame or Arrow table into a multiset of row tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's column names, types and rows."""
    actual = df.toArrow()
    expected = run_duckdb_query(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_row_counts(actual), collect_row_counts(expected))


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that two multisets are equal, reporting only a sample of the mismatched rows."""
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not extra and not missing
    ), f"unexpected: {extra!r:.600}; missing: {missing!r:.600}"
