"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ordermill.schemas import SNAPSHOT_TABLES
from ordermill.sources.snapshot import snapshot_path


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(data))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the snapshot's tables as views."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            path = Path(snapshot_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result. Floats are compared with a relative tolerance."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    actual_rows = to_multiset(actual.select(exact_columns))
    expected_rows = to_multiset(expected.select(exact_columns))
    extra_rows = list(actual_rows - expected_rows)
    missing_rows = list(expected_rows - actual_rows)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows {extra_rows[:3]}, lacking rows {missing_rows[:3]}"
    for name in float_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )
