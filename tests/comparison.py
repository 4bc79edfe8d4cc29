"""Helpers to compare DataFrames with expected rows or DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-12."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_ordered_column(df: DataFrame, column: str, *order: str) -> list:
    """Collect the values of ``column``, sorted by the ``order`` columns."""
    return [row[column] for row in df.orderBy(*order).collect()]


def _sort_table(table: pa.Table) -> pa.Table:
    non_list_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        non_list_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_floating(actual.type):
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-12, atol=1e-12, equal_nan=False, err_msg=name
        )
    elif not actual.equals(expected):
        row = pc.index(pc.not_equal(actual, expected), True).as_py()
        raise AssertionError(
            f"{name} in row {row}: {actual[row]!r} is not {expected[row]!r}"
        )
