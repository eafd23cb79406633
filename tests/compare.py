"""Helpers that compare query results with each other and with DuckDB."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each input table in ``data_dir`` as a view."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert_array_equal(actual.is_null(), expected.is_null(), err_msg=f"nulls in {name}")
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert_array_equal(actual.drop_null(), expected.drop_null(), err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])
