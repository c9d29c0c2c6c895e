"""Helpers for comparing Spark results with expected rows and with the SQL definitions."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.sql_definitions import load_sql_definition
from tests.building import INPUT_SCHEMAS


def run_sql(statement, data_dir):
    """Run a DuckDB statement over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def run_sql_definition(name, data_dir):
    """Run a SQL definition and return a pandas DataFrame, for tests that compute results by hand."""
    return run_sql(load_sql_definition(name), data_dir).to_pandas()


def rows_of(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def column_values(result, column):
    """Return the values of one column in a deterministic order."""
    return [value for (value,) in rows_of(result.select(column))]


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual, statement, data_dir):
    """Assert that an Arrow table has the same columns, types and rows as the SQL result."""
    expected = run_sql(statement, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert_same_rows(actual, expected)


def _normalize_schema(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _row_sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (0, value) if isinstance(value, int | float) else (1, str(value))
        for value in floats_last
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
