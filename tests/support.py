"""Helpers that build input tables and compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larderlab.schemas import INPUT_TABLES


def add_file(data_dir, table_name, rows):
    """Append dict rows to an input table as one Parquet file. Omitted columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        str(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections have the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert all(
            _values_equal(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
