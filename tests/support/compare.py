"""Compare Spark results with DuckDB results or expected rows, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyard.queries.statements import expand_includes, load_statement
from tallyard.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within float tolerance."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else sorted(data, key=_row_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_equal = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert is_equal, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on the tables in ``data_dir`` and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table_name)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Expand any included library statements, run the SQL in DuckDB and return its rows."""
    return run_duckdb_query(expand_includes(sql), data_dir)[1]


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the named DuckDB statement."""
    expected_dtypes, expected_rows = run_duckdb_query(load_statement(name), data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so rounding error cannot reorder rows."""
    exact_keys = [(0, "") if v is None or isinstance(v, float) else (1, v) for v in row]
    float_keys = [
        (0, 0.0) if not isinstance(v, float) else (1, v) if v == v else (2, 0.0)
        for v in row
    ]
    return exact_keys, float_keys


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
