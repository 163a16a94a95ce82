"""Compare query results, ignoring row order but counting duplicates."""

import math
from datetime import UTC, datetime

import duckdb

from doorstep.queries.sql import load_statement
from doorstep.sources.tables import SCHEMAS


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(name, data_dir):
    return run_statement(load_statement(name), data_dir)


def run_statement(statement, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    Expected rows may be tuples or dicts. Extra dict keys are ignored.
    """
    columns = df.columns
    actual, expected = (
        sorted((_normalise_row(row, columns) for row in rows), key=_order)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"{columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _normalise_row(row, columns):
    values = [row[name] for name in columns] if isinstance(row, dict) else row
    return tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in values)


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.8g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
