"""Helpers for comparing DataFrames with expected rows and reference SQL queries."""

import math

import duckdb

from tarmac.plain_sql import build_query
from tarmac.sources.archive import RAW_SCHEMAS


def collect_rows(df, *columns):
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match in any order, with a float tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_approx_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, archive, package, query_name):
    """Assert that ``df`` matches the SQL ``query_name`` in ``package`` and return the row count."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{archive}/{table}.parquet'"
            )
        expected = connection.sql(build_query(package, query_name))
        assert df.columns == expected.columns
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def final_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _approx_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-9)
    return one == other


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(rows, key=sort_key)
