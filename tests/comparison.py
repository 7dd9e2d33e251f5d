"""Helpers for comparing Spark results with expected rows or a query's reference SQL."""

import io
import json
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from fractions import Fraction

import duckdb
from pyspark.sql import DataFrame

from threadmart.statements import statement

INPUT_TABLES = (
    "posts_raw",
    "listing_responses",
    "batch_lines",
    "post_archive",
    "watchlist",
)


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with matching types and a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, map(_plain, row))) for row in result.fetchall()]


def _normalize_row(row: dict, columns: Sequence[str]) -> tuple:
    """Convert a row to a tuple, normalizing JSON columns to ignore formatting and compare numbers by exact value."""

    def normalize_column(name: str):
        is_json = name in ("params", "raw_response") and row[name] is not None
        return (
            repr(json.loads(row[name], parse_float=Fraction)) if is_json else row[name]
        )

    return tuple(map(normalize_column, columns))


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    columns = [column for column in df.columns if column not in ignored_columns]
    expected = run_sql(data_dir, statement(query_name))
    assert all(list(row) == columns for row in expected[:1])
    actual = [_normalize_row(row, columns) for row in collect_dicts(df)]
    assert_same_rows(actual, [_normalize_row(row, columns) for row in expected])


def get_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the input columns of all hash-partitioned exchanges in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hash", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
