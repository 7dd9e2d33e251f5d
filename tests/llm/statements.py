"""Comparing the columns that SQL can state with their statement."""

import duckdb
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, collect_tuples
from threadmart.statements import statement


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement(name))
        assert_same_rows(collect_tuples(result, *expected.columns), expected.fetchall())
