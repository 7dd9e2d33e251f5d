"""Exact quantiles computed from value counts, to avoid collecting a group's values in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.functions.times import floor_div
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.storage.scratch import materialize


def cumulative_distribution(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the count (``rows``), cumulative count (``running_rows``) and ``total_rows`` per key and value."""
    counts = materialize(df.groupBy(key_col, value_col).agg(F.count("*").alias("rows")))
    return OrderedGroups.of(counts, key_col).annotate(
        OrderedWindowSpec([value_col], sums=["rows"])
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at the 1-based ``position`` in ascending order."""
    return F.min(F.when(F.col("running_rows") >= position, F.col(value_col)))


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the smallest value with at least ``percent`` of rows at or below it."""
    return value_at(value_col, floor_div(F.col("total_rows") * percent + 99, 100))


def median(value_col: str) -> Column:
    """Aggregate a ``cumulative_distribution`` to its median, averaging the two middle values for an even count."""
    upper_median = value_at(value_col, floor_div(F.col("total_rows"), 2) + 1)
    return (
        nearest_rank(value_col, 50).cast("double") + upper_median.cast("double")
    ) / 2
