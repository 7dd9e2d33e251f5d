"""Top-N selection and deduplication by key.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so a map task
emits at most N rows per key, regardless of its input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``places`` rows per key by ``order_by``, ranked from 1. Null keys form their own group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= places)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key. Assumes that rows with the same key are identical."""
    return first_per_key(df, keys, keys)
