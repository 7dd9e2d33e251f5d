"""Join and scan helpers that maintain parallelism on skewed input."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_SPLITS_PER_CORE = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits skewed
    partitions of ``df``. Splitting requires that the join has its own shuffle on both sides and that
    no downstream operator relies on its partitioning, which fails if an adjacent aggregation or window
    uses the same key. A null-safe comparison hashes differently from the plain columns, so this
    join always meets both conditions.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. Only the join keys may have the same names on both sides.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(
            reduce(and_, (F.col(key).isNotNull() for key in keys))
        )
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan if too few or skewed input splits would leave most cores idle.

    Splits are based on compressed size, and JSON compression ratios are so high and uneven that one
    split can hold most of the parsing work. This evens out with several splits per core, so large
    inputs are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < num_splits < TARGET_SPLITS_PER_CORE * num_cores:
        return df
    if num_splits <= num_cores // 2 or _largest_split_share(df) > 1.5 / num_cores:
        return df.repartition(num_cores)
    return df


def _largest_split_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest split. This is cheap because no payload column is read."""
    row_counts = [
        split["count"] for split in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts) if row_counts else 0.0
