"""Generic data quality checks. Each returns its failures, so an empty result means the check passed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.sources.inputs import read_post_archive, read_posts_raw, read_watchlist


def null_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in ``columns``, with its ``column_name`` and the source row's ``id_columns``."""
    failing_df = df.filter(reduce(or_, (F.col(name).isNull() for name in columns)))
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    )
    return failing_df.select(F.explode(null_columns).alias("column_name"), *id_columns)


def find_duplicate_combinations(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their count in ``n_rows``, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("n_rows"), *extra_aggs)
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of ``column``, ignoring nulls."""
    return find_duplicate_combinations(df.filter(F.col(column).isNotNull()), [column])


def find_orphan_keys(
    child_df: DataFrame,
    child_key: Column | str,
    parent_df: DataFrame,
    parent_key: Column | str,
) -> DataFrame:
    """Return each non-null ``child_value`` missing from the parent table, with its count in ``n_rows``."""
    counts_df = (
        child_df.select(child_key)
        .toDF("child_value")
        .groupBy("child_value")
        .agg(F.count("*").alias("n_rows"))
    )
    parent_keys_df = parent_df.select(parent_key).toDF("child_value").distinct()
    return lookup_join(
        counts_df.filter(F.col("child_value").isNotNull()),
        parent_keys_df,
        ["child_value"],
        "anti",
    )


def dq_not_null_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "post_id",
        "community",
        "ingested_at",
        "created_ts",
        "score",
        "num_comments",
    ),
) -> DataFrame:
    """Find nulls in the archive columns required for a backfill."""
    return null_values(
        read_post_archive(spark, data_dir),
        columns,
        ["snapshot_id", "community", "post_id"],
    )


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the candidate key of each raw table."""
    table_keys = [
        ("posts_raw", read_posts_raw(spark, data_dir), "run_id"),
        ("post_archive", read_post_archive(spark, data_dir), "post_id"),
        ("watchlist", read_watchlist(spark, data_dir), "community"),
    ]
    failure_dfs = [
        find_duplicate_values(df, column).select(
            F.lit(table), F.lit(column), column, "n_rows"
        )
        for table, df, column in table_keys
    ]
    return reduce(DataFrame.union, failure_dfs).toDF(
        "table_name", "column_name", "key_value", "n_rows"
    )


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique (post_id, ingested_at) pairs. One snapshot indicates a duplicate; several indicate a conflict."""
    snapshot_count = F.count_distinct("snapshot_id").alias("n_snapshots")
    return find_duplicate_combinations(
        read_post_archive(spark, data_dir), ["post_id", "ingested_at"], snapshot_count
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities missing from the watchlist and crosspost parents missing from the archive."""
    archive_df = read_post_archive(spark, data_dir)
    watchlist_df = read_watchlist(spark, data_dir)
    join_key = F.lower("community")
    orphans_by_relation = {
        "bronze_community": find_orphan_keys(
            read_posts_raw(spark, data_dir), join_key, watchlist_df, join_key
        ),
        "archive_community": find_orphan_keys(
            archive_df, join_key, watchlist_df, join_key
        ),
        "crosspost_parent": find_orphan_keys(
            archive_df.filter(F.col("url").startswith("/")),
            "url",
            archive_df,
            "permalink",
        ),
    }
    failure_dfs = [
        df.select(F.lit(relation).alias("relation"), "*")
        for relation, df in orphans_by_relation.items()
    ]
    return reduce(DataFrame.unionByName, failure_dfs)
