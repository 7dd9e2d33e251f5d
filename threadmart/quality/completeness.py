"""Estimate the share of the site's posts in the warehouse. Page size is limited, so posts in busy communities get missed.

The archive and bronze were collected independently, so a smaller overlap implies that both missed
more posts. This module uses the capture-recapture estimator from Chapman, "Some Properties of the
Hypergeometric Distribution with Applications to Zoological Sample Censuses" (1951).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models.archive import get_latest_posts
from threadmart.models.silver import current_posts
from threadmart.sources.inputs import read_post_archive, read_posts_raw


def _created_during(df: DataFrame, timestamp_col: str) -> Column:
    """Return whether ``created_ts`` lies between the minimum and maximum ``timestamp_col`` of ``df``."""
    min_ts, max_ts = (
        df.agg(agg_func(timestamp_col)).scalar() for agg_func in (F.min, F.max)
    )
    return F.col("created_ts").between(min_ts, max_ts)


def estimate_completeness(
    silver_df: DataFrame, archive_df: DataFrame, in_period: Column
) -> DataFrame:
    """Count each table's posts matching ``in_period`` and estimate the total created, per community.

    Both tables must have one row per post. Silver takes precedence if the community or creation time conflicts.
    With no overlap the estimate is null, as is the share, unless silver has no posts, in which case the share is zero.
    """

    def prepare_join_side(posts_df: DataFrame, alias: str) -> DataFrame:
        non_null_df = posts_df.filter(F.col("post_id").isNotNull())
        return non_null_df.select(
            "post_id", F.struct("community", "created_ts").alias(alias)
        )

    joined_df = prepare_join_side(silver_df, "silver").join(
        prepare_join_side(archive_df, "archive"), "post_id", "full"
    )
    resolved_df = joined_df.withColumns(
        {
            name: F.coalesce(f"silver.{name}", f"archive.{name}")
            for name in ("community", "created_ts")
        }
    )
    counts_df = (
        resolved_df.filter(in_period & F.col("community").isNotNull())
        .groupBy("community")
        .agg(
            F.count("silver").alias("in_silver"),
            F.count("archive").alias("in_archive"),
            F.count_if(
                F.col("silver").isNotNull() & F.col("archive").isNotNull()
            ).alias("in_both"),
        )
    )
    in_silver = F.col("in_silver")
    in_archive = F.col("in_archive")
    in_both = F.col("in_both")
    estimated_posts = F.when(
        in_both > 0, (in_silver + 1.0) * (in_archive + 1.0) / (in_both + 1.0) - 1
    )
    capture_rate = F.when(in_silver == 0, 0.0).otherwise(in_silver / estimated_posts)
    return counts_df.withColumns(
        {"estimated_posts": estimated_posts, "caught_share": capture_rate}
    )


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each community's posts in silver, over the period covered by both bronze and the archive."""
    bronze_df = read_posts_raw(spark, data_dir)
    archive_df = read_post_archive(spark, data_dir)
    in_shared_period = _created_during(bronze_df, "ingested_at") & _created_during(
        archive_df, "created_ts"
    )
    return estimate_completeness(
        current_posts(spark, data_dir), get_latest_posts(archive_df), in_shared_period
    )
