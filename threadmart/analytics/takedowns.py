"""Metrics for posts removed by moderators or deleted by authors, which the fact table still counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import (
    DELETED_TEXT,
    REMOVED_TEXT,
    TAKEN_DOWN_TEXTS,
    VISIT_ORDER,
    filter_with_post_id,
)
from threadmart.sources.inputs import read_post_archive


def summarize_takedowns(visits: DataFrame) -> DataFrame:
    """Aggregate takedowns per community and creation month.

    A post is classified as removed or deleted by the first visit that shows a takedown. It also
    counts as restored if its latest visit has a non-null ``selftext`` that is not a takedown marker.
    """
    is_taken_down = F.col("selftext").isin(*TAKEN_DOWN_TEXTS)
    visits_by_post = filter_with_post_id(visits).groupBy("post_id")
    posts = visits_by_post.agg(
        F.max(
            F.struct(
                *VISIT_ORDER, "community", "created_ts", is_taken_down.alias("is_gone")
            )
        ).alias("latest"),
        F.min(F.when(is_taken_down, F.struct(*VISIT_ORDER, "selftext"))).alias("gone"),
    )
    month = times.year_month(times.utc_day("latest.created_ts"))
    hours_to_detection = times.micros_between(
        "latest.created_ts", "gone.ingested_at"
    ) / times.to_micros(timedelta(hours=1))
    return (
        posts.filter(F.col("latest.created_ts").isNotNull())
        .groupBy(
            F.lower("latest.community").alias("community"), month.alias("year_month")
        )
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("gone.selftext") == REMOVED_TEXT).alias("removed"),
            F.count_if(F.col("gone.selftext") == DELETED_TEXT).alias("deleted"),
            F.count_if(F.col("gone").isNotNull() & ~F.col("latest.is_gone")).alias(
                "restored"
            ),
            (F.count("gone") / F.count("*")).alias("takedown_share"),
            F.avg(hours_to_detection).alias("avg_hours_until_noticed"),
        )
    )


def community_takedown_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return takedown counts by type, takedown rate and mean time to detection per community and creation month."""
    return summarize_takedowns(read_post_archive(spark, data_dir))
