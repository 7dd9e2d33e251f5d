"""Normalize the manually maintained watchlist, which may have duplicates and inconsistent casing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_communities(watchlist: DataFrame) -> DataFrame:
    """Return the distinct lowercase community names with at least one active entry."""
    return (
        watchlist.filter("is_active")
        .select(F.lower("community").alias("community"))
        .distinct()
    )


def get_community_topics(watchlist: DataFrame) -> DataFrame:
    """Return one (community, topic) row per community, taking the minimum topic if entries conflict."""
    return watchlist.groupBy(F.lower("community").alias("community")).agg(
        F.min("topic").alias("topic")
    )
