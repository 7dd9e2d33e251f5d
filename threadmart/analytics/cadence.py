"""Posting cadence per author. Helps identify bots, which the fact table counts like any other account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import (
    archived_posts,
    filter_with_created_time,
    has_author,
)
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.storage.scratch import materialize

QUICK_SWITCH_THRESHOLD = timedelta(minutes=10)


def compute_posting_cadence(posts: DataFrame) -> DataFrame:
    """Compute cadence metrics for authors with at least three timestamped posts, as two gaps are needed.

    ``burstiness`` is -1 for periodic posting, 0 for random posting and near 1 for bursts (Goh and
    Barabási, "Burstiness and Memory in Complex Systems", 2008). ``quick_hops`` counts posts made within
    ten minutes of the author's previous post and in a different community. ``active_hours`` counts the
    distinct UTC hours of the day with a post, so 24 indicates round-the-clock activity.
    """
    authored_posts = materialize(
        filter_with_created_time(posts)
        .filter(has_author())
        .select("author", "created_ts", "post_id", "community")
    )
    lag_spec = OrderedWindowSpec(
        ["created_ts", "post_id"], previous=["created_ts", "community"]
    )
    with_previous = OrderedGroups.of(authored_posts, "author").annotate(lag_spec)
    gap_micros = times.micros_between("previous_created_ts", "created_ts")
    is_quick_switch = (gap_micros <= times.to_micros(QUICK_SWITCH_THRESHOLD)) & (
        F.col("community") != F.col("previous_community")
    )
    hour_bit = F.pow(2, times.utc_hour("created_ts")).cast("long")
    gap_mean = F.avg(gap_micros)
    gap_stddev = F.stddev_pop(gap_micros)
    author_stats = with_previous.groupBy("author").agg(
        F.count("*").alias("posts"),
        (gap_mean / times.to_micros(timedelta(hours=1))).alias("avg_gap_hours"),
        F.try_divide(gap_stddev - gap_mean, gap_stddev + gap_mean).alias("burstiness"),
        F.count_if(is_quick_switch).alias("quick_hops"),
        F.bit_count(F.bit_or(hour_bit)).cast("long").alias("active_hours"),
    )
    return author_stats.filter(F.col("posts") >= 3)


def author_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's posting regularity, frequency and active hours as indicators of automation."""
    return compute_posting_cadence(archived_posts(spark, data_dir))
