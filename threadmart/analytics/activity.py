"""Community posting activity over time. Posts are pre-aggregated by day or hour to keep window inputs small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import archived_posts, filter_with_created_time


def count_daily_posts(posts_df: DataFrame) -> DataFrame:
    """Count posts per community and UTC day. Days without posts have no row."""
    grouped = filter_with_created_time(posts_df).groupBy(
        "community", times.utc_day("created_ts").alias("date_day")
    )
    return grouped.agg(F.count("*").alias("posts_count"))


def detect_spikes(
    posts_df: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_posts: int = 3,
) -> DataFrame:
    """Return days whose post count exceeds the trailing mean by more than `z_threshold` standard deviations.

    Days without posts add nothing to the baseline sums, so no gap filling is needed. The comparison uses integer
    values scaled by `baseline_days`, so rounding errors never flag a day that is exactly on the threshold.
    """
    community_window = Window.partitionBy("community").orderBy(F.unix_date("date_day"))
    baseline_window = community_window.rangeBetween(-baseline_days, -1)
    post_count = F.col("posts_count").cast("decimal(15, 0)")
    stats_df = count_daily_posts(posts_df).withColumns(
        {
            "age": F.datediff("date_day", F.min("date_day").over(community_window)),
            "total": F.coalesce(F.sum(post_count).over(baseline_window), F.lit(0)).cast(
                "decimal(16, 0)"
            ),
            "squares": F.coalesce(
                F.sum(post_count * post_count).over(baseline_window), F.lit(0)
            ).cast("decimal(30, 0)"),
        }
    )
    scaled_deviation = (post_count * baseline_days - F.col("total")).cast(
        "decimal(18, 0)"
    )
    scaled_variance = F.col("squares") * baseline_days - F.col("total") * F.col("total")
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    return stats_df.filter(
        (F.col("age") >= baseline_days) & (F.col("posts_count") >= min_posts) & is_spike
    ).select(
        "community",
        "date_day",
        "posts_count",
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        F.try_divide(scaled_deviation.cast("double"), F.sqrt(scaled_variance)).alias(
            "z_score"
        ),
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a community's post count is over three standard deviations above its prior 28-day mean."""
    return detect_spikes(archived_posts(spark, data_dir))


def find_streaks(posts_df: DataFrame) -> DataFrame:
    """Group consecutive active days using gaps and islands: day minus row number is constant within a streak."""
    community_window = Window.partitionBy("community").orderBy("date_day")
    streaks_df = (
        count_daily_posts(posts_df)
        .withColumn(
            "run", F.unix_date("date_day") - F.row_number().over(community_window)
        )
        .groupBy("community", "run")
        .agg(
            F.min("date_day").alias("start_day"),
            F.max("date_day").alias("end_day"),
            F.count("*").alias("streak_days"),
            F.sum("posts_count").alias("posts"),
        )
    )
    previous_end = F.lag("end_day").over(
        Window.partitionBy("community").orderBy("start_day")
    )
    return streaks_df.withColumn(
        "quiet_days_before", (F.datediff("start_day", previous_end) - 1).cast("long")
    ).drop("run")


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's streaks of consecutive active days and the number of inactive days before each."""
    return find_streaks(archived_posts(spark, data_dir))


def build_hourly_profile(posts_df: DataFrame) -> DataFrame:
    """Compute post count, mean score and share of community posts for each hour of the week that has posts."""
    grouped = filter_with_created_time(posts_df).groupBy(
        "community",
        F.dayofweek(times.utc_day("created_ts")).cast("long").alias("day_of_week"),
        times.utc_hour("created_ts").alias("hour_of_day"),
    )
    hourly_stats_df = grouped.agg(
        F.count("*").alias("posts"), F.avg("score").alias("avg_score")
    )
    return hourly_stats_df.withColumn(
        "share", F.col("posts") / F.sum("posts").over(Window.partitionBy("community"))
    )


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's post distribution and mean score by hour of the week."""
    return build_hourly_profile(archived_posts(spark, data_dir))
