"""Forecast next week's daily post counts per community using a linear trend with day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import archived_posts

EPSILON = 1e-6


def forecast_next_week(posts: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Fit on ``weeks`` full weeks starting at ``first_day`` and forecast the following week.

    Every weekday occurs once per week, so least squares has a closed form: a weekday's intercept is
    its mean, and the slope comes from regressing counts on the centred week number. Both are sums
    over posts, so days without posts contribute nothing and a single aggregation fits all communities.
    """
    if weeks < 2:
        raise ValueError("A trend needs at least two weeks")
    day_offset = F.datediff(times.utc_day("created_ts"), F.lit(first_day))
    bucketed_posts = posts.filter(day_offset.between(0, 7 * weeks + 6)).select(
        "community",
        times.floor_div(day_offset, 7).alias("week"),
        (day_offset % 7).alias("weekday"),
    )
    is_training = F.col("week") < weeks
    mean_week = (weeks - 1) / 2
    weekday_counts = [
        F.struct(
            F.count_if(is_training & (F.col("weekday") == weekday)).alias(
                "trained_posts"
            ),
            F.count_if(~is_training & (F.col("weekday") == weekday)).alias(
                "actual_posts"
            ),
        )
        for weekday in range(7)
    ]
    community_stats = bucketed_posts.groupBy("community").agg(
        F.sum(F.when(is_training, F.col("week") - mean_week)).alias("moment"),
        F.array(*weekday_counts).alias("weekdays"),
    )
    with_training_data = community_stats.filter(F.col("moment").isNotNull())
    weekday_stats = with_training_data.select(
        "community", "moment", F.posexplode("weekdays").alias("weekday", "day")
    )
    weekly_slope = F.col("moment") / (
        7 * sum((week - mean_week) ** 2 for week in range(weeks))
    )
    prediction = F.col("day.trained_posts") / weeks + weekly_slope * (weeks - mean_week)
    return weekday_stats.select(
        "community",
        F.date_add(F.lit(first_day), F.col("weekday") + 7 * weeks).alias("date_day"),
        F.when(prediction < EPSILON, 0.0).otherwise(prediction).alias("forecast"),
        "day.actual_posts",
    )


def daily_posts_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 10),
    weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual post counts per community for the seven days after the training period."""
    return forecast_next_week(archived_posts(spark, data_dir), first_day, weeks)
