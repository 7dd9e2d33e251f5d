"""Gold layer: date dimension, community dimension and daily fact table.

All three derive from ``daily_totals``, which is additive and much smaller than silver. Every
window is partitioned by community with one row per day, so the date range bounds its size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.silver import current_posts

FACT_KEY = ("date_day", "community")
TOTAL_COLUMNS = ("posts_count", "total_score", "total_comments")
SUM_COLUMNS = (
    "posts_count",
    "score_sum",
    "comments_sum",
    "posts_with_score",
    "posts_with_comments",
)
MEASURE_COLUMNS = (*TOTAL_COLUMNS, "avg_score", "avg_comments")
TREND_COLUMNS = ("posts_dod_change", "posts_7d_avg", "posts_vs_7d_avg")
FACT_COLUMNS = (*FACT_KEY, *MEASURE_COLUMNS, *TREND_COLUMNS)

TREND_WINDOW_ROWS = 7


def daily_totals(posts: DataFrame) -> DataFrame:
    """Aggregate counts and sums by UTC creation date and community, including groups with null keys."""
    return posts.groupBy(
        times.utc_day("created_ts").alias("date_day"), "community"
    ).agg(
        F.count("*").alias("posts_count"),
        F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"),
        # Averages use double sums to avoid overflow when rolling up many days.
        F.sum(F.col("score").cast("double")).alias("score_sum"),
        F.sum(F.col("num_comments").cast("double")).alias("comments_sum"),
        F.count("score").alias("posts_with_score"),
        F.count("num_comments").alias("posts_with_comments"),
    )


def signed_sums(changes: DataFrame, sign: str = "sign") -> DataFrame:
    """Aggregate inserted (``sign`` 1) and deleted (-1) posts into deltas per day and community.

    The sums use decimals so that a delete exactly cancels the matching insert.
    """
    day = times.utc_day("created_ts").alias("date_day")
    return net_sums(
        changes.select(day, "*").selectExpr(
            *FACT_KEY,
            f"{sign} AS posts_count",
            f"{sign} * CAST(coalesce(score, 0) AS decimal(38, 0)) AS score_sum",
            f"{sign} * CAST(coalesce(num_comments, 0) AS decimal(38, 0)) AS comments_sum",
            f"nvl2(score, {sign}, 0) AS posts_with_score",
            f"nvl2(num_comments, {sign}, 0) AS posts_with_comments",
        )
    )


def net_sums(sums: DataFrame) -> DataFrame:
    """Sum the ``signed_sums`` deltas by day and community, dropping groups where all of them net to zero."""
    aggregated = sums.groupBy(*FACT_KEY).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in SUM_COLUMNS]
    )
    return aggregated.filter(" OR ".join(f"{name} != 0" for name in SUM_COLUMNS))


def totals_from_net_sums(sums: DataFrame) -> DataFrame:
    """Derive ``daily_totals`` rows from the ``net_sums`` of all changes."""
    return sums.selectExpr(
        *FACT_KEY,
        "posts_count",
        "if(posts_with_score > 0, bigint(score_sum), NULL) AS total_score",
        "if(posts_with_comments > 0, bigint(comments_sum), NULL) AS total_comments",
        "double(score_sum) AS score_sum",
        "double(comments_sum) AS comments_sum",
        "posts_with_score",
        "posts_with_comments",
    )


def totals_from_signed_sums(sums: DataFrame) -> DataFrame:
    """Derive ``daily_totals`` rows from the ``signed_sums`` of all changes."""
    return totals_from_net_sums(net_sums(sums))


def totals_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals directly from bronze in ``data_dir``, for reports that need no stored table."""
    return daily_totals(current_posts(spark, data_dir))


def has_fact_key() -> Column:
    """Return a predicate that is true when both the day and the community are non-null."""
    return F.col("date_day").isNotNull() & F.col("community").isNotNull()


def calendar(totals: DataFrame) -> DataFrame:
    """Build the date dimension over the date range of ``totals``, including days without posts."""
    bounds = totals.agg(
        F.min("date_day").alias("first"), F.max("date_day").alias("last")
    )
    day = F.col("date_day")
    return bounds.select(
        F.explode(times.date_range(F.col("first"), F.col("last"))).alias("date_day")
    ).select(
        day,
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
        F.dayofmonth(day).cast("long").alias("day"),
        F.dayofweek(day).cast("long").alias("day_of_week"),
        times.day_name(day).alias("day_name"),
        F.weekofyear(day).cast("long").alias("iso_week"),
        times.iso_year(day).cast("long").alias("iso_year"),
        times.year_month(day).alias("year_month"),
        times.is_weekend(day).alias("is_weekend"),
    )


def community_dimension(totals: DataFrame) -> DataFrame:
    """Return one row per community with its first and last post dates, post count and averages."""
    return totals.groupBy("community").agg(
        F.min("date_day").alias("first_seen_date"),
        F.max("date_day").alias("last_seen_date"),
        F.sum("posts_count").alias("posts_total"),
        F.try_divide(F.sum("score_sum"), F.sum("posts_with_score")).alias(
            "avg_score_all_time"
        ),
        F.try_divide(F.sum("comments_sum"), F.sum("posts_with_comments")).alias(
            "avg_comments_all_time"
        ),
    )


def compute_daily_measures(totals: DataFrame) -> DataFrame:
    """Compute the fact table's single-day measures. An average is null if no post has a value."""
    return totals.withColumns(
        {
            "avg_score": F.try_divide("score_sum", "posts_with_score"),
            "avg_comments": F.try_divide("comments_sum", "posts_with_comments"),
        }
    ).select(*FACT_KEY, *MEASURE_COLUMNS)


def with_trends(daily_measures: DataFrame) -> DataFrame:
    """Compare each post count with the community's previous row and seven-row moving average.

    The windows are row-based, so missing dates are skipped rather than counted as zero.
    """
    window = Window.partitionBy("community").orderBy(F.asc_nulls_first("date_day"))
    posts_count = F.col("posts_count")
    return daily_measures.withColumns(
        {
            "posts_dod_change": posts_count - F.lag(posts_count).over(window),
            "posts_7d_avg": F.avg(posts_count).over(
                window.rowsBetween(1 - TREND_WINDOW_ROWS, Window.currentRow)
            ),
        }
    ).withColumn("posts_vs_7d_avg", posts_count - F.col("posts_7d_avg"))


def daily_fact(totals: DataFrame) -> DataFrame:
    """Build the daily fact table: measures and trends for each community and day with posts."""
    return with_trends(compute_daily_measures(totals))
