"""Reports on the daily fact table and its dimensions. Rows without a date or community are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models import gold
from threadmart.models.silver import current_posts
from threadmart.models.watchlist import get_community_topics
from threadmart.operators.joins import lookup_join
from threadmart.operators.ranking import top_n_per_key
from threadmart.sources.inputs import read_watchlist
from threadmart.storage.scratch import materialize

UNKNOWN_TOPIC = "unknown"
TRENDING_TOP_N = 10
TOP_POSTS = 3


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def calendar_trend(fact: DataFrame) -> DataFrame:
    """Fill missing dates with zero posts and compute trends.

    Each row is exploded over the days until its community's next row, avoiding a date-community cross join.
    """
    daily_counts = fact.filter(gold.has_fact_key()).select(
        "date_day", "community", "posts_count"
    )
    next_active_day = F.lead("date_day").over(
        Window.partitionBy("community").orderBy("date_day")
    )
    date_ranges = daily_counts.withColumn(
        "until",
        F.coalesce(
            F.date_sub(next_active_day, 1), daily_counts.agg(F.max("date_day")).scalar()
        ),
    )
    filled = date_ranges.select(
        "*", F.explode(times.date_range(F.col("date_day"), F.col("until"))).alias("day")
    )
    posts_count = F.when(
        F.col("day") == F.col("date_day"), F.col("posts_count")
    ).otherwise(0)
    return gold.with_trends(
        filled.select(
            F.col("day").alias("date_day"),
            "community",
            posts_count.alias("posts_count"),
        )
    )


def fct_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post trends over consecutive calendar days, counting inactive days as zero posts."""
    return calendar_trend(
        materialize(
            gold.totals_from_bronze(spark, data_dir).select(
                *gold.FACT_KEY, "posts_count"
            )
        )
    )


def site_activity(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate the fact table across communities for every calendar day, with a running total of posts."""
    daily_totals = (
        fact.filter(gold.has_fact_key())
        .groupBy("date_day")
        .agg(
            F.count("*").alias("active_communities"),
            F.sum("posts_count").alias("posts"),
            F.sum("total_score").alias("total_score"),
            F.sum("total_comments").alias("total_comments"),
            F.max("posts_count").alias("top_posts"),
            F.min_by("community", F.struct(-F.col("posts_count"), "community")).alias(
                "top_community"
            ),
        )
    )
    metric_cols = ["active_communities", "posts", "total_score", "total_comments"]
    # An unpartitioned window is safe at any scale because the data has only one row per calendar day here.
    cumulative_window = Window.orderBy("date_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        dim_date.select("date_day")
        .join(daily_totals, "date_day", "left")
        .fillna(0, metric_cols)
        .select(
            "date_day",
            *metric_cols,
            "top_community",
            F.try_divide("top_posts", "posts").alias("top_share"),
            F.sum("posts").over(cumulative_window).alias("posts_to_date"),
        )
    )


def daily_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide activity and the most active community for every calendar day."""
    totals = materialize(gold.totals_from_bronze(spark, data_dir))
    return site_activity(totals, gold.calendar(totals))


def weekend_profile(
    fact: DataFrame, dim_date: DataFrame, dim_community: DataFrame
) -> DataFrame:
    """Aggregate weekend and weekday posts per community. Calendar days are counted without enumerating dates."""
    day_type_totals = (
        lookup_join(
            fact.filter(gold.has_fact_key()),
            dim_date.select("date_day", "is_weekend"),
            ["date_day"],
        )
        .groupBy("community", "is_weekend")
        .agg(F.count("*").alias("active_days"), F.sum("posts_count").alias("posts"))
    )
    weekend_days = times.count_weekend_days("first_seen_date", "last_seen_date")
    total_days = F.datediff("last_seen_date", "first_seen_date") + 1
    calendar_days = F.when(F.col("is_weekend"), weekend_days).otherwise(
        total_days - weekend_days
    )
    return day_type_totals.join(dim_community, "community").select(
        "community",
        "is_weekend",
        "active_days",
        calendar_days.alias("calendar_days"),
        "posts",
        (F.col("posts") / calendar_days).alias("posts_per_day"),
        (F.col("posts") / F.col("posts_total")).alias("share_of_posts"),
    )


def star_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community's weekend and weekday posts per calendar day over its active period."""
    totals = materialize(gold.totals_from_bronze(spark, data_dir))
    return weekend_profile(
        totals, gold.calendar(totals), gold.community_dimension(totals)
    )


def monthly_rollup(fact: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Roll up totals by month, topic and community. Topics missing from the watchlist default to 'unknown'."""
    monthly_totals = (
        fact.filter(gold.has_fact_key())
        .groupBy(times.year_month("date_day").alias("year_month"), "community")
        .agg(*[F.sum(name).alias(name) for name in gold.TOTAL_COLUMNS])
    )
    with_topic = monthly_totals.join(
        get_community_topics(watchlist), "community", "left"
    ).fillna({"topic": UNKNOWN_TOPIC})
    level = (
        F.when(F.grouping("year_month") == 1, "all")
        .when(F.grouping("topic") == 1, "month")
        .when(F.grouping("community") == 1, "topic")
        .otherwise("community")
    )
    rollup_totals = (
        with_topic.withColumn("member", F.col("community"))
        .rollup("year_month", "topic", "community")
        .agg(
            level.alias("level"),
            _sum_or_zero("posts_count").alias("posts"),
            _sum_or_zero("total_score").alias("total_score"),
            _sum_or_zero("total_comments").alias("total_comments"),
            F.count_distinct("member").alias("communities"),
        )
    )
    return rollup_totals.select("level", *rollup_totals.drop("level").columns)


def star_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity per community, with subtotals per topic and month and a grand total."""
    return monthly_rollup(
        gold.totals_from_bronze(spark, data_dir), read_watchlist(spark, data_dir)
    )


def weekly_growth(fact: DataFrame) -> DataFrame:
    """Compute post growth per community and ISO week. A week without posts has no row and counts as zero."""
    weekly_counts = materialize(
        fact.filter(gold.has_fact_key())
        .groupBy("community", times.week_start("date_day").alias("week_start"))
        .agg(F.sum("posts_count").alias("posts"))
    )
    previous_week_window = (
        Window.partitionBy("community")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly_counts.withColumn(
        "previous_posts",
        F.coalesce(F.sum("posts").over(previous_week_window), F.lit(0)),
    )
    site_totals = weekly_counts.groupBy("week_start").agg(
        F.sum("posts").alias("site_posts")
    )
    return lookup_join(with_previous, site_totals, ["week_start"]).select(
        "community",
        times.iso_year("week_start").cast("long").alias("iso_year"),
        F.weekofyear("week_start").cast("long").alias("iso_week"),
        "week_start",
        "posts",
        "previous_posts",
        (F.try_divide("posts", "previous_posts") - 1).alias("growth"),
        (F.col("posts") / F.col("site_posts")).alias("share_of_week"),
    )


def star_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's posts per ISO week, with week-over-week growth and share of site-wide posts."""
    return weekly_growth(gold.totals_from_bronze(spark, data_dir))


def trending(fact: DataFrame, places: int) -> DataFrame:
    """Return each day's top ``places`` communities by how far their post count exceeds their 7-day average."""
    # Round so that floating-point error does not break ties.
    uplift = F.round("posts_vs_7d_avg", 6)
    above_average = fact.filter(gold.has_fact_key() & (uplift > 0))
    ranked = top_n_per_key(
        above_average,
        ["date_day"],
        [uplift.desc(), F.desc("posts_count"), "community"],
        places,
    )
    return ranked.select(
        "date_day",
        "place",
        "community",
        "posts_count",
        "posts_7d_avg",
        "posts_vs_7d_avg",
    )


def trending_communities(
    spark: SparkSession, data_dir: str, places: int = TRENDING_TOP_N
) -> DataFrame:
    """Return the communities furthest above their own 7-day average post count on each day."""
    return trending(gold.daily_fact(gold.totals_from_bronze(spark, data_dir)), places)


def top_posts(posts: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` posts per community and day by score, breaking ties by comment count, then ID."""
    scored = posts.dropna(subset=["post_id", "community", "created_ts", "score"])
    order_by = [F.desc("score"), F.desc_nulls_last("num_comments"), "post_id"]
    ranked = top_n_per_key(
        scored.withColumn("date_day", times.utc_day("created_ts")),
        gold.FACT_KEY,
        order_by,
        places,
    )
    return ranked.select(
        "community", "date_day", "place", "post_id", "title", "score", "num_comments"
    )


def top_posts_per_day(
    spark: SparkSession, data_dir: str, places: int = TOP_POSTS
) -> DataFrame:
    """Return the top posts per community and day, ranked by their latest score."""
    return top_posts(current_posts(spark, data_dir, ("post_id", "title")), places)
