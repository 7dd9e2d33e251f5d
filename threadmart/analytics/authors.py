"""Author analytics: the author dimension, cohort retention, audience overlap and concentration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import (
    archived_posts,
    filter_with_created_time,
    has_author,
)
from threadmart.operators.overlap import find_overlapping_sets
from threadmart.storage.warehouse import Warehouse


def home_community() -> Column:
    """Return an aggregate expression for the ``community`` with the most ``posts``, breaking ties by name."""
    return F.min_by("community", F.struct(-F.col("posts"), "community"))


def build_author_dimension(posts: DataFrame) -> DataFrame:
    """Build one row per author, aggregating by community first to determine the home community."""
    author_community_stats = (
        posts.filter(has_author())
        .groupBy("author", "community")
        .agg(
            F.count("*").alias("posts"),
            F.min("created_ts").alias("first"),
            F.max("created_ts").alias("last"),
            F.sum("score").alias("score"),
            F.sum(F.col("num_comments").cast("double")).alias("comments"),
            F.count("num_comments").alias("posts_with_comments"),
        )
    )
    return author_community_stats.groupBy("author").agg(
        F.sum("posts").alias("posts_total"),
        F.count("*").alias("communities"),
        times.utc_day(F.min("first")).alias("first_seen_date"),
        times.utc_day(F.max("last")).alias("last_seen_date"),
        F.sum("score").alias("total_score"),
        F.try_divide(F.sum("comments"), F.sum("posts_with_comments")).alias(
            "avg_comments"
        ),
        home_community().alias("home_community"),
    )


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the author dimension: active period, totals and home community."""
    dim_table = Warehouse.temporary(spark).table("gold/dim_author")
    dim_table.replace(build_author_dimension(archived_posts(spark, data_dir)))
    return dim_table.read()


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute monthly author retention per community and cohort.

    Both windows have at most one row per month in each partition, so the date range bounds partition size.
    """
    month = times.month_start(times.utc_day("created_ts"))
    active_months = (
        filter_with_created_time(posts)
        .filter(has_author())
        .select("community", "author", month.alias("month"))
        .distinct()
    )
    with_cohort = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("community", "author"))
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_counts = with_cohort.groupBy(
        "community",
        times.year_month("cohort").alias("cohort_month"),
        months_since.cast("long").alias("months_since"),
    ).agg(F.count("*").alias("active_authors"))
    cohort_size = F.first("active_authors").over(
        Window.partitionBy("community", "cohort_month").orderBy("months_since")
    )
    return cohort_counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_authors") / cohort_size}
    )


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention, with cohorts defined by the month of an author's first post in a community."""
    return compute_cohort_retention(archived_posts(spark, data_dir))


def compute_audience_overlap(posts: DataFrame, least_shared: int) -> DataFrame:
    """Return community pairs with their author counts, shared author count and Jaccard index."""
    audiences = posts.filter(has_author()).select(
        F.col("community").alias("owner"), F.col("author").alias("member")
    )
    return find_overlapping_sets(audiences, least_shared).select(
        F.col("a").alias("community_a"),
        F.col("b").alias("community_b"),
        F.col("size_a").alias("authors_a"),
        F.col("size_b").alias("authors_b"),
        F.col("shared").alias("shared_authors"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def community_author_overlap(
    spark: SparkSession, data_dir: str, least_shared: int = 4
) -> DataFrame:
    """Return community pairs that have at least ``least_shared`` authors in common."""
    return compute_audience_overlap(archived_posts(spark, data_dir), least_shared)


def compute_author_concentration(posts: DataFrame) -> DataFrame:
    """Measure how evenly each community's posts are distributed across its authors.

    ``effective_authors`` is the inverse Herfindahl index (one over the sum of squared post shares):
    the number of equally active authors that would give the same concentration.
    """
    author_counts = (
        posts.filter(has_author())
        .groupBy("community", "author")
        .agg(F.count("*").alias("written"))
    )
    post_count = F.col("written")
    return author_counts.groupBy("community").agg(
        F.sum(post_count).alias("posts"),
        F.count("*").alias("authors"),
        F.count_if(post_count == 1).alias("one_time_authors"),
        F.min_by("author", F.struct(-post_count, "author")).alias("top_author"),
        (F.max(post_count) / F.sum(post_count)).alias("top_author_share"),
        (F.sum(post_count) ** 2 / F.sum(post_count**2)).alias("effective_authors"),
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concentration metrics that show whether a few accounts dominate a community's activity."""
    return compute_author_concentration(archived_posts(spark, data_dir))
