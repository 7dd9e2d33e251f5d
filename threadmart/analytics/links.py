"""Link analytics: host rankings, link spread and groups of authors who post the same links."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.functions.text import web_host, web_link
from threadmart.models.archive import (
    archived_posts,
    filter_with_created_time,
    has_author,
)
from threadmart.operators.graphs import connected_components
from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import materialize


def link_posts(posts: DataFrame) -> DataFrame:
    """Return posts that link to a web URL, with the normalized URL as ``link``."""
    return (
        posts.filter(~F.col("is_self"))
        .withColumn("link", web_link("url"))
        .filter(F.col("link").isNotNull())
    )


def rank_hosts(posts: DataFrame) -> DataFrame:
    """Rank hosts by post count within each month.

    Ranking distinct post counts keeps the window small: n posts yield at most about sqrt(2n) distinct counts.
    """
    month = times.year_month(times.utc_day("created_ts")).alias("year_month")
    with_host = (
        filter_with_created_time(posts)
        .filter(~F.col("is_self"))
        .withColumn("host", web_host("url"))
        .filter(F.col("host").isNotNull())
    )
    host_stats = materialize(
        with_host.groupBy(month, "host").agg(
            F.count("*").alias("posts"),
            F.count_distinct("community").alias("communities"),
            F.avg("score").alias("avg_score"),
        )
    )
    higher_ranked_count = F.sum("count").over(
        Window.partitionBy("year_month").orderBy(F.desc("posts"))
    ) - F.col("count")
    ranks = (
        host_stats.groupBy("year_month", "posts")
        .count()
        .select("year_month", "posts", (higher_ranked_count + 1).alias("place"))
    )
    return lookup_join(host_stats, ranks, ["year_month", "posts"])


def link_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of linked external hosts. Ties share a rank."""
    return rank_hosts(archived_posts(spark, data_dir))


def compute_link_spread(posts: DataFrame) -> DataFrame:
    """Return one row per reposted link with its first post, community count and reposts within 24 hours."""
    post_links = materialize(
        link_posts(filter_with_created_time(posts)).select(
            "link", "created_ts", "post_id", "community"
        )
    )
    first_posts = (
        post_links.groupBy("link")
        .agg(
            F.count("*").alias("posts"),
            F.min(F.struct("created_ts", "post_id", "community")).alias("first"),
        )
        .filter(F.col("posts") > 1)
    )
    is_within_24h = F.col("created_ts") <= times.add_interval(
        "first.created_ts", timedelta(hours=24)
    )
    return (
        lookup_join(post_links, first_posts, ["link"])
        .groupBy("link", "posts", "first")
        .agg(
            F.count_distinct("community").alias("communities"),
            F.max("created_ts").alias("last_posted_at"),
            (F.count_if(is_within_24h) - 1).alias("reposts_in_24h"),
        )
        .select(
            "link",
            "posts",
            "communities",
            F.col("first.post_id").alias("first_post_id"),
            F.col("first.community").alias("first_community"),
            F.col("first.created_ts").alias("first_posted_at"),
            "last_posted_at",
            "reposts_in_24h",
        )
    )


def link_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin, reach and repost speed of each link posted more than once."""
    return compute_link_spread(archived_posts(spark, data_dir))


def find_link_sharing_groups(posts: DataFrame) -> DataFrame:
    """Find connected components of authors who posted the same links.

    Connecting a link's authors to the one whose name sorts first needs only one edge per author and link.
    """
    author_links = materialize(
        link_posts(posts).filter(has_author()).select("author", "link").distinct()
    )
    hubs = author_links.groupBy("link").agg(F.min("author").alias("b"))
    components = connected_components(
        lookup_join(author_links, hubs, ["link"]).select(
            F.col("author").alias("a"), "b"
        )
    )
    # Add 1 because connected_components omits the node used as the component ID.
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    authors = (
        author_links.groupBy("author")
        .agg(F.count("*").alias("links"))
        .join(components.withColumnRenamed("node", "author"), "author", "left")
        .withColumn("group_id", F.coalesce("component", "author"))
    )
    return lookup_join(authors, group_sizes, ["group_id"], "left").select(
        "author",
        "group_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "links",
    )


def link_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors connected directly or transitively by shared links, a sign of coordinated promotion."""
    return find_link_sharing_groups(archived_posts(spark, data_dir))
