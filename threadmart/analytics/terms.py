"""Trending terms and keywords in post titles. Each term is counted at most once per post."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.functions.text import terms
from threadmart.models.archive import archived_posts, filter_with_created_time
from threadmart.operators.joins import lookup_join
from threadmart.operators.ranking import top_n_per_key
from threadmart.storage.scratch import materialize


def _count_posts_per_term(posts: DataFrame, group_col: Column | str) -> DataFrame:
    post_terms = posts.select(
        group_col, F.explode(F.array_distinct(terms("title"))).alias("term")
    )
    return post_terms.groupBy(*post_terms.columns).agg(F.count("*").alias("posts"))


def find_rising_terms(posts: DataFrame, places: int) -> DataFrame:
    """Return each week's top ``places`` terms by week-over-week increase in post count."""
    weekly_counts = _count_posts_per_term(
        filter_with_created_time(posts),
        times.week_start(times.utc_day("created_ts")).alias("week_start"),
    )
    previous_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rising_terms = (
        weekly_counts.withColumn(
            "previous_posts",
            F.coalesce(F.sum("posts").over(previous_week_window), F.lit(0)),
        )
        .withColumn("rise", F.col("posts") - F.col("previous_posts"))
        .filter(F.col("rise") > 0)
    )
    ranked = top_n_per_key(
        rising_terms, ["week_start"], [F.desc("rise"), "term"], places
    )
    return ranked.select(
        "week_start", "place", "term", "posts", "previous_posts", "rise"
    )


def trending_title_terms(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return each week's title terms with the largest week-over-week increase in post count."""
    return find_rising_terms(archived_posts(spark, data_dir), places)


def extract_keywords(posts: DataFrame, places: int) -> DataFrame:
    """Return each community's top ``places`` terms by TF-IDF, excluding terms used in every community (zero IDF)."""
    term_counts = materialize(_count_posts_per_term(posts, "community"))
    community_count = term_counts.agg(F.count_distinct("community")).scalar()
    term_idf = (
        term_counts.groupBy("term")
        .agg(F.count("*").alias("communities_using"))
        .withColumn("rarity", F.log(community_count / F.col("communities_using")))
        .filter(F.col("rarity") > 0)
    )
    tf_idf = lookup_join(term_counts, term_idf, ["term"]).withColumn(
        "weight", F.col("posts") * F.col("rarity")
    )
    # Round so that floating-point error does not break ties.
    ranked = top_n_per_key(
        tf_idf, ["community"], [F.round("weight", 6).desc(), "term"], places
    )
    return ranked.select(
        "community", "place", "term", "posts", "communities_using", "weight"
    )


def community_keywords(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each community's most distinctive title terms, using TF-IDF with communities as the documents."""
    return extract_keywords(archived_posts(spark, data_dir), places)
