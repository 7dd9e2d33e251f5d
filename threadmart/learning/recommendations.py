"""Recommend communities to authors based on co-occurrence with their home community.

Two communities co-occur when an author has one as their home and also posts in the other. This creates
one edge per membership, whereas pairing all of an author's communities would grow quadratically for
bots. If the home community has too few candidates, the largest communities are used as a fallback.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.analytics.authors import home_community
from threadmart.learning.split import TRAINING_END, is_training
from threadmart.models.archive import archived_posts, has_author
from threadmart.operators.joins import lookup_join, spread
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.operators.ranking import top_n_per_key
from threadmart.storage.scratch import materialize


def _rank_candidates(memberships: DataFrame, authors: DataFrame) -> DataFrame:
    """Return (home, rank, community) candidates. Rows with a null home rank all communities by author count."""
    non_home_memberships = lookup_join(memberships, authors, ["author"]).filter(
        F.col("community") != F.col("home")
    )
    symmetric_pairs = F.stack(F.lit(2), "home", "community", "community", "home").alias(
        "home", "community"
    )
    # Down-weight authors who post in many communities. Integer weights make the sum independent of row order.
    edges = non_home_memberships.select(
        symmetric_pairs, F.ceil(1_000_000 / F.col("communities")).alias("weight")
    )
    fallback_edges = memberships.select(
        F.lit(None).cast("string").alias("home"), "community", F.lit(1).alias("weight")
    )
    grouped_edges = edges.unionByName(fallback_edges).groupBy("home", "community")
    candidates = materialize(
        grouped_edges.agg((-F.sum("weight")).alias("distance"), F.lit(1).alias("entry"))
    )
    ranked = OrderedGroups.of(candidates, "home").annotate(
        OrderedWindowSpec(["distance", "community"], sums=["entry"])
    )
    return ranked.select("home", F.col("running_entry").alias("rank"), "community")


def recommend_communities(posts: DataFrame, places: int = 3) -> DataFrame:
    """Recommend the top ``places`` communities that each author has not posted in.

    An author in n communities excludes at most n candidates, so the top n + ``places`` of each ranking suffice.
    """
    authored_posts = posts.filter(has_author())
    memberships = materialize(
        authored_posts.groupBy("author", "community").agg(F.count("*").alias("posts"))
    )
    authors = materialize(
        memberships.groupBy("author").agg(
            home_community().alias("home"), F.count("*").alias("communities")
        )
    )
    author_homes = spread(authors).withColumn(
        "home", F.explode(F.array("home", F.lit(None)))
    )
    ranks = F.sequence(F.lit(1).cast("long"), F.col("communities") + places)
    lookup_keys = author_homes.select("author", "home", F.explode(ranks).alias("rank"))
    candidates = lookup_join(
        lookup_keys,
        _rank_candidates(memberships, authors),
        ["home", "rank"],
        match_nulls=True,
    )
    unseen = candidates.join(memberships, ["author", "community"], "anti")
    deduplicated = unseen.groupBy("author", "community").agg(
        F.min(F.struct(F.col("home").isNull(), "rank")).alias("preference")
    )
    return top_n_per_key(deduplicated, ["author"], ["preference"], places).select(
        "author", "place", "community"
    )


def community_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the top three new communities for each author, ranked using only posts before the cutoff."""
    return recommend_communities(
        archived_posts(spark, data_dir).filter(is_training(cutoff))
    )
