"""Crosspost cascades and the community influence graph. A crosspost links to another post's permalink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models.archive import archived_posts
from threadmart.operators.graphs import find_roots, page_rank
from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import materialize


def _select_post_urls(posts: DataFrame) -> DataFrame:
    return materialize(posts.select("post_id", "community", "permalink", "url"))


def _find_crossposts(post_urls: DataFrame) -> DataFrame:
    """Return crossposts with their ``parent``: the post with the lowest ID whose permalink matches their URL."""
    min_post = F.min(F.struct("post_id", "community"))
    parents = post_urls.groupBy(F.col("permalink").alias("url")).agg(
        min_post.alias("parent")
    )
    return lookup_join(post_urls.filter(F.col("url").isNotNull()), parents, ["url"])


def build_cascades(posts: DataFrame) -> DataFrame:
    """Return each crosspost with its root post, depth and cascade size."""
    post_urls = _select_post_urls(posts)
    with_roots = find_roots(
        _find_crossposts(post_urls)
        .select("post_id", "parent.post_id")
        .toDF("node", "parent")
    )
    roots = (
        with_roots.groupBy("root")
        .agg((F.count("*") + 1).alias("cascade_size"))
        .join(
            post_urls.select(
                F.col("post_id").alias("root"),
                F.col("community").alias("root_community"),
            ),
            "root",
        )
    )
    return lookup_join(with_roots, roots, ["root"], "left").select(
        F.col("node").alias("post_id"),
        F.col("parent").alias("parent_post_id"),
        F.col("root").alias("root_post_id"),
        "root_community",
        "depth",
        "cascade_size",
    )


def crosspost_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crosspost with its root post, which is null if the parent chain contains a cycle."""
    return build_cascades(archived_posts(spark, data_dir))


def influence(posts: DataFrame) -> DataFrame:
    """Compute each community's inbound and outbound crosspost counts and PageRank, excluding self-loops."""
    post_urls = _select_post_urls(posts)
    edges = materialize(
        _find_crossposts(post_urls)
        .groupBy(
            F.col("community").alias("source"),
            F.col("parent.community").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
        .filter(F.col("source") != F.col("target"))
    )
    ranked = page_rank(
        post_urls.select(F.col("community").alias("node")).distinct(), edges
    )
    for endpoint_col, count_col in (
        ("target", "crossposts_in"),
        ("source", "crossposts_out"),
    ):
        ranked = ranked.join(
            edges.groupBy(F.col(endpoint_col).alias("node")).agg(
                F.sum("weight").alias(count_col)
            ),
            "node",
            "left",
        )
    return ranked.fillna(0).select(
        F.col("node").alias("community"),
        "crossposts_in",
        "crossposts_out",
        F.col("rank").alias("influence"),
    )


def community_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's PageRank, treating a crosspost as an edge to the parent post's community."""
    return influence(archived_posts(spark, data_dir))
