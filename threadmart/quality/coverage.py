"""Ingestion coverage metrics: gaps between pages, late-arriving posts, and fetches with no new posts."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.silver import REQUIRED_COLUMNS, OBSERVATION_KEY
from threadmart.models.staging import ID_ONLY, stage
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.operators.quantiles import cumulative_distribution, nearest_rank
from threadmart.operators.ranking import first_per_key
from threadmart.quality.freshness import MAX_AGE
from threadmart.sources.inputs import read_posts_raw
from threadmart.storage.scratch import materialize


def _stage_non_null(bronze_df: DataFrame, *columns: str) -> DataFrame:
    return stage(bronze_df, ID_ONLY).filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns))
    )


def _get_first_observations(staged_df: DataFrame) -> DataFrame:
    return first_per_key(staged_df, ["post_id"], ["ingested_at", *OBSERVATION_KEY])


def compute_page_overlaps(bronze_df: DataFrame) -> DataFrame:
    """Return one row per page, with the number of posts it shares with the community's previous page."""
    # Rows with the same run_id are duplicates of one page, so collect_set is bounded by the page size.
    pages_df = materialize(
        _stage_non_null(bronze_df, "post_id", "community", "ingested_at")
        .groupBy("run_id", "community", "ingested_at")
        .agg(F.collect_set("post_id").alias("post_ids"))
    )
    lag_spec = OrderedWindowSpec(
        ["ingested_at", "run_id"], previous=["run_id", "post_ids"]
    )
    lagged_df = OrderedGroups.of(pages_df, "community").annotate(lag_spec)
    return lagged_df.select(
        "run_id",
        "community",
        "ingested_at",
        "previous_run_id",
        F.array_size("post_ids").cast("long").alias("posts"),
        F.array_size(F.array_intersect("post_ids", "previous_post_ids"))
        .cast("long")
        .alias("shared_posts"),
    ).withColumn("is_gap", F.col("shared_posts").eqNullSafe(0))


def page_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page with the community's previous page. No overlap means posts may have been missed."""
    return compute_page_overlaps(read_posts_raw(spark, data_dir))


def compute_arrival_delays(bronze_df: DataFrame) -> DataFrame:
    """Return the median, p95 and maximum seconds from post creation to first observation, per community."""
    first_seen_df = _get_first_observations(
        _stage_non_null(bronze_df, *REQUIRED_COLUMNS)
    )
    delay_seconds = times.floor_div(
        times.micros_between("created_ts", "ingested_at"), 1_000_000
    )
    delays_df = cumulative_distribution(
        first_seen_df.select("community", delay_seconds.alias("delay")),
        "community",
        "delay",
    )
    return delays_df.groupBy("community").agg(
        F.sum("rows").alias("posts"),
        nearest_rank("delay", 50).alias("median_seconds"),
        nearest_rank("delay", 95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"),
        F.sum(
            F.when(
                F.col("delay") > int(MAX_AGE.total_seconds()), F.col("rows")
            ).otherwise(0)
        ).alias("late_posts"),
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quantiles of the latency from post creation to first observation, per community."""
    return compute_arrival_delays(read_posts_raw(spark, data_dir))


def compute_page_yields(bronze_df: DataFrame) -> DataFrame:
    """Count fetches and newly observed posts per community. An invalid page counts as an idle fetch."""
    new_posts_df = (
        _get_first_observations(
            _stage_non_null(bronze_df, "post_id", "community", "ingested_at")
        )
        .groupBy("community", "run_id")
        .count()
        .groupBy("community")
        .agg(
            F.count("*").alias("fruitful"),
            F.sum("count").alias("new_posts"),
            F.max("count").alias("most_new_posts"),
        )
    )
    by_community = bronze_df.dropna(subset=["community", "ingested_at"]).groupBy(
        F.lower("community").alias("community")
    )
    idle_fetches = F.col("fetches") - F.col("fruitful")
    return (
        by_community.agg(F.count_distinct("run_id").alias("fetches"))
        .join(new_posts_df, "community", "left")
        .fillna(0)
        .select(
            "community",
            "fetches",
            idle_fetches.alias("idle_fetches"),
            "new_posts",
            "most_new_posts",
        )
        .withColumn("idle_share", F.col("idle_fetches") / F.col("fetches"))
    )


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetches per community that returned no new posts and could be skipped under rate limiting."""
    return compute_page_yields(read_posts_raw(spark, data_dir))
