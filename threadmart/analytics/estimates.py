"""Approximate aggregations using mergeable, bounded-size sketches instead of exact sets or sorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.analytics.scores import filter_scored
from threadmart.functions import times
from threadmart.functions.text import terms
from threadmart.models.archive import (
    archived_posts,
    filter_with_created_time,
    has_author,
)
from threadmart.sources.inputs import read_post_archive
from threadmart.storage.warehouse import Warehouse

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
REGISTER_BITS = 14

QUANTILES = {"score_p50": 0.5, "score_p90": 0.9, "score_p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_author_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of authors per community and day. Repeated visits do not affect it."""
    # Filter out empty author names explicitly: the sketch ignores empty strings, but not their hashes.
    author_sketch = F.hll_sketch_agg(F.xxhash64("author"), REGISTER_BITS).alias(
        "authors"
    )
    community = F.lower("community").alias("community")
    day = times.utc_day("created_ts").alias("date_day")
    return (
        filter_with_created_time(visits)
        .filter(has_author())
        .groupBy(community, day)
        .agg(author_sketch)
    )


def estimate_monthly_authors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct authors per community and month, per community, per month and overall."""
    monthly_sketches = sketches.groupBy(
        "community", times.year_month("date_day").alias("year_month")
    ).agg(F.hll_union_agg("authors").alias("authors"))
    level = F.element_at(
        F.lit(["community_month", "community", "month", "all"]),
        F.grouping_id().cast("int") + 1,
    )
    estimates = monthly_sketches.cube("community", "year_month").agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_estimate"),
    )
    return estimates.select("level", "community", "year_month", "authors_estimate")


def approx_monthly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per community and day, then estimate distinct authors at four aggregation levels."""
    sketch_table = Warehouse.temporary(spark).table("gold/author_sketches")
    sketch_table.replace(
        build_daily_author_sketches(read_post_archive(spark, data_dir))
    )
    return estimate_monthly_authors(sketch_table.read())


def estimate_rolling_authors(
    sketches: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct authors over rolling windows of ``window_days`` calendar days ending on each active day."""
    window = Window.partitionBy("community").orderBy(F.unix_date("date_day"))
    merged = {
        days: F.hll_union_agg("authors").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(f"authors_{days}d")
        for days, sketch in merged.items()
    ]
    return sketches.select("community", "date_day", *estimates)


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's rolling 7-day and 28-day distinct author counts for every active day."""
    return estimate_rolling_authors(
        build_daily_author_sketches(read_post_archive(spark, data_dir))
    )


def estimate_score_quantiles(posts: DataFrame) -> DataFrame:
    """Count scored posts and estimate score quantiles per community, using summaries merged across tasks."""
    quantile_values = F.percentile_approx(
        "score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantile_values[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_scored(posts)
        .groupBy("community")
        .agg(F.count("*").alias("posts"), *quantile_cols)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's median and upper score quantiles, as the mean is skewed by the heavy tail."""
    return estimate_score_quantiles(archived_posts(spark, data_dir))


def estimate_frequent_terms(posts: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return all terms with a monthly share of at least ``1 / inverse_support``, and none below half that.

    The frequent-items sketch tracks 40 times as many terms as can qualify, which keeps its error
    below a tenth of the threshold. Filtering at three quarters of the threshold satisfies both bounds.
    """
    month = times.year_month(times.utc_day("created_ts")).alias("year_month")
    monthly_top_k = (
        filter_with_created_time(posts)
        .select(month, F.explode(terms("title")).alias("term"))
        .groupBy("year_month")
        .agg(
            F.count("*").alias("month_terms"),
            F.call_function(
                "approx_top_k",
                F.col("term"),
                F.lit(2 * inverse_support),
                F.lit(40 * inverse_support),
            ).alias("leaders"),
        )
    )
    candidates = monthly_top_k.select(
        "year_month", F.inline("leaders").alias("term", "count_estimate"), "month_terms"
    )
    return candidates.filter(
        F.col("count_estimate") * inverse_support * 4 >= F.col("month_terms") * 3
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's frequent title terms without keeping a count for every term."""
    return estimate_frequent_terms(archived_posts(spark, data_dir))
