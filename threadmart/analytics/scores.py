"""Score analytics: changes across visits and percentiles within each community."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import (
    VISIT_ORDER,
    archived_posts,
    filter_with_post_id,
    latest_visits,
)
from threadmart.operators.joins import lookup_join
from threadmart.operators.ordered import OrderedWindowSpec, Annotate, OrderedGroups
from threadmart.operators.quantiles import cumulative_distribution, median
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.sources.inputs import read_post_archive
from threadmart.storage.scratch import materialize

# Post ages, in hours, at which scores are compared with final scores.
CONVERGENCE_AGES_HOURS = (1, 3, 6, 12, 24, 48, 96)


def filter_scored(df: DataFrame) -> DataFrame:
    return df.filter(F.col("score").isNotNull())


def _compute_score_deltas(visits: DataFrame, annotate: Annotate) -> DataFrame:
    deduplicated = latest_visits(visits, ["post_id", "ingested_at"])
    with_previous = annotate(
        deduplicated,
        OrderedWindowSpec(
            ["ingested_at"], previous=["ingested_at", "score", "num_comments"]
        ),
    )
    score_delta = F.col("score") - F.col("previous_score")
    elapsed_hours = times.micros_between(
        "previous_ingested_at", "ingested_at"
    ) / times.to_micros(timedelta(hours=1))
    return with_previous.filter(F.col("previous_ingested_at").isNotNull()).select(
        "post_id",
        "ingested_at",
        F.col("previous_ingested_at").alias("previous_at"),
        "score",
        score_delta.alias("score_change"),
        (F.col("num_comments") - F.col("previous_num_comments")).alias(
            "comments_change"
        ),
        (score_delta / elapsed_hours).alias("score_per_hour"),
    )


def compute_score_velocity(visits: DataFrame) -> DataFrame:
    """Compare each scored visit with the previous scored visit of the same post."""
    visits = filter_scored(filter_with_post_id(visits)).select(
        "post_id", *VISIT_ORDER, "score", "num_comments"
    )
    return OrderedGroups.of(visits, "post_id").apply(_compute_score_deltas)


def score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's score and comment deltas between consecutive visits, with the score change per hour."""
    return compute_score_velocity(read_post_archive(spark, data_dir))


def _compute_scores_at_age(
    visits: DataFrame, annotate: Annotate, age: timedelta
) -> DataFrame:
    """Compute each post's score as of ``age``, measured from the creation time in its latest visit."""
    deduplicated = deduplicate_by_key(visits, "post_id", *VISIT_ORDER)
    annotated = annotate(
        deduplicated,
        OrderedWindowSpec(VISIT_ORDER, final=["community", "created_ts", "score"]),
    )
    is_scored_by_cutoff = F.col("score").isNotNull() & (
        F.col("ingested_at") <= times.add_interval("final_created_ts", age)
    )
    return (
        annotated.filter(F.col("final_created_ts").isNotNull())
        .groupBy("post_id", "final_community", "final_score")
        .agg(
            F.max(F.when(is_scored_by_cutoff, F.struct(*VISIT_ORDER, "score"))).alias(
                "known"
            )
        )
        .select(
            "post_id",
            F.lower("final_community").alias("community"),
            F.col("known.ingested_at").alias("seen_at"),
            F.col("known.score").alias(f"score_at_{age // timedelta(hours=1)}h"),
            F.col("final_score").alias("latest_score"),
            (F.col("final_score") - F.col("known.score")).alias("later_gain"),
        )
    )


def get_score_at_age(visits: DataFrame, hours: int) -> DataFrame:
    """Return each timestamped post's last known score as of ``hours`` after creation, and its latest score."""
    visits = filter_with_post_id(visits).select(
        "post_id", *VISIT_ORDER, "community", "created_ts", "score"
    )
    return OrderedGroups.of(visits, "post_id").apply(
        partial(_compute_scores_at_age, age=timedelta(hours=hours))
    )


def score_after_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's last observed score in its first 24 hours, making posts of different ages comparable."""
    return get_score_at_age(read_post_archive(spark, data_dir), hours=24)


def _forward_fill_scores(visits: DataFrame, annotate: Annotate) -> DataFrame:
    """Forward-fill each visit's score across the convergence ages until the post's next visit."""
    deduplicated = deduplicate_by_key(visits, "post_id", *VISIT_ORDER)
    final_cols = ["community", "created_ts", "ingested_at", "score"]
    annotated = annotate(
        deduplicated,
        OrderedWindowSpec(VISIT_ORDER, following=["ingested_at"], final=final_cols),
    )
    age, next_age, final_age = (
        times.micros_between("final_created_ts", end_col)
        / times.to_micros(timedelta(hours=1))
        for end_col in ("ingested_at", "next_ingested_at", "final_ingested_at")
    )
    convergence_ages = F.lit(list(CONVERGENCE_AGES_HOURS)).cast("array<long>")
    ages_to_fill = F.filter(
        convergence_ages, lambda hours: (age <= hours) & (hours < next_age)
    )
    return annotated.filter(final_age > max(CONVERGENCE_AGES_HOURS)).withColumn(
        "age_hours", F.explode(ages_to_fill)
    )


def compute_score_convergence(visits: DataFrame) -> DataFrame:
    """Compare total scores as of each post age with the final observed totals, per community.

    Only posts observed beyond the maximum age are considered converged and included. Each post
    contributes to every age from its first scored visit onward.
    """
    visits = filter_scored(filter_with_post_id(visits)).select(
        "post_id", *VISIT_ORDER, "community", "created_ts", "score"
    )
    scores_by_age = OrderedGroups.of(visits, "post_id").apply(_forward_fill_scores)
    total_at_age = F.sum("score")
    final_total = F.sum("final_score")
    return scores_by_age.groupBy(
        F.lower("final_community").alias("community"), "age_hours"
    ).agg(
        F.count("*").alias("posts"),
        total_at_age.alias("score_then"),
        final_total.alias("score_in_the_end"),
        F.when(final_total > 0, total_at_age / final_total).alias("reached_share"),
    )


def score_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the final score reached at each post age, which shows when daily totals stabilize."""
    return compute_score_convergence(read_post_archive(spark, data_dir))


def find_restatements(visits: DataFrame) -> DataFrame:
    """Compare end-of-day post counts and scores with their final values, per community and day.

    Only a post's last visit of a day determines its end-of-day state, so each window partition
    holds one row per day rather than one per visit.
    """
    visits = filter_with_post_id(visits).withColumn(
        "visit_day", times.utc_day("ingested_at")
    )
    daily_snapshots = latest_visits(visits, ["post_id", "visit_day"])
    post_window = Window.partitionBy("post_id").orderBy(F.desc("visit_day"))
    unbounded_window = post_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_of_day_score = F.when(
        F.col("visit_day") <= F.col("date_day"), F.struct("score")
    )
    return (
        daily_snapshots.withColumn(
            "date_day", times.utc_day(F.first("created_ts").over(unbounded_window))
        )
        .withColumn(
            "is_latest",
            F.col("visit_day") == F.first("visit_day").over(unbounded_window),
        )
        .withColumn(
            "known", F.first(end_of_day_score, ignorenulls=True).over(unbounded_window)
        )
        .filter(F.col("is_latest") & F.col("date_day").isNotNull())
        .groupBy(F.lower("community").alias("community"), "date_day")
        .agg(
            F.count("known").alias("early_posts"),
            F.count("*").alias("final_posts"),
            F.count_if(F.col("known").isNull()).alias("late_posts"),
            F.coalesce(F.sum("known.score"), F.lit(0)).alias("early_score"),
            F.coalesce(F.sum("score"), F.lit(0)).alias("final_score"),
        )
    )


def fct_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics as of the end of each UTC day, alongside their final values."""
    return find_restatements(read_post_archive(spark, data_dir))


def compute_percentiles(posts: DataFrame) -> DataFrame:
    """Compute percentiles once per community and distinct score, then join them back to the scored posts."""
    posts = materialize(filter_scored(posts).select("post_id", "community", "score"))
    score_distribution = cumulative_distribution(posts, "community", "score")
    medians = score_distribution.groupBy("community").agg(
        median("score").alias("community_median")
    )
    percentiles = lookup_join(score_distribution, medians, ["community"]).select(
        "community",
        "score",
        (F.col("running_rows") / F.col("total_rows")).alias("percentile"),
        "community_median",
    )
    return lookup_join(posts, percentiles, ["community", "score"])


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's exact score percentile within its community, since score scales vary by community."""
    return compute_percentiles(archived_posts(spark, data_dir))
