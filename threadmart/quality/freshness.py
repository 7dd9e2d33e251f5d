"""Data freshness checks. Loads run daily, so a feed is stale after one day plus a two-hour grace period."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.watchlist import active_communities
from threadmart.sources.inputs import read_posts_raw, read_watchlist

HOUR = timedelta(hours=1)
MAX_AGE_HOURS = 26
MAX_AGE = MAX_AGE_HOURS * HOUR

# Default as-of times for the reports: just after the last load, and two days later.
AFTER_LAST_LOAD = times.utc_midnight(2025, 1, 20)
TWO_DAYS_LATER = times.utc_midnight(2025, 1, 22)


def is_fresh(as_of: datetime) -> Column:
    """Return whether a row is at most 26 hours old. Rows after ``as_of`` count as fresh to allow for clock skew."""
    return F.col("ingested_at") >= times.timestamp_literal(as_of - MAX_AGE)


def freshness(bronze_df: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Check freshness at each of ``as_of_times`` in a single scan that prunes older partitions and row groups."""
    min_as_of = min(as_of_times)
    if "ingest_day" in bronze_df.columns:
        bronze_df = bronze_df.filter(
            F.col("ingest_day")
            >= times.utc_day(times.timestamp_literal(min_as_of - MAX_AGE))
        )
    checks = [
        F.struct(
            times.timestamp_literal(as_of).alias("as_of"),
            F.count_if(is_fresh(as_of)).alias("recent_rows"),
        )
        for as_of in as_of_times
    ]
    counts_df = bronze_df.filter(is_fresh(min_as_of)).agg(
        F.array(*checks).alias("checks")
    )
    return counts_df.select(F.inline("checks")).withColumn(
        "passed", F.col("recent_rows") > 0
    )


def recent_rows(bronze_df: DataFrame, as_of: datetime | None = None) -> int:
    """Count the rows that are fresh at ``as_of``, which defaults to now."""
    return freshness(bronze_df, [as_of or times.now()]).select("recent_rows").first()[0]


def bronze_freshness_gate(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = (AFTER_LAST_LOAD, TWO_DAYS_LATER),
) -> DataFrame:
    """Report freshness at each as-of time. In a pipeline run, ``plans.stages.freshness_gate`` aborts on failure."""
    return freshness(read_posts_raw(spark, data_dir), as_of_times)


def get_feed_status(
    watchlist_df: DataFrame, bronze_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each active community as 'fresh', 'stale' or, if it has no timestamped envelope, 'never'."""
    feeds_df = bronze_df.groupBy(F.lower("community").alias("community")).agg(
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct(F.when(is_fresh(as_of), F.col("run_id"))).alias(
            "recent_envelopes"
        ),
    )
    status = F.when(F.col("recent_envelopes") > 0, "fresh").when(
        F.col("last_ingested_at").isNull(), "never"
    )
    active_df = (
        active_communities(watchlist_df)
        .join(feeds_df, "community", "left")
        .fillna({"recent_envelopes": 0})
    )
    return active_df.withColumn("status", status.otherwise("stale"))


def community_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AFTER_LAST_LOAD
) -> DataFrame:
    """Check freshness per active community, since a single stale feed does not fail the table-level check."""
    return get_feed_status(
        read_watchlist(spark, data_dir), read_posts_raw(spark, data_dir), as_of
    )


def compute_hourly_freshness(bronze_df: DataFrame) -> DataFrame:
    """Check freshness at each hour boundary. A row is fresh from its ingestion until 26 hours later.

    Rows are aggregated into hour intervals before the intervals are exploded. To count a community only
    once per hour, each of its intervals contributes only the hours after its previous interval ends.
    """
    ingested_df = bronze_df.filter(F.col("ingested_at").isNotNull())
    hour_floor = times.period_number("ingested_at", HOUR)
    hour_ceil = times.period_number(
        times.add_interval("ingested_at", HOUR - timedelta(microseconds=1)), HOUR
    )
    intervals_df = ingested_df.groupBy(
        F.lower("community").alias("community"),
        hour_ceil.alias("first"),
        (hour_floor + MAX_AGE_HOURS).alias("last"),
    ).agg(F.count("*").alias("rows"))
    previous_end = F.lag("last").over(
        Window.partitionBy("community").orderBy("first", "last")
    )
    hourly_counts_df = (
        intervals_df.withColumn("unclaimed", F.greatest("first", previous_end + 1))
        .groupBy("first", "last", "unclaimed")
        .agg(F.sum("rows").alias("rows"), F.count("community").alias("communities"))
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .groupBy("hour")
        .agg(
            F.sum("rows").alias("recent_rows"),
            F.sum(
                F.when(F.col("hour") >= F.col("unclaimed"), F.col("communities"))
            ).alias("recent_communities"),
        )
    )
    bounds_df = ingested_df.agg(
        F.min(hour_floor).alias("first"), F.max(hour_floor).alias("last")
    )
    days_df = bounds_df.select(
        "last", F.explode(F.sequence("first", "last", F.lit(24))).alias("start")
    )
    hours_df = days_df.select(
        F.explode(F.sequence("start", F.least(F.col("start") + 23, "last"))).alias(
            "hour"
        )
    )
    return (
        hours_df.join(hourly_counts_df, "hour", "left")
        .fillna(0)
        .select(
            times.period_start(F.col("hour"), HOUR).alias("as_of"),
            "recent_rows",
            "recent_communities",
        )
        .withColumn("passed", F.col("recent_rows") > 0)
    )


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the freshness check at every past hour to identify ingestion outages."""
    return compute_hourly_freshness(read_posts_raw(spark, data_dir))
