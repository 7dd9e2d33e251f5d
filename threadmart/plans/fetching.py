"""Plan the fetcher's next API requests."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models import gold
from threadmart.quality.freshness import AFTER_LAST_LOAD
from threadmart.sources.inputs import read_watchlist

# Posts per page: the default when the watchlist sets no limit, and the maximum the API allows.
DEFAULT_PAGE_SIZE = 5
MAX_PAGE_SIZE = 100

LOOKBACK_PERIOD = timedelta(days=14)


def plan_requests(watchlist: DataFrame, fact: DataFrame, today: date) -> DataFrame:
    """Plan one request per active community, with a page size based on its recent peak daily post count.

    The fact table counts only the posts captured by earlier fetches, so the page size includes 50% headroom.
    If that exceeds the maximum page size, ``fetches_per_day`` gives the number of fetches needed.
    """
    active_communities = watchlist.filter("is_active").groupBy(
        F.lower("community").alias("community")
    )
    recent_activity = fact.filter(
        F.col("date_day").between(today - LOOKBACK_PERIOD, today)
    )
    peaks = recent_activity.groupBy("community").agg(
        F.max("posts_count").alias("peak_daily_posts")
    )
    required_size = F.greatest(F.ceil(F.col("peak_daily_posts") * 1.5), F.lit(1))
    page_size = F.least(
        F.greatest(F.coalesce("listed_limit", F.lit(DEFAULT_PAGE_SIZE)), required_size),
        F.lit(MAX_PAGE_SIZE),
    )
    return (
        active_communities.agg(F.max("page_limit").alias("listed_limit"))
        .join(peaks, "community", "left")
        .fillna({"peak_daily_posts": 0})
        .select(
            "community",
            "peak_daily_posts",
            page_size.alias("page_limit"),
            F.ceil(required_size / MAX_PAGE_SIZE).alias("fetches_per_day"),
            F.to_json(
                F.struct(page_size.alias("limit"), F.lit(1).alias("raw_json"))
            ).alias("params"),
        )
    )


def fetch_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AFTER_LAST_LOAD
) -> DataFrame:
    """Return the next request for each active community, with a page size chosen to avoid missing posts."""
    return plan_requests(
        read_watchlist(spark, data_dir),
        gold.totals_from_bronze(spark, data_dir),
        as_of.date(),
    )
