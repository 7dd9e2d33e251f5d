"""Transformations for the historical archive, which holds one snapshot row per visit to a post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models.silver import SILVER_COLUMNS
from threadmart.models.staging import apply_cleaning_rules
from threadmart.operators.ranking import first_per_key
from threadmart.sources.inputs import read_post_archive

VISIT_ORDER = ("ingested_at", "snapshot_id")

# Placeholders the site uses for deleted accounts and for removed or deleted text.
DELETED_AUTHOR = "[deleted]"
REMOVED_TEXT, DELETED_TEXT = TAKEN_DOWN_TEXTS = ("[removed]", "[deleted]")


def filter_with_post_id(visits: DataFrame) -> DataFrame:
    """Return the visits with a non-null ``post_id``."""
    return visits.filter(F.col("post_id").isNotNull())


def latest_visits(visits: DataFrame, keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """Return the latest visit per key, breaking timestamp ties by the highest ``snapshot_id``."""
    return first_per_key(visits, keys, [F.desc(name) for name in VISIT_ORDER])


def get_latest_posts(visits: DataFrame) -> DataFrame:
    """Return the latest snapshot of each post, with ``community`` lowercased."""
    return latest_visits(filter_with_post_id(visits)).withColumn(
        "community", F.lower("community")
    )


def archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive in ``data_dir`` and return the latest snapshot of each post."""
    return get_latest_posts(read_post_archive(spark, data_dir))


def filter_with_created_time(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null ``created_ts``."""
    return posts.filter(F.col("created_ts").isNotNull())


def has_author() -> Column:
    """Return a predicate that is true only when the author is neither null nor deleted."""
    return F.col("author") != DELETED_AUTHOR


def to_silver_schema(visits: DataFrame) -> DataFrame:
    """Convert archived posts to the silver schema. They have no ingestion envelope, so ``run_id`` is null."""
    posts = apply_cleaning_rules(latest_visits(filter_with_post_id(visits)))
    return posts.withColumn("run_id", F.lit(None).cast("string")).select(
        *SILVER_COLUMNS
    )
