"""SCD Type 2 post history: the versions that silver overwrites, with their validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models.archive import filter_with_post_id, latest_visits
from threadmart.operators.ordered import OrderedWindowSpec, Annotate, OrderedGroups
from threadmart.sources.inputs import read_post_archive
from threadmart.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("title", "selftext", "author")


def _build_versions(visits: DataFrame, annotate: Annotate) -> DataFrame:
    deduplicated = latest_visits(visits, ["post_id", "ingested_at"]).select(
        "post_id",
        "ingested_at",
        F.struct(*TRACKED_COLUMNS).alias("content"),
        F.lit(1).alias("visit"),
    )
    numbered = annotate(
        deduplicated,
        OrderedWindowSpec(["ingested_at"], previous=["content"], sums=["visit"]),
    )
    version_starts = numbered.filter(
        ~F.col("content").eqNullSafe(F.col("previous_content"))
    ).select(
        "post_id",
        "content",
        F.col("ingested_at").alias("valid_from"),
        F.col("running_visit").alias("first_visit"),
        (F.col("total_visit") + 1).alias("beyond_last_visit"),
        F.lit(1).alias("version"),
    )
    versions = annotate(
        version_starts,
        OrderedWindowSpec(
            ["valid_from"], following=["valid_from", "first_visit"], sums=["version"]
        ),
    )
    return versions.select(
        "post_id",
        F.col("running_version").alias("version_no"),
        "content.*",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        (
            F.coalesce("next_first_visit", "beyond_last_visit") - F.col("first_visit")
        ).alias("visits"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def post_versions(visits: DataFrame) -> DataFrame:
    """Return one row per post version, collapsing consecutive visits with identical tracked columns."""
    visits = filter_with_post_id(visits).select(
        "post_id", "ingested_at", "snapshot_id", *TRACKED_COLUMNS
    )
    return OrderedGroups.of(visits, "post_id").apply(_build_versions)


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of all edits, removals and deletions recorded in the archive."""
    history_table = Warehouse.temporary(spark).table("silver/post_versions")
    history_table.replace(post_versions(read_post_archive(spark, data_dir)))
    return history_table.read()
