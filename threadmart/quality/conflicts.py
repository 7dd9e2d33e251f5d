"""Detect conflicts between the archive and silver before a backfill, since they were collected independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models import archive
from threadmart.models.silver import current_posts
from threadmart.models.staging import ALL_TEXT_FIELDS
from threadmart.sources.inputs import read_post_archive

COMPARED_COLUMNS = (
    "community",
    "created_ts",
    "author",
    "post_url",
    "title",
    "selftext",
    "score",
    "num_comments",
)


def count_conflicts(
    silver_df: DataFrame,
    archive_df: DataFrame,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Count conflicts per column for posts in both tables. Both must have the silver schema and one row per post.

    ``differing`` counts mismatched values. ``overwritten`` counts those that a backfill would replace
    because the archive record is newer, and ``blanked`` counts those that it would replace with null.
    """

    def prepare_join_side(posts_df: DataFrame, alias: str) -> DataFrame:
        return posts_df.select(
            "post_id", F.struct("ingested_at", *columns).alias(alias)
        )

    is_archive_newer = F.coalesce(
        F.col("archive.ingested_at") > F.col("silver.ingested_at"), F.lit(True)
    )

    def summarize_column(column: str) -> Column:
        silver_value = F.col("silver")[column]
        archive_value = F.col("archive")[column]
        differs = ~silver_value.eqNullSafe(archive_value)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("shared_posts"),
            F.count_if(differs).alias("differing"),
            F.count_if(differs & is_archive_newer).alias("overwritten"),
            F.count_if(differs & is_archive_newer & archive_value.isNull()).alias(
                "blanked"
            ),
        )

    joined_df = prepare_join_side(silver_df, "silver").join(
        prepare_join_side(archive_df, "archive"), "post_id"
    )
    return joined_df.agg(
        F.array(*map(summarize_column, columns)).alias("columns")
    ).select(F.inline("columns"))


def backfill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many silver values conflict with the archive and how many a backfill would overwrite."""
    archive_df = archive.to_silver_schema(read_post_archive(spark, data_dir))
    return count_conflicts(current_posts(spark, data_dir, ALL_TEXT_FIELDS), archive_df)
