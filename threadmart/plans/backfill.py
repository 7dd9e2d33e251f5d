"""Backfills from the historical archive into silver, and from silver into a date range of the fact table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models import archive, gold
from threadmart.models.silver import SILVER_COLUMNS
from threadmart.operators.joins import lookup_join
from threadmart.operators.merge import SOURCE_VERSION, insert_if_absent, apply_diff
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.plans.builds import BACKFILLS, build_gold_model, build_silver_warehouse
from threadmart.plans.incremental import merge_posts
from threadmart.sources.inputs import read_post_archive
from threadmart.storage.warehouse import Warehouse


def merge_archive(warehouse: Warehouse, archive_df: DataFrame) -> None:
    """Upsert archived posts into silver. Records with a null ``post_id`` are quarantined."""
    missing_id_df = deduplicate_by_key(
        archive_df.filter(F.col("post_id").isNull()), "snapshot_id"
    )
    insert_if_absent(
        warehouse.quarantine("archive_visits"), missing_id_df, ["snapshot_id"]
    )
    backfill_count = warehouse.posts_clean.mark(BACKFILLS) or 0
    merge_posts(
        warehouse, archive.to_silver_schema(archive_df), {BACKFILLS: backfill_count + 1}
    )


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the archive and return it, with each row labeled as inserted, updated or kept."""
    warehouse = build_silver_warehouse(spark, data_dir)
    before_df = warehouse.posts_clean.read().select(
        "post_id", F.struct("ingested_at").alias("before")
    )
    merge_archive(warehouse, read_post_archive(spark, data_dir))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.ingested_at").eqNullSafe(F.col("ingested_at")), "kept")
        .otherwise("updated")
    )
    merged_df = lookup_join(
        warehouse.posts_clean.read(), before_df, ["post_id"], "left", match_nulls=True
    )
    return merged_df.select(*SILVER_COLUMNS, action.alias("action"))


def _in_date_range(first_day: date, last_day: date) -> Column:
    return F.coalesce(F.col("date_day").between(first_day, last_day), F.lit(False))


def backfill_fact(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Recompute the fact rows for ``first_day`` through ``last_day`` from silver, and update the trends.

    A changed day affects the trends of the next six rows, regardless of gaps between their dates. Only
    month partitions that contain a changed row are rewritten.
    """
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} is empty")
    start, end = (
        times.day_start(F.lit(day)) for day in (first_day, last_day + timedelta(days=1))
    )
    posts = warehouse.posts_clean.read().filter(
        (F.col("created_ts") >= start) & (F.col("created_ts") < end)
    )
    recomputed_df = gold.compute_daily_measures(gold.daily_totals(posts))
    fact = warehouse.fct_daily_activity
    out_of_range_df = (
        fact.read()
        .filter(~_in_date_range(first_day, last_day))
        .select(*recomputed_df.columns)
    )
    # The fact table now mixes two versions of silver, so the next refresh must be a full rebuild.
    apply_diff(
        fact,
        gold.with_trends(out_of_range_df.unionByName(recomputed_df)),
        gold.FACT_KEY,
        marks={SOURCE_VERSION: 0},
    )


def fct_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 1),
    last_day: date = date(2024, 12, 15),
) -> DataFrame:
    """Backfill a date range of the fact table from the archive and return the whole table."""
    warehouse = build_silver_warehouse(spark, data_dir)
    build_gold_model(warehouse, "fct_daily_activity")
    merge_archive(warehouse, read_post_archive(spark, data_dir))
    backfill_fact(warehouse, first_day, last_day)
    is_backfilled = _in_date_range(first_day, last_day).alias("backfilled")
    return warehouse.fct_daily_activity.read().select(*gold.FACT_COLUMNS, is_backfilled)
