"""Incremental updates of the silver and gold layers.

Silver accepts out-of-order and duplicate observations. A merge writes only new or newer rows,
and the resulting deltas are applied to the daily totals. Gold is derived from those totals,
which are small. Each step determines its own pending work, so a run interrupted at any point
resumes on the next call.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models import gold, silver
from threadmart.models.staging import stage
from threadmart.operators.joins import lookup_join
from threadmart.operators.merge import join_before_after, upsert_newer
from threadmart.plans.builds import BRONZE_VERSION, CastErrorPolicy, staged_posts
from threadmart.plans.gold_updates import refresh_gold
from threadmart.sources.inputs import read_posts_raw
from threadmart.storage.table import CommitMarkers, Table
from threadmart.storage.warehouse import Warehouse

# Default cutoffs that the reports use to split bronze into an initial load and increments.
LATE_WEEK_START = times.utc_midnight(2025, 1, 6)
INCREMENT_START = times.utc_midnight(2025, 1, 13)


def merge_posts(
    warehouse: Warehouse, posts: DataFrame, marks: CommitMarkers | None = None
) -> None:
    """Upsert one row per post into silver. An older row never replaces a newer one."""
    upsert_newer(
        warehouse.posts_clean,
        posts,
        ["post_id"],
        silver.OBSERVATION_ORDER,
        silver.TEXT_COLUMNS,
        marks=marks,
    )


def merge_bronze(
    warehouse: Warehouse,
    bronze: DataFrame,
    on_fault: CastErrorPolicy = CastErrorPolicy.DROP,
    marks: CommitMarkers | None = None,
) -> None:
    """Stage only the given envelopes and upsert their posts into silver."""
    with staged_posts(warehouse, bronze, on_fault) as posts:
        merge_posts(warehouse, posts, marks)


def merge_numbered_batch(table: Table, bronze: DataFrame, batch_number: int) -> None:
    """Upsert into a silver table that tracks which batch inserted each post and which last updated it."""
    batch_col = F.lit(batch_number).cast("long")
    posts = silver.get_latest_observations(stage(bronze)).withColumns(
        {"inserted_batch": batch_col, "updated_batch": batch_col}
    )
    upsert_newer(
        table,
        posts,
        ["post_id"],
        silver.OBSERVATION_ORDER,
        silver.TEXT_COLUMNS,
        inherited=["inserted_batch"],
    )


def merge_new_bronze(warehouse: Warehouse, on_fault: CastErrorPolicy) -> None:
    """Upsert into silver the rows added since the last processed bronze version."""
    current_version = warehouse.bronze.version()
    processed_version = warehouse.posts_clean.mark(BRONZE_VERSION) or 0
    is_first_load = current_version > 0 and not warehouse.posts_clean.exists()
    if is_first_load or warehouse.bronze.changed_since(processed_version):
        merge_bronze(
            warehouse,
            warehouse.bronze.added_since(processed_version),
            on_fault,
            {BRONZE_VERSION: current_version},
        )


def run_increment(
    warehouse: Warehouse, on_fault: CastErrorPolicy = CastErrorPolicy.QUARANTINE
) -> None:
    """Propagate new bronze rows to silver and gold without running quality gates."""
    merge_new_bronze(warehouse, on_fault)
    refresh_gold(warehouse)


def ingested_before(cutoff: datetime) -> Column:
    return F.col("ingested_at").isNull() | (
        F.col("ingested_at") < times.timestamp_literal(cutoff)
    )


def ingested_since(cutoff: datetime) -> Column:
    return F.col("ingested_at") >= times.timestamp_literal(cutoff)


def build_silver_out_of_order(
    spark: SparkSession, data_dir: str, late_from: datetime, late_until: datetime
) -> Table:
    """Build silver from three batches, where the third arrives late and the second is replayed."""
    bronze = read_posts_raw(spark, data_dir)
    table = Warehouse.temporary(spark).posts_clean
    is_late = ingested_since(late_from) & ingested_before(late_until)
    batch_filters = {
        1: ingested_before(late_from),
        2: ingested_since(late_until),
        3: is_late,
    }
    for batch_number in (1, 2, 3, 2):
        merge_numbered_batch(
            table, bronze.filter(batch_filters[batch_number]), batch_number
        )
    return table


def posts_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = LATE_WEEK_START,
    late_until: datetime = INCREMENT_START,
) -> DataFrame:
    """Build silver from batches that include a late and a replayed one, and return it with batch lineage columns."""
    table = build_silver_out_of_order(spark, data_dir, late_from, late_until)
    return table.read().select(
        *silver.SILVER_COLUMNS, "inserted_batch", "updated_batch"
    )


def _merge_and_refresh_model(
    warehouse: Warehouse, bronze: DataFrame, model: str
) -> None:
    merge_bronze(warehouse, bronze)
    refresh_gold(warehouse, [model])


def classify_fact_changes(fact: Table, since_version: int) -> DataFrame:
    """Return the fact rows with their ``change_kind``. Rows where only averages or trends changed count as 'kept'."""

    def totals_struct(side: str) -> Column:
        return F.struct(*[F.col(side)[name].alias(name) for name in gold.TOTAL_COLUMNS])

    before, after = (
        fact.read(version=version).select(*gold.FACT_COLUMNS)
        for version in (since_version, None)
    )
    change_kind = F.when(F.col("before").isNull(), "inserted").when(
        totals_struct("before") == totals_struct("after"), "kept"
    )
    current_rows = join_before_after(before, after, gold.FACT_KEY).filter(
        F.col("after").isNotNull()
    )
    return current_rows.select(
        *gold.FACT_KEY, "after.*", change_kind.otherwise("updated").alias("change_kind")
    )


def fct_incremental_refresh(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_START
) -> DataFrame:
    """Refresh the fact table from bronze rows ingested at or after ``since`` and classify each row's change."""
    bronze = read_posts_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _merge_and_refresh_model(
        warehouse, bronze.filter(ingested_before(since)), "fct_daily_activity"
    )
    base_version = warehouse.fct_daily_activity.version()
    _merge_and_refresh_model(
        warehouse, bronze.filter(ingested_since(since)), "fct_daily_activity"
    )
    return classify_fact_changes(warehouse.fct_daily_activity, base_version)


def count_community_moves(changes: DataFrame) -> DataFrame:
    """Count the posts each community gained and lost, based on silver's signed change records."""
    net_changes = changes.groupBy("post_id", "community").agg(
        F.sum("sign").alias("net")
    )
    return net_changes.groupBy("community").agg(
        F.count_if(F.col("net") > 0).alias("posts_gained"),
        F.count_if(F.col("net") < 0).alias("posts_lost"),
    )


def dim_community_incremental(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_START
) -> DataFrame:
    """Upsert the community dimension from bronze rows ingested at or after ``since`` and report posts gained and lost."""
    bronze = read_posts_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _merge_and_refresh_model(
        warehouse, bronze.filter(ingested_before(since)), "dim_community"
    )
    base_version = warehouse.posts_clean.version()
    _merge_and_refresh_model(
        warehouse, bronze.filter(ingested_since(since)), "dim_community"
    )
    change_counts = count_community_moves(
        warehouse.posts_clean.changes_since(base_version)
    )
    dimension = lookup_join(
        warehouse.dim_community.read(),
        change_counts,
        ["community"],
        "left",
        match_nulls=True,
    )
    return dimension.fillna({"posts_gained": 0, "posts_lost": 0})
