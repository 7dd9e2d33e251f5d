"""Full builds of silver and gold. A failed build leaves the existing table unchanged."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models import gold, silver, staging
from threadmart.models.payload_columns import get_payload_columns
from threadmart.operators.merge import (
    MOST_WRITES,
    SOURCE_VERSION,
    insert_if_absent,
    sync_from_source,
)
from threadmart.operators.tally import Tally
from threadmart.quality.suites import GOLD_CHECKS, SILVER_CHECKS, check_stored_tables
from threadmart.session import run_concurrently
from threadmart.sources.inputs import read_posts_raw, create_temp_warehouse
from threadmart.storage.scratch import scratch_space
from threadmart.storage.table import CommitMarkers
from threadmart.storage.warehouse import Warehouse

# Maps each gold table to the function that builds it from daily totals.
GOLD_MODELS = {
    "dim_date": gold.calendar,
    "dim_community": gold.community_dimension,
    "fct_daily_activity": gold.daily_fact,
}

# Silver commit markers: the last bronze version processed and the number of backfills applied.
BRONZE_VERSION = "bronze_version"
BACKFILLS = "backfills"


class CastErrorPolicy(Enum):
    """How to handle an observation with a value that cannot be cast."""

    DROP = "drop"
    FAIL = "fail"
    QUARANTINE = "quarantine"


@contextmanager
def staged_posts(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    on_fault: CastErrorPolicy,
    required: Sequence[str] = silver.REQUIRED_COLUMNS,
    staged: Tally | None = None,
) -> Iterator[DataFrame]:
    """Yield the latest observation of each post in the silver schema, valid only inside the ``with`` block.

    Under QUARANTINE, observations with a null in a ``required`` column are also quarantined. Bronze is
    still parsed only once, and quarantine writes are idempotent if an observation is staged again.
    If given, ``staged`` counts the rows of the staging view in the same pass.
    """
    payload_columns = get_payload_columns(warehouse.posts_clean.schema())
    observations = staging.apply_cleaning_rules(
        staging.sightings(bronze_df, declared=payload_columns)
    )
    if staged:
        observations = staged.counting(observations, ~staging.is_uncastable())
    if on_fault is not CastErrorPolicy.QUARANTINE:
        yield silver.get_latest_observations(
            staging.filter_castable(
                observations, strict=on_fault is CastErrorPolicy.FAIL
            )
        )
        return
    with scratch_space() as scratch:
        flagged_df = scratch.keep(
            silver.deduplicate_and_flag_invalid(observations, required)
        )
        is_valid = F.col("reason").isNull()
        invalid_df = flagged_df.filter(~is_valid).drop(
            *[column.name for column in payload_columns]
        )
        insert_if_absent(
            warehouse.quarantine("sightings"), invalid_df, silver.OBSERVATION_KEY
        )
        yield silver.select_silver_columns(flagged_df.filter(is_valid))


def build_silver(
    warehouse: Warehouse,
    on_fault: CastErrorPolicy = CastErrorPolicy.DROP,
    staged: Tally | None = None,
) -> None:
    """Rebuild silver from all of bronze. Backfilled posts have no bronze envelope, so they are carried over."""
    bronze_version = warehouse.bronze.version()
    table = warehouse.posts_clean
    backfill_count = table.mark(BACKFILLS) or 0
    with staged_posts(
        warehouse,
        warehouse.bronze.read(version=bronze_version),
        on_fault,
        staged=staged,
    ) as posts:
        if backfill_count:
            posts = silver.keep_newer(
                posts,
                table.read().filter(F.col("run_id").isNull()).select(*posts.columns),
            )
        table.replace(
            posts, {BRONZE_VERSION: bronze_version, BACKFILLS: backfill_count}
        )


def update_totals(warehouse: Warehouse) -> None:
    """Incrementally update the daily totals, adding silver's new rows and subtracting its removed rows."""
    totals = warehouse.daily_totals

    def append_deltas(changes: DataFrame, markers: CommitMarkers) -> None:
        totals.append(gold.signed_sums(changes), markers)
        totals.compact(MOST_WRITES, gold.net_sums)

    sync_from_source(
        warehouse.posts_clean,
        totals,
        partial(gold.signed_sums, sign="1"),
        append_deltas,
    )


def build_from_totals(warehouse: Warehouse, model: str) -> None:
    """Rebuild one gold table from the stored daily totals, avoiding a scan of silver."""
    version = warehouse.daily_totals.version()
    totals = gold.totals_from_signed_sums(warehouse.daily_totals.read(version=version))
    warehouse.model(model).replace(
        GOLD_MODELS[model](totals), {SOURCE_VERSION: version}
    )


def build_gold_model(warehouse: Warehouse, model: str) -> None:
    """Rebuild one gold table directly from silver."""
    warehouse.model(model).replace(
        GOLD_MODELS[model](gold.daily_totals(warehouse.posts_clean.read()))
    )


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild all gold tables with a single pass over silver."""
    update_totals(warehouse)
    run_concurrently(
        warehouse.spark,
        [partial(build_from_totals, warehouse, model) for model in GOLD_MODELS],
    )


def build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and build silver from the bronze data in ``data_dir``."""
    warehouse = create_temp_warehouse(spark, data_dir)
    build_silver(warehouse)
    return warehouse


def _build_gold_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    warehouse = build_silver_warehouse(spark, data_dir)
    build_gold_model(warehouse, model)
    return warehouse.model(model).read()


def posts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table: the latest observation of every post."""
    return (
        build_silver_warehouse(spark, data_dir)
        .posts_clean.read()
        .select(*silver.SILVER_COLUMNS)
    )


def posts_silver_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the legacy silver table, for consumers that still need every observation without cleaning."""
    table = Warehouse.temporary(spark).table("silver/posts_silver_legacy")
    table.replace(silver.build_legacy_posts(read_posts_raw(spark, data_dir)))
    return table.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension, sorted by date ascending."""
    return _build_gold_model(spark, data_dir, "dim_date").orderBy("date_day")


def dim_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the community dimension, sorted by total posts descending."""
    return _build_gold_model(spark, data_dir, "dim_community").orderBy(
        F.desc("posts_total")
    )


def fct_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table, sorted by date and then post count, both descending."""
    fact = _build_gold_model(spark, data_dir, "fct_daily_activity").select(
        *gold.FACT_COLUMNS
    )
    return fact.orderBy(F.desc_nulls_last("date_day"), F.desc("posts_count"))


def silver_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only silver and return the results of its data quality checks."""
    return check_stored_tables(build_silver_warehouse(spark, data_dir), SILVER_CHECKS)


def gold_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from stored silver and return the results of its data quality checks."""
    warehouse = build_silver_warehouse(spark, data_dir)
    build_gold(warehouse)
    return check_stored_tables(warehouse, GOLD_CHECKS)
