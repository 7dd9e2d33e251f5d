"""Silver schema evolution: add payload fields not yet staged. Bronze is raw, so they are available for all history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmart.models import silver, staging
from threadmart.models.payload_columns import PayloadColumn, get_payload_columns
from threadmart.operators.joins import lookup_join
from threadmart.operators.key_filter import bloom_filter_by_keys
from threadmart.operators.ranking import first_per_key
from threadmart.plans.builds import CastErrorPolicy
from threadmart.plans.incremental import (
    INCREMENT_START,
    ingested_before,
    ingested_since,
    merge_bronze,
)
from threadmart.sources.inputs import create_temp_warehouse
from threadmart.storage.scratch import scratch_space
from threadmart.storage.warehouse import BY_SEEN_WEEK, Warehouse

PRESENTATION_COLUMNS = (
    PayloadColumn("flair", "flair"),
    PayloadColumn("first_tag", "tags[0]"),
    PayloadColumn("thumbnail_url", "preview.images[0].url"),
    PayloadColumn("edited_at", "edited", "timestamp"),
)

# Column names already used by observations or stored posts at some stage of the pipeline.
_RESERVED_NAMES = {
    *staging.STAGED_COLUMNS,
    *"url child_index faults page_fault unusable_payload declared reason sign write retired date_day".split(),
    BY_SEEN_WEEK.name,
}


def add_columns(warehouse: Warehouse, columns: Sequence[PayloadColumn]) -> None:
    """Add ``columns`` to the silver table in one commit, populating each row from its source payload element.

    Later merges and rebuilds also populate them. Backfilled posts have no bronze envelope and get nulls. Adding an
    identical column again is a no-op; a reserved or conflicting name raises ``ValueError``.
    """
    table = warehouse.posts_clean
    existing_columns = get_payload_columns(warehouse.posts_clean.schema())
    new_columns = tuple(
        column for column in dict.fromkeys(columns) if column not in existing_columns
    )
    names = [column.name for column in new_columns]
    if len(set(names) - _RESERVED_NAMES - set(table.schema().names)) < len(names):
        raise ValueError(f"Some of {names} already stand for something else")
    if not new_columns:
        return
    existing_df = table.read()
    join_keys = ["run_id", "post_id"]
    # Most envelopes have been superseded, so filter them out before parsing.
    envelopes = bloom_filter_by_keys(warehouse.bronze.read(), existing_df, ["run_id"])
    observations = staging.filter_castable(
        staging.sightings(envelopes, staging.ID_ONLY, new_columns)
    )
    deduplicated_df = first_per_key(observations, join_keys, ["child_index"]).select(
        *join_keys, *names
    )
    with scratch_space() as scratch:
        values_df = scratch.keep(deduplicated_df.dropna("all", subset=names))
        evolved_df = lookup_join(
            existing_df, values_df, join_keys, "left", match_nulls=True
        )
        table.replace(evolved_df, table.snapshot().marks)


def silver_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[PayloadColumn] = PRESENTATION_COLUMNS,
    since: datetime = INCREMENT_START,
) -> DataFrame:
    """Build silver, add ``columns``, merge the bronze data ingested from ``since`` onward, and return the table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    merge_bronze(
        warehouse,
        warehouse.bronze.read().filter(ingested_before(since)),
        CastErrorPolicy.DROP,
    )
    add_columns(warehouse, columns)
    merge_bronze(
        warehouse,
        warehouse.bronze.read().filter(ingested_since(since)),
        CastErrorPolicy.DROP,
    )
    return silver.select_silver_columns(warehouse.posts_clean.read())
