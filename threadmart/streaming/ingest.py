"""Streaming ingestion into bronze and silver. Both merges are idempotent, so retries need no batch tracking."""

from pyspark.sql import DataFrame, SparkSession

from threadmart.models.silver import SILVER_COLUMNS
from threadmart.operators.joins import spread
from threadmart.operators.merge import MOST_WRITES
from threadmart.plans.builds import CastErrorPolicy, staged_posts
from threadmart.plans.incremental import merge_posts
from threadmart.plans.loading import merge_files
from threadmart.schemas import BATCH_LINES, BRONZE, BRONZE_JSON_COLUMNS
from threadmart.sources.inputs import input_path
from threadmart.sources.listings import child_count
from threadmart.storage.warehouse import Warehouse
from threadmart.streaming.runner import MicroBatch, StreamJob, replay_to_temp_warehouse


def _merge_lines(warehouse: Warehouse, batch: MicroBatch) -> None:
    merge_files(warehouse, spread(batch.rows))
    warehouse.bronze.compact(MOST_WRITES)


def _merge_envelopes(warehouse: Warehouse, batch: MicroBatch) -> None:
    with staged_posts(
        warehouse, batch.rows, CastErrorPolicy.QUARANTINE, required=["post_id"]
    ) as posts:
        merge_posts(warehouse, posts)


LINES_TO_BRONZE = StreamJob("lines_to_bronze", BATCH_LINES, _merge_lines)
BRONZE_TO_SILVER = StreamJob("bronze_to_silver", BRONZE, _merge_envelopes)


def read_bronze(warehouse: Warehouse) -> DataFrame:
    """Return the stored envelopes with the number of entries in each listing."""
    columns = (
        "run_id",
        "ingested_at",
        "ingest_day",
        "source",
        "community",
        *BRONZE_JSON_COLUMNS,
    )
    return warehouse.bronze.read().select(
        *columns, child_count("raw_response").alias("child_count")
    )


def read_silver(warehouse: Warehouse) -> DataFrame:
    return warehouse.posts_clean.read().select(*SILVER_COLUMNS)


def stream_ndjson_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch files into an empty bronze table, deduplicating envelopes, and return the table.

    Bronze is append-only, so the first line to arrive for each ID is kept. Files are processed in name order.
    """
    lines_path = input_path(data_dir, "batch_lines")
    return read_bronze(
        replay_to_temp_warehouse(
            spark, LINES_TO_BRONZE, lines_path, "file_name", order_matters=True
        )
    )


def stream_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, quarantining records with cast errors or no post ID, and return silver."""
    return read_silver(
        replay_to_temp_warehouse(
            spark, BRONZE_TO_SILVER, input_path(data_dir, "posts_raw"), "ingested_at"
        )
    )
