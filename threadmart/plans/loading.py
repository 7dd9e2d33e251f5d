"""Bronze ingestion. Each load is a single atomic commit."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.functions.json_values import ISO_TIMESTAMP_OPTIONS
from threadmart.operators.joins import lookup_join, spread
from threadmart.operators.merge import (
    MOST_WRITES,
    Batch,
    insert_if_absent,
    sync_from_source,
    filter_new_rows,
)
from threadmart.operators.ranking import first_per_key
from threadmart.schemas import BRONZE, LISTING_RESPONSES
from threadmart.sources import listings
from threadmart.sources.inputs import (
    read_batch_lines,
    read_listing_responses,
    read_posts_raw,
    create_temp_warehouse,
)
from threadmart.sources.ndjson import (
    BLANK,
    BROKEN,
    VALID,
    parse_lines,
    read_envelope_files,
)
from threadmart.storage.folder import Folder
from threadmart.storage.scratch import ScratchSpace, materialize, scratch_space
from threadmart.storage.table import CommitMarkers, Table
from threadmart.storage.warehouse import STORED_BRONZE_SCHEMA, Warehouse

log = logging.getLogger(__name__)

LINE_KEY = ("file_name", "line_no")
LANDING_DAY = "batch_day"


@dataclass(frozen=True)
class LoadResult:
    """The appended rows as read back from bronze, their count, and the number of rejected batches or files."""

    appended: DataFrame
    rows_loaded: int
    rejected: int


def _append_to_bronze(
    warehouse: Warehouse,
    envelopes: DataFrame,
    rejected_count: int,
    marks: CommitMarkers | None = None,
) -> LoadResult:
    base_version = warehouse.bronze.version()
    rows_loaded = warehouse.bronze.append(
        envelopes.select(*STORED_BRONZE_SCHEMA.names), marks
    )
    result = LoadResult(
        warehouse.bronze.added_since(base_version), rows_loaded, rejected_count
    )
    log.info(
        "Loaded %d rows into %s, rejected %d",
        result.rows_loaded,
        warehouse.bronze.folder.path,
        rejected_count,
    )
    return result


def _with_row_address(scratch: ScratchSpace, responses: DataFrame) -> DataFrame:
    """Add an ``address`` column (Parquet file path and row index) that is unique even for duplicate rows.

    Input without file metadata is materialized first.
    """
    try:
        file_metadata = responses.metadataColumn("_metadata")
        return responses.withColumn(
            "address", F.struct(file_metadata["file_path"], file_metadata["row_index"])
        )
    except AnalysisException:
        return _with_row_address(scratch, scratch.keep(responses))


def _loaded_batches(warehouse: Warehouse, days: list[date]) -> DataFrame:
    """Return the batch IDs already in bronze. Envelopes are dated by fetch time, so only ``days`` are scanned."""
    return (
        warehouse.bronze.read(days).select(F.col("origin").alias("batch_id")).distinct()
    )


def load_responses(
    warehouse: Warehouse, responses: DataFrame, marks: CommitMarkers | None = None
) -> LoadResult:
    """Append one envelope per fetch for every successful batch that is not yet in bronze.

    Final responses are selected on a narrow projection, and their bodies are then retrieved by row address.
    """
    with scratch_space() as scratch:
        responses = _with_row_address(scratch, responses)
        final_responses = listings.get_final_responses(responses).select(
            *listings.FETCH_KEY, "outcome", "fetched_at", "address"
        )
        fetches, fetch_metrics = scratch.keep_measured(
            final_responses, days=F.collect_set(times.utc_day("fetched_at"))
        )
        failed_batches, failure_metrics = scratch.keep_measured(
            listings.find_failed_batches(fetches), batches=F.count("*")
        )
        if warehouse.bronze.exists():
            fetches = lookup_join(
                fetches,
                _loaded_batches(warehouse, fetch_metrics["days"]),
                ["batch_id"],
                "anti",
            )
        new_responses = responses.join(
            lookup_join(fetches, failed_batches, ["batch_id"], "anti"),
            "address",
            "semi",
        )
        staging_path = scratch.folder(warehouse.spark).path
        # Write the payloads as strings so that they reach bronze byte for byte.
        listings.envelopes(new_responses).write.options(
            ignoreNullFields=False, **ISO_TIMESTAMP_OPTIONS
        ).json(staging_path)
        envelopes = read_envelope_files(
            warehouse.spark, staging_path, STORED_BRONZE_SCHEMA
        )
        return _append_to_bronze(
            warehouse, envelopes, failure_metrics["batches"], marks
        )


def land_batches(responses: DataFrame, landing_path: str) -> None:
    """Append responses to a landing folder, partitioned by the date in the batch ID so that no batch is split."""
    batch_day = F.try_to_date(F.substring("batch_id", 1, len("yyyyMMdd")), "yyyyMMdd")
    responses.withColumn(LANDING_DAY, batch_day).write.partitionBy(LANDING_DAY).mode(
        "append"
    ).parquet(landing_path)


def load_landing(warehouse: Warehouse, landing_path: str) -> int:
    """Load the Parquet responses at ``landing_path`` and return the number of new envelopes.

    Each daily partition's size is committed to bronze along with its rows, and a partition is reread only if its size
    has changed. Files outside the ``land_batches`` layout are treated as one additional partition.
    """
    folder = Folder(warehouse.spark, landing_path)
    loaded_sizes = warehouse.bronze.snapshot().marks
    entries = {name: folder / name for name in folder.names()}
    partitions = [
        entries.pop(name)
        for name in list(entries)
        if name.startswith(f"{LANDING_DAY}=")
    ]
    unpartitioned_paths = (
        [entry.path for entry in entries.values()] if partitions else [landing_path]
    )
    sizes = {
        partition.qualified_path(): partition.usage()[1] for partition in partitions
    }
    paths = {partition: [partition] for partition in sizes} | {
        folder.qualified_path(): unpartitioned_paths
    }
    sizes[folder.qualified_path()] = sum(
        Folder(warehouse.spark, path).usage()[1] for path in unpartitioned_paths
    )
    pending_sizes = {
        partition: size
        for partition, size in sizes.items()
        if loaded_sizes.get(partition, 0) != size and paths[partition]
    }
    if not pending_sizes:
        return 0
    reader = warehouse.spark.read.schema(LISTING_RESPONSES)
    responses = reader.parquet(
        *[path for partition in pending_sizes for path in paths[partition]]
    )
    return load_responses(warehouse, responses, pending_sizes).rows_loaded


def ingest_listings_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses into bronze and return the new envelopes."""
    result = load_responses(
        create_temp_warehouse(spark, data_dir), read_listing_responses(spark, data_dir)
    )
    return result.appended.select(
        F.col("origin").alias("batch_id"),
        "community",
        "run_id",
        "ingested_at",
        "source",
        "params",
        "raw_response",
        listings.child_count("raw_response").alias("child_count"),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines, retaining the raw text only for malformed ones."""
    malformed_text = F.when(F.col("state") == BROKEN, F.col("line_text")).alias(
        "line_text"
    )
    return parse_lines(lines).select(
        *LINE_KEY,
        "state",
        malformed_text,
        *BRONZE.names,
        F.col("file_name").alias("origin"),
    )


def _quarantine_malformed_lines(warehouse: Warehouse, parsed_lines: DataFrame) -> None:
    malformed_lines = parsed_lines.filter(F.col("state") == BROKEN).select(
        *LINE_KEY, "line_text"
    )
    insert_if_absent(warehouse.quarantine("broken_lines"), malformed_lines, LINE_KEY)


def load_files(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Append files without deduplicating. Files with malformed lines are rejected, and those lines are quarantined."""
    with scratch_space() as scratch:
        parsed_lines = scratch.keep(_validate_lines(lines))
        _quarantine_malformed_lines(warehouse, parsed_lines)
        rejected_files = (
            parsed_lines.filter(F.col("state") == BROKEN).select("file_name").distinct()
        )
        accepted_lines = lookup_join(
            parsed_lines.filter(F.col("state") == VALID),
            rejected_files,
            ["file_name"],
            "anti",
        )
        return _append_to_bronze(warehouse, accepted_lines, rejected_files.count())


def load_ndjson_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid batch files into bronze and return the new rows."""
    result = load_files(
        create_temp_warehouse(spark, data_dir),
        spread(read_batch_lines(spark, data_dir)),
    )
    child_count = listings.child_count("raw_response").alias("child_count")
    return result.appended.select(
        F.col("origin").alias("file_name"), *BRONZE.names, child_count
    )


def _update_envelope_ids(warehouse: Warehouse) -> None:
    """Sync the envelope ID index. At a thousandth the size of bronze, it saves each merge a full bronze scan."""
    id_table = warehouse.envelope_ids

    def append_ids(changes: DataFrame, marks: CommitMarkers) -> None:
        id_table.append(changes.select("run_id").hint("rebalance"), marks)
        id_table.compact(MOST_WRITES)

    sync_from_source(
        warehouse.bronze,
        id_table,
        lambda bronze: bronze.select("run_id").hint("rebalance"),
        append_ids,
    )


def _insert_new_envelopes(warehouse: Warehouse, parsed_lines: DataFrame) -> None:
    _quarantine_malformed_lines(warehouse, parsed_lines)
    valid_lines = parsed_lines.filter(F.col("state") == VALID).select(
        "run_id", *LINE_KEY
    )
    first_lines = first_per_key(valid_lines, ["run_id"], LINE_KEY)
    if warehouse.bronze.exists():
        _update_envelope_ids(warehouse)
    with scratch_space() as scratch:
        new_lines = scratch.keep(
            filter_new_rows(
                Batch.of(scratch, first_lines, ["run_id"]), warehouse.envelope_ids
            )
        )
        warehouse.bronze.append(
            parsed_lines.join(new_lines, list(LINE_KEY), "semi").select(
                *STORED_BRONZE_SCHEMA.names
            )
        )


def merge_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the first occurrence of each envelope not yet in bronze. Malformed lines are rejected individually.

    The merge is idempotent: redelivered files and job reruns add no duplicates.
    """
    with scratch_space() as scratch:
        _insert_new_envelopes(warehouse, scratch.keep(_validate_lines(lines)))


def merge_files_with_report(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge as in ``merge_files`` and return the action taken for each non-blank line."""
    base_version = warehouse.bronze.version()
    parsed_lines = materialize(_validate_lines(lines))
    _insert_new_envelopes(warehouse, parsed_lines)

    is_valid = F.col("state") == VALID
    run_id = F.when(is_valid, F.col("run_id")).alias("run_id")
    non_blank_lines = parsed_lines.filter(F.col("state") != BLANK).select(
        *LINE_KEY, "state", run_id
    )
    first_lines = (
        non_blank_lines.filter(is_valid)
        .groupBy("run_id")
        .agg(F.min(F.struct(*LINE_KEY)).alias("first"))
    )
    matched_ids = lookup_join(
        warehouse.bronze.read().select("run_id"),
        first_lines.select("run_id"),
        ["run_id"],
        "semi",
    )
    copy_counts = matched_ids.groupBy("run_id").agg(F.count("*").alias("bronze_copies"))
    inserted_ids = warehouse.bronze.added_since(base_version).select(
        "run_id", F.lit(True).alias("is_new")
    )
    envelopes = first_lines.join(copy_counts, "run_id").join(
        inserted_ids, "run_id", "left"
    )
    action = (
        F.when(~is_valid, "rejected")
        .when(F.col("is_new").isNull(), "known")
        .when(F.struct(*LINE_KEY) == F.col("first"), "inserted")
        .otherwise("repeated")
    )
    enriched_lines = lookup_join(non_blank_lines, envelopes, ["run_id"], "left")
    return enriched_lines.select(
        *LINE_KEY, action.alias("action"), "run_id", "bronze_copies"
    )


def bronze_idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch files into bronze by envelope ID and return the action taken for each line."""
    return merge_files_with_report(
        create_temp_warehouse(spark, data_dir),
        spread(read_batch_lines(spark, data_dir)),
    )


def _verify_rewrite(original: DataFrame, written: DataFrame) -> None:
    def compute_fingerprint(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*"), F.sum(F.xxhash64(*BRONZE.names).cast("decimal(20, 0)"))
        )

    expected, actual = (
        compute_fingerprint(original).union(compute_fingerprint(written)).collect()
    )
    if tuple(expected) != tuple(actual):
        raise ValueError(
            f"The rewrite of bronze lost or changed rows: {expected} against {actual}"
        )


def rewrite_bronze(bronze: Table, envelopes: DataFrame) -> None:
    """Overwrite bronze with ``envelopes``, partitioned by day. Abort if the written rows differ from the input."""
    if "origin" not in envelopes.columns:
        envelopes = envelopes.withColumn("origin", F.lit(None).cast("string"))
    bronze.replace(
        envelopes.select(*STORED_BRONZE_SCHEMA.names),
        audit=partial(_verify_rewrite, envelopes),
    )


def compact_bronze(bronze: Table) -> None:
    """Rewrite adopted external files into daily partitions and compact partitions written by multiple loads."""
    bronze.absorb_adopted(_verify_rewrite)
    bronze.compact()


def bronze_partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by ingestion date and return statistics for each partition."""
    bronze = Warehouse.temporary(spark).bronze
    rewrite_bronze(bronze, read_posts_raw(spark, data_dir))
    grouped_by_day = bronze.read().groupBy("ingest_day")
    return grouped_by_day.agg(
        F.count("*").alias("envelopes"),
        F.count_distinct("run_id").alias("distinct_envelopes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.coalesce(F.sum(F.octet_length("raw_response")), F.lit(0)).alias(
            "payload_bytes"
        ),
    )
