"""Read and write the landing folder, which stores responses as JSON lines in ``community_key=<name>/fetch_day=<day>/``.

The community partition value is lowercased and URL-encoded so that any name is safe on any file system.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmart.functions import json_values
from threadmart.functions.times import utc_day
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.schemas import DATE, LISTING_RESPONSES, STRING
from threadmart.session import apply_required_settings, get_full_parallelism
from threadmart.sources.inputs import read_listing_responses
from threadmart.sources.listings import CHILDREN_PATH
from threadmart.storage.folder import Folder
from threadmart.storage.scratch import scratch_folder, scratch_space
from threadmart.storage.table import NULL_PARTITION

LANDING_SCHEMA = (
    StructType(list(LISTING_RESPONSES))
    .add("community_key", STRING)
    .add("fetch_day", DATE)
)

_PARTITION_COLUMNS = ("community_key", "fetch_day")
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to the landing folder. No file becomes visible until all have been written."""
    keyed_df = responses.withColumns(
        {
            "community_key": F.url_encode(F.lower("community")),
            "fetch_day": utc_day("fetched_at"),
        }
    )
    # Range partitioning keeps a small partition in one file and splits a large one across tasks.
    repartitioned_df = keyed_df.repartitionByRange(
        get_full_parallelism(responses.sparkSession), *_PARTITION_COLUMNS, "fetch_id"
    )
    target = Folder(responses.sparkSession, folder).create()
    if root := target.mounted_path():
        _write_to_disk(repartitioned_df, root)
    else:
        repartitioned_df.write.mode("append").partitionBy(*_PARTITION_COLUMNS).options(
            **json_values.ISO_TIMESTAMP_OPTIONS
        ).json(folder)


def _to_json_lines(df: DataFrame) -> DataFrame:
    """Return each row's partition ``folder`` and JSON ``line`` in Spark's writer format, clustered by folder."""
    escaped_key = F.replace(
        F.replace("community_key", F.lit("%"), F.lit("%25")), F.lit("*"), F.lit("%2A")
    )
    partition_values = [
        F.nullif(escaped_key, F.lit("")),
        F.col("fetch_day").cast("string"),
    ]
    folder = F.format_string(
        "community_key=%s/fetch_day=%s",
        *[F.coalesce(x, F.lit(NULL_PARTITION)) for x in partition_values],
    )
    line = F.to_json(
        F.struct("*").dropFields(*_PARTITION_COLUMNS), json_values.ISO_TIMESTAMP_OPTIONS
    )
    return df.sortWithinPartitions(*_PARTITION_COLUMNS).select(
        folder.alias("folder"), line.cast("binary").alias("line")
    )


def _write_to_disk(df: DataFrame, root: str) -> None:
    """Write hidden staging files from each task, then commit the files of successful task attempts.

    Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum it creates on
    local disk. With one directory per community and day, that takes far longer than the write itself.
    """

    def write_staging_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
        )
        file_name = f".part-{uuid.uuid4().hex}.json"
        staging_paths = []
        for folder, lines in groupby(rows, itemgetter(0)):
            staging_path = Path(root, folder, file_name)
            staging_path.parent.mkdir(parents=True, exist_ok=True)
            with staging_path.open("xb") as file:
                file.writelines(line + b"\n" for _, line in lines)
            staging_paths.append(str(staging_path))
        yield pa.record_batch({"draft": pa.array(staging_paths, pa.string())})

    def commit_file(row: Row) -> None:
        staging_path = Path(row["draft"])
        # A retried task may find that some of its files are already committed.
        if not (
            final_path := staging_path.with_name(staging_path.name.removeprefix("."))
        ).exists():
            staging_path.rename(final_path)

    with scratch_space() as scratch:
        scratch.keep(
            _to_json_lines(df).mapInArrow(write_staging_files, "draft string")
        ).foreach(commit_file)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed responses. A malformed line yields a row of nulls in its partition instead of failing the read.

    Parallelism is capped because most files are tiny, and by default Spark would launch one listing task per
    community and one read task for every few files.
    """
    apply_required_settings(spark)
    parallelism = get_full_parallelism(spark)
    original_setting = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING, str(min(parallelism, int(original_setting)))
    )
    try:
        return (
            spark.read.schema(LANDING_SCHEMA)
            .option("mode", "PERMISSIVE")
            .json(folder)
            .coalesce(parallelism)
        )
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_setting)


def summarize_arrivals(landed_df: DataFrame) -> DataFrame:
    """Count responses, listings, entries and bytes per community and day, based on the partition values."""
    # An empty community name is stored in the null partition.
    community = F.url_decode(F.coalesce("community_key", F.lit("")))
    parsed_df = landed_df.withColumns(
        {"community": community, "document": json_values.parse("body")}
    )
    return (
        parsed_df.withColumn(
            "entries", json_values.array_length("document", CHILDREN_PATH)
        )
        .groupBy("community", "fetch_day")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("document").isNull()).alias("unreadable"),
            F.count("entries").alias("listings"),
            F.coalesce(F.sum("entries"), F.lit(0)).alias("children"),
            F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
        )
    )


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the successful responses, then summarize the landing folder by community and day."""
    folder = scratch_folder(spark).path
    successful_df = read_listing_responses(spark, data_dir).filter(
        F.col("http_status") == 200
    )
    land_responses(deduplicate_by_key(successful_df, "fetch_id"), folder)
    return summarize_arrivals(read_landing_folder(spark, folder))
