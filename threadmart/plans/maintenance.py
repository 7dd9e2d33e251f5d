"""Maintenance for merged tables: compact small files and expire old versions to limit storage growth."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.plans.incremental import (
    INCREMENT_START,
    LATE_WEEK_START,
    build_silver_out_of_order,
)
from threadmart.storage.scratch import materialize
from threadmart.storage.table import Table


def maintain(table: Table, keep_versions: int = 1) -> list[str]:
    """Compact ``table``, expire its old versions and return the unreferenced paths that ``Table.expire`` left behind.

    Each step commits before the next and none changes the data, so it is safe to interrupt at any point.
    """
    table.compact()
    return table.expire(keep_versions)


def get_storage_usage(table: Table) -> DataFrame:
    """Return one row with the table's stored file, byte and record counts, including superseded data."""
    spark = table.folder.spark
    data_path = (table.folder / "data").path
    files = spark.read.load(data_path, "binaryFile", recursiveFileLookup=True)
    records = spark.read.load(
        data_path, table.file_format, table.schema(), recursiveFileLookup=True
    )
    file_stats = files.agg(
        F.count("*").alias("data_files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("stored_bytes"),
    )
    return file_stats.withColumn("stored_rows", records.agg(F.count("*")).scalar())


def silver_compact_and_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's live-row and storage statistics after four merges and after each of two maintenance runs."""
    table = build_silver_out_of_order(spark, data_dir, LATE_WEEK_START, INCREMENT_START)

    def capture_stats(phase: str) -> DataFrame:
        live_stats = F.struct(
            F.count("*").alias("live_rows"),
            F.zeroifnull(F.sum("score")).alias("total_score"),
            F.zeroifnull(
                F.sum(F.octet_length(F.concat_ws("", "title", "selftext")))
            ).alias("text_bytes"),
        )
        storage_stats = get_storage_usage(table)
        stats = storage_stats.withColumn("live", table.read().agg(live_stats).scalar())
        return materialize(
            stats.select(F.lit(phase).alias("moment"), "live.*", *storage_stats.columns)
        )

    phase_stats = [capture_stats("merged")]
    for phase in ("maintained", "repeated"):
        maintain(table)
        phase_stats.append(capture_stats(phase))
    return reduce(DataFrame.union, phase_stats)
