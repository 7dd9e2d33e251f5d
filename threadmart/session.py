"""Spark session settings and helpers that work with any session."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings affect results, so the readers apply them to any session they receive.
REQUIRED_SETTINGS = {
    # JSON allows duplicate keys in an object; without this setting such payloads are treated as invalid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no min/max statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runs and micro-batches reuse more plans than the default 100-entry cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("threadmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def get_full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark must not coalesce because data size understates their cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
