"""Run micro-batch jobs over a source directory, or replay a stored table in place."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmart.schemas import TIMESTAMP
from threadmart.session import create_local_df
from threadmart.storage.folder import Folder
from threadmart.storage.table import CommitMarkers, Table
from threadmart.storage.warehouse import Warehouse

MAX_BATCH_BYTES = 256 << 30
DEFAULT_NUM_CHUNKS = 3
_SAMPLE_ROWS_PER_CHUNK = 300


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream. Spark retries a batch with the same rows and batch ID (``number``)."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> CommitMarkers:
        """Commit markers to store with a write that must not be applied twice."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return False if this is a retry of a batch already committed to ``table``."""
        last_batch_id = table.mark(self.stream_id)
        return last_batch_id is None or last_batch_id < self.number


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``merge`` must be idempotent, as a batch may be retried after stopping at any point.

    Spark does not push column pruning out of ``foreachBatch``, so ``schema`` lists only the columns the job needs.
    """

    name: str
    schema: StructType
    merge: Callable[[Warehouse, MicroBatch], None]


def run_stream(
    job: StreamJob,
    warehouse: Warehouse,
    source_path: str,
    trigger_interval: str | None = None,
    batch_bytes: int | None = MAX_BATCH_BYTES,
    part: tuple[str, Column] | None = None,
) -> None:
    """Merge the unprocessed Parquet files under ``source_path`` in micro-batches of up to ``batch_bytes``.

    With a ``trigger_interval``, such as '1 minute', run continuously; otherwise return once all available files are
    processed. ``part`` is a (name, filter) pair defining a separately checkpointed stream of only the matching rows.
    """
    stream_name, row_filter = part or (job.name, F.lit(True))
    checkpoint_dir = warehouse.folder / "streams" / stream_name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.merge(
            warehouse,
            MicroBatch(batch_df, checkpoint_dir.read_json("metadata")["id"], batch_id),
        )

    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    # By default, the file source ignores files more than a week older than the newest one.
    reader = warehouse.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit_options
    )
    stream_df = reader.schema(job.schema).parquet(source_path).filter(row_filter)
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    query = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_range_filters(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[Column]:
    """Build ascending range filters on ``order_col`` from sampled boundaries, nulls first. Each row matches exactly one."""
    column = F.col(order_col)
    is_timestamp = df.schema[order_col].dataType == TIMESTAMP
    values_df = df.select(F.unix_micros(column) if is_timestamp else column).dropna()
    sample_df = values_df.orderBy(F.rand(seed=0)).limit(
        (num_ranges - 1) * _SAMPLE_ROWS_PER_CHUNK
    )
    sample = sorted(value for (value,) in sample_df.collect())
    boundaries = sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )
    boundaries = [
        F.timestamp_micros(F.lit(boundary)) if is_timestamp else F.lit(boundary)
        for boundary in boundaries
    ]
    lower_filters = [F.lit(True), *[column >= boundary for boundary in boundaries]]
    upper_filters = [
        *[(column < boundary) | column.isNull() for boundary in boundaries],
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def replay_to_temp_warehouse(
    spark: SparkSession,
    job: StreamJob,
    path: str,
    order_col: str,
    num_chunks: int = DEFAULT_NUM_CHUNKS,
    batch_bytes: int = MAX_BATCH_BYTES,
    order_matters: bool = False,
) -> Warehouse:
    """Stream the Parquet table directly from ``path`` into a temporary warehouse and return that warehouse.

    Rows are replayed in ``num_chunks`` ascending ranges of ``order_col``, and the stream stops after each. A range is
    read in batches of at most ``batch_bytes`` of files. If the table is roughly sorted by that column, Parquet
    statistics let each range skip the others' data; otherwise, use one chunk to scan the table only once. Files are
    unordered, so with ``order_matters`` each range is a single batch, and ranges are added as the size limit requires.
    """
    warehouse, (parent, _, name) = Warehouse.temporary(spark), Folder(
        spark, path
    ).qualified_path().rpartition("/")
    total_bytes = Folder(spark, path).usage()[1]
    source_df = spark.read.schema(job.schema).parquet(path)
    range_filters = _build_range_filters(
        source_df,
        order_col,
        max(num_chunks, math.ceil(total_bytes / batch_bytes) * order_matters),
    )
    for chunk_index, range_filter in enumerate(range_filters):
        # The file source accepts a single file only through a glob pattern.
        max_bytes = None if order_matters else batch_bytes
        part = (f"{job.name}-{chunk_index}", range_filter)
        run_stream(
            job, warehouse, f"{parent}/{{{name}}}", batch_bytes=max_bytes, part=part
        )
    if not total_bytes:
        job.merge(
            warehouse, MicroBatch(create_local_df(spark, [], job.schema), job.name, 0)
        )
    return warehouse
