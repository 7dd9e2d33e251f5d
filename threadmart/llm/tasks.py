"""Run NumPy code on Arrow batches inside Spark tasks, with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from threadmart.llm.arrays import slice_by_budget
from threadmart.storage.scratch import scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Process text in chunks of this size, because the intermediate arrays use about 30x as much memory.
CHUNK_BYTES = 1_000_000

_PACKAGE = Path(__file__).parent.parent
_initialized_app_ids: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if (
            spark.sparkContext.applicationId not in _initialized_app_ids
            and _PACKAGE.is_dir()
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))
            _initialized_app_ids.add(spark.sparkContext.applicationId)


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    target = scratch_folder(spark) / "threadmart-modules.zip"
    fs, path = target.hadoop()
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return target.qualified_path()


def text_bytes(text: Column | str) -> Column:
    """Cast text to binary so that even malformed UTF-8 can be passed to Python. Nulls become empty bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode ``text_bytes`` values and yield them in chunks. Texts are never split; an oversized one gets its own chunk."""
    for chunk in slice_by_budget(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES):
        yield [text.decode(errors="replace") for text in texts[chunk].to_pylist()]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], list],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to chunks of texts as an Arrow UDF. It must return one ``return_type`` value per text."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(chunk) for chunk in iter_text_chunks(texts)], arrow_type
        ).combine_chunks()

    return F.arrow_udf(process_texts, spark_type)(text_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], list[np.ndarray]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df``. It must return one array per column of ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(func(batch), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
