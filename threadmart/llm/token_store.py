"""Parquet storage for a tokenized corpus, laid out for selective reads.

::

    <store>/tokens/part-*.parquet     doc_id, shard, offset, n_tokens, metadata, ids
    <store>/shards/part-*.parquet     shard, first_id, last_id, documents, longest, n_tokens, start

Files and rows are sorted by ``doc_id`` and use small row groups and pages, so Parquet statistics and
page indexes prune a filter on ids or positions down to a few pages. Lengths and metadata are separate
columns that can be read without the token ids. ``offset`` is relative to the start of its shard, so
shards can be written in parallel; the shard manifest records each shard's global start position. The
manifest is written last, so a store without one is incomplete.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from threadmart.llm.encoding import Encoding
from threadmart.llm.tasks import map_batches, prepare_workers
from threadmart.storage.folder import Folder

# Cap the shard count to bound the size of the broadcast manifest. Past this limit, shards get larger instead.
MAX_SHARDS = 1 << 19
# Estimated per-row overhead in bytes, excluding the text, used to size shards.
ROW_BYTES = 64


@dataclass(frozen=True)
class ShardLayout:
    """Shard sizing and Parquet encoding options.

    ``ids`` is 'dictionary' (smaller for typical text) or 'delta'. Sorted columns are always
    delta-encoded. A shard holds about ``shard_bytes`` of text, or less if cores would otherwise be idle.
    """

    ids: str = "dictionary"
    shard_bytes: int = 128 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.ids not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are stored as 'dictionary' or 'delta', not {self.ids!r}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # The version 2 writer delta-encodes integer columns that have no dictionary.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#ids.list.element": self.ids == "dictionary",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary by a factor of 1000, so the writer must check its buffer size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoding: Encoding,
        layout: ShardLayout = ShardLayout(),
        metadata: Sequence[str] = (),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "TokenStore":
        """Tokenize the full text of every row into a new store. An existing store is never overwritten.

        Null or empty text produces only the end token. Duplicate rows are preserved. Rows with the same id
        are ordered by text hash, and null ids sort last. Other columns are dropped unless listed in
        ``metadata``; those are nested in a struct to avoid name collisions. Empty input gives an empty store.
        ``documents`` is read three times (sizing, range sampling and writing), so it should be a plain scan.
        """
        store = cls(documents.sparkSession, path)
        prepare_workers(store.spark)
        input_df = documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.coalesce(text_column, F.lit("")).alias("text"),
            *([F.struct(*metadata).alias("metadata")] if metadata else []),
        )
        total_bytes = (
            input_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        )
        parallelism = store.spark.sparkContext.defaultParallelism
        num_shards = min(
            max(math.ceil(total_bytes / layout.shard_bytes), parallelism), MAX_SHARDS
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_df = input_df.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_df = sorted_df.withColumns(
            {"text": F.make_valid_utf8("text"), "shard": F.spark_partition_id()}
        )
        schema = StructType(list(sorted_df.drop("text").schema))
        schema.add("offset", "long").add("n_tokens", "long").add(
            "ids", ArrayType(IntegerType())
        )
        encoded_df = sorted_df.mapInArrow(
            partial(_encode_shard, store.spark.sparkContext.broadcast(encoding)), schema
        )
        encoded_df.write.options(**layout.writer_options()).parquet(
            store._place("tokens")
        )
        _list_shards(store._tokens()).write.parquet(store._place("shards"))
        return store

    def shards(self) -> DataFrame:
        return self.spark.read.parquet(self._place("shards"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``ids``, any ``metadata``, and the global token offset ``start``.

        Filters and projections are pushed down to the Parquet scan.
        """
        return self._placed(self._tokens())

    def checksums(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids_crc32), checksumming the ids as little-endian 32-bit integers."""
        documents = self.documents().select("doc_id", "start", "n_tokens", "ids")
        return map_batches(
            documents,
            _with_checksums,
            "doc_id long, start long, n_tokens long, ids_crc32 long",
        )

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return the tokens in the global range ``[start, end)``, as one (doc_id, start, ids) row per document."""
        overlaps = (
            (F.col("start") < end)
            & (F.col("start") + F.col("n_tokens") > start)
            & F.lit(start < end)
        )
        shard_position = F.struct("shard", "start")
        first, last = (
            self.shards()
            .filter(overlaps)
            .agg(F.min(shard_position), F.max(shard_position))
            .first()
        )
        pushdown_filter = F.lit(False)
        if first:
            max_doc_tokens = (
                self.shards().filter(F.col("shard") == first.shard).first().longest
            )
            shard, offset = F.col("shard"), F.col("offset")
            pushdown_filter = (
                shard.between(first.shard, last.shard)
                & (
                    (shard > first.shard)
                    | (offset > start - first.start - max_doc_tokens)
                )
                & ((shard < last.shard) | (offset < end - last.start))
            )
        begin = F.greatest("start", F.lit(start))
        ids = F.slice(
            "ids",
            (begin - F.col("start") + 1).cast("int"),
            F.least(end - begin, "n_tokens").cast("int"),
        )
        overlapping_df = self._placed(self._tokens().filter(pushdown_filter)).filter(
            overlaps
        )
        return overlapping_df.select("doc_id", begin.alias("start"), ids.alias("ids"))

    def _place(self, name: str) -> str:
        return (Folder(self.spark, self.path) / name).path

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(self._place("tokens"))

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined_df = tokens.join(
            F.broadcast(self.shards().select("shard", "start")), "shard"
        )
        return joined_df.withColumn("start", F.col("start") + F.col("offset")).drop(
            "shard", "offset"
        )


def _encode_shard(
    encoding: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, offset = encoding.value.encoder(), 0
    for batch in batches:
        ids = encode(batch["text"])
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        output = batch.drop_columns("text").append_column(
            "offset", pa.array(offset + np.cumsum(lengths) - lengths)
        )
        yield output.append_column("n_tokens", pa.array(lengths)).append_column(
            "ids", ids
        )
        offset += int(lengths.sum())


def _with_checksums(batch: pa.RecordBatch) -> list:
    ids = batch["ids"].flatten().to_numpy().astype("<u4")
    ends = np.cumsum(batch["ids"].value_lengths().to_numpy())
    return [
        *batch.drop_columns("ids").columns,
        [zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, ends[:-1])],
    ]


def _list_shards(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.max("n_tokens").alias("longest"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )
