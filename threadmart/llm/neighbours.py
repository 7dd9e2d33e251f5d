"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

The corpus is hash-partitioned by id into shards and the queries into blocks, so both stay bounded even if
a third of the vectors are identical. Each task searches one shard's tree for one block, and Spark selects
each query's top k across shards, pruning candidates before the shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.llm.tasks import prepare_workers
from threadmart.llm.vantage_tree import NearestNeighborSearch, VantageTree
from threadmart.operators.ranking import first_per_key, top_n_per_key
from threadmart.storage.scratch import ScratchSpace

# On uniformly distributed high-dimensional vectors this prunes little and loses no recall; on
# structured vectors it prunes most of each tree and still keeps recall well above 90%.
RELAXATION = 1.5
MIN_SHARDS = 8
MAX_TASKS = 200_000


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    count: int = 5,
    relaxation: float = RELAXATION,
    shard_values: int = 1 << 21,
    block_values: int = 1 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, the neighbour's id and ``score`` (exact cosine similarity in double precision).

    Each query gets up to ``count`` nearest neighbours, excluding the row with its own id. Ties go to the smaller
    id. A ``relaxation`` of 1 is exact search; higher values prune more aggressively. Each shard holds about
    ``shard_values`` vector elements and each query block about ``block_values``.

    Rows are skipped if their id is null, or their vector is null, empty, all zeros, or has a null or non-finite value.
    Vectors of different dimensions are never compared. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if count < 1 or relaxation < 1:
        raise ValueError("Both the count and the relaxation must be 1 or more")
    prepare_workers(corpus.sparkSession)
    points, num_shards = _prepare_vectors(
        corpus, id_column, vector_column, shard_values
    )
    query_points, num_blocks = _prepare_vectors(
        queries, id_column, vector_column, block_values
    )
    num_shards = max(num_shards, MIN_SHARDS)
    points = points.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_points = query_points.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    # Partition size does not reflect search cost, so Spark must not coalesce these partitions.
    num_tasks = min(2 * num_shards * num_blocks, MAX_TASKS)
    keys = ["dimensions", "shard", "block"]
    cogrouped = (
        points.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .cogroup(query_points.repartition(num_tasks, *keys).groupBy(*keys))
    )
    candidates = cogrouped.applyInArrow(
        partial(_search, count, relaxation), "query_id long, id long, score double"
    )
    top_k = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "id"], count, "rank"
    )
    return top_k.select(
        "query_id", F.col("rank").cast("int"), F.col("id").alias(id_column), "score"
    )


def recall(
    retrieved: DataFrame, ground_truth: DataFrame, id_column: str = "vec_id"
) -> float:
    """Return the fraction of ``ground_truth`` neighbours that were retrieved, or 1 if ``ground_truth`` is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", id_column, F.lit(1).alias("hit")),
        ["query_id", id_column],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of partitions they need."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, so one comparison filters out both.
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    deduplicated = first_per_key(
        vectors.filter(F.col("id").isNotNull() & is_valid), ["id"], ["vector"]
    )
    # Even a low-dimensional vector takes a full row in a leaf's cosine similarity matrix.
    total_values = F.sum(F.greatest("dimensions", F.lit(64)))
    prepared, metrics = ScratchSpace().keep_measured(
        deduplicated.withColumn("dimensions", F.size("vector")), values=total_values
    )
    return prepared, math.ceil((metrics["values"] or 1) / values_per_partition)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(table.num_rows, -1)


def _search(
    count: int, relaxation: float, points: pa.Table, queries: pa.Table
) -> pa.Table:
    query_ids = np.zeros(0, np.int64)
    neighbours = np.zeros((0, count), np.int64)
    scores = np.zeros((0, count))
    if points.num_rows and queries.num_rows:
        search = NearestNeighborSearch(
            VantageTree(*_to_numpy(points)), *_to_numpy(queries), count, relaxation
        )
        query_ids = queries["id"].to_numpy()
        neighbours = search.neighbours
        scores = search.scores
    is_valid = np.isfinite(scores)
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_valid)[0]],
            "id": neighbours[is_valid],
            "score": scores[is_valid],
        }
    )
