"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set has a
signature of ``NUM_PERMUTATIONS`` MinHash values; the fraction of matching values estimates the Jaccard
similarity of two sets. A run starts with all sets in one bucket. Each bucket samples 1 / threshold signature
positions on average and partitions its sets by the value at each one, so a pair at the threshold shares one
child bucket in expectation and a less similar pair shares fewer. Small buckets are then compared pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmart.llm.arrays import expand_ranges, mix64, slice_by_budget
from threadmart.llm.tasks import map_batches
from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import ScratchSpace

NUM_PERMUTATIONS = 128
# Each set's paths are computed independently, so buckets are only grouped and counted after this many splits.
SPLITS_PER_SHUFFLE = 4
# Depth assumed when choosing the initial number of runs. Deeper buckets trigger additional runs.
PLANNED_DEPTH = 12
PAIR_BATCH_SIZE = 8192

_PERMUTATIONS = (
    mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64)).astype(np.uint32) | 1
)


def compute_minhashes(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit MinHash values per set. Sets begin at ``starts`` and must be non-empty."""
    elements_u32 = elements.astype(np.uint32)
    minhashes = np.stack(
        [
            np.minimum.reduceat(elements_u32 * factor, starts)
            for factor in _PERMUTATIONS
        ],
        axis=1,
    )
    return mix64(minhashes.astype(np.uint64)).astype(np.uint16)


def _tokens(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, NUM_PERMUTATIONS
    )


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search that finds pairs at or above ``threshold`` with probability at least ``recall``.

    Buckets with at most ``bucket_rows`` sets are small enough to compare pairwise.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_rows: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n) * p**n * q ** (NUM_PERMUTATIONS - n)
                for n in range(NUM_PERMUTATIONS + 1)
            ],
            float,
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values for a candidate pair. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), (1 - self.recall) / 100)
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall when a pair must survive ``depth`` splits."""
        similarity = (
            np.arange(self.least_agreement, NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        )
        p_extra_child, num_children = math.modf(1 / self.threshold)
        p_survive = np.ones_like(similarity)
        for _ in range(depth):
            p_survive = 1 - (1 - similarity * p_survive) ** num_children * (
                1 - p_extra_child * similarity * p_survive
            )
        match_probs = self._agreement_odds[self.least_agreement :]
        return next(
            runs
            for runs in count(1)
            if match_probs @ (1 - (1 - p_survive) ** runs) >= self.recall
        )

    def buckets(
        self, sketches: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Bucket (id, sketch) rows, returning (path, id, sketch) for small buckets and (path, id) for dense ones.

        A large bucket is dense if it retains over half of its parent's rows. Its sets are so similar that splitting
        would multiply the work, so all are candidates. Other large buckets at least halve, which bounds the depth.
        """
        all_levels = []
        completed_runs = 0
        depth = PLANNED_DEPTH
        while completed_runs < (required_runs := self.runs_for(depth)):
            levels = list(
                self._run(sketches, range(completed_runs, required_runs), scratch)
            )
            all_levels = all_levels + levels
            completed_runs = required_runs
            depth = max(depth, SPLITS_PER_SHUFFLE * len(levels))
        members = reduce(DataFrame.unionByName, all_levels)
        is_small = F.col("rows") <= self.bucket_rows
        return members.filter(is_small).drop("rows"), members.filter(~is_small).select(
            "path", "id"
        )

    def _run(
        self, sketches: DataFrame, run_ids: range, scratch: ScratchSpace
    ) -> Iterator[DataFrame]:
        """Yield the leaf buckets of the given runs, one level at a time, excluding singleton buckets."""
        sketches = sketches.select("id", "sketch")
        row_count = F.col("rows")
        needs_split = (row_count > self.bucket_rows) & (
            (F.col("parent_rows") == 0) | (2 * row_count <= F.col("parent_rows"))
        )
        members = sketches.withColumns(
            {
                "paths": F.lit(list(run_ids)).cast("array<long>"),
                "rows": F.lit(0).cast("long"),
            }
        )
        while True:
            children = map_batches(
                members, self._split, "path long, id long, parent_rows long"
            )
            bucket_sizes = (
                children.groupBy("path", "parent_rows")
                .agg(F.count("*").alias("rows"))
                .filter(row_count > 1)
            )
            non_singletons = lookup_join(
                children.drop("parent_rows"), bucket_sizes, ["path"]
            )
            level, metrics = scratch.keep_measured(
                lookup_join(non_singletons, sketches, ["id"]),
                open=F.count_if(needs_split),
            )
            yield level.filter(~needs_split).drop("parent_rows")
            if not metrics["open"]:
                return
            members = level.filter(needs_split).select(
                "id", "sketch", F.array("path").alias("paths"), "rows"
            )

    def _split(self, members: pa.RecordBatch) -> list[np.ndarray]:
        """Assign child buckets. Sampling is seeded by the path hash, so a bucket's members use the same positions."""
        signatures = _tokens(members["sketch"])
        row_indices = members["paths"].value_parent_indices().to_numpy()
        paths = mix64(members["paths"].flatten().to_numpy().view(np.uint64))
        for _ in range(SPLITS_PER_SHUFFLE):
            child_counts = (1 / self.threshold + (paths >> 11) / 2.0**53).astype(
                np.int64
            )
            parents, child_indices = expand_ranges(
                np.zeros_like(child_counts), child_counts
            )
            row_indices = row_indices[parents]
            seeds = mix64(paths[parents] + child_indices.view(np.uint64))
            paths = mix64(
                seeds
                ^ signatures[row_indices, (seeds % NUM_PERMUTATIONS).view(np.int64)]
            )
        return [
            paths.view(np.int64),
            members["id"].to_numpy()[row_indices],
            members["rows"].to_numpy()[row_indices],
        ]

    def candidates(
        self, buckets: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare sketches pairwise within each bucket and yield batches of similar pairs as flat member indices."""
        signatures = _tokens(buckets.flatten().field("sketch"))
        sizes = buckets.value_lengths().to_numpy()
        starts = np.arange(len(signatures)) + 1
        ends = np.repeat(np.cumsum(sizes), sizes)
        for batch in slice_by_budget(ends - starts, PAIR_BATCH_SIZE):
            left, right = expand_ranges(starts[batch], ends[batch])
            left += batch.start
            matches = (
                signatures.take(left, axis=0) == signatures.take(right, axis=0)
            ).view(np.uint8)
            is_similar = matches.sum(axis=1, dtype=np.uint8) >= self.least_agreement
            yield left[is_similar], right[is_similar]
