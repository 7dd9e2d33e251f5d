"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Chosen Path search generates candidate pairs from the distinct sets.
3. Each set is assigned to the *group* of its lowest-id candidate, groups are partitioned into *cells* of
   bounded size, and candidates are emitted as cell pairs. Thousands of near-duplicates therefore produce
   a few rows rather than millions, and each pair of sets maps to exactly one cell pair, regardless of
   how many buckets the sets share.
4. Each task computes exact similarities for a cell pair, counts the links (pairs that meet the
   threshold), and emits only enough edges to keep the classes (connected components) connected.

Only candidate texts are shuffled. Counting links in a large cluster of distinct near-duplicates takes
work proportional to the number of links, distributed evenly across tasks. Deduplication does not need
counts, so it first links a large cluster to a few anchor sets and then compares only sets that are not
yet connected.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.llm.chosen_path import ChosenPath, compute_minhashes
from threadmart.llm.shingles import build_shingle_sets, pairwise_jaccard
from threadmart.llm.tasks import map_batches, apply_text_udf
from threadmart.operators.graphs import connected_components
from threadmart.operators.joins import lookup_join
from threadmart.operators.key_filter import bloom_filter_by_keys
from threadmart.operators.ranking import (
    first_per_key,
    top_n_per_key,
    deduplicate_by_key,
)
from threadmart.session import get_full_parallelism
from threadmart.storage.scratch import materialize, scratch_space

# Approximate cell capacity in sets or shingles, whichever limit is reached first.
CELL_SETS = 1024
SHINGLES_PER_CELL = 1 << 19
ANCHOR_SETS = 32


def compute_jaccard_classes(
    documents: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, ``class_id``, ``n_links`` and ``n_copies``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the search threshold. ``n_links``
    counts a document's links, of which ``n_copies`` are to identical sets. ``class_id`` is the minimum id in its
    connected component. Text is split on whitespace, case is ignored, and shingles are compared as 64-bit hashes.

    A text with fewer than ``shingle_size`` words forms a single shingle, so null, empty and blank texts are duplicates
    of each other. Long texts are not truncated. Rows that share an id are treated as one document, whose text is
    chosen independently of row order. Rows with a null id are excluded, other columns are ignored, and empty input
    yields empty output.
    """
    join = _SimilarityJoin(
        _texts(documents, id_column, text_column), search, shingle_size, counted=True
    )
    return join.classes().withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest-id document in each class of ``compute_jaccard_classes``.

    Rows with a null id cannot be linked and are always kept.
    """
    rows = _texts(documents, id_column, text_column, F.struct("*").alias("row"))
    classes = _SimilarityJoin(
        rows.drop("row"), search, shingle_size, counted=False
    ).classes()
    duplicate_ids = materialize(
        classes.filter(F.col("id") != F.col("class_id")).select("id")
    )
    representatives = first_per_key(
        rows.join(duplicate_ids, "id", "anti"), ["id"], ["version"]
    )
    return representatives.select("row.*").union(
        documents.filter(F.col(id_column).isNull())
    )


def _texts(
    documents: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    text = F.col(text_column)
    return documents.dropna(subset=id_column).select(
        F.col(id_column).cast("long").alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("version"),
        *extra_columns,
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join of ``texts``. Skips comparisons within a known class unless ``counted`` is set."""

    texts: DataFrame
    search: ChosenPath
    shingle_words: int
    counted: bool

    def classes(self) -> DataFrame:
        summarize = partial(_summarize_shingle_sets, self.shingle_words)
        summary = apply_text_udf(
            self.texts.sparkSession,
            summarize,
            "digest binary, size long, sketch binary",
            "text",
        )
        summaries = self.texts.select("id", "version", summary.alias("summary")).select(
            "id", "version", "summary.*"
        )
        summaries = materialize(first_per_key(summaries, ["id"], ["version"]))
        sets = materialize(
            summaries.groupBy("digest")
            .agg(
                F.min(F.struct("id", "version", "size", "sketch")).alias("first"),
                F.count("*").alias("documents"),
            )
            .select("digest", "documents", "first.*")
        )
        links = self._links(sets)
        components = connected_components(
            links.select(F.col("id").alias("a"), F.col("root").alias("b"))
        )
        classes_by_digest = (
            sets.join(
                links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(
                "digest",
                F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("documents") - 1).alias(
                    "n_links"
                ),
                (F.col("documents") - 1).alias("n_copies"),
            )
        )
        return lookup_join(
            summaries.select("id", "digest"), classes_by_digest, ["digest"]
        ).drop("digest")

    def _links(self, sets: DataFrame) -> DataFrame:
        """Return (id, links, root) rows, where ``root`` is an id in the same class.

        Summing ``links`` by id gives the number of documents linked to each set.
        """
        with scratch_space() as scratch:
            small_buckets, large_buckets = self.search.buckets(sets, scratch)
            hubs = self._hubs(small_buckets, large_buckets).join(
                sets.select("id", "version", "size", "documents"), "id"
            )
            cells = _assign_cells(
                scratch.keep(hubs.withColumn("root", F.lit(None).cast("long")))
            )
            cells, metrics = scratch.keep_measured(
                cells, in_crowds=F.count_if(F.col("parts") > 1)
            )
            if metrics["in_crowds"] and not self.counted:
                cells = scratch.keep(_assign_cells(scratch.keep(self._anchored(cells))))
            members = lookup_join(
                small_buckets,
                cells.select("id", "cell", F.coalesce("root", "id").alias("class")),
                ["id"],
            )
            cell_pairs = map_batches(
                _collect_small_buckets(members),
                partial(_find_cell_pairs, self.search),
                "first long, second long",
            )
            links = self._verified(
                cells,
                cell_pairs.union(
                    _large_bucket_cell_pairs(large_buckets, cells)
                ).distinct(),
            )
            return materialize(
                links.union(cells.dropna(subset="root").select("id", F.lit(0), "root"))
            )

    def _hubs(self, small_buckets: DataFrame, large_buckets: DataFrame) -> DataFrame:
        """Return each set that has a candidate, with ``hub`` as the minimum id among the set and its candidates."""
        small_bucket_hubs = map_batches(
            _collect_small_buckets(small_buckets),
            partial(_find_min_candidates, self.search),
            "id long, hub long",
        )
        large_bucket_hubs = lookup_join(
            large_buckets,
            large_buckets.groupBy("path").agg(F.min("id").alias("hub")),
            ["path"],
        )
        return (
            small_bucket_hubs.union(large_bucket_hubs.select("id", "hub"))
            .groupBy("id")
            .agg(F.min("hub").alias("hub"))
        )

    def _anchored(self, cells: DataFrame) -> DataFrame:
        """Assign a ``root`` to sets in large groups that link to one of the group's first ``ANCHOR_SETS`` sets."""
        large_groups = cells.filter(F.col("parts") > 1)
        anchor_cell = F.xxhash64("group")
        anchors = (
            top_n_per_key(large_groups, ["group"], ["id"], ANCHOR_SETS)
            .drop("place")
            .withColumn("cell", anchor_cell)
        )
        cell_pairs = large_groups.select(
            anchor_cell.alias("first"), F.col("cell").alias("second")
        ).distinct()
        roots = (
            self._verified(large_groups.union(anchors), cell_pairs)
            .groupBy("id")
            .agg(F.min("root").alias("root"))
        )
        return cells.drop("root", "parts").join(roots, "id", "left")

    def _verified(self, cells: DataFrame, cell_pairs: DataFrame) -> DataFrame:
        pairs_by_cell = cell_pairs.withColumn(
            "cell", F.explode(F.array_distinct(F.array("first", "second")))
        )
        texts = deduplicate_by_key(
            bloom_filter_by_keys(self.texts, cells, ["id"]), "id", "version"
        )
        shingles = apply_text_udf(
            texts.sparkSession,
            partial(_serialize_shingle_sets, self.shingle_words),
            "binary",
            "text",
        )
        candidates = lookup_join(texts, cells, ["id", "version"]).select(
            "cell", "id", "documents", shingles.alias("shingles")
        )
        grouped = lookup_join(candidates, pairs_by_cell, ["cell"]).groupBy(
            "first", "second"
        )
        sets_by_pair = grouped.agg(
            F.collect_list(F.struct(*candidates.columns)).alias("sets")
        )
        return map_batches(
            sets_by_pair,
            partial(_verify_candidates, self.search.threshold),
            "id long, links long, root long",
        )


def _collect_small_buckets(members: DataFrame) -> DataFrame:
    """Collect the members of each small bucket into a single row."""
    return members.groupBy("path").agg(
        F.collect_list(F.struct(*members.drop("path").columns)).alias("members")
    )


def _assign_cells(hubs: DataFrame) -> DataFrame:
    """Add each set's ``group``, the group's cell count (``parts``) and the set's ``cell``.

    Sets are grouped by ``root`` when it is known, and by ``hub`` otherwise.
    """
    grouped = hubs.withColumn(
        "group", F.xxhash64(F.coalesce("root", "hub"), F.col("root").isNull())
    )
    load = F.sum(F.greatest(F.col("size") / SHINGLES_PER_CELL, F.lit(1 / CELL_SETS)))
    cell_counts = grouped.groupBy("group").agg(F.ceil(load).alias("parts"))
    return lookup_join(grouped, cell_counts, ["group"]).withColumn(
        "cell", F.xxhash64("group", F.pmod(F.xxhash64("id"), "parts"))
    )


def _large_bucket_cell_pairs(large_buckets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return cell pairs whose groups share a large bucket, excluding pairs within a group that has a root.

    A large cluster maps to the same few groups in all of its buckets, so its cells are paired only once.
    """
    group = F.struct("group", "parts", "root")
    bucket_groups = (
        lookup_join(large_buckets, cells.select("id", group.alias("one")), ["id"])
        .select("path", "one")
        .distinct()
    )
    pairs = (
        bucket_groups.join(bucket_groups.withColumnRenamed("one", "other"), "path")
        .select("one", "other")
        .distinct()
    )
    pairs = pairs.filter(
        "one.group < other.group OR (one.group = other.group AND one.root IS NULL)"
    )
    for side in ("one", "other"):
        exploded = pairs.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col(f"{side}.parts") - 1))
        )
        pairs = exploded.withColumn(side, F.xxhash64(f"{side}.group", "part")).drop(
            "part"
        )
        pairs = pairs.repartition(get_full_parallelism(cells.sparkSession), "one")
    return pairs.select(
        F.least("one", "other").alias("first"),
        F.greatest("one", "other").alias("second"),
    )


def _serialize_shingle_sets(shingle_size: int, texts: list[str]) -> list[bytes]:
    return [shingles.tobytes() for shingles in build_shingle_sets(texts, shingle_size)]


def _summarize_shingle_sets(
    shingle_size: int, texts: list[str]
) -> list[tuple[bytes, int, bytes]]:
    sets = build_shingle_sets(texts, shingle_size)
    sketches = compute_minhashes(
        np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    )
    return [
        (blake2b(shingles, digest_size=16).digest(), len(shingles), sketch.tobytes())
        for shingles, sketch in zip(sets, sketches)
    ]


def _get_member_field(buckets: pa.RecordBatch, name: str) -> np.ndarray:
    return buckets["members"].flatten().field(name).to_numpy()


def _find_min_candidates(
    search: ChosenPath, buckets: pa.RecordBatch
) -> list[np.ndarray]:
    ids = _get_member_field(buckets, "id")
    min_ids = ids.copy()
    has_candidate = np.zeros(len(ids), bool)
    for left, right in search.candidates(buckets["members"]):
        np.minimum.at(min_ids, left, ids[right])
        np.minimum.at(min_ids, right, ids[left])
        has_candidate[left] = has_candidate[right] = True
    return [ids[has_candidate], min_ids[has_candidate]]


def _find_cell_pairs(search: ChosenPath, buckets: pa.RecordBatch) -> list[np.ndarray]:
    (cells, cell_indices), encoded_pairs = (
        np.unique(_get_member_field(buckets, "cell"), return_inverse=True),
        [],
    )
    classes = _get_member_field(buckets, "class")
    for left, right in search.candidates(buckets["members"]):
        lower, upper = np.sort([cell_indices[left], cell_indices[right]], axis=0)[
            :, classes[left] != classes[right]
        ]
        encoded_pairs.append(np.unique(lower * len(cells) + upper))
    return [
        cells[side]
        for side in np.divmod(np.unique(np.concatenate(encoded_pairs)), len(cells))
    ]


def _verify_candidates(
    threshold: float, cell_pairs: pa.RecordBatch
) -> list[np.ndarray]:
    results = [
        _find_cell_links(threshold, **cell_pair) for cell_pair in cell_pairs.to_pylist()
    ]
    return list(np.concatenate(results, axis=1))


def _find_cell_links(
    threshold: float, first: int, second: int, sets: list[dict]
) -> np.ndarray:
    """Return the (id, links, root) columns for sets linked across two cells or within a single cell."""
    sides = [
        [member for member in sets if member["cell"] == cell]
        for cell in (first, second)
    ]
    if not all(sides):
        return np.zeros((3, 0), np.int64)
    ids, doc_counts = (
        [np.array([member[name] for member in side]) for side in sides]
        for name in ("id", "documents")
    )
    shingles = [
        [np.frombuffer(member["shingles"], np.uint64) for member in side]
        for side in sides
    ]
    adjacency = pairwise_jaccard(*shingles) >= threshold
    roots = _min_reachable_ids(adjacency, *ids)
    if first == second:
        columns = np.stack(
            [ids[0], adjacency @ doc_counts[0] - doc_counts[0], roots[0]]
        )
    else:
        columns = np.stack(
            [
                np.hstack(pair)
                for pair in (
                    ids,
                    (adjacency @ doc_counts[1], doc_counts[0] @ adjacency),
                    roots,
                )
            ]
        )
    return columns[:, columns[1] > 0]


def _min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable id for each node on both sides of a bipartite adjacency matrix."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        left, previous_left = (
            np.minimum(left, np.where(adjacency, right, left[:, None]).min(axis=1)),
            left,
        )
        if np.array_equal(left, previous_left):
            return left, right
