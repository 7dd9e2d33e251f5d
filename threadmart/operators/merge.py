"""Key-based table merges whose cost scales with the size of the change rather than the table.

Only changed rows are written. To find them, existing keys are pruned in three stages before any
shuffle: partition pruning where the key determines the partition, a key range predicate evaluated
against Parquet statistics, and a Bloom filter of the batch's keys. All key matching is null-safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.operators.key_filter import (
    bloom_filter_by_keys,
    semi_join_by_keys,
    get_filter_word_count,
)
from threadmart.schemas import STRING, LONG
from threadmart.storage.scratch import ScratchSpace, scratch_space
from threadmart.storage.table import REVISION, CommitMarkers, Table

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Compaction threshold, in writes per partition, for tables that receive frequent small changes.
MOST_WRITES = 100
# Commit marker on a derived table: the source version it was last synced to, or 0 if there is none.
SOURCE_VERSION = "source_version"


@dataclass(frozen=True)
class Batch:
    """Materialized incoming ``rows``, with their ``count`` and the partitions and key range used for pruning."""

    rows: DataFrame
    keys: Sequence[str]
    count: int
    partitions: set[date | None] | None
    key_range: Column

    @classmethod
    def of(
        cls,
        scratch: ScratchSpace,
        rows: DataFrame,
        keys: Sequence[str],
        target_table: Table | None = None,
    ) -> "Batch":
        """Materialize ``rows`` and collect pruning statistics. A key must never change partition in ``target_table``."""
        key = F.col(keys[0])
        aggregations = {"count": F.count("*")}
        if rows.schema[keys[0]].dataType in (STRING, LONG):
            aggregations |= {
                "least": F.min(key),
                "greatest": F.max(key),
                "named": F.count(key),
            }
        if target_table and target_table.partitioning:
            # Wrap the value in a struct so that collect_set keeps the null partition.
            aggregations["partitions"] = F.collect_set(
                F.struct(target_table.partitioning.value())
            )
        materialized, stats = scratch.keep_measured(rows, **aggregations)
        partitions = (
            {partition for (partition,) in stats["partitions"]}
            if "partitions" in stats
            else None
        )
        key_range = F.lit(True)
        if "least" in stats:
            has_null = stats["named"] < stats["count"]
            key_range = key.between(stats["least"], stats["greatest"]) | (
                key.isNull() & has_null
            )
        return cls(materialized, keys, stats["count"], partitions, key_range)

    def stored_in(self, table: Table) -> DataFrame:
        """Return the revisable rows of ``table`` whose key is in this batch."""
        return semi_join_by_keys(
            self._in_range(table),
            self.rows,
            self.keys,
            get_filter_word_count(self.count),
        )

    def likely_in(self, table: Table) -> DataFrame:
        """Return the ``stored_in`` rows plus Bloom filter false positives, which a join with the batch removes."""
        return bloom_filter_by_keys(
            self._in_range(table),
            self.rows,
            self.keys,
            get_filter_word_count(self.count),
        )

    def _in_range(self, table: Table) -> DataFrame:
        return table.revisable(self.partitions).filter(self.key_range)


def _build_batch(
    scratch: ScratchSpace, rows: DataFrame, keys: Sequence[str], table: Table
) -> Batch:
    return Batch.of(
        scratch,
        rows,
        keys,
        table if table.partitioning and table.partitioning.source in keys else None,
    )


def revise(
    table: Table,
    keys: Sequence[str],
    deletes: DataFrame,
    inserts: DataFrame,
    marks: CommitMarkers | None = None,
) -> None:
    """Call ``Table.revise``, then compact the table if enough small writes have accumulated."""
    table.revise(keys, deletes, inserts, marks)
    table.compact(MOST_WRITES)


def upsert(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    combine: Combine,
    marks: CommitMarkers | None = None,
) -> None:
    """Merge ``incoming``, which has few rows per key, into ``table`` in one commit.

    ``combine(existing, incoming)`` receives the existing rows for the incoming keys and returns at most one row per key.
    """
    if not table.exists():
        table.replace(combine(incoming.limit(0), incoming), marks)
        return
    with scratch_space() as scratch:
        batch = _build_batch(scratch, incoming, keys, table)
        existing = scratch.keep(batch.stored_in(table))
        revise(
            table,
            keys,
            existing,
            combine(existing.select(*incoming.columns), batch.rows),
            marks,
        )


def upsert_newer(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    large_columns: Sequence[str] = (),
    inherited: Sequence[str] = (),
    marks: CommitMarkers | None = None,
) -> None:
    """Upsert ``incoming`` rows (one per key) that are new or sort after the existing row by ``order``, nulls first.

    ``large_columns`` are never read from the table. Updates preserve existing non-null values of ``inherited`` columns.
    A batch with no new or newer rows writes no data.
    """
    if not table.exists():
        table.replace(incoming, marks)
        return
    with scratch_space() as scratch:
        batch = _build_batch(scratch, incoming, keys, table)
        sort_key = F.struct(*order)
        incoming_versions = batch.rows.select(*keys, sort_key.alias("_rival"))
        matched = lookup_join(
            batch.likely_in(table).drop(*large_columns),
            incoming_versions,
            keys,
            match_nulls=True,
        )
        matched = scratch.keep(
            matched.withColumn("_beaten", F.col("_rival") > sort_key).drop("_rival")
        )
        match_results = matched.select(
            *keys, F.struct("_beaten", *inherited).alias("_stored")
        )
        upserts = lookup_join(
            batch.rows, match_results, keys, "left", match_nulls=True
        ).filter("_stored._beaten IS NOT FALSE")
        upserts = upserts.withColumns(
            {name: F.coalesce(f"_stored.{name}", name) for name in inherited}
        )
        revise(table, keys, matched.filter("_beaten"), upserts, marks)


def join_before_after(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on ``keys``, nesting the other columns in ``before`` and ``after`` structs.

    A struct is null if its snapshot does not contain the key. Keys must be unique on both sides.
    """

    def nest_columns(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            F.struct(*keys).alias("_key"),
            F.struct(*rows.drop(*keys).columns).alias(name),
        )

    return (
        nest_columns(before, "before")
        .join(nest_columns(after, "after"), "_key", "full")
        .select("_key.*", "before", "after")
    )


def apply_diff(
    table: Table,
    desired: DataFrame,
    keys: Sequence[str],
    rows_to_replace: DataFrame | None = None,
    marks: CommitMarkers | None = None,
) -> None:
    """Replace ``rows_to_replace`` (default: all revisable rows) with ``desired``, writing only the differences."""
    existing = (
        table.revisable() if rows_to_replace is None else rows_to_replace
    ).select(*desired.columns, REVISION)
    is_changed = ~F.col("before").dropFields(REVISION).eqNullSafe(F.col("after"))
    with scratch_space() as scratch:
        changes = scratch.keep(
            join_before_after(existing, desired, keys).filter(is_changed)
        )
        deletes_and_inserts = [
            changes.filter(F.col(side).isNotNull()).select(*keys, f"{side}.*")
            for side in ("before", "after")
        ]
        revise(table, keys, *deletes_and_inserts, marks)


def filter_new_rows(batch: Batch, table: Table) -> DataFrame:
    """Return the batch rows whose key is not already in ``table``."""
    if not table.exists():
        return batch.rows
    existing_keys = batch.likely_in(table).select(*batch.keys).distinct()
    return lookup_join(batch.rows, existing_keys, batch.keys, "anti", match_nulls=True)


def insert_if_absent(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently append the ``rows`` (one per key) whose key is not already in ``table``.

    A given key must always map to the same partition.
    """
    if not table.exists():
        table.append(rows)
        return
    with scratch_space() as scratch:
        if (batch := Batch.of(scratch, rows, keys, table)).count:
            table.append(filter_new_rows(batch, table))
            table.compact(MOST_WRITES)


def sync_from_source(
    source: Table,
    target: Table,
    rebuild: Callable[[DataFrame], DataFrame],
    apply_changes: Callable[[DataFrame, CommitMarkers], None],
) -> None:
    """Sync ``target`` incrementally from the signed changes of ``source``, falling back to a full ``rebuild``.

    ``apply_changes`` must commit the markers it receives. They record the source version, so the next call catches up
    after a missed or interrupted one, and no change is applied twice.
    """
    synced_version = target.mark(SOURCE_VERSION)
    marks = {SOURCE_VERSION: source.version()}
    if synced_version and not source.changed_since(synced_version):
        return
    if synced_version and (changes := source.changes_since(synced_version)) is not None:
        apply_changes(changes, marks)
    else:
        target.replace(rebuild(source.read()), marks)
