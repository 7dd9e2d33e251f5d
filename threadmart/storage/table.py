"""Versioned tables with atomic commits and a write cost proportional to the size of the change.

Spark's ``overwrite`` deletes before it writes, and its ``append`` exposes files as they arrive, so
a failed job leaves a partial table. Here every write goes to a new folder, and a small numbered
snapshot file then lists the folders that make up the table::

    <table>/data/write=<id>/[<partition>=<day>/]part-*.parquet
    <table>/data/retired=<id>/[<partition>=<day>/]part-*.parquet
    <table>/snapshots/0000000007.json

Upserts are merge-on-read: they append the new rows and write tombstones (``retired``) for the superseded
ones, which reads exclude with an anti join. ``compact`` applies the tombstones. Spark reads and writes all
rows; this module only tracks the list of folders. A table supports one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmart.session import run_concurrently
from threadmart.storage.folder import Folder

# The table version whose merge wrote a row, or null. Together with the key, it identifies one version of a row.
REVISION = "_revision"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RETIRED = "retired"

Partitions = Collection[date | None]
CommitMarkers = dict[str, int]


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: a date column ``name`` that ``derive`` computes from the ``source`` column."""

    name: str
    source: str
    derive: Callable[[str], Column]

    def value(self) -> Column:
        return self.derive(self.source).alias(self.name)


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version: managed ``folders``, external paths (``adopted``) and commit markers (``marks``).

    ``absorbed`` lists external paths that have since been copied into the table. ``gained`` lists the folders
    and paths holding this version's data changes. ``rows`` is the live row count of the managed folders, and
    ``keys`` are the join keys that match tombstones to data rows. ``replaced_in`` is the version of the last
    full overwrite, and versions before ``oldest`` have expired.
    """

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    marks: CommitMarkers = field(default_factory=dict)
    absorbed: list[str] = field(default_factory=list)
    gained: list[str] = field(default_factory=list)
    rows: int = 0
    keys: list[str] = field(default_factory=list)
    replaced_in: int = 0
    oldest: int = 0


def _parse_partition(folder: str) -> date | None:
    """Parse the partition date from a folder path. An unpartitioned table is treated as a single null partition."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else date.fromisoformat(value)


def _classify_folders(folders: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """Split folders into clean data, dirty data and tombstones. Data is dirty if its partition has tombstones."""
    tombstones = [folder for folder in folders if folder.startswith(_RETIRED)]
    dirty_partitions = set(map(_parse_partition, tombstones))
    clean = [
        folder for folder in folders if _parse_partition(folder) not in dirty_partitions
    ]
    return clean, sorted(set(folders) - {*clean, *tombstones}), tombstones


def _snapshot_name(version: int) -> str:
    return f"{version:010}.json"


@dataclass(frozen=True)
class Table:
    """A stateless handle to a table's folder. Every call sees the latest commit."""

    folder: Folder
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    on_commit: Callable[["Table"], None] | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, or the latest one. Version 0 is the table before its first write."""
        version = self.version() if version is None else version
        return (
            Snapshot(**(self.folder / "snapshots").read_json(_snapshot_name(version)))
            if version
            else Snapshot()
        )

    def version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, and streaming creates too many to list."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def exists(self) -> bool:
        return not self._lacks(1)

    def mark(self, name: str) -> int | None:
        """Return the named commit marker, a progress value that a writer committed together with its rows."""
        return self.snapshot().marks.get(name)

    def schema(self) -> StructType:
        """Return the stored schema with its column metadata, or an empty schema before the first write."""
        schema_json = self.snapshot().schema
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def row_count(self) -> int:
        """Return the row count from snapshot metadata. Runs a Spark job only if the table has external files."""
        snapshot = self.snapshot()
        return self._scan(snapshot).count() if snapshot.adopted else snapshot.rows

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, including its partition column, optionally limited to the given partitions."""
        return self.revisable(partitions, version).drop(REVISION)

    def revisable(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the same rows as ``read``, plus the ``REVISION`` column that ``revise`` needs to delete them."""
        snapshot = self.snapshot(version)
        if partitions is None:
            return self._scan(snapshot)
        rows = self._scan(
            replace(
                snapshot,
                folders=[
                    f for f in snapshot.folders if _parse_partition(f) in partitions
                ],
            )
        )
        return (
            rows.filter(in_partitions(F.col(self.partitioning.name), partitions))
            if snapshot.adopted
            else rows
        )

    def as_sql(self, columns: Sequence[str]) -> str:
        """Build a standalone SQL query that selects ``columns`` directly from the latest version's files."""
        snapshot = self.snapshot()
        select_list = ", ".join(f"`{name}`" for name in columns)

        def to_relation(folders: list[str]) -> str:
            return self._sql_path(
                f"{(self.folder / 'data').qualified_path()}/{{{','.join(folders)}}}"
            )

        clean, dirty, tombstones = _classify_folders(snapshot.folders)
        sources = [to_relation(clean)] * bool(clean) + [
            self._sql_path(path) for path in snapshot.adopted
        ]
        if dirty:
            join_condition = " AND ".join(
                f"live.`{name}` <=> gone.`{name}`"
                for name in (*snapshot.keys, REVISION)
            )
            sources.append(
                f"{to_relation(dirty)} live ANTI JOIN {to_relation(tombstones)} gone ON {join_condition}"
            )
        if sources:
            return " UNION ALL ".join(
                f"SELECT {select_list} FROM {source}" for source in sources
            )
        nulls = (
            f"CAST(NULL AS {self.schema()[name].dataType.simpleString()}) AS `{name}`"
            for name in columns
        )
        return f"SELECT {', '.join(nulls)} WHERE FALSE"

    def changed_since(self, version: int) -> bool:
        """Return whether the data may have changed since ``version``. Compaction does not count as a change."""
        return self._gained_since(version) != []

    def changes_since(self, version: int) -> DataFrame | None:
        """Return rows inserted (``sign`` 1) and deleted (-1) after ``version``. Deleted rows may omit long text values.

        Returns None if the table was overwritten or that history has expired; consumers must then do a full refresh.
        """
        current = self.snapshot()
        changed_paths = self._gained_since(version)
        if changed_paths is None:
            return None
        external_paths = [path for path in changed_paths if path in current.adopted]
        clean, dirty, tombstones = _classify_folders(
            [folder for folder in changed_paths if folder not in external_paths]
        )
        changes = self._scan(
            replace(current, folders=clean + dirty, adopted=external_paths)
        ).withColumn("sign", F.lit(1))
        if tombstones:
            changes = changes.unionByName(
                self._load(current, tombstones).withColumn("sign", F.lit(-1))
            )
        return changes.drop(REVISION)

    def added_since(self, version: int) -> DataFrame:
        """Return rows added to an append-only table after ``version``, or all rows if that history is unavailable."""
        changes = self.changes_since(version)
        return self.read() if changes is None else changes.drop("sign")

    def partitions(self) -> set[date | None]:
        return {_parse_partition(folder) for folder in self.snapshot().folders}

    def partitions_changed_since(self, version: int) -> set[date | None]:
        changed_folders = set(self.snapshot(version).folders) ^ set(
            self.snapshot().folders
        )
        return {_parse_partition(folder) for folder in changed_folders}

    def partitions_of(self, rows: DataFrame) -> set[date | None]:
        """Collect the distinct partition values of ``rows``. There is at most one per calendar day."""
        return {
            row[0]
            for row in rows.select(self.partitioning.value()).distinct().collect()
        }

    def current_paths(self) -> list[str]:
        """Return the latest version's paths. For tools that read files directly, ``compact`` a merged table first."""
        snapshot = self.snapshot()
        return [
            (self.folder / "data" / folder).path for folder in snapshot.folders
        ] + snapshot.adopted

    def obsolete_paths(self, since_version: int | None = None) -> list[str]:
        """Return folders unreferenced from ``since_version`` (default: latest) onward, including failed writes."""
        data_dir = self.folder / "data"
        latest_version = self.version()
        referenced = {
            f
            for version in range(since_version or latest_version, latest_version + 1)
            for f in self.snapshot(version).folders
        }
        referenced_parents = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        partitions = {
            f"{parent}/{partition}"
            for parent in referenced_parents
            for partition in (data_dir / parent).names()
        }
        return sorted(
            (data_dir / folder).path
            for folder in (set(data_dir.names()) | partitions)
            - referenced_parents
            - referenced
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Register external files in an append-only table without copying or modifying them. Idempotent."""
        base = self.snapshot()
        path = Folder(self.folder.spark, path).qualified_path()
        if path not in base.adopted + base.absorbed:
            pending = replace(
                base,
                schema=schema.jsonValue(),
                adopted=[*base.adopted, path],
                gained=[path],
            )
            # Fail fast on an invalid path; once committed, it would break every later read.
            self._scan(replace(pending, folders=[], adopted=[path]))
            self._commit(pending)

    def append(self, rows: DataFrame, marks: CommitMarkers | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        base, (new_folders, count) = self.snapshot(), self._write(rows)
        pending = replace(
            base,
            folders=base.folders + new_folders,
            gained=new_folders,
            rows=base.rows + count,
        )
        self._commit(replace(pending, schema=self._schema_of(rows)), marks)
        return count

    def replace(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite all rows and commit markers. ``audit`` receives the staged data and can abort by raising."""
        base, (new_folders, count) = self.snapshot(), self._write(rows)
        pending = Snapshot(
            base.version,
            self._schema_of(rows),
            new_folders,
            rows=count,
            oldest=base.oldest,
        )
        if audit:
            audit(self._scan(pending).drop(REVISION))
        self._commit(replace(pending, replaced_in=base.version + 1), marks)

    def revise(
        self,
        keys: Sequence[str],
        deletes: DataFrame,
        inserts: DataFrame,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Apply deletes and inserts in a single commit, writing only the changed rows.

        ``deletes`` must come from ``revisable``, and the change must keep ``keys`` unique.
        Columns missing from either input are filled with nulls.
        """
        base = self.snapshot()
        if base.adopted or (base.keys and base.keys != list(keys)):
            raise ValueError(
                f"{self.folder.path} holds adopted files or has other keys, so it cannot be revised"
            )
        schema = StructType.fromJson(base.schema).add(REVISION, "long")
        inserts = inserts.withColumn(REVISION, F.lit(base.version + 1))
        rows_by_prefix = {"write": inserts, _RETIRED: deletes}
        writes = [
            partial(self._write, _conform_to_schema(rows, schema), prefix)
            for prefix, rows in rows_by_prefix.items()
        ]
        (new_folders, insert_count), (tombstones, delete_count) = run_concurrently(
            self.folder.spark, writes
        )
        if new_folders or tombstones or marks:
            pending = replace(
                base,
                folders=base.folders + new_folders + tombstones,
                gained=new_folders + tombstones,
                rows=base.rows + insert_count - delete_count,
            )
            self._commit(replace(pending, keys=list(keys)), marks)

    def compact(
        self,
        most_writes: int = 1,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each partition that has more than ``most_writes`` writes, applying ``transform`` if given.

        Repeatedly compacting a growing table would rewrite all of it each time. To limit write amplification,
        leading writes that are larger than all later ones combined are skipped, unless ``most_writes`` is 1.
        """
        base = self.snapshot()
        folders_by_partition = defaultdict(list)
        for folder in base.folders:
            folders_by_partition[_parse_partition(folder)].append(folder)
        fragmented = [
            folders
            for folders in folders_by_partition.values()
            if len(folders) > most_writes
        ]
        if to_compact := [
            folder
            for folders in fragmented
            for folder in self._lighter(folders, most_writes // 2)
        ]:
            rows = self._scan(replace(base, folders=to_compact, adopted=[]))
            new_folders, count = self._write(transform(rows) if transform else rows)
            retained_folders = [
                folder for folder in base.folders if folder not in to_compact
            ]
            removed_count = rows.count() - count if transform else 0
            self._commit(
                replace(
                    base,
                    folders=retained_folders + new_folders,
                    gained=[],
                    rows=base.rows - removed_count,
                )
            )

    def expire(self, keep_versions: int = 1) -> list[str]:
        """Expire all but the latest ``keep_versions`` versions.

        Must not run concurrently with a writer or with readers of the expiring versions.

        Unreferenced folders are deleted if this application wrote them. The library never deletes data from
        earlier runs, so those paths are returned for the storage owner to clean up.
        """
        if keep_versions < 1:
            raise ValueError("The newest version must be kept")
        base = self.snapshot()
        oldest = max(base.oldest, base.version - keep_versions + 1, 1)
        obsolete = self.obsolete_paths(oldest)
        if obsolete != self.obsolete_paths(max(base.oldest, 1)):
            self._commit(replace(base, oldest=oldest, gained=[]))
        return [
            path
            for path in obsolete
            if not Folder(self.folder.spark, path).remove_if_own()
        ]

    def absorb_adopted(self, audit: Callable[[DataFrame, DataFrame], None]) -> None:
        """Copy external data into managed partitions. ``audit`` receives source and copy, and can abort by raising."""
        base = self.snapshot()
        if base.adopted:
            external_df = self._scan(replace(base, folders=[]))
            new_folders, count = self._write(external_df)
            pending = replace(
                base,
                folders=new_folders,
                adopted=[],
                absorbed=base.absorbed + base.adopted,
                gained=[],
            )
            audit(external_df, self._scan(pending))
            self._commit(
                replace(
                    pending, folders=base.folders + new_folders, rows=base.rows + count
                )
            )

    def _gained_since(self, version: int) -> list[str] | None:
        current = self.snapshot()
        if version < current.replaced_in:
            return None
        if not version:
            return current.folders + current.adopted
        paths_by_version = {
            v: self.snapshot(v).gained for v in range(version + 1, current.version + 1)
        }
        expired = {
            folder
            for v, paths in paths_by_version.items()
            if v < current.oldest
            for folder in paths
        }
        changed_paths = [
            folder for paths in paths_by_version.values() for folder in paths
        ]
        unavailable = expired - {
            *self.snapshot(current.oldest).folders,
            *current.adopted,
        } | set(current.absorbed)
        return changed_paths if unavailable.isdisjoint(changed_paths) else None

    def _lighter(self, folders: list[str], max_skipped: int) -> list[str]:
        """Select a partition's folders to compact, skipping up to ``max_skipped`` large leading writes.

        Nothing is skipped if the partition has tombstones, since they may refer to rows in any write.
        """
        if not max_skipped or any(folder.startswith(_RETIRED) for folder in folders):
            return folders
        sizes = [(self.folder / "data" / folder).usage()[1] for folder in folders]
        return folders[
            next(
                i
                for i, size in enumerate(sizes)
                if i == max_skipped or size <= sum(sizes[i + 1 :])
            ) :
        ]

    def _lacks(self, version: int) -> bool:
        return not (self.folder / "snapshots" / _snapshot_name(version)).exists()

    def _schema_of(self, rows: DataFrame) -> dict:
        derived_columns = (REVISION, self.partitioning and self.partitioning.name)
        return StructType(
            [column for column in rows.schema if column.name not in derived_columns]
        ).jsonValue()

    def _write(self, rows: DataFrame, prefix: str = "write") -> tuple[list[str], int]:
        """Write ``rows`` and return the new folders and the row count. An empty write leaves no folder behind."""
        name = f"{prefix}={uuid.uuid4().hex}"
        observation = Observation()
        target = (self.folder / "data" / name).claim()
        partition_cols = []
        if self.file_format == "parquet" and REVISION not in rows.columns:
            rows = rows.withColumn(REVISION, F.lit(None).cast("long"))
        if self.partitioning:
            partition_cols = [self.partitioning.name]
            # Rebalance to write few files per partition and split skewed partitions across tasks.
            rows = rows.withColumn(*partition_cols, self.partitioning.value()).hint(
                "rebalance", *partition_cols
            )
        rows.observe(observation, F.count("*").alias("rows")).write.save(
            target.path, self.file_format, partitionBy=partition_cols
        )
        if not observation.get["rows"]:
            target.remove_if_own()
            return [], 0
        return (
            [f"{name}/{partition}" for partition in target.names()]
            if partition_cols
            else [name]
        ), observation.get["rows"]

    def _commit(self, snapshot: Snapshot, marks: CommitMarkers | None = None) -> None:
        snapshot = replace(
            snapshot,
            version=snapshot.version + 1,
            marks={**snapshot.marks, **(marks or {})},
        )
        (self.folder / "snapshots").publish_json(
            _snapshot_name(snapshot.version), asdict(snapshot)
        )
        if self.on_commit:
            self.on_commit(self)

    def _sql_path(self, path: str) -> str:
        return f"{self.file_format}.`{path.replace('`', '``')}`"

    def _load(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, which must be either all data folders or all tombstone folders."""
        spark = self.folder.spark
        data_dir = self.folder / "data"
        schema = StructType.fromJson(snapshot.schema)
        if self.file_format == "parquet":
            schema.add(REVISION, "long")
        if self.partitioning:
            schema.add(self.partitioning.name, "date")
        if not folders:
            return _conform_to_schema(spark.range(0).drop("id"), schema)
        reader = (
            spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", data_dir.path)
        )
        return reader.load([(data_dir / folder).path for folder in folders]).selectExpr(
            *[f"`{n}`" for n in schema.names]
        )

    def _scan(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"{self.folder.path} has not been built yet")
        clean, dirty, tombstones = _classify_folders(snapshot.folders)
        scans = (
            [self._load(snapshot, clean)]
            if clean or not (dirty or snapshot.adopted)
            else []
        )
        if dirty:
            data_df = self._load(snapshot, dirty)
            tombstones_df = self._load(snapshot, tombstones)
            scans.append(
                data_df.join(
                    tombstones_df,
                    [
                        data_df[n].eqNullSafe(tombstones_df[n])
                        for n in (*snapshot.keys, REVISION)
                    ],
                    "anti",
                )
            )
        for path in snapshot.adopted:
            partition_exprs = [self.partitioning.value()] if self.partitioning else []
            schema = StructType.fromJson(snapshot.schema)
            external_df = self.folder.spark.read.load(path, self.file_format, schema)
            scans.append(
                external_df.select(
                    *schema.names,
                    F.lit(None).cast("long").alias(REVISION),
                    *partition_exprs,
                )
            )
        return reduce(DataFrame.unionByName, scans)


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing ones with nulls."""
    existing_columns = set(rows.columns)
    values = [
        f"`{name}`" if name in existing_columns else "NULL" for name in schema.names
    ]
    casts = [
        f"CAST({value} AS {column.dataType.simpleString()}) AS `{column.name}`"
        for value, column in zip(values, schema)
    ]
    return rows.selectExpr(*casts)


def in_partitions(day: Column, partitions: Partitions) -> Column:
    """Return a null-safe predicate for whether ``day`` is in ``partitions``, which may include None. Never null."""
    is_match = day.isin(
        [partition for partition in partitions if partition is not None]
    )
    return F.when(day.isNull(), F.lit(None in partitions)).otherwise(is_match)
