"""Test atomic table writes, incremental merges, maintenance and scratch storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df
from tests.comparison import assert_same_rows, collect_tuples
from threadmart.operators import merge
from threadmart.plans.maintenance import maintain, get_storage_usage
from threadmart.storage import folder, scratch
from threadmart.storage.table import Table
from threadmart.storage.warehouse import partition_by_day


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver/events", partition_by_day("moment"))


@pytest.fixture
def events(spark):
    def make_events(**days: int | None):
        rows = [(key, day and at(f"2025-01-{day:02}")) for key, day in days.items()]
        return create_df(spark, "key string, moment timestamp", rows)

    return make_events


def days_by_key(df) -> dict:
    return {key: day and day.day for key, day in collect_tuples(df, "key", "day")}


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_columns(table, events):
    table.replace(events())
    assert table.read().columns == ["key", "moment", "day"] and table.read().isEmpty()


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(table, events, write):
    table.replace(events(a=1))
    df = events(b=2, c=3).repartition(2)
    failing_df = df.filter(
        F.when(F.col("key") == "c", F.raise_error("lost")).otherwise(True)
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert days_by_key(table.read()) == {"a": 1}


def test_failed_audit_aborts_write(table, events):
    def reject_write(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table.replace(events(a=1))
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(events(b=2, c=3), audit=reject_write)
    assert days_by_key(table.read()) == {"a": 1}


def test_self_overwrite_preserves_snapshot_isolation(table, events):
    table.replace(events(a=1, b=2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 'a'"))
    assert days_by_key(table.read()) == {"a": 1}
    assert days_by_key(snapshot_df) == {"a": 1, "b": 2}


def test_published_file_cannot_be_overwritten(warehouse):
    warehouse.folder.publish_json("note.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        warehouse.folder.publish_json("note.json", {"writer": 2})
    assert warehouse.folder.read_json("note.json") == {"writer": 1}


def test_read_prunes_unselected_partitions(table, events):
    table.append(events(a=1, b=2, c=None))
    df = table.read({date(2025, 1, 2), None})
    assert days_by_key(df) == {"b": 2, "c": None}
    assert not any("2025-01-01" in path for path in df.inputFiles())


def test_added_since_returns_only_new_rows(table, events):
    table.append(events(a=1))
    version = table.version()
    table.append(events(b=1))
    assert days_by_key(table.added_since(version)) == {"b": 1}


def test_compaction_does_not_count_as_new_rows(table, events):
    table.append(events(a=1))
    table.append(events(b=1))
    version = table.version()
    table.compact()
    table.append(events(c=1))
    assert days_by_key(table.added_since(version)) == {"c": 1}


def test_added_since_includes_unread_rows_after_compaction_and_expiration(
    table, events
):
    table.append(events(a=1, untouched=2))
    version = table.version()
    table.append(events(b=1))
    table.compact()
    assert days_by_key(table.added_since(version)) == {"b": 1}
    table.expire()
    assert days_by_key(table.added_since(version)) == {"a": 1, "b": 1, "untouched": 2}


def test_finds_latest_version_for_any_snapshot_count(table):
    for version in range(1, 35):
        (table.folder / "snapshots").publish_json(
            f"{version:010}.json", {"version": version}
        )
        assert table.version() == table.snapshot().version == version


@pytest.mark.parametrize(
    "partitioning", [None, partition_by_day("moment")], ids=["whole", "by day"]
)
def test_compaction_respects_write_threshold_and_preserves_rows_and_progress_markers(
    warehouse, events, partitioning
):
    table = warehouse.table("live/events", partitioning)
    path_counts = []
    for batch_id, key in enumerate("abc"):
        table.append(events(**{key: 1}), {"batch": batch_id})
        table.compact(most_writes=2)
        path_counts.append(len(table.current_paths()))
    assert path_counts == [1, 2, 1] and table.mark("batch") == 2
    assert_same_rows(collect_tuples(table.read(), "key"), [("a",), ("b",), ("c",)])


def test_upsert_moves_rows_and_skips_unaffected_partitions(table, events):
    def overwrite(existing_df, incoming_df):
        return existing_df.join(incoming_df, "key", "anti").unionByName(incoming_df)

    table.replace(events(a=1, b=1, c=2, d=None))
    version = table.version()
    merge.upsert(table, events(a=3, e=None), ["key"], overwrite)
    assert days_by_key(table.read()) == {"a": 3, "b": 1, "c": 2, "d": None, "e": None}
    assert table.partitions_changed_since(version) == {
        date(2025, 1, 1),
        date(2025, 1, 3),
        None,
    }


def test_apply_diff_writes_only_changes(table, events):
    table.replace(events(same=1, gone=2, moved=3))
    version = table.version()
    merge.apply_diff(table, events(same=1, moved=4, new=4), ["key"])
    assert days_by_key(table.read()) == {"same": 1, "moved": 4, "new": 4}
    assert date(2025, 1, 1) not in table.partitions_changed_since(version)


def test_sync_from_source_applies_missed_changes(warehouse, table, events):
    summary = warehouse.table("gold/counts")

    def sync_summary() -> list[tuple]:
        merge.sync_from_source(
            table,
            summary,
            lambda df: df.groupBy("day").count(),
            lambda changes_df, markers: summary.append(
                changes_df.groupBy("day").agg(F.sum("sign").alias("count")), markers
            ),
        )
        return sorted(collect_tuples(summary.read().groupBy(F.day("day")).sum("count")))

    table.replace(events(a=1, b=2))
    sync_summary()
    table.append(events(c=2))
    merge.apply_diff(table, events(b=2, c=2), ["key"])
    table.compact()
    assert sync_summary() == sync_summary() == [(1, 0), (2, 2)]
    table.replace(events(d=3))
    assert sync_summary() == [(3, 1)]


def stored_rows(table) -> int:
    return get_storage_usage(table).first().stored_rows


def upsert_latest(table, df) -> None:
    merge.upsert_newer(table, df, ["key"], ["moment"])


def test_upsert_writes_only_changed_rows_and_replay_is_noop(table, events):
    table.replace(events(**{f"key{index}": 2 for index in range(500)}))
    batch_df = events(key1=3, key2=1, key3=2, key4=None, new=None)
    upsert_latest(table, batch_df)
    files = sorted(Path(table.folder.path).rglob("*"))
    version = table.version()
    assert (
        stored_rows(table) == 503 and table.row_count() == table.read().count() == 501
    )
    assert sorted(collect_tuples(table.changes_since(1), "key", "sign")) == [
        ("key1", -1),
        ("key1", 1),
        ("new", 1),
    ]
    upsert_latest(table, batch_df)
    assert (
        sorted(Path(table.folder.path).rglob("*")) == files
        and table.version() == version
    )


def test_key_moved_back_to_partition_survives_compaction_of_other_partitions(
    spark, table, events, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_WRITES", 2)
    table.replace(events(a=1, b=2))
    for day in (2, 3, 2, 1, 2):
        merge.apply_diff(table, events(a=day, b=2), ["key"])
        assert days_by_key(table.read()) == {"a": day, "b": 2}
        assert_same_rows(
            collect_tuples(spark.sql(table.as_sql(["key", "moment"]))),
            collect_tuples(events(a=day, b=2)),
        )


def test_incremental_compaction_skips_large_write(warehouse, spark):
    table = warehouse.table("live/ids")
    for row_count in (50_000, 1, 1, 1, 1):
        table.append(spark.range(row_count).coalesce(1))
    large_write_path = table.current_paths()[0]
    table.compact(most_writes=4)
    assert (
        len(table.current_paths()) == 2
        and table.current_paths()[0] == large_write_path
        and table.read().count() == 50_004
    )


def test_maintenance_respects_version_retention_and_allows_later_upserts(table, events):
    table.replace(events(a=1, b=1))
    upsert_latest(table, events(a=2))
    assert maintain(table, keep_versions=2) == [] and days_by_key(
        table.read(version=2)
    ) == {"a": 2, "b": 1}
    assert maintain(table) == [] and stored_rows(table) == 2
    version = table.version()
    assert maintain(table) == [] and table.version() == version
    upsert_latest(table, events(a=3, b=3))
    assert days_by_key(table.read()) == {"a": 3, "b": 3}


@pytest.mark.parametrize(
    "step",
    [(Table, "_commit"), (folder.Folder, "remove_if_own")],
    ids=lambda step: step[1],
)
def test_interrupted_maintenance_leaves_rows_unchanged(
    table, events, monkeypatch, step
):
    table.replace(events(a=1, b=1))
    upsert_latest(table, events(a=2))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(*step)
        maintain(table)
    assert days_by_key(table.read()) == {"a": 2, "b": 1}
    assert maintain(table) == [] and stored_rows(table) == 2


def test_files_from_previous_runs_are_reported_but_not_deleted(
    table, events, monkeypatch
):
    table.replace(events(a=1))
    (previous_run_path,) = map(Path, table.current_paths())
    monkeypatch.setattr(folder, "_own_paths", set())
    for day in (2, 3):
        table.replace(events(a=day))
    assert (
        maintain(table) == [str(previous_run_path.parent)]
        and previous_run_path.exists()
        and stored_rows(table) == 2
    )


def test_obsolete_paths_are_reported_but_not_deleted(warehouse, table, events):
    table.replace(events(a=1))
    (first_path,) = table.current_paths()
    table.replace(events(a=1, b=2))
    second_paths = table.current_paths()
    table.append(events(c=2))
    third_path = table.current_paths()[-1]
    table.compact()
    assert set(warehouse.obsolete_paths()) == {
        str(Path(first_path).parent),
        second_paths[1],
        str(Path(third_path).parent),
    }
    assert all(Path(path).exists() for path in warehouse.obsolete_paths())


def test_scratch_tables_use_shared_directory_and_are_cleaned_up(spark):
    with scratch.scratch_space() as space:
        (file_uri,) = space.keep(spark.range(3).coalesce(1)).inputFiles()
        file = Path(file_uri.removeprefix("file://"))
        assert (
            file.is_relative_to(scratch.shared_path(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()
