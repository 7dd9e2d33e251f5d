"""Test bronze ingestion, landing files, exports and compaction. The malformed lines and responses are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    envelope,
    frame,
    make_batch_lines,
    make_listing,
    make_post,
    make_response,
    write_parquet,
)
from tests.comparison import assert_same_rows, collect_tuples
from threadmart.operators.ordered import HOT_GROUP_ROWS_SETTING
from threadmart.plans import loading
from threadmart.schemas import BRONZE
from threadmart.session import get_full_parallelism
from threadmart.sources import landing, ndjson
from threadmart.storage.folder import Folder

PAGE = make_listing(make_post("a", title="жук"))


def test_failed_fetch_rejects_entire_batch(spark, warehouse):
    multiline_json = json.dumps(json.loads(PAGE), indent=1)
    responses = [
        make_response(1, "sound", "News", 429, None),
        make_response(2, "sound", "News", 200, multiline_json, attempt=2),
        make_response(3, "failed", "News", 200, PAGE),
        make_response(4, "failed", "Art", 200, "<html>"),
    ]
    result = loading.load_responses(
        warehouse, frame(spark, "listing_responses", responses * 2)
    )
    assert (result.rows_loaded, result.rejected) == (1, 1)
    assert collect_tuples(warehouse.bronze.read(), "run_id", "raw_response") == [
        ("sound/News", multiline_json)
    ]


def test_batch_is_loaded_only_once(spark, warehouse):
    first = make_response(1, "first", "News", 200, PAGE)
    second = make_response(2, "second", "News", 200, PAGE)
    loading.load_responses(warehouse, frame(spark, "listing_responses", [first]))
    second_load = loading.load_responses(
        warehouse, frame(spark, "listing_responses", [first, second])
    )
    assert collect_tuples(second_load.appended, "origin") == [("second",)]
    assert warehouse.bronze.read().count() == 2


def test_processed_landing_partition_is_reread_only_if_it_grows(
    spark, warehouse, tmp_path
):
    def land_and_load(*batch_ids: str) -> int:
        rows = [
            make_response(n, batch_id, "News", 200, PAGE)
            for n, batch_id in enumerate(batch_ids)
        ]
        loading.land_batches(
            frame(spark, "listing_responses", rows), str(tmp_path / "landing")
        )
        return loading.load_landing(warehouse, str(tmp_path / "landing"))

    assert land_and_load("20250119T230000Z", "20250120T060000Z") == 2
    for file in tmp_path.glob("landing/batch_day=2025-01-19/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert [land_and_load(), land_and_load("20250120T180000Z", "20250121T060000Z")] == [
        0,
        2,
    ]
    unpartitioned_rows = [make_response(9, "loose", "News", 200, PAGE)]
    write_parquet(
        tmp_path / "landing" / "loose.parquet", "listing_responses", unpartitioned_rows
    )
    assert [land_and_load(), land_and_load()] == [1, 0]


@pytest.mark.parametrize(
    "load", [loading.load_files, loading.merge_files, loading.merge_files_with_report]
)
def test_bronze_preserves_numeric_literals_in_payloads(spark, warehouse, load):
    payload = '{"z":[1734000000.0,1.50,9007199254740993.0,1e400,-0],"a":"\\"1.50\\" é"}'
    valid_line = f'{{"run_id": "a", "ingested_at": "20250121T093500Z", "params": 1.0E2, "raw_response": {payload}}}'
    load(
        warehouse,
        frame(
            spark,
            "batch_lines",
            make_batch_lines("sound", valid_line)
            + make_batch_lines("damaged", '{"run_id":"c"}}]]} junk'),
        ),
    )
    stored = collect_tuples(
        warehouse.bronze.read(), "ingested_at", "params", "raw_response"
    )
    assert stored == [(datetime(2025, 1, 21, 9, 35), "1.0E2", payload)]


def test_malformed_line_rejects_file_and_is_quarantined(spark, warehouse):
    lines = make_batch_lines(
        "sound", {"run_id": "a"}, " ", {"run_id": "a"}
    ) + make_batch_lines("damaged", {"run_id": "b"}, '{"run_id')
    result = loading.load_files(warehouse, frame(spark, "batch_lines", lines))
    assert (result.rows_loaded, result.rejected) == (2, 1)
    assert collect_tuples(warehouse.quarantine("broken_lines").read()) == [
        ("damaged", 2, '{"run_id')
    ]


def test_merge_files_is_idempotent(spark, warehouse, tmp_path):
    existing_path = write_parquet(
        tmp_path / "existing.parquet", "posts_raw", [envelope("known", PAGE)]
    )
    original_bytes = Path(existing_path).read_bytes()
    warehouse.adopt_bronze(existing_path)
    lines = make_batch_lines(
        "a", {"run_id": "known"}, {"run_id": "new", "source": "first"}, "[]"
    ) + make_batch_lines("b", {"run_id": "new"})
    for _ in range(2):
        loading.merge_files(warehouse, frame(spark, "batch_lines", lines))
    assert sorted(collect_tuples(warehouse.bronze.read(), "run_id", "source")) == [
        ("known", "forum"),
        ("new", "first"),
    ]
    assert warehouse.quarantine("broken_lines").read().count() == 1
    assert Path(existing_path).read_bytes() == original_bytes


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 500, HOT_GROUP_ROWS_SETTING: 50})
    files = {
        "long.json": [f"line {n}" for n in range(300)],
        "short.json": ["first", "", "third"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    actual = [
        (Path(path).name, *line)
        for path, *line in collect_tuples(ndjson.read_batch_files(spark, str(tmp_path)))
    ]
    assert_same_rows(
        actual,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_export_overwrites_previous_export_and_round_trips(spark, warehouse):
    envelopes = [
        envelope("nested", PAGE, "2025-01-19T10:00:00.000001", community="[Été] "),
        envelope("cut", '{"data": ', None, community=None),
        envelope("missing", None),
    ]
    bronze_df = frame(spark, "posts_raw", envelopes * 2)
    export_table = ndjson.export_table(warehouse)
    ndjson.export_envelopes(
        frame(spark, "posts_raw", [envelope("earlier", PAGE)]), export_table
    )
    ndjson.export_envelopes(bronze_df, export_table)
    assert_same_rows(
        collect_tuples(ndjson.read_envelope_files(spark, export_table.current_paths())),
        collect_tuples(bronze_df),
    )

    (export_dir,) = export_table.current_paths()
    exported_lines = [
        line
        for file in Path(export_dir).glob("part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert [list(json.loads(line)) for line in exported_lines] == [BRONZE.names] * 6
    assert any(
        "жук" in line and "2025-01-19T10:00:00.000001+00:00" in line
        for line in exported_lines
    )


def test_corrupt_landing_file_does_not_fail_scan(spark, tmp_path):
    landing.land_responses(
        frame(spark, "listing_responses", [make_response(1, "b", "A/b=C", 200, PAGE)]),
        str(tmp_path),
    )
    (partition_dir,) = tmp_path.glob("*/fetch_day=2025-01-20")
    (partition_dir / "damaged.json").write_text('{"body": "cut')
    summary_df = landing.summarize_arrivals(
        landing.read_landing_folder(spark, str(tmp_path))
    )
    assert collect_tuples(
        summary_df, "community", "responses", "unreadable", "children"
    ) == [("a/b=c", 2, 1, 1)]


def test_landing_output_matches_on_local_and_other_filesystems(
    spark, tmp_path, monkeypatch
):
    names = ["News", "news", "", " ", "a*b%2A", "../é=ж", "__HIVE_DEFAULT_PARTITION__"]
    rows = [
        make_response(n, "b", name, 200, body)
        for n, name in enumerate(names)
        for body in (PAGE, "a\r\nb", None)
    ]
    responses_df = frame(
        spark, "listing_responses", [*rows, {**rows[0], "fetched_at": None}]
    )

    def land_twice_and_read(root: Path) -> list[tuple]:
        for _ in range(2):
            landing.land_responses(responses_df, str(root))
        file_contents = [
            (file.parent.relative_to(root), file.read_bytes())
            for file in root.rglob("part-*.json")
        ]
        return sorted(
            (partition_dir, line)
            for partition_dir, content in file_contents
            for line in content.splitlines()
        )

    local_lines = land_twice_and_read(tmp_path / "a disk")
    assert not list((tmp_path / "a disk").rglob(".*"))
    monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    assert len(local_lines) == 44 and local_lines == land_twice_and_read(
        tmp_path / "other"
    )


def test_task_count_is_bounded_when_reading_many_landing_partitions(spark, tmp_path):
    num_communities = 40 * get_full_parallelism(spark)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    rows = [make_response(n, "b", f"c{n}", 200, PAGE) for n in range(num_communities)]
    landing.land_responses(frame(spark, "listing_responses", rows), str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", "landing")
    try:
        assert (
            len(landing.read_landing_folder(spark, str(tmp_path)).collect())
            == num_communities
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("landing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(
        tracker.getStageInfo(stage).numTasks for stage in stages
    ) <= get_full_parallelism(spark)


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    bronze = warehouse.bronze
    for run_id, day in [("a", 18), ("b", 19), ("c", 19)]:
        line = {"run_id": run_id, "ingested_at": f"2025-01-{day}T00:00:00Z"}
        loading.load_files(
            warehouse, frame(spark, "batch_lines", make_batch_lines(run_id, line))
        )
    rows = collect_tuples(bronze.read())
    paths = bronze.current_paths()
    loading.compact_bronze(bronze)
    assert_same_rows(collect_tuples(bronze.read()), rows)
    assert len(bronze.current_paths()) == 2 and bronze.current_paths()[0] == paths[0]


def test_compaction_preserves_external_file_rows_without_marking_them_new(
    spark, warehouse, tmp_path
):
    bronze = warehouse.bronze
    warehouse.adopt_bronze(
        write_parquet(tmp_path / "old.parquet", "posts_raw", [envelope("old", PAGE)])
    )
    for run_id in "ab":
        loading.load_files(
            warehouse,
            frame(spark, "batch_lines", make_batch_lines(run_id, {"run_id": run_id})),
        )
    rows = collect_tuples(bronze.read())
    version = bronze.version()
    bronze.compact()
    assert_same_rows(collect_tuples(bronze.read()), rows)
    loading.compact_bronze(bronze)
    assert_same_rows(collect_tuples(bronze.read()), rows)
    assert not bronze.snapshot().adopted and bronze.added_since(version).isEmpty()
