"""End-to-end CLI tests covering the warehouse lifecycle."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    envelope,
    make_listing,
    make_post,
    make_response,
    visit,
    write_parquet,
)
from tests.comparison import collect_tuples
from threadmart.cli import main
from threadmart.streaming.posts import read_tracker


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.folder.path])


def test_daily_run_then_incremental_load_backfill_and_maintenance(
    run, warehouse, tmp_path, capsys
):
    def count_fact_posts() -> int:
        return sum(
            count
            for (count,) in collect_tuples(
                warehouse.fct_daily_activity.read(), "posts_count"
            )
        )

    assert (
        run(
            "adopt",
            write_parquet(
                tmp_path / "old.parquet",
                "posts_raw",
                [envelope("r", make_listing(make_post("a")))],
            ),
        )
        == 0
    )
    responses = [make_response(1, "batch", "News", 200, make_listing(make_post("b")))]
    responses_path = write_parquet(
        tmp_path / "responses.parquet", "listing_responses", responses
    )
    assert (
        run("daily", "--responses", responses_path, "--clock", "2025-01-20T06:00") == 0
    )
    assert count_fact_posts() == 2

    record = envelope("line", json.loads(make_listing(make_post("c")))) | {
        "ingested_at": "2025-01-21T00:00:00Z"
    }
    (tmp_path / "batch.ndjson").write_text(json.dumps(record))
    assert run("load-files", tmp_path / "batch.ndjson", "--merge") == 0
    assert run("increment") == 0
    assert count_fact_posts() == 3

    archive_path = write_parquet(
        tmp_path / "archive.parquet", "post_archive", [visit(1, "d")]
    )
    assert (
        run(
            "backfill",
            archive_path,
            "--first-day",
            "2024-11-01",
            "--last-day",
            "2024-11-01",
        )
        == 0
    )
    assert count_fact_posts() == 4
    assert run("refresh") == 0
    assert count_fact_posts() == 4

    assert run("compact") == 0
    capsys.readouterr()
    assert run("export") == 0
    export_dir = Path(capsys.readouterr().out.strip())
    assert (
        sum(len(file.read_text().splitlines()) for file in export_dir.glob("part-*"))
        == 3
    )
    assert run("obsolete") == 0
    assert "silver/posts_clean" in capsys.readouterr().out
    assert run("runs") == 0
    assert "20250120T060000Z" in capsys.readouterr().out


def test_failed_quality_gate_or_data_test_exits_with_code_one(run, tmp_path):
    run(
        "adopt",
        write_parquet(
            tmp_path / "old.parquet",
            "posts_raw",
            [envelope("r", make_listing(make_post(None)))],
        ),
    )
    assert run("daily", "--clock", "2025-03-01") == 1
    assert run("refresh") == 1


def test_sql_command_joins_staging_and_warehouse_tables_by_name(run, spark, tmp_path):
    raw_rows = [
        envelope("first", make_listing(make_post("a"), make_post("b"))),
        envelope("second", make_listing(make_post("b"))),
    ]
    run("adopt", write_parquet(tmp_path / "old.parquet", "posts_raw", raw_rows))
    assert run("daily", "--incremental", "--clock", "2025-01-20") == 0
    query = "select posts_total, count(*) as seen from stg_posts join dim_community using (community) group by 1"
    assert run("sql", query, "--output", tmp_path / "result") == 0
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == [(2, 3)]


def test_commands_run_against_existing_warehouse(
    run, spark, warehouse, tmp_path, capsys
):
    run(
        "adopt",
        write_parquet(
            tmp_path / "old.parquet",
            "posts_raw",
            [envelope("r", make_listing(make_post("a", flair="new")))],
        ),
    )
    assert (
        run("increment")
        == run("publish", "by_command")
        == run("add-columns", "label:flair:string")
        == 0
    )
    assert collect_tuples(spark.table("by_command.posts_clean"), "label") == [("new",)]
    custom_tests = [{"model": "posts_clean", "test": "not_null", "columns": ["author"]}]
    (tmp_path / "tests.json").write_text(json.dumps(custom_tests))
    test_args = ("--tests", tmp_path / "tests.json")
    assert (
        run("test"),
        run("test", *test_args),
        run("test", "--layers", "gold", *test_args),
    ) == (0, 1, 0)
    watchlist_path = write_parquet(tmp_path / "watchlist.parquet", "watchlist", [])
    assert (
        run("reports", "--watchlist", watchlist_path, "--only", "top_posts_per_day")
        == run("maintain")
        == 0
    )
    assert (
        "reports/top_posts_per_day" in capsys.readouterr().out
        and not warehouse.obsolete_paths()
    )
    assert run("daily", "--layers", "silver", *test_args) == 1


def test_stream_command_ingests_source_directory(run, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_parquet(
        tmp_path / "inbox" / "visits.parquet",
        "post_archive",
        [visit(1, "a", score=3), visit(2, "a")],
    )
    assert run("stream", "post_tracker", tmp_path / "inbox") == 0
    assert collect_tuples(
        read_tracker(warehouse), "visits", "peak_score", "latest_score"
    ) == [(2, 3, None)]


def test_query_command_writes_to_output_directory(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "quality.freshness.bronze_freshness_gate",
                "--data",
                odd_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_adopt_and_increment_are_idempotent_after_compaction(run, warehouse, tmp_path):
    raw_path = write_parquet(
        tmp_path / "old.parquet",
        "posts_raw",
        [envelope("r", make_listing(make_post("a")))],
    )
    for command in (
        ["adopt", raw_path],
        ["increment"],
        ["compact"],
        ["adopt", f"file://{raw_path}"],
        ["increment"],
    ):
        assert run(*command) == 0
    assert warehouse.bronze.read().count() == 1 and warehouse.posts_clean.version() == 1


def test_failed_commands_do_not_create_warehouse(run, warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("adopt", tmp_path / "mistyped.parquet")
    with pytest.raises(SystemExit):
        main(["query", "no.such_query", "--data", str(tmp_path)])
    assert (run("runs"), run("refresh")) == (0, 1)
    assert not warehouse.folder.exists()
