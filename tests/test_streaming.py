"""Test that streaming results are unaffected by out-of-order data and mid-batch failures."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    envelope,
    frame,
    make_batch_lines,
    make_response,
    visit,
    write_parquet,
)
from tests.comparison import assert_matches_sql, collect_tuples
from tests.odd_tables import generate_edge_case_tables
from threadmart.storage.table import Table
from threadmart.storage.warehouse import Warehouse
from threadmart.streaming import ingest, monitoring, posts
from threadmart.streaming.runner import MicroBatch, replay_to_temp_warehouse, run_stream

# Maps each stream's reference SQL name to its job, input table and result reader.
STREAMS = {
    "stream_ndjson_to_bronze": (
        ingest.LINES_TO_BRONZE,
        "batch_lines",
        ingest.read_bronze,
    ),
    "stream_posts_upsert": (ingest.BRONZE_TO_SILVER, "posts_raw", ingest.read_silver),
    "stream_daily_activity": (
        posts.DAILY_ACTIVITY,
        "post_archive",
        posts.read_daily_activity,
    ),
    "stream_post_tracker": (posts.POST_TRACKER, "post_archive", posts.read_tracker),
    "stream_freshness_windows": (
        monitoring.FRESHNESS_WINDOWS,
        "posts_raw",
        monitoring.read_windows,
    ),
    "stream_ingest_sessions": (
        monitoring.FRESH_INTERVALS,
        "posts_raw",
        monitoring.read_stretches,
    ),
    "stream_throttle_recovery": (
        monitoring.THROTTLE_RECOVERIES,
        "listing_responses",
        monitoring.read_recoveries,
    ),
}


class CrashAfterCommitTable(Table):
    """Fails after the first commit and any commit that adds rows, before Spark can checkpoint the batch."""

    def _commit(self, snapshot, marks=None):
        super()._commit(snapshot, marks)
        if snapshot.gained or self.version() == 1:
            raise OSError("power lost")


class CrashAfterCommitWarehouse(Warehouse):
    def table(self, name, partitioning=None, file_format="parquet"):
        return CrashAfterCommitTable(self.folder / name, partitioning, file_format)


def run_with_restarts(job, warehouse, input_dir: str) -> int:
    try:
        run_stream(job, warehouse, input_dir)
    except StreamingQueryException as error:
        if "power lost" not in str(error):
            raise
        return 1 + run_with_restarts(job, warehouse, input_dir)
    return 0


def split_into_two_batches(table_name: str, rows: list[dict]) -> list[list[dict]]:
    """Split the shuffled rows in two. Batch files stay whole and in name order, since bronze keeps the first duplicate."""
    if table_name == "batch_lines":
        return [
            [row for row in rows if (row["file_name"] < "file17") == is_first_batch]
            for is_first_batch in (True, False)
        ]
    return [rows[: len(rows) // 3], rows[len(rows) // 3 :]]


@pytest.fixture(scope="module")
def disturbed_runs(spark, odd_dir, tmp_path_factory):
    """Run the streams with injected failures. They run concurrently, as each is too small to keep Spark busy."""

    def run_and_verify(name: str, base_dir) -> None:
        job, table_name, read_result = STREAMS[name]
        rows = generate_edge_case_tables()[table_name]
        input_dir = base_dir / "inbox"
        warehouse = CrashAfterCommitWarehouse(
            spark.newSession(), str(base_dir / "warehouse")
        )
        input_dir.mkdir()
        for batch_id, batch_rows in enumerate(split_into_two_batches(table_name, rows)):
            write_parquet(input_dir / f"{batch_id}.parquet", table_name, batch_rows)
            assert run_with_restarts(job, warehouse, str(input_dir)) > 0
        assert_matches_sql(read_result(warehouse), name, odd_dir)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_data_and_restarts_do_not_affect_results(disturbed_runs, name):
    disturbed_runs[name].result()


@pytest.fixture(scope="module")
def runs_in_place(spark, odd_dir, tmp_path_factory):
    def run_and_verify(name: str, input_dir) -> None:
        (job, table_name, read_result), batch_ids = STREAMS[name], []
        for file_index in range(4):
            write_parquet(
                input_dir / f"{file_index}.parquet",
                table_name,
                generate_edge_case_tables()[table_name][file_index::4],
            )

        def record_and_merge(warehouse, batch) -> None:
            batch_ids.append(batch.number)
            job.merge(warehouse, batch)

        requires_order = table_name == "batch_lines"
        max_batch_bytes = (
            sum(file.stat().st_size for file in input_dir.iterdir()) * 6 // 10
        )
        order_column = "file_name" if requires_order else job.schema.names[0]
        warehouse = replay_to_temp_warehouse(
            spark.newSession(),
            replace(job, merge=record_and_merge),
            str(input_dir),
            order_column,
            1,
            max_batch_bytes,
            requires_order,
        )
        source_logs = [
            log.read_text()
            for log in Path(warehouse.folder.path).glob("streams/*/sources/0/[0-9]")
        ]
        assert len(batch_ids) == len(source_logs) == 2 and all(
            str(input_dir) in source_log for source_log in source_logs
        )
        assert_matches_sql(read_result(warehouse), name, odd_dir)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_multi_file_table_is_streamed_in_bounded_batches_without_copying(
    runs_in_place, name
):
    runs_in_place[name].result()


def merge_micro_batch(
    job, warehouse, table_name: str, batch_id: int, *rows: dict
) -> None:
    batch_df = frame(warehouse.spark, table_name, list(rows)).select(*job.schema.names)
    job.merge(warehouse, MicroBatch(batch_df, "stream", batch_id))


def test_out_of_order_file_adds_only_new_envelopes(warehouse):
    job = ingest.LINES_TO_BRONZE
    table_name = "batch_lines"
    merge_micro_batch(
        job,
        warehouse,
        table_name,
        0,
        *make_batch_lines("b", {"run_id": "both", "source": "b"}),
    )
    merge_micro_batch(
        job,
        warehouse,
        table_name,
        1,
        *make_batch_lines(
            "a", {"run_id": "both", "source": "a"}, {"run_id": "new", "source": "a"}
        ),
    )
    assert sorted(
        collect_tuples(ingest.read_bronze(warehouse), "run_id", "source")
    ) == [("both", "b"), ("new", "a")]


def test_late_envelope_merges_two_sessions(warehouse):
    job = monitoring.FRESH_INTERVALS
    merge_micro_batch(
        job,
        warehouse,
        "posts_raw",
        0,
        envelope("a", None, "2025-01-01"),
        envelope("c", None, "2025-01-03T04:00"),
    )
    assert collect_tuples(monitoring.read_stretches(warehouse), "envelopes") == [
        (1,),
        (1,),
    ]
    merge_micro_batch(
        job, warehouse, "posts_raw", 1, envelope("b", None, "2025-01-02T02:00")
    )
    assert collect_tuples(monitoring.read_stretches(warehouse), "envelopes") == [(3,)]


def test_batch_updates_only_adjacent_sessions(warehouse):
    job = monitoring.FRESH_INTERVALS
    table = monitoring.fresh_intervals_table(warehouse)
    history = [
        envelope(f"{community}{day}", None, f"2025-01-{day}", community)
        for community in ("Art", "News")
        for day in (10, 14, 18)
    ]
    merge_micro_batch(job, warehouse, "posts_raw", 0, *history)
    merge_micro_batch(
        job, warehouse, "posts_raw", 1, envelope("late", None, "2025-01-15")
    )
    assert sorted(
        collect_tuples(table.changes_since(1), "sign", "community", "envelopes")
    ) == [(-1, "news", 1), (1, "news", 2)]


def test_post_date_change_updates_only_old_and_new_days(warehouse):
    job = posts.DAILY_ACTIVITY
    table = posts.daily_activity_table(warehouse)
    snapshots = [
        visit(day, f"p{day}", created=f"2024-11-0{day}", score=2**62 + day)
        for day in range(4, 9)
    ]
    merge_micro_batch(
        job,
        warehouse,
        "post_archive",
        0,
        *snapshots,
        visit(9, "quiet", created="2024-11-04"),
    )
    merge_micro_batch(
        job,
        warehouse,
        "post_archive",
        1,
        visit(10, "p4", created="2024-11-05", score=1),
    )
    assert sorted(
        (day.day, sign)
        for day, sign in collect_tuples(table.changes_since(1), "date_day", "sign")
    ) == [(day, sign) for day in (4, 5) for sign in (-1, 1)]
    daily_totals = collect_tuples(
        posts.read_daily_activity(warehouse).orderBy("date_day"),
        "posts_count",
        "total_score",
    )
    assert daily_totals[:2] == [(1, None), (2, 2**62 + 6)]


def test_throttle_recovery_is_matched_across_batches_and_midnight(warehouse):
    job = monitoring.THROTTLE_RECOVERIES
    table_name = "listing_responses"
    merge_micro_batch(
        job,
        warehouse,
        table_name,
        0,
        make_response(1, "b", "News", 429, None, fetched_at=at("2025-01-20T23:59:30")),
    )
    assert collect_tuples(
        monitoring.read_recoveries(warehouse), "fetch_id", "recovered_fetch_id"
    ) == [(1, None)]
    merge_micro_batch(
        job,
        warehouse,
        table_name,
        1,
        make_response(2, "b", "News", 200, None, fetched_at=at("2025-01-21T00:00:30")),
    )
    assert collect_tuples(
        monitoring.read_recoveries(warehouse), "fetch_id", "recovered_fetch_id"
    ) == [(1, 2)]
