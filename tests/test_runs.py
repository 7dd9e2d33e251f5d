"""Test quality gates, restarts, incremental loads and backfills against the stored tables."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    at,
    envelope,
    frame,
    make_listing,
    make_post,
    make_response,
    create_df,
    visit,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_tuples
from tests.odd_tables import generate_edge_case_tables
from threadmart.models import gold, silver, staging
from threadmart.plans import backfill, builds, daily, gold_updates, incremental, stages
from threadmart.plans.builds import GOLD_MODELS, CastErrorPolicy
from threadmart.plans.journal import QualityGateError, Journal, Stage, run_stages
from threadmart.quality import suites
from threadmart.quality.suites import Check, evaluate_checks

RUN_TIMESTAMP = at("2025-01-20")


def append_to_bronze(warehouse, *envelopes):
    warehouse.bronze.append(frame(warehouse.spark, "posts_raw", list(envelopes)))


def get_stage_statuses(warehouse, run_id):
    return [
        (entry["stage"], entry["status"])
        for entry in Journal(warehouse, run_id).entries
    ]


def test_bronze_is_fresh_for_exactly_26_hours(warehouse):
    append_to_bronze(
        warehouse, envelope("r", None, "2025-01-19"), envelope("undated", None, None)
    )
    fresh_until = at("2025-01-20T02:00")
    assert stages.freshness_gate(warehouse, fresh_until) == 1
    for check_time in (fresh_until + timedelta(microseconds=1), None):
        with pytest.raises(QualityGateError):
            stages.freshness_gate(warehouse, check_time)


def test_freshness_gate_fails_when_bronze_is_missing(warehouse):
    with pytest.raises(QualityGateError):
        daily.run_daily(warehouse, clock=RUN_TIMESTAMP, run_id="run")
    assert get_stage_statuses(warehouse, "run")[:2] == [
        ("freshness", "failed"),
        ("build_silver", "skipped"),
    ]


def test_failed_silver_check_blocks_gold_build(warehouse):
    append_to_bronze(
        warehouse, envelope("r", make_listing(make_post("a"), make_post(None)))
    )
    with pytest.raises(QualityGateError, match=r"posts_clean.not_null\(post_id\)"):
        daily.run_daily(
            warehouse, clock=RUN_TIMESTAMP, run_id="run", on_fault=CastErrorPolicy.DROP
        )
    assert [status for _, status in get_stage_statuses(warehouse, "run")] == [
        "passed",
        "passed",
        "failed",
    ] + ["skipped"] * 4
    assert not any(warehouse.model(name).exists() for name in GOLD_MODELS)


def test_failed_silver_check_blocks_incremental_gold_update(warehouse):
    append_to_bronze(warehouse, envelope("sound", make_listing(make_post("a"))))
    daily.run_daily(warehouse, clock=RUN_TIMESTAMP, run_id="first", incremental=True)
    append_to_bronze(
        warehouse, envelope("faulty", make_listing(make_post("b"), make_post(None)))
    )
    with pytest.raises(QualityGateError):
        daily.run_daily(
            warehouse,
            clock=RUN_TIMESTAMP,
            run_id="second",
            on_fault=CastErrorPolicy.DROP,
            incremental=True,
        )
    assert collect_tuples(warehouse.dim_community.read(), "posts_total") == [(1,)]


@pytest.mark.parametrize(
    "query", [daily.daily_warehouse_run, daily.daily_incremental_run]
)
def test_failed_gold_check_fails_daily_run(spark, tmp_path, monkeypatch, query):
    monkeypatch.setitem(
        suites.LAYER_CHECKS,
        "gold",
        (Check("fct_daily_activity", "not_null", ("total_score",)),),
    )
    responses = [
        make_response(1, "batch", "News", 200, make_listing(make_post("a", score=None)))
    ]
    with pytest.raises(QualityGateError, match="total_score"):
        query(spark, write_tables(tmp_path, listing_responses=responses))


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (builds.dim_date, ["date_day"], False),
        (builds.dim_community, ["posts_total"], True),
        (builds.fct_daily_activity, ["date_day", "posts_count"], True),
    ],
)
def test_gold_models_are_sorted_with_nulls_last(
    spark, odd_dir, query, columns, descending
):
    rows = [
        tuple(row[name] or date.min for name in columns)
        for row in query(spark, odd_dir).collect()
    ]
    assert len(set(rows)) > 3 and rows == sorted(rows, reverse=descending)


def test_failed_strict_build_preserves_previous_silver(warehouse):
    append_to_bronze(warehouse, envelope("sound", make_listing(make_post("a"))))
    daily.run_daily(
        warehouse, layers=["silver"], run_id="first", on_fault=CastErrorPolicy.FAIL
    )
    append_to_bronze(
        warehouse,
        envelope("faulty", make_listing(make_post("b", score="1.2k"), make_post("c"))),
    )
    with pytest.raises(QualityGateError, match="faulty"):
        daily.run_daily(
            warehouse, layers=["silver"], run_id="second", on_fault=CastErrorPolicy.FAIL
        )
    assert collect_tuples(warehouse.posts_clean.read(), "post_id") == [("a",)]
    assert not warehouse.fct_daily_activity.exists()


def test_each_invalid_observation_is_quarantined_once(warehouse):
    newer = envelope(
        "newer",
        make_listing(
            make_post("a", score=1.5),
            make_post(None),
            make_post(None),
            make_post("b", created_utc=None),
        ),
    )
    append_to_bronze(
        warehouse,
        envelope("older", make_listing(make_post("a")), "2025-01-18"),
        newer,
        newer,
    )
    for _ in range(2):
        builds.build_silver(warehouse, CastErrorPolicy.QUARANTINE)
    assert collect_tuples(warehouse.posts_clean.read(), "post_id", "run_id") == [
        ("a", "older")
    ]
    assert sorted(
        collect_tuples(
            warehouse.quarantine("sightings").read(), "child_index", "reason"
        )
    ) == [
        (0, "uncastable"),
        (1, "missing_post_id"),
        (2, "missing_post_id"),
        (3, "missing_created_ts"),
    ]


def test_resumed_run_skips_passed_stages(warehouse):
    calls = []

    def make_stage(name: str) -> Stage:
        def action() -> int:
            calls.append(name)
            if calls == ["first", "second"]:
                raise OSError("executor lost")
            return len(calls)

        return Stage(name, action)

    plan = [make_stage("first"), make_stage("second"), make_stage("third")]
    with pytest.raises(OSError):
        run_stages(warehouse, "run", plan)
    run_stages(warehouse, "run", plan)
    assert calls == ["first", "second", "second", "third"]


def test_crash_between_load_and_journal_write_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power lost")

    responses_df = frame(
        spark,
        "listing_responses",
        [make_response(1, "batch", "News", 200, make_listing(make_post("a")))],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", simulate_crash)
        daily.run_daily(warehouse, responses_df, RUN_TIMESTAMP, layers=["bronze"])
    assert warehouse.bronze.read().count() == 1
    assert (
        daily.run_daily(warehouse, responses_df, RUN_TIMESTAMP, layers=["bronze"])
        == "20250120T000000Z"
    )
    assert warehouse.bronze.read().count() == 1


def test_each_check_type_counts_failures(spark):
    tables = {
        "child": create_df(
            spark,
            "a string, b long",
            [("x", 1), ("x", 2), ("y", 1), (None, 1), (None, 1)],
        ),
        "parent": create_df(spark, "a string", [("y",), ("y",), (None,)]),
    }
    checks = [
        Check("child", "not_null", ("a",)),
        Check("child", "not_null", ("b",)),
        Check("child", "unique", ("a",)),
        Check("child", "unique_combination", ("a", "b")),
        Check("child", "relationships", ("a",), parent="parent"),
    ]
    results = collect_tuples(
        evaluate_checks(checks, tables), "rows_tested", "failures", "passed"
    )
    assert results == [
        (5, 2, False),
        (5, 0, True),
        (5, 1, False),
        (5, 1, False),
        (5, 2, False),
    ]


def test_out_of_order_incremental_loads_match_full_rebuild(spark, warehouse):
    envelopes = generate_edge_case_tables()["posts_raw"]
    for batch_index in range(3):
        append_to_bronze(warehouse, *envelopes[batch_index::3])
        incremental.run_increment(warehouse, CastErrorPolicy.DROP)
    posts_df = silver.get_latest_observations(
        staging.stage(frame(spark, "posts_raw", envelopes))
    )
    rebuilt_models = {
        name: model(gold.daily_totals(posts_df)) for name, model in GOLD_MODELS.items()
    }
    for name, expected_df in {"posts_clean": posts_df, **rebuilt_models}.items():
        assert_same_rows(
            collect_tuples(warehouse.model(name).read(), *expected_df.columns),
            collect_tuples(expected_df),
        )


def test_incremental_load_removes_empty_groups_and_skips_unaffected_partitions(
    warehouse,
):
    old_post = make_post("old", "2024-06-01")
    moved_post = make_post("moving", "2024-06-02")
    append_to_bronze(
        warehouse,
        envelope("a", make_listing(old_post), "2024-06-03"),
        envelope("b", make_listing(moved_post), community="Left"),
    )
    incremental.run_increment(warehouse)
    version = warehouse.posts_clean.version()
    append_to_bronze(warehouse, envelope("c", make_listing(moved_post), "2025-01-20"))
    incremental.run_increment(warehouse)
    assert collect_tuples(
        warehouse.dim_community.read(), "community", "posts_total"
    ) == [("news", 2)]
    assert warehouse.fct_daily_activity.read().filter("community = 'left'").isEmpty()
    assert warehouse.posts_clean.partitions_changed_since(version) == {
        date(2025, 1, 13),
        date(2025, 1, 20),
    }


def test_late_arriving_post_recomputes_community_from_creation_date(warehouse):
    history = [
        make_post(f"{day}/{index}", f"2025-01-{day:02}")
        for day in range(1, 16)
        for index in range(day % 4 + 1)
    ]
    append_to_bronze(
        warehouse,
        envelope("a", make_listing(*history)),
        envelope("b", make_listing(make_post("other")), community="Art"),
    )
    daily.run_daily(warehouse, layers=["silver", "gold"])
    version = warehouse.daily_totals.version()
    late_listing = make_listing(make_post("late", "2025-01-11"), history[0])
    unchanged_listing = make_listing(make_post("other"))
    append_to_bronze(
        warehouse,
        envelope("c", late_listing, "2025-01-20"),
        envelope("d", unchanged_listing, "2025-01-20", "Art"),
    )
    incremental.run_increment(warehouse)
    affected_df = gold_updates.find_affected_communities(
        warehouse.daily_totals.changes_since(version)
    )
    assert collect_tuples(affected_df, "community", "first_change.date_day") == [
        ("news", date(2025, 1, 11))
    ]
    rebuilt_df = gold.daily_fact(gold.daily_totals(warehouse.posts_clean.read()))
    assert_same_rows(
        collect_tuples(warehouse.fct_daily_activity.read(), *rebuilt_df.columns),
        collect_tuples(rebuilt_df),
    )


def test_incremental_load_is_noop_without_new_bronze_rows(warehouse):
    for name in ("a", "b"):
        append_to_bronze(warehouse, envelope(name, make_listing(make_post(name))))
        incremental.run_increment(warehouse)
    incremental.run_increment(warehouse)
    assert {
        warehouse.model(name).version() for name in ("posts_clean", *GOLD_MODELS)
    } == {2}


def test_backfill_updates_later_trends_preserves_earlier_days_and_is_idempotent(
    spark, warehouse
):
    append_to_bronze(
        warehouse,
        envelope(
            "r",
            make_listing(
                make_post("before", "2024-09-01"), make_post("after", "2025-01-10")
            ),
        ),
    )
    builds.build_silver(warehouse)
    builds.build_gold_model(warehouse, "fct_daily_activity")
    out_of_range_snapshot = visit(3, "outside", created="2024-09-01")
    snapshots_df = frame(
        spark,
        "post_archive",
        [
            visit(1, "a"),
            visit(2, "b"),
            out_of_range_snapshot,
            visit(4, "after"),
            visit(5, None),
        ],
    )
    fact_table = warehouse.fct_daily_activity
    changed_partitions = []
    for _ in range(2):
        version = fact_table.version()
        backfill.merge_archive(warehouse, snapshots_df)
        backfill.backfill_fact(warehouse, date(2024, 11, 1), date(2024, 11, 30))
        changed_partitions.append(fact_table.partitions_changed_since(version))
    assert collect_tuples(
        fact_table.read().orderBy("date_day"), "posts_count", "posts_dod_change"
    ) == [(1, None), (2, 1), (1, -1)]
    assert changed_partitions == [{date(2024, 11, 1), date(2025, 1, 1)}, set()]
    assert collect_tuples(
        warehouse.quarantine("archive_visits").read(), "snapshot_id"
    ) == [(5,)]
