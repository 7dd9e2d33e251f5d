"""Test reports, quality checks, published views and schema evolution on an existing warehouse."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import envelope, frame, make_listing, make_post, visit
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.odd_tables import generate_edge_case_tables
from threadmart.models import staging
from threadmart.models.payload_columns import PayloadColumn
from threadmart.plans import backfill, builds, daily, evolution, reports, testing, views
from threadmart.plans.builds import CastErrorPolicy
from threadmart.plans.incremental import run_increment
from threadmart.plans.journal import QualityGateError
from threadmart.plans.maintenance import maintain, silver_compact_and_expire
from threadmart.quality.suites import Check
from threadmart.session import REQUIRED_SETTINGS
from threadmart.storage.table import Table
from threadmart.storage.warehouse import Warehouse


def ingest_increment(warehouse, *envelopes) -> None:
    warehouse.bronze.append(frame(warehouse.spark, "posts_raw", list(envelopes)))
    run_increment(warehouse)


def get_model_versions(warehouse) -> list[int]:
    return [table.version() for table in warehouse.models().values()]


def test_reports_and_checks_do_not_read_bronze_or_modify_models(spark, warehouse):
    ingest_increment(
        warehouse,
        envelope("r", make_listing(make_post("a", score=3), make_post("b", score=5))),
    )
    versions_before = get_model_versions(warehouse)
    # Corrupt the bronze files so that any attempt to read them fails.
    for file in Path(warehouse.bronze.folder.path).rglob("*.parquet"):
        file.write_bytes(b"damaged")
    for report_names in (reports.REPORTS, ["top_posts_per_day"]):
        reports.write_reports(warehouse, frame(spark, "watchlist", []), report_names)
    top_posts_df = reports.report_table(warehouse, "top_posts_per_day").read()
    assert sorted(collect_tuples(top_posts_df, "place", "post_id")) == [
        (1, "b"),
        (2, "a"),
    ]
    custom_checks = [
        Check("posts_clean", "unique", ("title",)),
        Check("posts_clean", "unique", ("post_id",)),
    ]
    silver_outcome, gold_outcome = (
        testing.check_layers(warehouse, [layer], custom_checks)
        for layer in ("silver", "gold")
    )
    assert collect_tuples(
        silver_outcome.results.filter("not passed"), "column_name", "origin", "failures"
    ) == [("title", "declared", 1)]
    assert (
        silver_outcome.passed,
        silver_outcome.results.count(),
        gold_outcome.passed,
    ) == (False, 5, True)
    assert get_model_versions(warehouse) == versions_before


def test_rejects_invalid_checks_reports_and_payload_columns(spark, warehouse):
    with pytest.raises(ValueError, match="Unknown models"):
        testing.check_layers(
            warehouse, declared=[Check("posts", "not_null", ("author",))]
        )
    with pytest.raises(ValueError, match="not a test"):
        Check("posts_clean", "relationships", ("community",))
    with pytest.raises(ValueError, match="Unknown reports"):
        reports.write_reports(warehouse, frame(spark, "watchlist", []), ["top_posts"])
    with pytest.raises(ValueError, match="path"):
        PayloadColumn("flair", "flair'")


def test_published_views_reflect_committed_builds_across_sessions(spark, warehouse):
    def get_scores(view_name: str) -> list[tuple]:
        return sorted(
            collect_tuples(
                reader_session.sql(f"select score from followed.{view_name}")
            )
        )

    reader_session = spark.newSession()
    writer_warehouse = Warehouse(spark.newSession(), warehouse.folder.path)
    ingest_increment(
        warehouse, envelope("first", make_listing(make_post("a", score=1)))
    )
    views.publish(warehouse, "followed")
    assert get_scores("posts_clean") == [(1,)]
    ingest_increment(
        writer_warehouse,
        envelope("second", make_listing(make_post("a", score=2)), "2025-01-20"),
    )
    assert (
        get_scores("posts_clean")
        == collect_tuples(
            reader_session.table("followed.fct_daily_activity"), "total_score"
        )
        == [(2,)]
    )
    invalid_envelope = envelope(
        "faulty", make_listing(make_post("b", score=3), make_post("c", score="x"))
    )
    writer_warehouse.bronze.append(frame(spark, "posts_raw", [invalid_envelope]))
    with pytest.raises(QualityGateError):
        daily.run_daily(
            writer_warehouse, layers=["silver"], on_fault=CastErrorPolicy.FAIL
        )
    maintain(writer_warehouse.posts_clean)
    assert get_scores("posts_clean") == [(2,)] and get_scores("stg_posts") == [
        (1,),
        (2,),
        (3,),
    ]
    assert "json" not in get_physical_plan(reader_session.table("followed.posts_clean"))


def test_staging_view_matches_staging_model_and_parses_json_once(spark, warehouse):
    duplicate_key_envelope = envelope(
        "repeated", '{"data": {"children": [{"data": {"score": 1, "score": "2"}}]}}'
    )
    warehouse.bronze.append(
        frame(
            spark,
            "posts_raw",
            [*generate_edge_case_tables()["posts_raw"], duplicate_key_envelope],
        )
    )
    views.publish(warehouse, "staged")
    reader_session = spark.newSession()
    for setting in REQUIRED_SETTINGS:
        reader_session.conf.unset(setting)
    view_df = reader_session.table("staged.stg_posts")
    assert_same_rows(
        collect_tuples(view_df),
        collect_tuples(staging.stage(warehouse.bronze.read()), *staging.STAGED_COLUMNS),
    )
    assert get_physical_plan(view_df).count("from_json(") == 1


def test_new_columns_are_backfilled_from_deduplicated_record_and_stay_populated(
    spark, warehouse, monkeypatch
):
    extra_columns = PayloadColumn("ratio", "ratio", "double"), PayloadColumn(
        "locked", "locked", "boolean"
    )
    columns = evolution.PRESENTATION_COLUMNS + extra_columns
    valid_fields = {
        "flair": "",
        "tags": ["x", "y"],
        "preview": {"images": [{"url": "u"}]},
    }
    valid_fields |= {"edited": 1e3, "ratio": 0.5, "locked": True}
    mistyped_fields = {
        "flair": 5,
        "tags": "x",
        "preview": [],
        "edited": "1000",
        "ratio": "0.5",
        "locked": "true",
    }
    newer_listing = make_listing(
        make_post("a", score="x", flair="lost"),
        make_post("a", **valid_fields),
        make_post("a", flair="again"),
        make_post("b", **mistyped_fields),
    )
    ingest_increment(
        warehouse,
        envelope("older", make_listing(make_post("b", flair="old")), "2025-01-18"),
        envelope("newer", newer_listing),
    )
    backfill.merge_archive(warehouse, frame(spark, "post_archive", [visit(1, "c")]))
    rows_before = collect_tuples(warehouse.posts_clean.read())
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "_commit")
        evolution.add_columns(warehouse, columns)
    assert_same_rows(collect_tuples(warehouse.posts_clean.read()), rows_before)

    evolution.add_columns(warehouse, columns)
    evolved_versions = get_model_versions(warehouse)
    column_names = [column.name for column in columns]
    evolution.add_columns(warehouse, columns)
    assert get_model_versions(warehouse) == evolved_versions
    assert_same_rows(
        collect_tuples(warehouse.posts_clean.read().drop(*column_names)), rows_before
    )
    with pytest.raises(ValueError, match="something else"):
        evolution.add_columns(warehouse, [PayloadColumn("flair", "title")])

    expected = [
        ("a", "", "x", "u", datetime(1970, 1, 1, 0, 16, 40), 0.5, True),
        ("d", "new", *[None] * 5),
    ]
    expected += [(post_id, *[None] * 6) for post_id in "bce"]
    ingest_increment(
        warehouse,
        envelope(
            "later",
            make_listing(make_post("d", flair="new", edited=False), make_post(None)),
        ),
    )
    backfill.merge_archive(warehouse, frame(spark, "post_archive", [visit(2, "e")]))
    for _ in range(3):
        assert_same_rows(
            collect_tuples(warehouse.posts_clean.read(), "post_id", *column_names),
            expected,
        )
        builds.build_silver(warehouse, CastErrorPolicy.QUARANTINE)


def test_maintenance_leaves_only_live_rows_in_storage(spark, odd_dir):
    after_merge, after_maintenance, after_rerun = silver_compact_and_expire(
        spark, odd_dir
    ).collect()
    assert (
        after_merge.stored_rows
        > after_merge.live_rows
        == after_maintenance.live_rows
        == after_maintenance.stored_rows
    )
    assert (
        after_merge.data_files > after_maintenance.data_files > 0
        and after_rerun[1:] == after_maintenance[1:]
    )
