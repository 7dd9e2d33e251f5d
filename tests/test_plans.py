"""Test the physical plan properties required to run at scale."""

import re

import pytest

from tests.builders import at, envelope, frame
from tests.comparison import get_physical_plan, get_shuffle_keys
from threadmart.analytics import activity, star
from threadmart.models import silver, staging
from threadmart.quality import audits, checks, freshness
from threadmart.sources import inputs, listings


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_parses_each_page_once_without_python_udfs(spark, data_dir):
    plan = get_physical_plan(staging.stg_posts(spark, data_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "params" not in plan


def test_staging_does_not_shuffle_large_scans(spark, data_dir, settings):
    settings({"spark.sql.files.maxPartitionBytes": 512})
    assert "Exchange" not in steps(
        get_physical_plan(staging.stg_posts(spark, data_dir))
    )


def test_staging_view_supports_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(
        staging.stg_posts(spark, data_dir).filter("source = 'forum'")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(source,forum\)", plan)


@pytest.mark.parametrize(
    "query", [silver.current_posts, star.top_posts_per_day, activity.activity_streaks]
)
def test_window_group_limit_reduces_hot_keys_before_shuffle(spark, data_dir, query):
    assert "WindowGroupLimit Exchange" in " ".join(
        steps(get_physical_plan(query(spark, data_dir)))
    )


def test_deduplication_does_not_shuffle_payloads(spark, data_dir):
    field_counts_df = audits.count_envelope_fields(
        inputs.read_posts_raw(spark, data_dir)
    )
    assert get_shuffle_keys(field_counts_df) == {"run_id", "day", "counts"}
    shuffle_keys = get_shuffle_keys(
        listings.get_final_responses(inputs.read_listing_responses(spark, data_dir))
    )
    assert "outcome" in shuffle_keys and "body" not in shuffle_keys


def test_reports_prune_unused_columns(spark, data_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(activity.activity_streaks(spark, data_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "snapshot_id",
        "ingested_at",
        "community",
        "post_id",
        "created_ts",
    ]


def test_freshness_check_prunes_old_partitions_and_payload_columns(spark, warehouse):
    warehouse.bronze.append(frame(spark, "posts_raw", [envelope("r", "{}")]))
    plan = get_physical_plan(
        freshness.freshness(warehouse.bronze.read(), [at("2025-01-20")])
    )
    assert re.search(r"PartitionFilters: .*ingest_day#\d+ >= 2025-01-18", plan)
    assert (
        "GreaterThanOrEqual(ingested_at" in plan
        and "ReadSchema: struct<ingested_at:timestamp>" in plan
    )


def test_queries_do_not_force_broadcast_or_cartesian_joins(spark, data_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    for query in (
        checks.dq_relationships,
        freshness.community_freshness,
        star.star_monthly_rollup,
    ):
        assert not re.search(
            "Broadcast|Cartesian", get_physical_plan(query(spark, data_dir))
        )
