"""Every query with a SQL statement returns what that statement does, on usual, odd and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from threadmart.analytics import (
    activity,
    authors,
    cadence,
    crossposts,
    links,
    scores,
    star,
    takedowns,
    terms,
)
from threadmart.learning import forecast
from threadmart.models import history, staging
from threadmart.operators.ordered import HOT_GROUP_ROWS_SETTING
from threadmart.plans import (
    backfill,
    builds,
    daily,
    evolution,
    fetching,
    incremental,
    loading,
    maintenance,
    refresh,
    reports,
    testing,
    views,
)
from threadmart.quality import (
    audits,
    checks,
    completeness,
    conflicts,
    coverage,
    freshness,
    null_drift,
    volume,
)
from threadmart.sources import landing, listings, ndjson
from threadmart.streaming import ingest, monitoring, posts

QUERIES = [
    activity.activity_spikes,
    activity.activity_streaks,
    activity.posting_hour_profile,
    audits.staging_quarantine,
    audits.payload_schema_drift,
    audits.layer_reconciliation,
    audits.legacy_migration_diff,
    authors.dim_author,
    authors.author_cohort_retention,
    authors.community_author_overlap,
    authors.author_concentration,
    backfill.archive_backfill_merge,
    backfill.fct_backfill_range,
    builds.posts_clean,
    builds.posts_silver_legacy,
    builds.dim_date,
    builds.dim_community,
    builds.fct_daily_activity,
    builds.silver_build_and_test,
    builds.gold_build_and_test,
    cadence.author_cadence,
    checks.dq_not_null_rows,
    checks.dq_unique_keys,
    checks.dq_unique_combination,
    checks.dq_relationships,
    completeness.capture_completeness,
    conflicts.backfill_conflicts,
    coverage.page_coverage_gaps,
    coverage.ingest_latency,
    coverage.fetch_yield,
    crossposts.crosspost_roots,
    daily.daily_warehouse_run,
    daily.daily_incremental_run,
    daily.gated_run_status,
    daily.warehouse_run_restart,
    evolution.silver_schema_evolution,
    fetching.fetch_plan,
    forecast.daily_posts_forecast,
    freshness.bronze_freshness_gate,
    freshness.community_freshness,
    freshness.freshness_history,
    history.post_version_history,
    incremental.posts_incremental_merge,
    incremental.fct_incremental_refresh,
    incremental.dim_community_incremental,
    ingest.stream_ndjson_to_bronze,
    ingest.stream_posts_upsert,
    landing.landing_folder_scan,
    links.link_host_ranking,
    links.link_spread,
    listings.fetch_retry_outcomes,
    loading.ingest_listings_to_bronze,
    loading.load_ndjson_to_bronze,
    loading.bronze_partition_by_day,
    loading.bronze_idempotent_load,
    maintenance.silver_compact_and_expire,
    monitoring.stream_freshness_windows,
    monitoring.stream_ingest_sessions,
    monitoring.stream_throttle_recovery,
    ndjson.bronze_ndjson_export,
    ndjson.ndjson_file_report,
    null_drift.staging_null_drift,
    posts.stream_daily_activity,
    posts.stream_post_tracker,
    refresh.scheduled_full_refresh,
    reports.stored_warehouse_reports,
    scores.fct_restatements,
    scores.score_velocity,
    scores.score_after_one_day,
    scores.score_percentiles,
    scores.score_settling,
    staging.stg_posts,
    star.fct_calendar_trend,
    star.daily_site_activity,
    star.star_weekend_profile,
    star.star_monthly_rollup,
    star.star_weekly_growth,
    star.trending_communities,
    star.top_posts_per_day,
    takedowns.community_takedown_rates,
    terms.trending_title_terms,
    terms.community_keywords,
    testing.stored_layer_tests,
    views.warehouse_publish_by_name,
    volume.bronze_volume_check,
]

# Columns whose form is the job's own choice, so that no statement gives them.
IGNORED_COLUMNS = (
    "raw_value",
    "line_text",
    "data_files",
    "stored_bytes",
    "stored_rows",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected cases side by side, as each is too small to keep Spark busy.

    On the odd tables every larger group counts as hot, so both ways of windowing are covered.
    """

    def compare(query, tables: str) -> None:
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(HOT_GROUP_ROWS_SETTING, "5")
        folder = {"usual": data_dir, "odd": odd_dir, "empty": empty_dir}[tables]
        assert_matches_sql(
            query(session, folder), query.__name__, folder, IGNORED_COLUMNS
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
def test_query_matches_its_statement(comparisons, query, tables):
    comparisons[query, tables].result()
