"""Test that the statistical data quality checks detect injected anomalies without false positives."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df
from tests.comparison import collect_tuples
from threadmart.quality.completeness import estimate_completeness
from threadmart.quality.null_drift import check_null_drift


def test_capture_recapture_estimates_total_post_count(spark):
    rng = random.Random(1)
    schema = "post_id string, community string, created_ts timestamp"
    all_posts = [(f"p{n}", "news", at("2024-12-10")) for n in range(5_000)]
    silver_df, archive_df = (
        create_df(spark, schema, rng.sample(all_posts, size)) for size in (2_000, 1_500)
    )
    (actual,) = collect_tuples(
        estimate_completeness(silver_df, archive_df, F.lit(True)),
        "estimated_posts",
        "caught_share",
    )
    assert actual == pytest.approx((5_000, 0.4), rel=0.1)


def test_null_drift_fails_only_on_large_and_significant_increase(spark):
    null_and_row_counts = {
        1: (100, 2_000),
        2: (260, 2_000),
        3: (1, 3),
        4: (0, 500),
        5: (200, 400),
        20: (50, 50),
    }
    rows = [
        (at(f"2025-01-{day:02}"), None if n < null_count else 1, "Title")
        for day, (null_count, row_count) in null_and_row_counts.items()
        for n in range(row_count)
    ]
    report_df = check_null_drift(
        create_df(spark, "ingested_at timestamp, score long, title string", rows),
        ["score", "title"],
    )
    failures = collect_tuples(
        report_df.filter("not passed"), "ingest_day", "column_name"
    )
    assert [(day.day, column) for day, column in failures] == [(5, "score")]
