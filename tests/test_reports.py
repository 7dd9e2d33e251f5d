"""Test reports against manually computed expected results."""

from datetime import timedelta

from tests.builders import (
    at,
    envelope,
    frame,
    make_listing,
    make_post,
    create_df,
    visit,
)
from tests.comparison import assert_same_rows, collect_tuples
from threadmart.analytics import authors, cadence, scores, takedowns
from threadmart.models.archive import get_latest_posts
from threadmart.quality import conflicts, coverage, volume


def after(hours: float) -> str:
    """Return the ISO timestamp the given number of hours after the default post creation time."""
    return (at("2024-11-01") + timedelta(hours=hours)).isoformat()


def run_volume_check(spark, envelopes_per_day: list[int], clock: str) -> list[tuple]:
    daily_counts = enumerate(envelopes_per_day, start=1)
    bronze_rows = [
        envelope(f"{day}/{n}", None, f"2025-01-{day:02}")
        for day, count in daily_counts
        for n in range(count)
    ]
    report_df = volume.check_daily_volume(
        frame(spark, "posts_raw", bronze_rows), at(clock)
    ).orderBy("ingest_day")
    return collect_tuples(report_df, "usual_envelopes", "passed")


def test_volume_check_fails_every_day_of_prolonged_outage_or_low_volume(spark):
    daily_results = run_volume_check(
        spark, [100] * 8 + [0] * 8 + [10] * 8 + [50], clock="2025-01-25T12:00"
    )
    assert daily_results == [(None, True)] + [(100.0, True)] * 7 + [
        (100.0, False)
    ] * 16 + [(100.0, True)]


def test_ongoing_outage_fails_volume_check_through_last_complete_day(spark):
    assert (
        run_volume_check(spark, [4, 7], clock="2025-01-05T06:00")
        == [(None, True), (4.0, True)] + [(5.5, False)] * 2
    )


def test_score_convergence_counts_only_mature_posts_from_first_snapshot_onward(spark):
    observations = [
        ("brief", 0.9, 5),
        ("brief", 1.1, 5),
        ("long", 2, 10),
        ("long", 200, 100),
    ]
    observations += [
        ("often", 1, 1),
        ("often", 20, 2),
        ("often", 24, 30),
        ("often", 97, 60),
    ]
    snapshots = [
        visit(n, post_id, after(hours), score=score)
        for n, (post_id, hours, score) in enumerate(observations)
    ]
    expected = (
        [(1, 1, 1 / 60)]
        + [(age, 2, 11 / 160) for age in (3, 6, 12)]
        + [(age, 2, 0.25) for age in (24, 48, 96)]
    )
    convergence_df = scores.compute_score_convergence(
        frame(spark, "post_archive", snapshots)
    )
    assert_same_rows(
        collect_tuples(convergence_df, "age_hours", "posts", "reached_share"), expected
    )


def test_cadence_distinguishes_regular_from_bursty_posting(spark):
    posts = [("clock", hours, "News") for hours in (0, 24, 48)] + [
        ("rare", 0, "News"),
        ("rare", 1, "Art"),
    ]
    posts += [("burst", 0, "News"), ("burst", 0.1, "Art"), ("burst", 4, "News")]
    snapshots = [
        visit(n, str(n), created=after(hours), author=author, community=community)
        for n, (author, hours, community) in enumerate(posts)
    ]
    cadence_df = cadence.compute_posting_cadence(
        get_latest_posts(frame(spark, "post_archive", snapshots))
    )
    assert_same_rows(
        collect_tuples(cadence_df),
        [("clock", 3, 24.0, -1.0, 0, 1), ("burst", 3, 2.0, -0.1 / 3.9, 1, 2)],
    )


def test_concentration_excludes_deleted_and_null_authors(spark):
    snapshots = [
        visit(n, str(n), author=author)
        for n, author in enumerate(["bo", "bo", "al", "al", "cy", "[deleted]", None])
    ]
    concentration_df = authors.compute_author_concentration(
        get_latest_posts(frame(spark, "post_archive", snapshots))
    )
    assert_same_rows(
        collect_tuples(concentration_df), [("news", 5, 3, 1, "al", 0.4, 25 / 9)]
    )


def test_takedown_is_classified_by_first_removal_marker(spark):
    observations = [
        ("back", 2, "[removed]"),
        ("back", 9, "text"),
        ("both", 4, "[deleted]"),
        ("both", 8, "[removed]"),
    ]
    observations += [("kept", 1, "text"), ("link", 1, None)]
    snapshots = [
        visit(n, post_id, after(hours), selftext=text)
        for n, (post_id, hours, text) in enumerate(observations)
    ]
    rates_df = takedowns.summarize_takedowns(frame(spark, "post_archive", snapshots))
    assert collect_tuples(rates_df) == [("news", "2024-11", 4, 1, 1, 1, 0.5, 3.0)]


def test_fetch_without_new_posts_counts_as_idle(spark):
    pages = [
        make_listing(make_post("a"), make_post("b")),
        make_listing(make_post("b")),
        "{",
        make_listing(make_post("b"), make_post("c")),
    ]
    bronze_rows = [
        envelope(f"r{day}", page, f"2025-01-1{day}") for day, page in enumerate(pages)
    ]
    assert collect_tuples(
        coverage.compute_page_yields(
            frame(spark, "posts_raw", bronze_rows + bronze_rows[:1])
        )
    ) == [("news", 4, 2, 3, 2, 0.5)]


def test_backfill_overwrites_only_when_archive_record_is_newer(spark):
    schema = "post_id string, ingested_at timestamp, score long"
    early = at("2024-12-01")
    late = at("2024-12-09")
    silver_rows = [
        ("same", early, 1),
        ("older", late, 1),
        ("newer", early, 1),
        ("blank", early, 1),
        ("own", early, 1),
    ]
    archive_rows = [
        ("same", late, 1),
        ("older", early, 2),
        ("newer", late, 2),
        ("blank", late, None),
    ]
    conflicts_df = conflicts.count_conflicts(
        create_df(spark, schema, silver_rows),
        create_df(spark, schema, archive_rows),
        ["score"],
    )
    assert collect_tuples(conflicts_df) == [("score", 4, 3, 2, 1)]
