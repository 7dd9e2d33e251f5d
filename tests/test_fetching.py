"""Tests for fetch request planning."""

from datetime import date

from tests.builders import frame, create_df
from tests.comparison import assert_same_rows, collect_tuples
from threadmart.plans import fetching


def make_watchlist(spark, **page_limits: int | None):
    rows = [
        {"community": name, "page_limit": limit, "is_active": True}
        for name, limit in page_limits.items()
    ]
    return frame(
        spark, "watchlist", rows + [{"community": "stopped", "is_active": False}]
    )


def test_page_limit_scales_with_recent_activity_up_to_maximum(spark):
    today = date(2025, 1, 20)
    daily_counts = [
        (today, "busy", 20),
        (today, "huge", 150),
        (date(2025, 1, 5), "quiet", 90),
        (today, "stopped", 9),
    ]
    activity_df = create_df(
        spark, "date_day date, community string, posts_count long", daily_counts
    )
    plan_df = fetching.plan_requests(
        make_watchlist(spark, Busy=10, huge=5, quiet=None, new=25), activity_df, today
    )
    assert_same_rows(
        collect_tuples(plan_df, "community", "page_limit", "fetches_per_day"),
        [("busy", 30, 1), ("huge", 100, 3), ("quiet", 5, 1), ("new", 25, 1)],
    )
