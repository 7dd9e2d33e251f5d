"""Test staging, silver and gold models on small, hand-checkable inputs. The malformed payloads are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import envelope, frame, make_listing, make_post, visit
from tests.comparison import assert_same_rows, collect_dicts, collect_tuples
from threadmart.models import gold, history, silver, staging


def staged(spark, *envelopes, strict=False):
    return staging.stage(frame(spark, "posts_raw", list(envelopes)), strict=strict)


def totals(spark, *posts):
    return gold.daily_totals(
        silver.get_latest_observations(
            staged(spark, envelope("r", make_listing(*posts)))
        )
    )


def test_staging_casts_and_normalizes_post_fields(spark):
    fields = {
        "title": "\xa0Hello\n",
        "selftext": " ",
        "author": "ann",
        "permalink": "/p",
        "url": "https://a.example",
    }
    page = envelope(
        "r", make_listing(make_post("a", is_self=False, **fields)), community="News "
    )
    assert collect_dicts(staged(spark, page).select(*staging.STAGED_COLUMNS)) == [
        {
            "run_id": "r",
            "ingested_at": datetime(2025, 1, 19),
            "source": "forum",
            "community": "news ",
            "post_id": "a",
            "title": "Hello",
            "selftext": None,
            "score": 1,
            "num_comments": 0,
            "author": "ann",
            "permalink": "/p",
            "post_url": "https://www.forum.examplehttps://a.example",
            "is_self": False,
            "created_ts": datetime(2025, 1, 10),
        }
    ]


def test_post_parses_identically_on_regular_and_irregular_pages(spark):
    titles = [404, 5.0, -0.25, True, "[deleted]", '{"a":1}', "[1]", {"a": 1}, [1], None]
    expected = [
        "404",
        "5.0",
        "-0.25",
        "true",
        "[deleted]",
        '{"a":1}',
        "[1]",
        None,
        None,
        None,
    ]
    for neighbour in (make_post("other"), make_post("other", score="12")):
        pages = [
            envelope(f"r{n}", make_listing(neighbour, make_post("a", title=title)))
            for n, title in enumerate(titles)
        ]
        staged_df = staged(spark, *pages).filter("post_id = 'a'").orderBy("run_id")
        assert [title for (title,) in collect_tuples(staged_df, "title")] == expected


@pytest.mark.parametrize(
    "neighbour",
    ['{"id": "b"}', '{"id": "b", "score": "12"}'],
    ids=["regular", "irregular"],
)
def test_staging_preserves_numeric_formatting_and_precision(spark, neighbour):
    cases = {
        '"title": 12345678.5': ("12345678.5", None),
        '"title": 1.50': ("1.50", None),
        '"title": 1e3': ("1e3", None),
        '"title": 1e400': ("1e400", None),
        '"title": -0': ("-0", None),
        '"title": "a \\" 1.50"': ('a " 1.50', None),
        '"score": 9007199254740993e0': (None, 2**53 + 1),
        '"score": 9007199254740993.0': (None, 2**53 + 1),
        '"created_utc": 1734000000.00000000': (None, None),
        '"created_utc": 1734000000.00000001': None,
        '"created_utc": 1e-400': None,
    }
    page_template = (
        '{{"data": {{"children": [{{"data": {}}}, {{"data": {{"id": "a", {}}}}}]}}}}'
    )
    staged_df = staged(
        spark,
        *[
            envelope(fields, page_template.format(neighbour, fields))
            for fields in cases
        ],
    ).filter("post_id = 'a'")
    assert_same_rows(
        collect_tuples(staged_df, "run_id", "title", "score"),
        [(key, *row) for key, row in cases.items() if row],
    )


@pytest.mark.parametrize("trailer", ["}]]} junk", "]} junk", ", {}]}", "] junk"])
def test_staging_skips_page_with_trailing_text(spark, trailer):
    assert staged(
        spark, envelope("r", make_listing(make_post("a")) + trailer)
    ).isEmpty()


def test_cast_failure_drops_only_invalid_post(spark):
    invalid_posts = [
        make_post("b", score=1.5),
        make_post("c", is_self="yes"),
        make_post("d", created_utc=1.7e12),
    ]
    page = make_listing(
        make_post("a", score="12"), *invalid_posts, make_post("e", score={"n": 1})
    )
    assert sorted(
        collect_tuples(staged(spark, envelope("r", page)), "post_id", "score")
    ) == [("a", 12), ("e", None)]


def test_strict_staging_raises_error_identifying_envelope(spark):
    assert (
        staged(
            spark,
            envelope("sound", make_listing(make_post("a"))),
            envelope("cut", "{"),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="envelope faulty.*1.2k"):
        staged(
            spark,
            envelope("faulty", make_listing(make_post("a", score="1.2k"))),
            strict=True,
        ).count()


def test_long_text_is_not_truncated(spark):
    body = "word " * 200_000 + "end"
    assert collect_tuples(
        staged(spark, envelope("r", make_listing(make_post("a", selftext=body)))),
        "selftext",
    ) == [(body,)]


def test_staging_is_published_as_a_view(spark):
    staging.publish_view(
        frame(
            spark,
            "posts_raw",
            [envelope("r", make_listing(make_post("a"), make_post("a")))],
        )
    )
    assert collect_tuples(
        spark.sql("select post_id, count(*) from stg_posts group by 1")
    ) == [("a", 2)]


def test_silver_breaks_ties_by_envelope_then_position(spark):
    staged_df = staged(
        spark,
        envelope("z", make_listing(make_post("a", score=1)), ingested=None),
        envelope(
            "y",
            make_listing(make_post("a", score=2), make_post("A", score=6)),
            ingested="2025-01-18",
        ),
        envelope("b", make_listing(make_post("a", score=3), make_post(None, score=7))),
        envelope(
            "c",
            make_listing(
                make_post("a", score=None),
                make_post("a", score=5),
                make_post(None, score=8),
            ),
        ),
    )
    assert_same_rows(
        collect_tuples(silver.get_latest_observations(staged_df), "post_id", "score"),
        [("a", None), ("A", 6), (None, 8)],
    )


def test_trends_use_row_based_windows_and_skip_days_without_posts(spark):
    counts = {1: 8, 2: 1, 5: 3, 6: 1, 9: 1, 10: 1, 20: 1, 21: 6}
    posts = [
        make_post(f"{day}-{n}", f"2025-01-{day:02}")
        for day, count in counts.items()
        for n in range(count)
    ]
    fact_rows = collect_tuples(
        gold.daily_fact(totals(spark, *posts)).orderBy("date_day"), *gold.TREND_COLUMNS
    )
    assert (fact_rows[0], fact_rows[2], fact_rows[7]) == (
        (None, 8.0, 0.0),
        (2, 4.0, -1.0),
        (5, 2.0, 4.0),
    )


def test_date_dimension_has_no_gaps(spark):
    calendar_df = gold.calendar(
        totals(spark, make_post("a", "2024-12-29"), make_post("b", "2024-12-31T23:59"))
    )
    assert collect_tuples(
        calendar_df,
        "date_day",
        "day_of_week",
        "day_name",
        "iso_week",
        "iso_year",
        "is_weekend",
    ) == [
        (date(2024, 12, 29), 1, "Sunday", 52, 2024, True),
        (date(2024, 12, 30), 2, "Monday", 1, 2025, False),
        (date(2024, 12, 31), 3, "Tuesday", 1, 2025, False),
    ]


def test_community_averages_are_weighted_by_post_not_by_day(spark):
    posts = [
        make_post("a", score=1),
        make_post("b", score=2),
        make_post("c", "2025-01-12", score=9),
        make_post("d", score=None),
    ]
    dimension_df = gold.community_dimension(totals(spark, *posts))
    assert collect_tuples(dimension_df) == [
        ("news", date(2025, 1, 10), date(2025, 1, 12), 4, 4.0, 0.0)
    ]


def test_reverting_text_creates_new_version(spark):
    titles = ["first", "first", None, "first"]
    snapshots = [
        visit(day, "a", f"2024-12-0{day}", title=title)
        for day, title in enumerate(titles, start=1)
    ]
    versions_df = history.post_versions(frame(spark, "post_archive", snapshots * 2))
    assert sorted(
        collect_tuples(
            versions_df, "version_no", "title", "valid_to", "visits", "is_current"
        )
    ) == [
        (1, "first", datetime(2024, 12, 3), 2, False),
        (2, None, datetime(2024, 12, 4), 1, False),
        (3, "first", None, 1, True),
    ]
