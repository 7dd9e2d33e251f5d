"""Check that sketch estimates stay within their error bounds and that graph reports match brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
import regex

from tests import brute_force
from tests.builders import visit, write_tables
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.odd_tables import generate_edge_case_tables
from threadmart.analytics import crossposts, estimates, links
from threadmart.functions.text import TERM_PATTERN
from threadmart.statements import statement


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case archive plus a community with too many authors, scores and terms for sketches to be exact."""
    rng = random.Random(6)

    def make_random_visit(index: int) -> dict:
        created_date = date(2024, 10, 20) + timedelta(days=rng.randrange(40))
        fields = {
            "community": "Crowded",
            "author": f"u{rng.randrange(25_000)}",
            "score": int(rng.paretovariate(0.6)) - 3,
            "title": f"term{int(rng.paretovariate(0.5))} rare{rng.randrange(10**6)}",
        }
        return visit(
            10_000 + index, f"c{index}", created=created_date.isoformat(), **fields
        )

    archive = generate_edge_case_tables()["post_archive"] + [
        make_random_visit(i) for i in range(40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), post_archive=archive)


def filter_known_authors(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["author"] not in (None, "[deleted]")]


@pytest.fixture(scope="module")
def daily_authors(crowded_dir):
    authors = defaultdict(set)
    for row in filter_known_authors(run_sql(crowded_dir, statement("archive_visits"))):
        if row["created_ts"]:
            authors[row["community"], row["created_ts"].date()].add(row["author"])
    return dict(authors)


@pytest.fixture(scope="module")
def posts(crowded_dir):
    return run_sql(crowded_dir, statement("archived_posts"))


def test_monthly_authors_within_tolerance_at_every_grouping_level(
    spark, crowded_dir, daily_authors
):
    exact = defaultdict(set)
    for (community, day), authors in daily_authors.items():
        month = day.isoformat()[:7]
        exact["community_month", community, month] |= authors
        exact["community", community, None] |= authors
        exact["month", None, month] |= authors
        exact["all", None, None] |= authors
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(estimates.approx_monthly_authors(spark, crowded_dir))
    }
    assert estimated == pytest.approx(
        {group: len(authors) for group, authors in exact.items()}, rel=0.03
    )


def test_rolling_authors_within_tolerance(spark, crowded_dir, daily_authors):
    rows = collect_tuples(estimates.approx_rolling_authors(spark, crowded_dir))
    assert sorted(row[:2] for row in rows) == sorted(daily_authors)
    for community, day, *estimated in rows:
        recent_authors = [
            daily_authors.get((community, day - timedelta(days=lag)), set())
            for lag in range(28)
        ]
        assert estimated == pytest.approx(
            [len(set().union(*recent_authors[:days])) for days in (7, 28)], rel=0.03
        )


def test_score_quantiles_within_rank_error(spark, crowded_dir, posts):
    scores = defaultdict(list)
    for post in posts:
        if post["score"] is not None:
            scores[post["community"]].append(post["score"])
    rows = collect_tuples(estimates.approx_score_quantiles(spark, crowded_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (community, len(values)) for community, values in scores.items()
    )
    for community, count, *estimated in rows:
        sorted_scores = sorted(scores[community])
        for quantile, estimate in zip(estimates.QUANTILES.values(), estimated):
            assert estimate in sorted_scores
            assert bisect_left(sorted_scores, estimate) <= (quantile + 0.002) * count
            assert bisect_right(sorted_scores, estimate) >= (quantile - 0.002) * count


def test_frequent_terms_within_error_bounds(spark, crowded_dir, posts):
    exact, totals = Counter(), Counter()
    for post in posts:
        if post["title"] and post["created_ts"]:
            month, terms = post["created_ts"].isoformat()[:7], regex.findall(
                TERM_PATTERN, post["title"].lower()
            )
            exact.update((month, term) for term in terms)
            totals[month] += len(terms)
    rows = collect_tuples(estimates.approx_frequent_terms(spark, crowded_dir))
    assert {key for key, count in exact.items() if count >= totals[key[0]] / 200} <= {
        row[:2] for row in rows
    }
    for month, term, estimate, total in rows:
        assert total == totals[month]
        assert abs(estimate - exact[month, term]) <= total / 400 <= exact[month, term]


def test_influence_rank_matches_crosspost_pagerank(spark, odd_dir):
    community_by_post = {
        post["post_id"]: post["community"]
        for post in run_sql(odd_dir, statement("archived_posts"))
    }
    crosspost_rows = run_sql(odd_dir, statement("crosspost_roots"))
    pairs = [
        (community_by_post[row["post_id"]], community_by_post[row["parent_post_id"]])
        for row in crosspost_rows
    ]
    edges = [(source, target) for source, target in pairs if source != target]
    out_degree, in_degree = (Counter(nodes) for nodes in zip(*edges))
    ranks = brute_force.compute_pagerank(
        sorted(set(community_by_post.values())), Counter(edges)
    )
    expected = [
        (name, in_degree[name], out_degree[name], pytest.approx(rank, abs=1e-8))
        for name, rank in ranks.items()
    ]
    assert (
        sorted(collect_tuples(crossposts.community_influence_rank(spark, odd_dir)))
        == expected
    )


def test_link_sharing_groups_match_connected_components(spark, data_dir):
    authors_by_link = defaultdict(set)
    for post in filter_known_authors(run_sql(data_dir, statement("link_posts"))):
        authors_by_link[post["link"]].add(post["author"])
    link_counts = Counter(
        author for authors in authors_by_link.values() for author in authors
    )
    edges = [
        (author, min(authors))
        for authors in authors_by_link.values()
        for author in authors
    ]
    groups = brute_force.connected_components(link_counts, edges)
    group_sizes = Counter(groups.values())
    expected = [
        (author, group, group_sizes[group], link_counts[author])
        for author, group in groups.items()
    ]
    assert_same_rows(
        collect_tuples(links.link_sharing_groups(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_monthly_authors,
        estimates.approx_rolling_authors,
        estimates.approx_score_quantiles,
        estimates.approx_frequent_terms,
        crossposts.community_influence_rank,
        links.link_sharing_groups,
    ],
)
def test_empty_archive_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
